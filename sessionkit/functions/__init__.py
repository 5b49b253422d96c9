"""Column-level helpers: time arithmetic, bands and exact rounding."""
