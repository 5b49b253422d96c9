"""Structured Streaming jobs: landing-file ingest, deduplication and
continuously maintained gap sessions. Every job keeps its progress in a
checkpoint folder and writes idempotently, so a stop and restart neither loses
nor repeats rows."""
