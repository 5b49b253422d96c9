"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import decimal


def normalize(value):
    """Make Spark and DuckDB values comparable: round floats, drop zones."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    """Normalized rows sorted into a canonical order."""
    return sorted((tuple(normalize(v) for v in r) for r in records), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    a, b = rows_of(actual), rows_of(expected)
    if a != b:
        only_a = [r for r in set(a) - set(b)][:5]
        only_b = [r for r in set(b) - set(a)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only actual: {only_a}; only expected: {only_b}"
        )
