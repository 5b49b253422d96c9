"""Time helpers for timestamps without zone.

Clickstream times are client wall-clock values stored as ``timestamp_ntz``.
Arithmetic happens on whole epoch seconds (``long``) so that results never
depend on the session time zone, and converts back to ``timestamp_ntz`` for
output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Zone of the shop's clients, whose wall-clock times the event log stores.
CLIENT_ZONE = "America/Los_Angeles"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, rounded down."""
    micros = (_col(ts) - epoch_ntz()).cast("decimal(20,6)")
    return F.floor(micros).cast("long")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, its full precision."""
    return ((_col(ts) - epoch_ntz()).cast("decimal(20,6)") * 1_000_000).cast("long")


def ntz_from_seconds(secs: str | Column) -> Column:
    """The ``timestamp_ntz`` that lies ``secs`` whole seconds after 1970-01-01."""
    return F.timestamp_add("SECOND", _col(secs), epoch_ntz())


def truncate_to_second(ts: str | Column) -> Column:
    """Drop the fraction of a second from a ``timestamp_ntz``."""
    return ntz_from_seconds(epoch_seconds(ts))


def local_to_utc(ts: str | Column, zone: str = CLIENT_ZONE) -> Column:
    """Read a wall-clock ``timestamp_ntz`` in ``zone`` and give the UTC wall clock.

    A time in the hour skipped when daylight saving starts is read with the
    offset in force before the switch, as the JVM's zone rules do.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))
