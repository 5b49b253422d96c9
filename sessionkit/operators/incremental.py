"""Incremental gap sessions.

A stored session table holds one row per session as an interval of whole
seconds: key, ``_start``, ``_end`` and ``events``. Session numbers are not
stored; they are assigned when the table is read, so inserting an earlier
session never rewrites later rows.

Adding events can only shorten gaps, so a new batch can extend sessions or
merge neighbours, never split one. Merging a batch therefore only touches the
stored sessions of keys present in the batch: those sessions and the batch's
active seconds are sorted per key, and a new session starts where an item
begins at least ``gap`` seconds after every earlier item ended. A key's
window holds its sessions plus the batch's active seconds, both bounded by
the time span, not by the row count.

The order of merging does not matter. A table that grows by many batches can
therefore store each batch's own sessions (:func:`batch_sessions`) and combine
them when it is read (:func:`combined_sessions`), so a batch writes no more than
itself, however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import ntz_from_seconds
from sessionkit.operators.keys import join_null_safe
from sessionkit.operators.sessions import SECOND, with_seconds

STORED_COLUMNS = ("_start", "_end", "events")


def batch_intervals(rows: DataFrame, keys: Sequence[str], ts: str = "event_time") -> DataFrame:
    """A batch's rows as one-second intervals with row counts."""
    secs = with_seconds(rows, ts).groupBy(*keys, SECOND).agg(F.count(F.lit(1)).alias("events"))
    return secs.select(*keys, F.col(SECOND).alias("_start"), F.col(SECOND).alias("_end"), "events")


def merge_intervals(items: DataFrame, keys: Sequence[str], gap: int | Column) -> DataFrame:
    """Merge intervals of each key that lie less than ``gap`` seconds apart."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_start", "_end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("_end").over(before)
    flagged = items.withColumn(
        "_brk", (reach.isNull() | ((F.col("_start") - reach) >= gap)).cast("long")
    )
    grouped = flagged.withColumn(
        "_grp", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return grouped.groupBy(*keys, "_grp").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("events").alias("events"),
    ).drop("_grp")


def merge_batch(
    stored: DataFrame | None,
    rows: DataFrame,
    keys: Sequence[str],
    gap: int = 300,
    ts: str = "event_time",
) -> DataFrame:
    """The stored session table after adding a batch of event rows.

    Rows with a NULL ``ts`` are ignored. Keys not in the batch keep their
    stored sessions unchanged.
    """
    keys = list(keys)
    new = batch_intervals(rows, keys, ts)
    if stored is None:
        return merge_intervals(new, keys, gap)
    stored = stored.select(*keys, *STORED_COLUMNS)
    touched = new.select(*keys).distinct()
    untouched = join_null_safe(stored, touched, keys, "left_anti")
    affected = join_null_safe(stored, touched, keys, "left_semi")
    merged = merge_intervals(affected.unionByName(new), keys, gap)
    return untouched.unionByName(merged)


def batch_sessions(
    rows: DataFrame, keys: Sequence[str], gap: int = 300, ts: str = "event_time"
) -> DataFrame:
    """The sessions of one batch of event rows taken alone, with the gap they were split at."""
    return merge_batch(None, rows, keys, gap, ts).withColumn("_gap", F.lit(gap))


def combined_sessions(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The session table of all rows, from the sessions of each batch."""
    return merge_intervals(batches, keys, F.col("_gap"))


def numbered_sessions(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Present a stored session table: key, ``session_no`` from 1 in time
    order, ``session_start``, ``session_end`` and ``events``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_start")
    return stored.select(
        *keys,
        F.row_number().over(w).cast("long").alias("session_no"),
        ntz_from_seconds("_start").alias("session_start"),
        ntz_from_seconds("_end").alias("session_end"),
        F.col("events").cast("long").alias("events"),
    )
