"""Session metrics: durations, bands, time spent per item, rankings.

Inputs are session summaries (one row per session, see
:func:`sessionkit.operators.sessions.session_summary`) or second-level session
tables. All aggregations are built-ins with partial aggregation before the
shuffle; exact medians keep one counter per distinct duration in a group,
which stays small for whole seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.rounding import mean_half_up
from sessionkit.operators.sessions import change_rule, second_sessions, with_seconds

# Duration bands of the session report, as (label, lower bound inclusive).
# '1 - 5 min' includes both 60 s and 300 s.
DURATION_BANDS = ("< 1 min", "1 - 5 min", "> 5 mins")


def duration_band(duration: Column, low: int = 60, high: int = 300) -> Column:
    """'< 1 min' under ``low`` s, '1 - 5 min' from ``low`` to ``high`` s
    inclusive, '> 5 mins' above."""
    return (
        F.when(duration < low, F.lit(DURATION_BANDS[0]))
        .when(duration <= high, F.lit(DURATION_BANDS[1]))
        .when(duration.isNotNull(), F.lit(DURATION_BANDS[2]))
    )


def mean_duration(
    sessions: DataFrame, by: Sequence[str], weight: str = "event"
) -> DataFrame:
    """Mean session duration per group, rounded half up to two decimals.

    ``weight="event"`` counts a session once per event in it (the mean over
    event rows of their session's duration); ``"session"`` counts each session
    once.
    """
    if weight == "event":
        total = F.sum(F.col("duration").cast("decimal(38,0)") * F.col("events"))
        count = F.sum("events")
    elif weight == "session":
        total = F.sum(F.col("duration").cast("decimal(38,0)"))
        count = F.count(F.lit(1))
    else:
        raise ValueError("weight must be 'event' or 'session'")
    agg = sessions.groupBy(*by).agg(total.alias("_total"), count.alias("_count"))
    return agg.select(*by, mean_half_up(F.col("_total"), F.col("_count")).alias("mean_duration"))


def median_duration(
    sessions: DataFrame, by: Sequence[str], distinct: bool = True
) -> DataFrame:
    """Exact median session duration per group; the mean of the two middle
    values for an even count. ``distinct=True`` takes each distinct duration
    once (sessions of equal length count once)."""
    src = sessions.select(*by, "duration")
    if distinct:
        src = src.distinct()
    return src.groupBy(*by).agg(
        F.median(F.col("duration")).cast("double").alias("median_duration")
    )


def duration_buckets(
    sessions: DataFrame, by: Sequence[str], user: str, low: int = 60, high: int = 300
) -> DataFrame:
    """Sessions and distinct non-NULL users per group and duration band.

    Empty bands produce no row.
    """
    banded = sessions.withColumn("band", duration_band(F.col("duration"), low, high))
    return banded.groupBy(*by, "band").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.count_distinct(F.col(user)).alias("user_count"),
    )


def duration_report(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean, median and bands of session duration per group, in one pass.

    ``mean_by_event`` weights a session by its events, ``median_distinct`` takes
    each distinct duration once, and ``lt_1min``, ``min_1_5`` and ``gt_5min``
    count sessions per band of :func:`duration_band`. Sessions are first
    counted per distinct duration, which leaves few rows to combine.
    """
    lengths = sessions.groupBy(*by, "duration").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("events").alias("_events")
    )
    total = F.sum(F.col("duration").cast("decimal(38,0)") * F.col("_events"))
    band = duration_band(F.col("duration"))
    counts = [
        F.sum(F.when(band == label, F.col("_sessions")).otherwise(0)).alias(name)
        for label, name in zip(DURATION_BANDS, ("lt_1min", "min_1_5", "gt_5min"), strict=True)
    ]
    return lengths.groupBy(*by).agg(
        mean_half_up(total, F.sum("_events")).alias("mean_by_event"),
        F.median("duration").cast("double").alias("median_distinct"),
        *counts,
    )


def item_time_spent(
    second_table: DataFrame, keys: Sequence[str], by: Sequence[str], items: str
) -> DataFrame:
    """Seconds per group and item, summed over distinct sessions holding the item.

    ``second_table`` is a second-level session table that carries the set of
    items seen in each second as ``items`` (``array<struct<v>>``). Each session
    is counted once per distinct item in it, with its whole duration.
    """
    keys = list(keys)
    pairs = (
        second_table.select(*keys, "session_no", "_start", "_end", F.explode(items).alias("_i"))
        .select(
            *keys,
            "session_no",
            (F.col("_end") - F.col("_start")).alias("_d"),
            F.col("_i.v").alias("_item"),
        )
        .distinct()
    )
    return pairs.groupBy(*by, "_item").agg(F.sum("_d").alias("seconds"))


def top_items(
    spent: DataFrame, by: Sequence[str], item: str, k: int = 10
) -> DataFrame:
    """The ``k`` items with most seconds per group, ranked from 1.

    Ties break by item ascending with NULL last. Plans as a window group
    limit, so each group keeps only its top ``k`` before the final rank.
    """
    w = Window.partitionBy(*by).orderBy(F.col("seconds").desc(), F.col(item).asc_nulls_last())
    ranked = spent.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def share_of_group(spent: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``share``: seconds over the group's total, NULL when it is 0."""
    w = Window.partitionBy(*by)
    total = F.sum("seconds").over(w)
    return spent.withColumn(
        "share",
        F.when(total != 0, F.col("seconds").cast("double") / total.cast("double")),
    )


def duration_percentiles(
    sessions: DataFrame, by: Sequence[str], quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of session duration per group.

    Each result is an actual duration whose rank is within ``1 / accuracy`` of
    the requested one (Greenwald-Khanna summaries merged across partitions).
    """
    return sessions.groupBy(*by).agg(
        F.percentile_approx(F.col("duration"), list(quantiles), accuracy).alias("_q")
    )


def time_spent(
    events: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    item: str,
    ts: str = "event_time",
    tiebreak: str = "event_id",
    rule=None,
) -> DataFrame:
    """Seconds per group and item over sessions of ``events`` (by default
    split at 300 s gaps or where ``item`` changes within the key), each
    session counted once per distinct item in it."""
    secs = second_sessions(
        with_seconds(events, ts), keys, tiebreak, rule or change_rule(item), sets={"_items": item}
    )
    return item_time_spent(secs, keys, by, "_items").withColumnRenamed("_item", item)
