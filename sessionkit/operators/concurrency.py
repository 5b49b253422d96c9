"""How many intervals are open at the same time.

Intervals become steps up and down in time, which add up to one row per group
and second. Steps are summed inside each minute, and only one row per group and
minute is carried along the whole time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import ntz_from_seconds


def open_per_minute(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """``group``, ``minute``, ``open`` and ``peak`` for each minute in which an interval is open.

    ``start`` and ``end`` are whole epoch seconds, both included. ``open`` counts
    the intervals open in at least one second of the minute, ``peak`` the most
    open in one and the same second. Null is a group of its own.
    """
    begun = intervals.select(group, F.col(start).alias("_t"), F.lit(1).alias("_up"), F.lit(0).alias("_down"))
    ended = intervals.select(group, F.col(end) + 1, F.lit(0), F.lit(1))
    steps = begun.union(ended).groupBy(group, "_t").agg(F.sum("_up").alias("_up"), F.sum("_down").alias("_down"))

    in_minute = Window.partitionBy(group, "_minute").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_start = F.col("_t") == F.col("_minute") * 60
    minutes = (
        steps.withColumn("_minute", F.floor(F.col("_t") / 60))
        .withColumn("_level", F.sum(F.col("_up") - F.col("_down")).over(in_minute))
        .groupBy(group, "_minute")
        .agg(
            F.sum(F.col("_up") - F.col("_down")).alias("_net"),
            # What ended just before the minute is not open in it.
            (F.sum("_up") - F.sum(F.when(at_start, F.col("_down")).otherwise(0))).alias("_more"),
            F.greatest(F.max("_level"), F.when(~F.max(at_start), F.lit(0))).alias("_highest"),
        )
    )
    in_order = Window.partitionBy(group).orderBy("_minute")
    carried = F.coalesce(F.sum("_net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = minutes.withColumn("_before", carried).withColumn("_next", F.lead("_minute").over(in_order))
    # Until the next step the number stays as it is.
    after = F.col("_before") + F.col("_net")
    quiet = (
        known.where((after > 0) & (F.col("_next") > F.col("_minute") + 1))
        .select(group, F.explode(F.sequence(F.col("_minute") + 1, F.col("_next") - 1)).alias("_minute"), after.alias("open"))
        .withColumn("peak", F.col("open"))
    )
    busy = known.select(
        group, "_minute", (F.col("_before") + F.col("_more")).alias("open"), (F.col("_before") + F.col("_highest")).alias("peak")
    )
    return busy.where("open > 0").union(quiet).select(group, ntz_from_seconds(F.col("_minute") * 60).alias("minute"), "open", "peak")
