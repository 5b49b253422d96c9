"""As-of joins: each event with the last earlier event of another kind.

A key's events are cut into clock hours. Inside an hour a window finds the last
earlier event. An event without one there takes the last of the hours before,
which a window over one row per key and hour finds. So a key that holds much of
the table is spread over its hours, and no key's events meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_earlier(
    events: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    ts: str,
    order_id: str,
    within_hours: int,
    prefix: str,
) -> DataFrame:
    """``events`` with the last of ``others`` before each, no longer ago than ``within_hours``.

    Both tables have the columns ``on``, ``ts`` (``timestamp_ntz``) and
    ``order_id``. A match agrees in all of ``on``, where nulls never match, and
    lies strictly earlier; of several at that time the one with the highest
    ``order_id`` counts. Its time and id are added as ``prefix + ts`` and
    ``prefix + order_id``, both null where there is none. Every row of
    ``events`` appears once.
    """
    keys, hour = list(on), F.date_trunc("hour", ts).alias("_hour")
    usable = " AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, ts])
    found = F.struct(F.col(ts).alias("ts"), F.col(order_id).alias("id"))
    kept = [c for c in events.columns if c not in keys]
    asked = events.where(usable).select(*keys, hour, F.col(ts).alias("_ts"), F.struct(*kept).alias("_event"))
    given = others.where(usable).select(*keys, hour, F.col(ts).alias("_ts"), found.alias("_found"))
    both = asked.unionByName(given, allowMissingColumns=True)

    # At the same time events come first, so they see only what is strictly earlier.
    in_hour = Window.partitionBy(*keys, "_hour").orderBy("_ts", F.col("_found").isNotNull(), "_found.id")
    in_order = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*keys, "_hour").agg(F.max("_found").alias("_last"), F.max(F.col("_event").isNotNull()).alias("_asked"))
    before = hours.withColumn("_before", F.last("_last", ignorenulls=True).over(in_order)).where("_asked")
    matched = (
        both.withColumn("_last", F.last("_found", ignorenulls=True).over(in_hour))
        .where("_event IS NOT NULL")
        .join(before.select(*keys, "_hour", "_before"), [*keys, "_hour"])
        .withColumn("_last", F.coalesce("_last", "_before"))
        .withColumn(
            "_last", F.when(F.col("_last.ts") >= F.col("_ts") - F.expr(f"INTERVAL {int(within_hours)} HOURS"), F.col("_last"))
        )
    )
    names = [prefix + ts, prefix + order_id]
    columns = [F.col(c) if c in keys else F.col("_event")[c].alias(c) for c in events.columns]
    out = matched.select(*columns, F.col("_last.ts").alias(names[0]), F.col("_last.id").alias(names[1]))
    return out.unionByName(events.where(f"NOT ({usable})"), allowMissingColumns=True)
