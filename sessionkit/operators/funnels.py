"""Funnels: how far a key gets through a sequence of event types in limited time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_micros


def funnel_progress(
    df: DataFrame, keys: Sequence[str], steps: Sequence[str], within_seconds: int, kind: str = "event_type", ts: str = "event_time"
) -> DataFrame:
    """``keys`` and ``reached``: the most steps that a key took in order, from 1.

    Steps are different values of ``kind``. Each must come strictly later than
    the one before, and the last no more than ``within_seconds`` after the first.
    Other events in between don't matter. Keys that took no first step are left
    out, as are rows without a time. Null is a key of its own.

    The latest possible start is the best one for whatever follows, so each event
    needs only the latest start among earlier events of the step before. No
    sequence is longer than ``within_seconds``, so a key's time is cut into
    blocks of that length, each seen together with the next. A key with very many
    events is therefore spread over its blocks.
    """
    keys, length = list(keys), within_seconds * 1_000_000
    step = F.coalesce(*(F.when(F.col(kind) == s, i) for i, s in enumerate(steps, 1)))
    events = (
        df.where(F.col(ts).isNotNull() & F.col(kind).isin(*steps))
        .select(*keys, step.alias("_step"), epoch_micros(ts).alias("_t"))
        .distinct()
        .withColumn("_block", F.floor(F.col("_t") / length))
        .withColumn("_block", F.explode(F.array("_block", F.col("_block") - 1)))
    )
    # At the same time later steps come first, so no step sees another of its own time.
    so_far = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_t", F.desc("_step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = events.withColumn("_start", F.when(F.col("_step") == 1, F.col("_t")))
    for number in range(2, len(steps) + 1):
        start = F.max(F.when(F.col("_step") == number - 1, F.col("_start"))).over(so_far)
        events = events.withColumn("_latest", start).withColumn(
            "_start",
            F.when(F.col("_step") != number, F.col("_start")).when(F.col("_t") - F.col("_latest") <= length, F.col("_latest")),
        )
    return events.where("_start IS NOT NULL").groupBy(*keys).agg(F.max("_step").alias("reached"))
