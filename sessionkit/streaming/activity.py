"""Event counts in sliding windows, maintained over the click stream.

Spark's state store holds the counts of windows that can still grow. The watermark,
the highest event time so far less an allowed disorder, says which those are, so
state stays as large as the windows of that time. Broken clocks would push the
watermark years ahead; rows whose event and arrival lie far apart are therefore
dropped first. Each micro-batch writes the new counts of the windows it touched as
a partition of its own, which a replay replaces, and the last count of a window is
the one that holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionkit.functions.time import ntz_from_seconds
from sessionkit.operators.cleaning import delay_micros
from sessionkit.sources.tables import write_partitions
from sessionkit.streaming.ingest import ANY_AGE


def run_activity_stream(
    spark: SparkSession,
    events_dir: str,
    schema: StructType,
    state_dir: str,
    checkpoint_dir: str,
    group: str = "category",
    length: str = "1 hour",
    slide: str = "15 minutes",
    most_apart_seconds: int = 3600,
    disorder: str = "48 hours",
    max_files_per_trigger: int | None = None,
) -> None:
    """Count the rows of every file not yet seen under ``events_dir``, then stop.

    Rows without an event time are dropped, and so are those whose event, read as
    client local time, and arrival lie more than ``most_apart_seconds`` apart, either
    way. Files may come out of order by up to ``disorder``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    delay = delay_micros(F.col("event_time"), F.col("received_at"))
    kept = (
        reader.parquet(events_dir)
        .where(F.abs(delay) <= most_apart_seconds * 1_000_000)
        .select(group, F.timestamp_micros(F.unix_micros("received_at") - delay).alias("happened_at"))
    )
    counts = (
        kept.withWatermark("happened_at", disorder)
        .groupBy(group, F.window("happened_at", length, slide).alias("span"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(group, ntz_from_seconds(F.unix_seconds("span.start")).alias("window_start"), "events")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch_id", F.lit(batch_id)), os.path.join(state_dir, "windows"), "batch_id")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def activity_windows(spark: SparkSession, state_dir: str, group: str = "category") -> DataFrame:
    """The counts written by :func:`run_activity_stream`: ``group``, ``window_start`` (UTC) and ``events``."""
    written = spark.read.parquet(os.path.join(state_dir, "windows"))
    return written.groupBy(group, "window_start").agg(F.max_by("events", "batch_id").alias("events"))
