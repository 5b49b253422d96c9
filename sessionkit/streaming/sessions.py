"""Gap sessions maintained over the click stream.

Each micro-batch drops late rows (arrival more than ``late_after`` after the
event time read as client local time), counts them, and adds the sessions of the
rest to the stored ones (see :mod:`sessionkit.operators.incremental`), which stay
as they are. Each batch is a partition under its id; a replayed batch replaces its
own partition, so restarts never apply a batch twice. Sessions of
several batches are combined, and duration bands counted, when they are read.

No watermark is used: events with broken clocks (far future times) would
push it forward and drop valid rows; the lateness rule is applied per row.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionkit.operators import metrics
from sessionkit.operators.cleaning import delay_micros
from sessionkit.operators.incremental import (
    batch_sessions,
    combined_sessions,
    numbered_sessions,
)
from sessionkit.sources.tables import write_partitions
from sessionkit.streaming.ingest import ANY_AGE

HOUR_MICROS = 3_600 * 1_000_000


def is_late(event_time: str, received_at: str, late_after_micros: int = HOUR_MICROS) -> Column:
    """True when a row arrived more than the allowed delay after its event."""
    return F.coalesce(
        delay_micros(F.col(event_time), F.col(received_at)) > late_after_micros, F.lit(False)
    )


def run_session_stream(
    spark: SparkSession,
    events_dir: str,
    schema: StructType,
    state_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str] = ("category", "user_id"),
    gap: int = 300,
    late_after_micros: int = HOUR_MICROS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge every file not yet seen under ``events_dir`` into the session
    table under ``state_dir``, then stop."""
    keys = list(keys)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(events_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        late = is_late("event_time", "received_at", late_after_micros)
        flagged = batch.withColumn("_late", late)
        flagged.where(F.col("_late")).groupBy().count().withColumn(
            "batch_id", F.lit(batch_id)
        ).write.mode("overwrite").parquet(os.path.join(state_dir, "late", f"batch_id={batch_id}"))
        kept = flagged.where(~F.col("_late"))
        found = batch_sessions(kept, keys, gap).withColumn("batch_id", F.lit(batch_id))
        write_partitions(found, os.path.join(state_dir, "sessions"), "batch_id")

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stored_sessions(spark: SparkSession, state_dir: str, keys: Sequence[str]) -> DataFrame:
    return combined_sessions(spark.read.parquet(os.path.join(state_dir, "sessions")), list(keys))


def current_sessions(
    spark: SparkSession, state_dir: str, keys: Sequence[str] = ("category", "user_id")
) -> DataFrame:
    """The maintained session table with session numbers."""
    return numbered_sessions(_stored_sessions(spark, state_dir, keys), list(keys))


def current_duration_bands(
    spark: SparkSession, state_dir: str, keys: Sequence[str] = ("category", "user_id")
) -> DataFrame:
    """Duration band counts per first key, from the maintained session table."""
    summary = _stored_sessions(spark, state_dir, keys).withColumn(
        "duration", F.col("_end") - F.col("_start")
    )
    return metrics.duration_buckets(summary, [keys[0]], keys[-1])


def late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Late rows dropped per micro-batch."""
    return spark.read.parquet(os.path.join(state_dir, "late"))
