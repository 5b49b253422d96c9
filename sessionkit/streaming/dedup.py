"""Streaming removal of re-delivered click rows.

Re-delivered rows are exact copies, equal in ``received_at`` too, so a copy
always belongs to the same arrival day as the row it repeats. Each micro-batch
is compared with the rows already written for its arrival days. No row is too
late, and no state grows with the stream. A batch writes a folder of its own
and overwrites it on replay, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sessionkit.operators.cleaning import utc_day
from sessionkit.operators.keys import join_null_safe
from sessionkit.streaming.ingest import ANY_AGE


def run_dedup(
    spark: SparkSession,
    events_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    id_col: str = "event_id",
    time_col: str = "received_at",
    max_files_per_trigger: int | None = None,
) -> None:
    """De-duplicate every file not yet seen under ``events_dir``, then stop."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    identity = [id_col, time_col]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.dropDuplicates(identity).withColumn("_arrival", utc_day(F.col(time_col)))
        if batch_id > 0:
            stored = StructType([*fresh.schema, StructField("_batch", LongType())])
            days = [r["_arrival"] for r in fresh.select("_arrival").distinct().collect()]
            same_day = F.col("_arrival").isin([d for d in days if d]) | F.col("_arrival").isNull()
            written = (
                session.read.schema(stored)
                .parquet(out_dir)
                .where((F.col("_batch") < batch_id) & same_day)
                .select(*identity)
            )
            fresh = join_null_safe(fresh, written, identity, "left_anti")
        part = os.path.join(out_dir, f"_batch={batch_id}")
        fresh.write.mode("overwrite").partitionBy("_arrival").parquet(part)

    query = (
        reader.parquet(events_dir)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def deduped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table written by :func:`run_dedup`."""
    return spark.read.parquet(out_dir).drop("_batch", "_arrival")
