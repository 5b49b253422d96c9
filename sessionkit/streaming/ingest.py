"""Continuous load of landing CSV files.

New files under a landing folder are picked up as they arrive (the file
source remembers processed files in its checkpoint). Each file is read whole,
split into numbered lines and parsed with the same rules as the batch
loaders. Each micro-batch writes its good rows and its quarantine into
folders named after the batch id, overwriting on replay, so the final tables
hold every line exactly once whatever stops and restarts happen.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.sources.csv import click_ingest

#: A file counts as new however old it is; by default streams skip files of last week.
ANY_AGE = "36500d"
#: Bytes of text that one micro-batch reads, so that many small files don't make many batches.
BATCH_SIZE = 1 << 30


def landing_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``(file_name, line_no, line)`` for files under
    ``landing_dir``. ``file_name`` is the path relative to the parent of
    ``landing_dir`` (so it starts with the landing folder's name). A micro-batch
    takes up to ``max_files_per_trigger`` files, or else 1 GB of them."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_SIZE)
    raw = reader.load(landing_dir)
    base = os.path.basename(landing_dir.rstrip("/"))
    name = F.regexp_extract(F.col("_metadata.file_path"), "/(" + re.escape(base) + "/.*)$", 1)
    lines = raw.select(name.alias("file_name"), F.posexplode(F.split(F.col("value"), "\n")))
    return lines.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("line")
    )


def run_click_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    subfolder: str = "clickstream",
) -> None:
    """Process every file not yet seen, then stop (available-now trigger).

    Clickstream files are those in ``subfolder`` of ``landing_dir``; an empty
    ``subfolder`` takes all files.

    Good rows go to ``out_dir/events``, unusable lines with a reason to
    ``out_dir/quarantine``; both are partitioned by micro-batch id.
    """
    lines = landing_lines(spark, landing_dir, max_files_per_trigger)
    folder = os.path.basename(landing_dir.rstrip("/"))
    prefix = os.path.join(folder, subfolder, "")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = click_ingest(batch, prefix)
        part = f"batch_id={batch_id}"
        good.write.mode("overwrite").parquet(os.path.join(out_dir, "events", part))
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", part))

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed event table written by :func:`run_click_ingest`."""
    return spark.read.parquet(os.path.join(out_dir, "events")).drop("batch_id")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by :func:`run_click_ingest`."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).drop("batch_id")
