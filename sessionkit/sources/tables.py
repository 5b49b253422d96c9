"""Parquet tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return
lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, which also cuts its lineage."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    # Without rows, partitions leave no file to read a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` into a table with a partition for each value of ``column``.

    Partitions that ``df`` has rows for are replaced and all others stay, so a step
    that is repeated after a stop leaves the table as if it had run once.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by :func:`write_partitions`; empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click event log: one row per delivered click, copies included."""
    return read_table(spark, base_dir, "click_events")


def score_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full dumps of the user score table, one dump per ``snapshot_no``."""
    return read_table(spark, base_dir, "score_snapshots")


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw landing CSV files, one row per physical line."""
    return read_table(spark, base_dir, "csv_lines")
