"""Intermediate tables, and Arrow batches as the operations exchange them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.config import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read again.

    What follows does not repeat the work when it reads the table twice, and a
    lost executor costs no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def batches(
    rows: Iterable[Sequence], schema: pa.Schema, size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of at most ``size`` rows."""
    held: list[Sequence] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def with_key(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text, so that other columns' names cannot clash."""
    return df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
