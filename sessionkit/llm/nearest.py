"""Exact nearest vectors by inner product, reading sorted lists step by step.

Each component is a list of the candidates sorted by value. A query reads the
lists from both ends. What it has read of a candidate, and the values where the
other lists stand, give a lower and an upper bound of the score.
Candidates whose upper bound falls below the k-th best lower bound are out.
Reading stops when few are left, whose scores are then resolved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Candidates and queries that meet in one task.
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024
#: Steps in which a list is read, from both ends to its middle.
STEPS = 16
#: Reading stops when at most this share of the candidates can still qualify.
_LEFT_TO_RESOLVE = 1 / 16


class SortedLists:
    """The candidates of a block in one list for each component, sorted by its values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self._vectors = ids[order], vectors[order]
        count, width = vectors.shape
        size = -(-count // (2 * STEPS))
        ascending = np.argsort(self._vectors, axis=0, kind="stable")
        values = np.take_along_axis(self._vectors, ascending, 0)
        place = np.arange(count)
        step = np.minimum(place, place[::-1]) // size
        # The step in which each list shows a candidate.
        self._shown = np.empty((count, width), np.uint8)
        np.put_along_axis(self._shown, ascending, step[:, None], 0)
        # Unread values lie between the last ones read from below and from above.
        last = np.minimum(np.maximum(np.arange(STEPS + 1) * size - 1, 0), count - 1)
        self._ends = values[last], values[count - 1 - last]
        # What each step reads; the last is filled up with a row that does not exist.
        as_read = np.argsort(step, kind="stable")
        fill = ((0, 2 * size * STEPS - count), (0, 0))
        self._rows, self._values = (
            np.ascontiguousarray(np.pad(x[as_read], fill, constant_values=c).T).reshape(width, STEPS, -1)
            for x, c in ((ascending, count), (values, 0))
        )

    def qualifying(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that can be among the ``k`` best, and the steps read of each list.

        Reading goes on in the lists that can still change scores the most.
        """
        count, width = self._vectors.shape
        every, read = np.arange(width), np.zeros(width, np.uint8)
        known = np.zeros(count + 1)
        left = np.flatnonzero(self.ids != query_id)
        compared_at = np.inf
        while len(left) > max(k, count * _LEFT_TO_RESOLVE) and read.min() < STEPS:
            ends = query * self._ends[0][read, every], query * self._ends[1][read, every]
            worst = np.minimum(*ends)
            open_to = np.where(read < STEPS, np.maximum(*ends) - worst, -1)
            most = open_to.sum()
            # Before the known parts differ by as much as the rest can add, few can be out.
            if most <= min(0.7 * compared_at, np.ptp(known)):
                unread = (self._shown[left] >= read).astype(float)
                lower, more = (unread @ np.stack([worst, open_to], axis=1)).T
                lower += known[left]
                left = left[lower + more >= np.partition(lower, -k)[-k]]
                compared_at = most
            lists = np.flatnonzero(open_to >= open_to.mean())
            at = lists, read[lists]
            added = query[lists, None] * self._values[at]
            known += np.bincount(self._rows[at].ravel(), added.ravel(), count + 1)
            read[lists] += 1
        return left, read

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates, ties by id."""
        left, _ = self.qualifying(query_id, query, k)
        scores = self._vectors[left] @ query
        top = np.lexsort((left, -scores))[:k]
        return self.ids[left[top]], scores[top]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query, all if fewer.

    Components become ``floor(scale * x)``; the score is the inner product of
    these numbers. Columns: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``; ties go to the smaller id, and a query is never its own result.
    Rows whose id or vector is null, or whose vector is empty or holds a null or a
    non-finite component, take no part. Of several rows with one id, that with
    the smallest vector counts. All vectors must have the same length.

    Candidates and queries meet in blocks of bounded size. The number of pairs
    of blocks grows with both, as every query is compared with every vector.
    """
    candidates = _whole_numbers(vectors, vec_id, embedding, scale)
    asked = _whole_numbers(queries, vec_id, embedding, scale)
    parts = 1 + candidates.count() // CANDIDATES_PER_BLOCK
    groups = 1 + asked.count() // QUERIES_PER_BLOCK

    def part(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = candidates.withColumn("part", part(parts)).withColumn("set", every(groups))
    right = asked.withColumn("set", part(groups)).withColumn("part", every(parts))
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in ("query_id", "vec_id", "score")]
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if block.num_rows and wanted.num_rows:
            lists = SortedLists(*_arrays(block))
            for query_id, query in zip(*_arrays(wanted), strict=True):
                ids, scores = lists.best(query_id, query, k)
                found.append(np.array([np.full(len(ids), query_id), ids, scores], np.int64))
        return pa.table(list(np.concatenate(found, axis=1)), names=schema.names)

    return (
        left.groupBy("part", "set")
        .cogroup(right.groupBy("part", "set"))
        .applyInArrow(search, schema)
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _whole_numbers(rows: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``id`` and ``numbers`` of the usable rows, one for each id."""
    numbers = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return (
        rows.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & usable)
        .select(F.col(vec_id).cast("long").alias("id"), numbers.alias("numbers"))
        .groupBy("id")
        .agg(F.min("numbers").alias("numbers"))
    )


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; doubles hold the sums exactly."""
    values = rows["numbers"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return rows["id"].to_numpy(), values.reshape(rows.num_rows, -1)
