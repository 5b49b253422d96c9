"""Hard negatives: vectors near an anchor, but of another label and not too near.

For each anchor and each of its positives, the wanted rows are the best ones in a
window of scores below the positive's. A threshold join finds them. Vectors are
indexed by blocks of components, and the index leaves out a vector's first
components where their norm shows that they cannot reach the threshold alone.
Partial scores are summed over the index, vectors whose remaining norm cannot
lift them to the threshold are dropped, and the others' scores are completed. The
threshold starts high and is lowered only for anchors whose windows are not full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.storage import stored

#: Vectors and anchors that meet in one task.
VECTORS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 4_096
#: Anchors whose scores are held at once, and components that are indexed together.
_ANCHORS_AT_ONCE = 128
_COMPONENTS = 8
#: Parts of the way from the highest possible score down to a window's lower end.
_DEPTHS = (0.25, 0.5, 0.75, 1.0)


class ThresholdIndex:
    """The vectors of a block, indexed for finding all scores above a threshold."""

    def __init__(self, vectors: np.ndarray):
        # Components of little weight come first, as the first ones may be left out.
        self._order = np.argsort(np.square(vectors).sum(0), kind="stable")
        self._vectors = vectors[:, self._order]
        width = vectors.shape[1]
        self._parts = [slice(a, min(a + _COMPONENTS, width)) for a in range(0, width, _COMPONENTS)]
        self._norms = self._prefix_norms(self._vectors)
        #: Component sums that went into scores so far, to tell what was saved.
        self.sums = 0

    def _prefix_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector's components before each part, and of all, rounded up."""
        squares = [np.square(vectors[:, p]).sum(1) for p in self._parts]
        return np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares], axis=0)) * (1 + 1e-9)

    def highest(self, anchors: np.ndarray) -> np.ndarray:
        """No vector scores higher with the anchors."""
        return self._prefix_norms(anchors[:, self._order])[-1] * self._norms[-1].max(initial=0)

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(found, scores)``: vectors that hold every score of at least ``least``, an
        anchor's own threshold, and their exact scores with all the anchors."""
        anchors = anchors[:, self._order]
        own = self._prefix_norms(anchors)
        # Leading parts whose norm cannot reach any anchor's threshold alone are not indexed.
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(own > 0, least / own, np.where(least > 0, np.inf, -np.inf)).min(1)
        left_out = np.maximum((self._norms < room[:, None]).sum(0) - 1, 0)
        scores = np.zeros((len(anchors), len(self._vectors)))
        for i, part in reversed(list(enumerate(self._parts))):
            self._add(scores, anchors, part, np.flatnonzero(left_out <= i))
        rest = own.T[:, left_out] * self._norms[left_out, np.arange(len(left_out))]
        possible = (scores + rest >= least[:, None]).any(0) & (left_out < len(self._parts))
        for i, part in enumerate(self._parts):
            self._add(scores, anchors, part, np.flatnonzero(possible & (left_out > i)))
        found = np.flatnonzero(possible)
        return found, scores[:, found]

    def _add(self, scores: np.ndarray, anchors: np.ndarray, part: slice, which: np.ndarray) -> None:
        if len(which):
            scores[:, which] += anchors[:, part] @ self._vectors[which, part].T
            self.sums += len(which) * (part.stop - part.start)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in order, ties to the first."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.argsort(-scores[places], kind="stable")][:k]


def best_in_windows(
    index: ThresholdIndex, anchors: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(anchor, window, vectors, scores)`` with the ``k`` best scores from ``low`` to ``high``.

    ``low`` and ``high`` have one column for each window of an anchor; a window
    whose ends are swapped is empty. ``allowed`` says which vectors an anchor may
    get. Vectors are numbered as in the index, and ties go to the lower number.
    """
    highest = index.highest(anchors)[:, None]
    top, bottom = np.minimum(high, highest), np.maximum(low, -highest)
    left = top >= bottom
    for depth in _DEPTHS:
        waiting = np.flatnonzero(left.any(1))
        if not len(waiting):
            return
        least = np.where(left, top - depth * (top - bottom), np.inf)[waiting]
        if depth == 1:
            least = np.where(left, bottom, np.inf)[waiting]
        found, scores = index.above(anchors[waiting], least.min(1))
        for row, anchor in enumerate(waiting):
            may = allowed[anchor, found]
            for window in np.flatnonzero(left[anchor]):
                within = (scores[row] >= least[row, window]) & (scores[row] <= high[anchor, window])
                places = np.flatnonzero(within & may)
                if len(places) >= k or depth == 1:
                    best = places[_best(scores[row, places], k)]
                    left[anchor, window] = False
                    yield anchor, window, found[best], scores[row, best]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list, filled with zeros; doubles hold the sums exactly."""
    joined = lists.combine_chunks()
    lengths = joined.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = joined.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max(max(t["numbers"].combine_chunks().value_lengths().to_pylist(), default=0) for t in tables)


def _usable(rows: DataFrame, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """``id``, ``numbers`` and ``label`` of the rows that take part, one for each id."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    numbers = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return (
        rows.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & F.col(label).isNotNull() & finite)
        .select(F.col(vec_id).cast("long").alias("id"), F.struct(numbers.alias("numbers"), F.col(label).alias("label")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )


def _in_blocks(vectors: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], Iterator], schema: str) -> DataFrame:
    """Each anchor meets each vector in one task of bounded size."""
    parts = 1 + vectors.count() // VECTORS_PER_BLOCK
    groups = 1 + anchors.count() // ANCHORS_PER_BLOCK
    names = [field.split()[0] for field in schema.split(", ")]

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def meet(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = list(search(block.sort_by("id"), wanted)) if block.num_rows and wanted.num_rows else []
        columns = np.concatenate(found, axis=1) if found else np.zeros((len(names), 0))
        return pa.table(list(columns.astype(np.int64)), names=names)

    left = vectors.withColumn("part", part(parts)).withColumn("group", every(groups))
    right = anchors.withColumn("group", part(groups)).withColumn("part", every(parts))
    return left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(meet, schema)


def _searched(
    block: pa.Table, wanted: pa.Table, same_label: bool, windows: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(anchor ids, windows, vector ids, scores)`` of the best vectors of a block."""
    width = _width(block, wanted)
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    index = ThresholdIndex(_matrix(block["numbers"], width))
    for at in range(0, wanted.num_rows, _ANCHORS_AT_ONCE):
        some = wanted.slice(at, _ANCHORS_AT_ONCE)
        own = some["id"].to_numpy()
        allowed = ((some["label"].to_numpy()[:, None] == labels) == same_label) & (own[:, None] != ids)
        low, high = windows(some)
        for anchor, window, found, scores in best_in_windows(index, _matrix(some["numbers"], width), allowed, low, high, k):
            yield np.full(len(found), own[anchor]), np.full(len(found), window), ids[found], scores


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """The best negatives for each of an anchor's best positives.

    Components become ``floor(scale * x)``; a score is the inner product of these
    numbers, higher ones come first, and ties go to the smaller id. Positives are
    the anchor's first ``positives`` other rows with its label. Negatives have
    another label and score from ``least_percent`` to ``most_percent`` of the
    positive's score; the first ``negatives`` of them count, or all if fewer. A
    positive with a score below 0 has none.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Rows with a null id, label or vector,
    or with a null or non-finite component, take no part. Of several rows with one
    id, that with the smallest vector counts. Shorter vectors count as if zeros
    followed. Labels are numbers.

    Anchors and vectors meet in blocks of bounded size, so no label or group of
    equal vectors needs a task of its own. Each block gives its best rows, and the
    best of those are the result.
    """
    known = stored(_usable(vectors, vec_id, embedding, label, scale), "labelled-vectors")
    asked = _usable(anchors, vec_id, embedding, label, scale)

    def everything(some: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ends = np.full((some.num_rows, 1), np.inf)
        return -ends, ends

    def find_positives(block: pa.Table, wanted: pa.Table) -> Iterator[tuple]:
        for anchor, _, found, scores in _searched(block, wanted, True, everything, positives):
            yield anchor, found, scores

    by_score = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    near = (
        _in_blocks(known, asked, find_positives, "id long, positive long, score long")
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= positives)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "positive", "score"))).alias("near"))
        .select("id", F.col("near.positive").alias("positives"), F.col("near.score").alias("scores"))
    )

    def below_positives(some: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        scores = [x + [-1] * (positives - len(x)) for x in some["scores"].to_pylist()]
        low = np.array([[-(-s * least_percent // 100) for s in x] for x in scores], float)
        high = np.array([[s * most_percent // 100 for s in x] for x in scores], float)
        return np.where(np.array(scores) < 0, np.inf, low), high

    def find_negatives(block: pa.Table, wanted: pa.Table) -> Iterator[tuple]:
        for anchor, window, found, scores in _searched(block, wanted, False, below_positives, negatives):
            yield anchor, window, found, scores

    best = Window.partitionBy("id", "place").orderBy(F.desc("score"), "negative")
    paired = stored(asked.join(near, "id"), "positives")
    place = F.col("place").cast("int")
    return (
        _in_blocks(known, paired, find_negatives, "id long, place long, negative long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .join(paired.select("id", "positives", "scores"), "id")
        .select(
            F.col("id").alias("anchor_id"),
            F.get("positives", place).alias("positive_id"),
            "rank",
            F.col("negative").alias("negative_id"),
            F.get("scores", place).alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )
