"""Quality scores of texts from a factorisation machine.

A text becomes a few hundred features: its words by a hash, statistics of its
structure such as the share of symbols or of repeated lines, and metadata that
the caller names. Besides a weight, each feature has a short vector, and the
inner product of two vectors says what the two features mean together: many
capitals are harmless in a text of three words and not in one of a thousand.
The sum over all pairs takes time in proportion to the features, as it equals
half the square of the vectors' sum less the sum of their squares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.storage import batches, stored, utf8
from sessionkit.llm.words import word_runs

#: Words, statistics and metadata have their own ranges of features.
WORD_FEATURES = 1 << 14
_STATISTICS, _LEVELS = 12, 16
_METADATA_FEATURES = 1 << 10
FEATURES = WORD_FEATURES + _STATISTICS * _LEVELS + _METADATA_FEATURES
#: Length of a feature's vector.
FACTORS = 8

_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n", b" \t")
_KIND_OF_BYTE = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(_KINDS, 1):
    _KIND_OF_BYTE[list(_bytes)] = _kind
#: Characters around a word that are no part of it.
_AROUND_WORDS = b"".join(_KINDS[2:4])


def _share_level(part: float, whole: float) -> int:
    """0 for everything, one more for each halving, the last level for nothing."""
    return min(_LEVELS - 2, int(-2 * log2(part / whole))) if part else _LEVELS - 1


def _statistics(data: bytes, words: Counter[bytes]) -> list[int]:
    """Levels of the shares of kinds of bytes, repetition, and lengths."""
    kinds = np.zeros(len(_KINDS) + 1, np.int64)
    for at in range(0, len(data), 1 << 20):
        part = np.frombuffer(data, np.uint8, min(1 << 20, len(data) - at), at)
        kinds += np.bincount(_KIND_OF_BYTE[part], minlength=len(kinds))
    total = words.total()
    lines = data.split(b"\n")
    return [
        *(_share_level(int(n), len(data)) for n in kinds[1:]),
        _share_level(total - len(words), total),
        _share_level(max(words.values(), default=0), total),
        _share_level(len(lines) - len(set(lines)), len(lines)),
        min(_LEVELS - 1, int(log2(total + 1))),
        min(_LEVELS - 1, sum(len(w) * n for w, n in words.items()) // max(1, total)),
        min(_LEVELS - 1, int(log2(max(map(len, words), default=0) + 1))),
    ]


def features_of(data: bytes, metadata: Sequence[str | None] = ()) -> tuple[np.ndarray, int]:
    """Features of a text, and how many of them, at the start, are words."""
    words: Counter[bytes] = Counter()
    for run in word_runs(data.lower()):
        words.update(run)
    hashed = {crc32(w.strip(_AROUND_WORDS)) % WORD_FEATURES for w in words}
    levels = (WORD_FEATURES + i * _LEVELS + level for i, level in enumerate(_statistics(data, words)))
    first = FEATURES - _METADATA_FEATURES
    named = (first + crc32(f"{i}:{value}".encode()) % _METADATA_FEATURES for i, value in enumerate(metadata))
    return np.array([*sorted(hashed), *levels, *named], np.int32), len(hashed)


def _values(features: int, words: int) -> np.ndarray:
    """Words count less the more there are; statistics and metadata count in full."""
    values = np.ones(features, np.float32)
    values[:words] = max(1, words) ** -0.5
    return values


@dataclass(frozen=True)
class QualityModel:
    """``table`` holds each feature's weight and, behind it, its vector."""

    table: np.ndarray
    bias: float

    def margin(self, features: np.ndarray, values: np.ndarray) -> float:
        """Log-odds of good quality: bias, weights, and all pairs of features."""
        weighed = self.table[features] * values[:, None]
        sums = weighed.sum(0, dtype=np.float64)
        squares = np.square(weighed[:, 1:], dtype=np.float64).sum()
        return float(self.bias + sums[0] + (np.square(sums[1:]).sum() - squares) / 2)

    def score(self, data: bytes, metadata: Sequence[str | None] = ()) -> float:
        features, words = features_of(data, metadata)
        return float(_logistic(self.margin(features, _values(len(features), words))))


def _logistic(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _texts_of(values: Sequence[Column]) -> Column:
    """Metadata as an array of strings, in which nulls keep their place."""
    return F.array(*(v.cast("string") for v in values)).cast("array<string>")


def quality_score(text: Column, model: QualityModel, metadata: Sequence[Column] = ()) -> Column:
    """Probability that each text is good, from its whole length.

    ``metadata`` are the columns that the model was fitted with, in that order.
    Null and empty texts are scored alike, by their metadata and lack of words.
    """

    def score(texts: pa.Array, named: pa.Array) -> pa.Array:
        rows = zip(utf8(texts), named.to_pylist(), strict=True)
        return pa.array([model.score(t, m) for t, m in rows], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text.cast("string"), _texts_of(metadata))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    doc_id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    most_rows: int = 20_000,
    steps: int = 300,
) -> QualityModel:
    """Fit on the labelled documents, or on ``most_rows`` of them chosen by a hash of the id.

    ``metadata`` are columns of ``docs``, such as a length or a date; each of
    their values is a feature. Labels with a null id or value are left out; an
    id with several labels is good only if all of them say so. With labels of
    one kind every text gets nearly that label, and without labels 0.5.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("key"), (F.col(quality) > 0).cast("int").alias("good"))
        .dropna()
        .groupBy("key")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("key"))
        .limit(most_rows)
    )
    texts = docs.select(
        F.col(doc_id).alias("key"), F.col(text).cast("string").alias("text"), _texts_of(metadata).alias("named")
    )
    # At most most_rows narrow rows are sent to each executor.
    sample = stored(texts.join(F.broadcast(chosen), "key"), "quality")
    schema = pa.schema(
        [("order", pa.int64()), ("good", pa.int32()), ("words", pa.int32()), ("features", pa.list_(pa.int32()))]
    )

    def convert(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns = (part["order"].to_pylist(), part["good"].to_pylist(), utf8(part["text"]), part["named"].to_pylist())
            rows = (
                (order, good, words, features)
                for order, good, data, named in zip(*columns, strict=True)
                for features, words in [features_of(data, named)]
            )
            yield from batches(rows, schema)

    # No text has more features than there are, so the driver gets a bounded table.
    rows = (
        sample.select(F.xxhash64("key", "text").alias("order"), "good", "text", "named")
        .mapInArrow(convert, "order long, good int, words int, features array<int>")
        .toArrow()
        .sort_by("order")
    )
    return _fit(rows, steps)


def _fit(rows: pa.Table, steps: int, at_once: int = 256) -> QualityModel:
    """Least log loss with a small ridge, by Adam over groups of texts."""
    good = rows["good"].to_numpy().astype(np.float32)
    share = good.mean() if len(good) else 0.5
    rng = np.random.default_rng(1)
    table = np.zeros((FEATURES, 1 + FACTORS), np.float32)
    bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    if len(set(good.tolist())) < 2:
        return QualityModel(table, bias)
    table[:, 1:] = rng.normal(0, 0.05, (FEATURES, FACTORS))
    lists = rows["features"].combine_chunks()
    ends = np.cumsum(lists.value_lengths().to_numpy())
    starts = ends - lists.value_lengths().to_numpy()
    features, words = lists.flatten().to_numpy(), rows["words"].to_numpy()
    mean, square = np.zeros_like(table), np.zeros_like(table)
    groups: list[np.ndarray] = []
    for step in range(1, steps + 1):
        if not groups:
            groups = np.array_split(rng.permutation(len(good)), max(1, len(good) // at_once))
        group = groups.pop()
        used = np.concatenate([features[starts[i] : ends[i]] for i in group])
        values = np.concatenate([_values(ends[i] - starts[i], words[i]) for i in group])
        lengths = ends[group] - starts[group]
        row, first = np.repeat(np.arange(len(group)), lengths), np.cumsum(lengths) - lengths
        weighed = table[used] * values[:, None]
        sums = np.add.reduceat(weighed, first)
        squares = np.add.reduceat(np.square(weighed[:, 1:]).sum(1), first)
        margin = bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(1) - squares) / 2
        error = (_logistic(margin) - good[group]) / len(group)
        pull = np.concatenate([np.ones((len(used), 1), np.float32), sums[row, 1:] - weighed[:, 1:]], 1)
        pull *= (error[row] * values)[:, None]
        counted = [np.bincount(used, column, FEATURES) for column in pull.T]
        gradient = np.stack(counted, 1).astype(np.float32) + 1e-5 * table
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (np.square(gradient) - square)
        rate = 0.02 * (1 - step / steps)
        table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        bias -= rate * float(error.sum())
    return QualityModel(table, bias)
