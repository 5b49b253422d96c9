"""Toxicity scores from a classifier that ignores which group a text names.

A logistic model over words and word beginnings learns from labelled texts.
Each labelled text that names a group of people is also seen with the name of
another group in its place, and any difference between the two scores is
penalised. What remains are the words that make a text toxic, so neutral
mentions of a group are not held against it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.storage import batches, stored

#: Words of a line name groups of the same kind and may stand for one another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("africans", "europeans", "americans", "asians"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
_LETTERS = re.compile(r"[^\W\d_]+")
_PREFIXES = range(3, 9)


def words_of(chunk: str) -> list[str]:
    return _LETTERS.findall(chunk.lower())


def features_of(word: str) -> list[str]:
    """The word itself, closed by a space, and its beginnings of 3 to 8 letters.

    Beginnings catch inflected and compound forms in languages that have many.
    """
    return [word + " ", *(word[:n] for n in _PREFIXES if n <= len(word))]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a feature counts once however often it occurs."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: str, known: dict[str, tuple[str, ...]]) -> float:
        """Probability that the whole text is toxic. ``known`` is filled with looked-up words."""
        found: set[str] = set()
        for chunk in set(text.split()):
            features = known.get(chunk)
            if features is None:
                features = tuple(
                    f for w in words_of(chunk) for f in features_of(w) if f in self.weights
                )
                if len(known) < 300_000 and len(chunk) <= 40:
                    known[chunk] = features
            found.update(features)
        total = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; a null or empty text gets the model's base rate."""
    known: dict[str, tuple[str, ...]] = {}

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "", known) for t in texts], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    most_rows: int = 20_000,
    most_features: int = 1_500,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit on the labelled documents, or on ``most_rows`` of them chosen by a hash of the id.

    Labels with a null id or value are left out; an id with several labels is
    toxic if one of them says so. Without labels of both kinds the model gives
    every text the share of toxic labels, or 0 if there are none.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("key"), (F.col(toxic) > 0).cast("int").alias("toxic"))
        .dropna()
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("key"))
        .limit(most_rows)
    )
    texts = docs.select(F.col(doc_id).alias("key"), F.col(text).cast("string").alias("text"))
    # At most most_rows narrow rows are sent to each executor.
    sample = stored(texts.join(F.broadcast(chosen), "key").select("text", "toxic"), "toxicity")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        share = 0.0 if 1 not in totals else 1.0
        return ToxicityModel({}, 30.0 if share else -30.0)
    swaps = {w: g[(i + 1) % len(g)] for g in identity_terms for i, w in enumerate(g)}
    features = [*_telling_features(sample, totals, most_features), *(w + " " for w in swaps)]
    index = {f: i for i, f in enumerate(dict.fromkeys(features))}
    rows = _rows_by_index(sample, index, swaps).toArrow()
    weights, bias = _fit(rows, len(index), swap_penalty)
    return ToxicityModel(
        {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-4}, float(bias)
    )


def _telling_features(sample: DataFrame, totals: dict[int, int], most: int) -> list[str]:
    """Features that depend most on the label, by the chi-square statistic."""
    schema = pa.schema([("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(part["text"], part["toxic"].to_pylist(), strict=True):
                words = {w for c in set((text.as_py() or "").split()) for w in words_of(c)}
                counts[toxic].update({f for w in words for f in features_of(w)})
            rows = ((f, counts[1][f], counts[0][f]) for f in counts[0] | counts[1])
            yield from batches(rows, schema, 50_000)

    found = (
        sample.mapInArrow(count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic + clean >= 3")
    )
    n = totals[0] + totals[1]
    seen = F.col("toxic") + F.col("clean")
    apart = F.col("toxic") * float(totals[0]) - F.col("clean") * float(totals[1])
    chi_square = F.pow(apart, 2) / (seen * (n + 1 - seen))
    best = found.orderBy(chi_square.desc(), "feature").limit(most)
    return [r["feature"] for r in best.select("feature").collect()]


def _rows_by_index(sample: DataFrame, index: dict[str, int], swaps: dict[str, str]) -> DataFrame:
    """Each text as the indexes of its features, and those after swapping identity terms."""
    schema = pa.schema(
        [("toxic", pa.int32()), ("own", pa.list_(pa.int32())), ("swapped", pa.list_(pa.int32()))]
    )

    def indexes(words: Iterable[str]) -> list[int]:
        return sorted({index[f] for w in words for f in features_of(w) if f in index})

    def convert(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text, toxic in zip(part["text"], part["toxic"].to_pylist(), strict=True):
                words = {w for c in set((text.as_py() or "").split()) for w in words_of(c)}
                swapped = {swaps.get(w, w) for w in words}
                rows.append((toxic, indexes(words), indexes(swapped) if swapped != words else None))
            yield from batches(rows, schema)

    return sample.mapInArrow(convert, "toxic int, own array<int>, swapped array<int>")


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature index of each entry."""
    joined = lists.combine_chunks()
    lengths = joined.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lengths)), lengths), joined.flatten().to_numpy()


def _fit(rows: pa.Table, size: int, swap_penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge and the penalty on swapped texts (Adam)."""
    toxic = rows["toxic"].to_numpy().astype(float)
    count = len(toxic)
    row, feature = _flat(rows["own"])
    is_swapped = rows["swapped"].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
    swapped_row, swapped_feature = _flat(rows["swapped"])
    named = is_swapped[row]
    # One signed entry for each feature that a swap adds or removes.
    change_row = np.concatenate([row[named], swapped_row])
    change_feature = np.concatenate([feature[named], swapped_feature])
    sign = np.concatenate([np.ones(named.sum()), -np.ones(len(swapped_row))])

    weights = np.zeros(size + 1)
    weights[-1] = np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 201):
        margin = np.bincount(row, weights[feature], count) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / count
        gradient = np.append(np.bincount(feature, error[row], size), error.sum())
        change = np.bincount(change_row, sign * weights[change_feature], count)
        pull = 2 * swap_penalty * change[change_row] * sign / max(1, is_swapped.sum())
        gradient[:-1] += np.bincount(change_feature, pull, size) + 1e-4 * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], weights[-1]
