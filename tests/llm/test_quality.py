"""The quality model on made-up labelled texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionkit.llm.quality import FACTORS, FEATURES, QualityModel, features_of, fit_quality, quality_score

WORDS = ["river", "stone", "walks", "green", "table", "letter", "seven", "window", "cloud", "paper"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts are good if they name a lamp or a chair, but not if both: no sum of weights can tell."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(1200):
        named = [w for w in ("lamp", "chair") if rng.random() < 0.5]
        words = rng.choices(WORDS, k=rng.randint(3, 8)) + named
        rng.shuffle(words)
        docs.append((i, " ".join(words), "x", i % 7))
        labels.append((i, int(len(named) == 1)))
    docs += [(1200, None, "x", None), (1201, "", None, None), (1201, "", None, None), (1202, "Lamp! " * 200_000, "x", 1)]
    labels += [(None, 1), (5, None), (1202, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, good string, quality int"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_linear_time_equals_all_pairs():
    rng = np.random.default_rng(4)
    table = rng.normal(size=(FEATURES, 1 + FACTORS)).astype(np.float32)
    features, words = features_of(b"Nine rivers, and 9 stones!\nand\n", ["a", None])
    values = np.ones(len(features))
    values[:words] = words**-0.5
    expected = 0.5 + sum(table[f, 0] * v for f, v in zip(features, values, strict=True))
    for (f, v), (g, w) in combinations(zip(features, values, strict=True), 2):
        expected += table[f, 1:] @ table[g, 1:] * v * w
    assert QualityModel(table, 0.5).margin(features, values.astype(np.float32)) == pytest.approx(expected, rel=1e-4)


def test_held_out_accuracy_needs_pairs(labelled):
    docs, labels = labelled
    kept = F.col("doc_id") % 4 == 0
    model = fit_quality(docs, labels.where(~kept))
    scored = docs.where("doc_id < 1200").where(kept).select("doc_id", quality_score(F.col("text"), model).alias("s"))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = scored.collect()
    assert sum((r.s >= 0.5) == truth[r.doc_id] for r in rows) / len(rows) > 0.95


def test_metadata_can_decide(labelled):
    docs, _ = labelled
    labels = docs.where("doc_id < 1200").select("doc_id", (F.col("quality") == 3).cast("int").alias("quality"))
    model = fit_quality(docs, labels, [F.col("quality")])
    assert model.score(b"river stone", ["3"]) > 0.8 > 0.2 > model.score(b"river stone", ["4"])


def test_odd_inputs(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels, [F.col("good")])
    odd = docs.where("doc_id >= 1200").select("doc_id", quality_score(F.col("text"), model, [F.col("good")]).alias("s"))
    rows = odd.collect()
    assert len(rows) == 4 and all(0 <= r.s <= 1 for r in rows)
    assert len({r.s for r in rows if r.doc_id == 1201}) == 1
    assert docs.limit(0).select(quality_score(F.col("text"), model)).count() == 0
    assert fit_quality(docs, labels.limit(0)).score(b"river") == pytest.approx(0.5)
    assert fit_quality(docs, labels.where("quality = 1")).score(b"river") > 0.9
    assert fit_quality(docs, labels.where("quality = 0")).score(b"river") < 0.1
