"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sessionkit.llm import hard_negatives as mining
from sessionkit.llm.hard_negatives import ThresholdIndex, best_in_windows, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"


def by_hand(rows, anchors, positives, negatives) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows}

    def ranked(anchor, keep):
        vector, label = whole[anchor]
        scores = [(-sum(a * b for a, b in zip(vector, v, strict=False)), i) for i, (v, other) in whole.items() if i != anchor and keep(other == label)]
        return [(i, -s) for s, i in sorted(scores)]

    out = set()
    for anchor in anchors:
        others = ranked(anchor, lambda same: not same)
        for positive, score in ranked(anchor, bool)[:positives]:
            fitting = [(i, s) for i, s in others if 30 * score <= 100 * s <= 90 * score][:negatives]
            out |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("block", [16_384, 40])
def test_agrees_with_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", block)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(11)] for _ in range(4)]
    rows = []
    for i in range(500):
        # Many equal vectors, and labels that do not follow the centres.
        noise = 0 if i % 3 == 0 else 0.4
        rows.append((i, [float(np.float32(x + rng.gauss(0, noise))) for x in centres[i % 4]], rng.randrange(3), "x", "y"))
    rows += [(600, [0.0] * 11, 1, "x", "y"), (601, [1.0] * 4, 1, "x", "y"), (602, [], 2, "x", "y")]
    odd = [(None, [1.0], 1), (700, None, 1), (701, [1.0], None), (702, [1.0, None], 1), (703, [float("nan")], 1), (704, [float("inf")], 1)]
    vectors = spark.createDataFrame(rows + [(*r, None, None) for r in odd] + rows[:20], SCHEMA)
    anchors = [r[0] for r in rows if r[0] % 10 == 0]
    got = hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_hand(rows, anchors, 5, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], 1, "", ""), (2, [1.0], 1, "", "")], SCHEMA)
    assert hard_negatives(none, none).count() == hard_negatives(some, none).count() == hard_negatives(some, some).count() == 0


def test_index_leaves_out_what_cannot_matter():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(2000, 64)) * np.linspace(1, 120, 64))
    vectors[::50] += np.floor(vectors[7] * 2)
    anchors, allowed = vectors[:1], np.ones((1, 2000), bool)
    allowed[0, 0] = False
    index = ThresholdIndex(vectors)
    open_end = np.full((1, 1), np.inf)
    [(_, _, found, scores)] = best_in_windows(index, anchors, allowed, -open_end, open_end, 5)
    exact = vectors @ vectors[0]
    exact[0] = -np.inf
    assert scores.tolist() == sorted(exact, reverse=True)[:5] and exact[found].tolist() == scores.tolist()
    assert index.sums < vectors.size
