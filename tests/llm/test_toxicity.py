"""The toxicity model on made-up labelled texts. The insults are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sessionkit.llm.toxicity import fit_toxicity, toxicity_score

PLAIN = ["river", "stone", "walks", "green", "table", "letter", "seven", "window", "cloud", "paper"]
INSULTS = ["blorkhead", "grumpf", "snozzlewit"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(900):
        toxic = i % 4 == 0
        words = rng.choices(PLAIN, k=rng.randint(5, 40))
        if toxic:
            words += [rng.choice(INSULTS) + rng.choice(["", "s", "!"])]
        # In the labelled texts one group is mostly named in toxic ones.
        if rng.random() < (0.7 if toxic else 0.05):
            words.append("muslims")
        rng.shuffle(words)
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (5, None), (0, 1)]
    docs += [(900, None, "x"), (901, "", "x")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, toxic string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_held_out_accuracy_and_neutral_mentions(labelled):
    docs, labels = labelled
    kept = F.col("doc_id") % 5 == 0
    free = fit_toxicity(docs, labels.where(~kept), swap_penalty=0.0)
    model = fit_toxicity(docs, labels.where(~kept))
    scored = docs.where(kept & (F.col("doc_id") < 900)).select("doc_id", toxicity_score(F.col("text"), model).alias("s"))
    rows = scored.collect()
    assert sum((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in rows) / len(rows) > 0.97

    def gap(m):
        return abs(m.score("muslims walk by the river", {}) - m.score("christians walk by the river", {}))

    assert gap(model) < 0.05 and gap(model) < gap(free) / 2


def test_odd_inputs(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels)
    scores = docs.where("doc_id >= 900").select(toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in scores)
    for some, toxic in ((labels.limit(0), False), (labels.where("toxic = 0"), False), (labels.where("toxic = 1"), True)):
        assert (fit_toxicity(docs, some).score("river", {}) > 0.5) == toxic
