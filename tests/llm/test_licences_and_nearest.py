"""Licence notices and nearest vectors against plain versions."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from sessionkit.llm import nearest
from sessionkit.llm.licence_texts import TEXTS
from sessionkit.llm.licences import NOTICES, licence_notices, licence_passages
from sessionkit.llm.nearest import nearest_vectors


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], strict=False))


def plain_notice(line, least=0.8):
    own, best = pairs(line), None
    for licence, notice in NOTICES:
        theirs = pairs(notice)
        dice = 2 * len(own & theirs) / max(1, len(own) + len(theirs))
        if dice >= least - 1e-12:
            best = min(best or (0.0, "~", None), (-dice, notice, licence), key=lambda x: x[:2])
    return best and (best[2], best[1], round(-best[0], 9))


def test_each_line_gets_its_most_similar_notice(spark):
    rng = random.Random(2)
    lines = []
    for _, notice in NOTICES:
        words = notice.split()
        lines += [notice.upper() + "!", "* " + notice, notice + " or later"]
        for _ in range(6):
            lines.append(" ".join(w for w in words if rng.random() > 0.15))
        lines.append(" ".join(words + rng.choices(words, k=3)))
    lines += ["", "word", "licensed under " * 40, "nothing of the kind", "all rights reserved " * 9]
    rows = [(7, "\n".join(lines), "x"), (8, None, "x"), (8, "", "x"), (None, lines[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = licence_notices(docs).collect()
    mine = {r.line: (r.licence, r.notice, round(r.similarity, 9)) for r in got if r.doc_id == 7}
    expected = {i: f for i, line in enumerate(lines) if (f := plain_notice(line))}
    assert mine == expected and len(mine) > 40
    assert [r.line for r in got if r.doc_id != 7] == [0]
    assert licence_notices(docs.limit(0)).count() == 0


def test_passages_within_lines_and_across_them(spark):
    texts = [
        "Copyright 2020 Acme. All rights reserved.",
        "Some words\n\nThis file is licensed under the\n * Apache License, Version 2.0, as are others.",
        "All rights reserved.\nReleased under the MIT License",
        "all rights and no duties",
        None,
        "",
    ]
    texts += [f"first line\n# {text}\nlast line" for _, text in TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = sorted((r.doc_id, r.line, str(r.licence)) for r in licence_passages(docs).collect())
    assert got[:4] == [(0, 0, "None"), (1, 2, "Apache-2.0"), (2, 0, "None"), (2, 1, "MIT")]
    assert got[4:] == [(i, 1, licence) for i, (licence, _) in enumerate(TEXTS, 6)]


def plain_nearest(rows, queries, k):
    whole = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, v), v)
    out = []
    for q in sorted(set(queries) & set(whole)):
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_nearest_equals_comparing_all(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(400 + i, [0.5] * 6) for i in range(20)]
    rows += [(500, None), (501, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (502, [math.inf] * 6), (503, [math.nan] * 6)]
    rows += [(None, [0.9] * 6), (510, []), (3, [0.1] * 6), rows[5]]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    for size in (16_384, 40):
        monkeypatch.setattr(nearest, "CANDIDATES_PER_BLOCK", size)
        monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", size)
        got = nearest_vectors(frame, frame.where("vec_id % 10 = 0"))
        queries = [i for i, _ in rows if i is not None and i % 10 == 0]
        assert sorted(map(tuple, got.collect())) == plain_nearest(rows, queries, 5)
    few = frame.where("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6
    assert nearest_vectors(few.limit(0), few).count() == 0


def test_reading_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(0, 40, (5_000, 24)))
    lists = nearest.SortedLists(np.arange(5_000), vectors)
    for i in range(0, 5_000, 250):
        left, read = lists.qualifying(i, vectors[i], 5)
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        assert set(np.argsort(-scores, kind="stable")[:5]) <= set(left)
        assert read.mean() < 0.8 * nearest.STEPS and read.min() < nearest.STEPS / 2
