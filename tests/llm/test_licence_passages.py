"""Licence passages against a comparison of all windows of words."""

from __future__ import annotations

import random
import re
import time

import pytest

from sessionkit.llm.licence_texts import TEXTS
from sessionkit.llm.licences import NOTICES, licence_passages

MIT = TEXTS[0][1]
SCHEMA = "doc_id long, text string, line string, words string"


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def dice(window, notice):
    own, theirs = (set(zip(w, w[1:], strict=False)) for w in (window, notice))
    return 2 * len(own & theirs) / (len(own) + len(theirs))


def passages(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    found = [[] for _ in texts]
    for r in licence_passages(docs).collect():
        found[r.doc_id].append(r)
    return found


def mangled(rng, text, share):
    out = []
    for word in text.split():
        if rng.random() > share / 2:
            out.append(word)
        if rng.random() < share / 2:
            out.append(rng.choice(["other", "software", "license", "rights"]))
    return " ".join(out)


@pytest.mark.parametrize("notices", [NOTICES, (("MIT", MIT),)])
def test_every_similar_window_overlaps_a_passage(spark, notices):
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        parts = [mangled(rng, rng.choice(notices)[1], rng.choice([0.05, 0.15, 0.25])) for _ in range(1 if len(notices) == 1 else 5)]
        texts.append(" and ".join(["some words first", *parts, "the end of it"]))
    similar = 0
    for text, found in zip(texts, passages(spark, texts), strict=True):
        said = words(text)
        spans = [(r.first_word, r.first_word + r.n_words) for r in found]
        for r, (start, end) in zip(found, spans, strict=True):
            assert r.similarity == pytest.approx(dice(said[start:end], words(r.notice))) and r.similarity >= 0.8
            assert sum(a < end and start < b for a, b in spans) == 1
        for _, notice in notices:
            theirs = words(notice)
            pairs = set(zip(theirs, theirs[1:], strict=False))
            for start in range(len(said) - 1):
                seen, shared = set(), 0
                for end in range(start + 2, min(len(said), start + 2 * len(theirs)) + 1):
                    pair = (said[end - 2], said[end - 1])
                    shared += pair in pairs and pair not in seen
                    seen.add(pair)
                    if 2 * shared >= 0.8 * (len(seen) + len(pairs)):
                        similar += 1
                        assert any(a < end and start < b for a, b in spans), (text, start, end)
    assert similar > 100


def test_texts_in_a_row(spark):
    [several, mixed] = passages(spark, ["\n\n".join([MIT] * 10), "\n".join(text for _, text in TEXTS)])
    assert [(r.licence, round(r.similarity, 6)) for r in several] == [("MIT", 1.0)] * 10
    assert [r.line for r in several] == list(range(0, 10 * (MIT.count("\n") + 2), MIT.count("\n") + 2))
    assert [r.licence for r in mixed] == [licence for licence, _ in TEXTS]


def test_a_megabyte_of_licences_takes_seconds(spark):
    text = "\n".join([MIT] * 1000)
    passages(spark, [MIT])
    start = time.time()
    [found] = passages(spark, [text])
    assert len(found) == 1000 and len(text) > 1_000_000
    assert time.time() - start < 30


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, MIT, "x", "y")] * 2 + [(None, MIT, None, None), (2, None, "", ""), (3, "", "", "")], SCHEMA)
    assert sorted(str(r.doc_id) for r in licence_passages(docs).collect()) == ["1", "1", "None"]
    assert licence_passages(docs.limit(0)).collect() == []
