"""Benchmark passages in documents against comparing every window."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sessionkit.llm.decontamination import with_benchmark_hits, without_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_hits_equal_plain_search(spark, broadcast):
    """Whether Spark broadcasts the small sides of the joins or shuffles both."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        compare_with_plain_search(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def compare_with_plain_search(spark):
    rng = random.Random(11)
    vocabulary = ["the", "a", "Über", "x1", "don't", "of-the", "9", "東京", "end."]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(25)]
    items = [*enumerate(made), (90, "the the the the the the the the the the the"), (91, "lone"), (92, "")]
    docs = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 9, 10, 11, 80]))) for _ in range(60)]
    docs += [f"{docs[i]} {made[i % 25]}\n{docs[i + 1]}" for i in range(40)]
    docs += [None, "", "the " * 50, "LONE", "word " * 250_000 + made[3]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    bench = spark.createDataFrame([*items, (None, "the a the a"), (93, None)], "item_id long, text string")
    got = with_benchmark_hits(frame, bench)
    assert got.columns == [*frame.columns, "hits"]
    for r in got.collect():
        covered = sum(e - s for s, e in r.hits.spans)
        assert (r.hits.n_words, covered, r.hits["items"]) == plain(docs[r.doc_id], items)
    clean = without_benchmark_passages(frame, bench)
    assert clean.columns == frame.columns
    expected = [i for i, t in enumerate(docs) if not plain(t, items)[2]]
    assert sorted(r.doc_id for r in clean.collect()) == expected


def test_columns_with_the_names_in_use(spark):
    """Columns named like those that the search adds, repeated rows and null ids stay."""
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, passage, "a", 1), (None, passage, "a", 1), (2, None, None, None), (3, "six", "b", 2)]
    docs = spark.createDataFrame(rows, "digest long, text string, spans string, n_words int")
    bench = spark.createDataFrame([("p", f"{passage} eleven")] * 2, "item_id string, text string")
    got = with_benchmark_hits(docs, bench, into="items").collect()
    assert sorted((str(r[0]), r[2], r[3], r["items"]["items"]) for r in got) == [
        ("2", None, None, []), ("3", "b", 2, []), ("None", "a", 1, ["p"]), ("None", "a", 1, ["p"])
    ]
    assert sorted(map(tuple, without_benchmark_passages(docs, bench).collect())) == rows[2:]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert with_benchmark_hits(docs, bench).select(F.size("hits.items")).first()[0] == 0
    assert with_benchmark_hits(docs.limit(0), bench).count() == 0
