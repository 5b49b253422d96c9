"""Each stage of the corpus pipeline on documents with odd rows and clashing columns."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

PASSAGE = "which of these seven rivers runs through more than four capital cities today"
COLUMNS = "doc_id long, text string, n_chars long, _score string, _hits int, _row string, digest string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and evaluation items, made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, i % 2) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def documents(spark, rows):
    made = [(i, t, None if t is None else len(t), "s", 7, "r", None) for i, t in rows]
    return spark.createDataFrame(made, COLUMNS)


def test_toxic_documents_go(spark, folder):
    rows = [(i, prose(i) + (" you stupid worthless idiot" * 3 if i % 2 else " what a fine day")) for i in range(400)]
    docs = documents(spark, [*rows, rows[0], (None, None), (900, "")])
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.text]
    assert sorted(ids) == sorted([0, *range(0, 400, 2)])


def test_one_near_copy_stays(spark, folder):
    rows = [(i, prose(i)) for i in range(5)]
    docs = documents(spark, [*rows, rows[1], (8, rows[2][1].upper()), (None, rows[3][1]), (9, None), (10, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 9]
    assert {r._row for r in kept.collect()} == {"r"}


def test_documents_with_benchmark_passages_go(spark, folder):
    clean = [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (None, PASSAGE[:30])]
    docs = documents(spark, [*clean, (5, f"{prose(2)}\n{PASSAGE.upper()}!"), (None, PASSAGE)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, documents(spark, clean).collect()))


def test_credentials_are_masked(spark, folder):
    """The password is made up for the test."""
    docs = documents(spark, [(1, "password=x7Kp9qLm2Zt4 ok"), (1, None), (2, ""), (2, "the word"), (2, "the word")])
    masked = corpus_pipeline.mask_credentials(spark, docs, folder)
    assert masked.schema == docs.schema
    got = sorted((str(r.text), r.n_chars) for r in masked.collect())
    assert got == [("", 0), ("None", None), ("password=x7Kp9qLm2Zt4 ok".replace("password=x7Kp9qLm2Zt4", "[secret]"), 11),
                   ("the word", 8), ("the word", 8)]
    assert corpus_pipeline.mask_credentials(spark, docs.drop("n_chars"), folder).count() == 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_every_document_is_packed(spark, folder):
    docs = documents(spark, [(1, prose(1)), (1, prose(1)), (2, None), (None, "")])
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces) == 4


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0
