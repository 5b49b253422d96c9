"""Token ids, token counts by section, and packing, against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sessionkit.llm.packing import OpenSequences, Piece, pack_documents
from sessionkit.llm.token_counts import section_token_counts
from sessionkit.llm.tokens import bpe

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "",
    " ",
    "one",
    "  two spaces  and\ttabs \n\n new lines \r\n end ",
    "It's O'Neill's 12,345.67 — naïve café 東京 🙂🙂",
    "a" * 3000,
    "word " * 5000,
    " leading and trailing ",
    "x y   z\x1c w \x1f",
    None,
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def ids_of(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer_file(reference):
    rng = random.Random(1)
    made = ["".join(rng.choices("ab c.\n\t'é1 　", k=60)) for _ in range(300)]
    for text in [t or "" for t in TEXTS] + made:
        assert np.frombuffer(bpe(FOLDER).encode(text), "<u4").tolist() == ids_of(reference, text)


def test_names_of_special_tokens_are_ordinary_text():
    """A document cannot set a special token by writing its name."""
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for text in ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>\n"]:
        ids = np.frombuffer(bpe(FOLDER).encode(text), "<u4").tolist()
        assert ids == ids_of(plain, text) and 50256 not in ids


def test_section_counts_follow_first_bytes(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a\nb", "x"), (1, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, section string")
    got = section_token_counts(docs, FOLDER).toPandas()
    for i, text in enumerate(TEXTS):
        mine = got[got.doc_id == i].drop_duplicates("section").sort_values("section")
        lines = (text or "").splitlines(keepends=True) if "\r" not in (text or "") else None
        assert mine.n_tokens.sum() == len(ids_of(reference, text))
        assert mine.end.iloc[-1] == len(text or "")
        assert (mine.start.to_numpy()[1:] == mine.end.to_numpy()[:-1]).all()
        if lines and "\x1c" not in text:
            assert len(mine) == len(lines)
    assert got.doc_id.isna().sum() == 2
    assert section_token_counts(docs.limit(0), FOLDER).count() == 0


def test_open_sequences_hold_every_token_once():
    rng = random.Random(3)
    packer, out, total = OpenSequences(16, 3), [], 0
    for doc in range(200):
        n = rng.choice([1, 2, 5, 15, 16, 17, 40])
        total += n
        out += packer.add(Piece(doc, 0, np.arange(n, dtype="<u4").tobytes(), n))
    assert all(sum(map(len, s)) == 16 for s in out)
    out += packer.close()
    assert [sum(map(len, s)) for s in out[:-1]] == [16] * (len(out) - 1)
    assert sum(len(p) for s in out for p in s) == total


def test_packing_round_trip(spark, reference):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "no id", 7), (2, "one", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    got = pack_documents(docs, FOLDER, length=128, open_sequences=4).toPandas()
    for i, text in enumerate(TEXTS):
        if i == 2:
            continue
        mine = got[got.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*ids_of(reference, text), 1]
        assert mine.doc_tokens.unique().tolist() == [len(ids)]
        assert mine.start.tolist() == [0, *mine.length.cumsum()[:-1]]
    assert len(got[got.doc_id == 2]) == 2 and got.doc_id.isna().sum() == 1
    sizes = []
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        sizes.append(sequence.length.sum())
    assert sorted(sizes)[1:] == [128] * (len(sizes) - 1)
    assert pack_documents(docs.limit(0), FOLDER).count() == 0
