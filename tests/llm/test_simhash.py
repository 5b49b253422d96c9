"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from sessionkit.llm.components import components
from sessionkit.llm.simhash import fingerprint, near_duplicate_groups, near_links, one_of_each_group


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    shingles = shingles or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", "Two words", "A b\x0bC d\te É", "the same " * 40, " "])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_long_text_is_read_in_runs():
    text = " ".join(str(i % 977) for i in range(600_000))
    assert fingerprint(text.encode()) == fingerprint(text.encode().replace(b" ", b"\n"))


def test_links_connect_all_pairs_within_two_bits(spark):
    rng = random.Random(5)
    bits = {0, 1, 3, -1, -(1 << 63), 2**63 - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        for _ in range(12):
            near = centre
            for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4])):
                near ^= 1 << b
            bits.add(near - (1 << 64) if near >= 1 << 63 else near)
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    links = near_links(frame)
    found = {r.node: r.root for r in components(links).collect()}
    mask = (1 << 64) - 1
    near = [(a, b) for a in bits for b in bits if a < b and ((a ^ b) & mask).bit_count() <= 2]
    assert all(((r.node ^ r.other) & mask).bit_count() <= 2 for r in links.collect())
    assert {b: found.get(b, b) for b in bits} == groups(near, bits)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100)]
    star = [(200, i) for i in range(201, 300)]
    frame = spark.createDataFrame([*path, *star, (5, 5), (1, 0)], "node long, other long")
    got = {r.node: r.root for r in components(frame).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, **{i: 200 for i in range(201, 300)}}
    assert components(frame.limit(0)).count() == 0


def test_groups_with_nulls_copies_and_other_columns(spark):
    rows = [(4, "a b c d e"), (2, "A b c D e"), (9, None), (7, ""), (5, "something else"), (5, "something else"), (None, "alone here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(-1, None), (2, 2), (4, 2), (5, 5), (5, 5), (7, 7), (9, 7)]
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 2, 5, 7]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    rows = [(3, "one two three"), (5, "one two three"), (5, "other words here"), (None, "One two three"), (None, "left alone"), (None, "Left alone")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.text.lower()) for r in kept) == [(-1, "left alone"), (3, "one two three"), (5, "other words here")]
