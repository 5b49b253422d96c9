"""The trie of conversations against a plain count over all their beginnings. The turns are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from sessionkit.llm.prefix_trie import MOST_ROWS_TO_BROADCAST, ends_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, shard string"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    inner = {p[:-1] for p in members if p}

    def saved(node):
        return (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0

    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m),
            sum(len(q) == len(p) + 1 for q in below[p]), sum(q not in inner for q in below[p]),
            sum(map(saved, below[p])),
            sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest(),
        )
        for p, m in members.items()
    }  # in the order of the result's columns


def found(turns, conv_ids=None) -> set[tuple]:
    trie = prefix_trie(turns, conv_ids)
    rows = trie.nodes.join(ends_digests(trie.ends), "node", "left").drop("node").collect()
    assert len({tuple(r) for r in rows}) == len(rows)
    return {(*r[:-1], r[-1] or sha256().hexdigest()) for r in rows}


@pytest.mark.parametrize("most_rows", [MOST_ROWS_TO_BROADCAST, 0])
def test_agrees_with_plain_count(spark, monkeypatch, most_rows):
    monkeypatch.setattr("sessionkit.llm.prefix_trie.MOST_ROWS_TO_BROADCAST", most_rows)
    rng = random.Random(7)
    conversations = {}
    for conv_id in range(400):
        # A third are copies of one conversation, so its nodes lie in several shards.
        turns = [("user", "hi"), ("assistant", "é, hello"), ("user", "ok")] if conv_id % 3 == 0 else []
        for _ in range(rng.randint(0, 5) if conv_id % 3 else 0):
            turns.append((rng.choice(["user", "assistant"]), rng.choice(["hi", "", "no", "maybe later"])))
        conversations[conv_id] = turns
    conversations[1000] = [("user", "hi")] * 900
    rows = [(c, i, r, t, "x", "y") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 0, 3]], "conv_id long")
    assert found(spark.createDataFrame(rows, SCHEMA), ids) == by_hand(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, "a"), (1, 5, "user", None), (2, 0, "", "a"), (2, 0, "", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert found(turns) == by_hand({1: [("", "a"), ("user", "")], 2: [("", "a"), ("", "a")]})
    assert found(turns.limit(0)) == set()
    assert found(turns.limit(0), turns) == by_hand({1: [], 2: []})


def test_role_and_text_are_not_run_together(spark):
    rows = [(1, 0, "a", "b:c", None, None), (2, 0, "a:b", "c", None, None)]
    assert len(found(spark.createDataFrame(rows, SCHEMA))) == 3
