"""How rows move: what grows with the events is neither broadcast nor shuffled more than needed."""

from __future__ import annotations

import os
import re

import pytest

from sessionkit.operators.baskets import overlapping_sets
from sessionkit.operators.ordering import dense_rank_seconds
from sessionkit.operators.sessions import gap_rule, second_sessions
from sessionkit.plans import behaviour, clickstream
from tests.test_plans import plan_text


@pytest.fixture
def plain_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_ranking_seconds_leaves_rows_in_place(spark, plain_plans):
    # Made-up seconds around a minute and a day, before and after 1970.
    seconds = [None, -61, -1, 0, 0, 59, 60, 86_399, 86_400, 86_400]
    ranked = dense_rank_seconds(spark.createDataFrame([(s,) for s in seconds], "t long"), "t", "rank")
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(
        zip(seconds, [None, 1, 2, 3, 3, 4, 5, 6, 7, 7]), key=str
    )
    assert "SortMergeJoin" not in plan_text(ranked)


def test_the_last_value_of_a_second(spark):
    # Made-up events of one second and the next.
    rows = [(1, "u", 5, "a"), (3, "u", 5, None), (2, "u", 5, "b"), (4, "u", 6, None)]
    df = spark.createDataFrame(rows, "event_id long, user_id string, _t long, product string")
    found = second_sessions(df, ["user_id"], rule=gap_rule(), last={"seen": "product"})
    assert sorted(map(tuple, found.select("_t", "_n", "seen").collect())) == [(5, 3, "b"), (6, 1, None)]


def test_paths_read_products_with_the_sessions(spark, data_root, plain_plans):
    """Products come from the rows that sessions are made of, not from a second shuffle of the events."""
    text = plan_text(behaviour.session_product_paths(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"hashpartitioning\([^)]*_t#", text)


def test_members_of_sets_are_not_broadcast(spark, plain_plans):
    # Made-up buyers of two products.
    members = spark.createDataFrame([("a", "u"), ("b", "u"), ("b", "v")], "item string, user string")
    pairs = overlapping_sets(members, "item", "user")
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 1, 2, 1)]
    assert "Broadcast" not in plan_text(pairs)


@pytest.mark.parametrize("query", [clickstream.product_time_share], ids=lambda q: q.__name__)
def test_days_of_a_key_are_looked_up_unsorted(spark, data_root, query):
    """A task holds the few days of its keys, not a second sorted copy of rows beside the first."""
    text = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"ShuffledHashJoin \[_series#\d+, _day#", text)
