"""Sessions that cross days, and plans in which no task holds a key's whole history."""

from __future__ import annotations

import os
import re

import pytest

from sessionkit.operators import ordering
from sessionkit.operators.sessions import change_rule, gap_rule, sessionize, sessionize_where, table_change_rule
from sessionkit.plans import clickstream
from sessionkit.sources.tables import click_events
from tests.test_plans import optimized_text, plan_text, window_nodes

DAY_SPREAD = [
    clickstream.top_products_global_scope,
    clickstream.product_time_share,
    clickstream.product_time_spent,
    clickstream.top_products,
    clickstream.sessionize_product_change_global,
    clickstream.sessionize_custom_break,
    clickstream.event_sequence,
    clickstream.session_attach,
    clickstream.session_table,
    clickstream.sessionize_gap,
]


@pytest.mark.parametrize("query", DAY_SPREAD, ids=lambda q: q.__name__)
def test_a_hot_key_is_spread_over_its_days(spark, data_root, query):
    """Windows over all of a key's time hold one row per day."""
    nodes = window_nodes(query(spark, os.path.join(data_root, "sf0.001")))
    series = [(p, out) for p, out in nodes if "_series" in p or "user_id" in p]
    assert series
    for partition, output in series:
        assert "_day" in partition or "_closing" in output or "_n#" in output, partition


def sessions(df):
    rows = df.select("event_id", "session_no", "session_start", "session_end").collect()
    return {r[0]: (r[1], r[2].day, r[3].day) for r in rows}


def test_sessions_that_cross_days(spark):
    # Made-up events at noon of days 1, 2, 3, 6 and 7, and one more a second later on day 2.
    times = [(1, 1, 0, "a"), (2, 2, 0, "a"), (3, 2, 1, "a"), (4, 3, 0, "b"), (5, 6, 0, "b"), (6, 7, 0, "b")]
    df = spark.createDataFrame(
        [(i, None, p, f"2026-03-0{d} 12:00:0{s}") for i, d, s, p in times],
        "event_id long, user_id string, product string, event_time string",
    ).selectExpr("event_id", "user_id", "product", "cast(event_time as timestamp_ntz) as event_time")
    first, second = (1, 1, 3), (2, 6, 7)
    expected = {1: first, 2: first, 3: first, 4: first, 5: second, 6: second}
    assert sessions(sessionize(df, ["user_id"], rule=gap_rule(100_000))) == expected
    assert sessions(sessionize_where(df, ["user_id"], "lag_seconds > 100000")) == expected
    changes = {1: (1, 1, 2), 2: (1, 1, 2), 3: (1, 1, 2), 4: (2, 3, 3), 5: (3, 6, 7), 6: (3, 6, 7)}
    assert sessions(sessionize(df, ["user_id"], rule=change_rule("product", 100_000))) == changes
    assert sessions(sessionize_where(df, ["user_id"], "lag_seconds > 100000 or event_id = 4")) == changes


@pytest.fixture
def clicks(spark):
    # Made-up events.
    return spark.createDataFrame(
        [(1, "u", "a", "2026-03-01 12:00:00"), (2, "u", "b", "2026-03-01 12:00:01"), (3, "v", "b", "2026-03-02 12:00:00")],
        "event_id long, user_id string, product string, event_time string",
    ).selectExpr("event_id", "user_id", "product", "cast(event_time as timestamp_ntz) as event_time")


@pytest.mark.parametrize("rule", [gap_rule(), change_rule("product")], ids=["gap", "change"])
def test_a_day_is_sorted_once(clicks, rule):
    """Where parts end is read in the order of time, so rows are not sorted by part as well."""
    text = plan_text(sessionize(clicks, ["user_id"], rule=rule))
    assert "Sort [_series" in text
    assert not re.search(r"Sort \[.*_part#", text)


def test_the_table_wide_rule_moves_rows_to_their_day_once(spark, clicks):
    """The days of a key and the rows themselves come from one shuffle."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(sessionize(clicks, ["user_id"], rule=table_change_rule("product")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert re.search(r"ReusedExchange .*hashpartitioning\(_series#\d+, _day#", text)


GROWING = [
    clickstream.top_products_global_scope,
    clickstream.session_attach,
    clickstream.product_time_spent,
    clickstream.session_table,
    clickstream.sessionize_custom_break,
    clickstream.product_time_share,
    clickstream.top_products,
]


@pytest.mark.parametrize("query", GROWING, ids=lambda q: q.__name__)
def test_more_rows_are_dealt_to_more_partitions(spark, data_root, monkeypatch, query):
    """A task holds as many rows of a large table as of a small one."""
    folder = os.path.join(data_root, "sf0.001")
    rows = click_events(spark, folder).count()
    monkeypatch.setattr(ordering, "ROWS_PER_PARTITION", rows // 20)
    text = optimized_text(query(spark, folder))
    assert re.search(r"RepartitionByExpression \[_series#\d+, _day#\d+L?\], 2[01]\b", text)
