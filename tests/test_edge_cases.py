"""Edge cases of sessionizing, metrics, latest marking and the snapshot diff,
on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from sessionkit.functions.time import local_to_utc, truncate_to_second
from sessionkit.operators import metrics
from sessionkit.operators.sessions import (
    change_rule,
    gap_rule,
    second_sessions,
    session_summary,
    sessionize,
    table_change_rule,
    with_seconds,
)
from sessionkit.operators.snapshots import mark_latest, mark_latest_one, snapshot_diff

BASE = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "event_id long, category string, product string, user_id string, event_time timestamp_ntz, event_type string"


def events(spark, rows):
    """Rows of (event_id, user, seconds after BASE or None, product)."""
    data = [
        (i, "c", p, u, None if s is None else BASE + dt.timedelta(seconds=s), "view")
        for i, u, s, p in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def sessions_of(df):
    """Per user, the list of sessions as lists of seconds after BASE."""
    out = {}
    for r in df.orderBy("user_id", "session_no", "event_time", "event_id").collect():
        secs = int((r.event_time - BASE).total_seconds())
        out.setdefault(r.user_id, {}).setdefault(r.session_no, []).append(secs)
    return {u: list(s.values()) for u, s in out.items()}


KEYS = ["category", "user_id"]


def test_gap_boundary_is_inclusive(spark):
    df = events(spark, [(1, "a", 0, "x"), (2, "a", 299, "x"), (3, "a", 599, "x"), (4, "a", 900, "x")])
    assert sessions_of(sessionize(df, KEYS, rule=gap_rule(300))) == {"a": [[0, 299], [599], [900]]}


def test_fractions_are_truncated_before_the_gap(spark):
    data = [
        (1, "c", "x", "a", BASE + dt.timedelta(seconds=0.9), "view"),
        (2, "c", "x", "a", BASE + dt.timedelta(seconds=300.1), "view"),
    ]
    out = sessionize(spark.createDataFrame(data, SCHEMA), KEYS, rule=gap_rule(300))
    assert sessions_of(out) == {"a": [[0], [300]]}


def test_same_second_events_share_a_session(spark):
    df = events(spark, [(1, "a", 0, "x"), (2, "a", 10, "x"), (3, "a", 10, "y"), (4, "a", 30, "y")])
    out = sessionize(df, KEYS, rule=change_rule("product"))
    assert sessions_of(out) == {"a": [[0], [10, 10, 30]]}
    # Both products are in the second session and get its whole 20 s.
    secs = second_sessions(
        with_seconds(df, "event_time"), KEYS, rule=change_rule("product"), sets={"_p": "product"}
    )
    spent = {
        r["_item"]: r["seconds"]
        for r in metrics.item_time_spent(secs, KEYS, ["category"], "_p").collect()
    }
    assert spent == {"x": 20, "y": 20}


def test_null_product_never_breaks(spark):
    df = events(spark, [(1, "a", 0, "x"), (2, "a", 10, None), (3, "a", 20, "y")])
    assert sessions_of(sessionize(df, KEYS, rule=change_rule("product"))) == {"a": [[0, 10, 20]]}


def test_null_times_are_dropped(spark):
    df = events(spark, [(1, "a", None, "x"), (2, "a", 0, "x"), (3, "a", 10, "x")])
    assert sessions_of(sessionize(df, KEYS, rule=gap_rule())) == {"a": [[0, 10]]}


@pytest.mark.parametrize(
    "rows,per_key,table_wide",
    [
        ([(1, "a", 0, "x"), (2, "b", 10, "y"), (3, "a", 20, "x")], 2, 3),
        ([(1, "a", 0, "x"), (2, "b", 10, "y"), (3, "a", 20, "y")], 3, 2),
    ],
)
def test_product_change_scope(spark, rows, per_key, table_wide):
    df = events(spark, rows)
    key = session_summary(df, KEYS, rule=change_rule("product")).count()
    wide = session_summary(df, KEYS, rule=table_change_rule("product")).count()
    assert (key, wide) == (per_key, table_wide)


def test_keys_interleaved_in_one_partition(spark):
    times = [0, 299, 599, 900]
    rows = [(i, u, t, "x") for i, (u, t) in enumerate([(u, t) for u in "ab" for t in times])]
    df = events(spark, rows[::-1]).repartition(1)
    assert session_summary(df, KEYS, rule=gap_rule()).count() == 6


def test_mean_by_event_and_by_session(spark):
    df = events(spark, [(1, "a", 0, "x"), (2, "a", 45, "x"), (3, "a", 90, "x"), (4, "b", 0, "x")])
    s = session_summary(df, KEYS, rule=gap_rule())
    by_event = metrics.mean_duration(s, ["category"], "event").first().mean_duration
    by_session = metrics.mean_duration(s, ["category"], "session").first().mean_duration
    assert (by_event, by_session) == (67.5, 45.0)


def test_half_up_rounding(spark):
    df = spark.createDataFrame([("c", 201, 1)] + [("c", 0, 1)] * 199, "category string, duration long, events long")
    assert metrics.mean_duration(df, ["category"], "session").first().mean_duration == 1.01


def test_median_distinct_and_all(spark):
    df = spark.createDataFrame([("c", d) for d in (0, 0, 10, 40)], "category string, duration long")
    assert metrics.median_duration(df, ["category"], True).first().median_duration == 10.0
    assert metrics.median_duration(df, ["category"], False).first().median_duration == 5.0


def test_duration_bands(spark):
    df = spark.createDataFrame(
        [("c", "u", d) for d in (59, 60, 300, 301)], "category string, user_id string, duration long"
    )
    got = {r.band: (r.session_count, r.user_count) for r in metrics.duration_buckets(df, ["category"], "user_id").collect()}
    assert got == {"< 1 min": (1, 1), "1 - 5 min": (2, 1), "> 5 mins": (1, 1)}


def test_top_items_ties_by_name(spark):
    df = spark.createDataFrame([("c", f"p{i:02d}", 5) for i in range(11)], "category string, product string, seconds long")
    top = metrics.top_items(df, ["category"], "product", 10)
    assert [r.product for r in top.orderBy("rank").collect()] == [f"p{i:02d}" for i in range(10)]


def test_mark_latest(spark):
    d = dt.date
    rows = [(1, d(2026, 3, 2), 5), (1, d(2026, 3, 2), 7), (1, d(2026, 3, 1), 9), (1, None, 1)]
    df = spark.createDataFrame(rows, "user_id long, score_date date, score int")
    all_ties = [r.status for r in mark_latest(df, ["user_id"], "score_date").collect()]
    one = mark_latest_one(df, ["user_id"], "score_date", "score").collect()
    assert all_ties.count("most_recent") == 2 and all_ties.count("") == 2
    winners = [r for r in one if r.status == "most_recent"]
    assert len(winners) == 1 and winners[0].score == 7


def diff(spark, old, new):
    schema = "k long, v int"
    out = snapshot_diff(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], "v")
    return sorted((r.k, r.v, r.status) for r in out.collect())


def test_diff_statuses(spark):
    assert diff(spark, [(1, None), (2, 5), (3, None)], [(1, 5), (2, None)]) == [
        (1, 5, "inserted"),
        (2, 5, "deleted"),
        (3, None, "inserted"),
    ]


def test_diff_repeated_key_differs_from_itself(spark):
    assert diff(spark, [(1, 1), (1, 2)], [(1, 1), (1, 2)]) == [(1, 1, "updated"), (1, 2, "updated")]


def test_diff_null_key_never_matches(spark):
    assert diff(spark, [(None, 5)], [(None, 5)]) == [(None, 5, "deleted"), (None, 5, "inserted")]


def test_local_time_to_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 10, 12), ), (dt.datetime(2024, 7, 10, 12),), (dt.datetime(2026, 3, 8, 2, 30),)],
        "t timestamp_ntz",
    )
    got = [r.u for r in df.select(truncate_to_second(local_to_utc("t")).alias("u")).collect()]
    assert got == [dt.datetime(2024, 1, 10, 20), dt.datetime(2024, 7, 10, 19), dt.datetime(2026, 3, 8, 10, 30)]


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], SCHEMA)
    out = sessionize(df, KEYS, rule=gap_rule())
    assert out.count() == 0
    assert out.columns[-3:] == ["session_no", "session_start", "session_end"]
