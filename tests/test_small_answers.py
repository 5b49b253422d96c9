"""Queries on a small invented click log, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionkit.operators.sessions import sessionize_where, summarize_events
from sessionkit.plans import behaviour, clickstream, event_jobs, scores
from tests.helpers import assert_same_rows

NOON = dt.datetime(2026, 3, 2, 12)  # a Monday
DAY = 86_400
SCHEMA = (
    "event_id long, category string, product string, user_id string, "
    "event_time timestamp_ntz, event_type string, received_at timestamp"
)
# (event_id, product, user_id, seconds after noon, event_type)
CLICKS = [
    (1, "x", "a", 0, "add_to_cart"),
    (2, "y", "a", 60, "purchase"),
    (8, "y", "a", 90, "view"),
    (3, "x", "a", 100, "view"),
    (7, "x", "a", 110, "remove_from_cart"),
    (4, "x", "a", 1000, "add_to_cart"),
    (4, "x", "a", 1000, "add_to_cart"),
    (6, "x", "a", 8 * DAY, "view"),
    (5, None, "b", 0, "view"),
    (9, None, "b", 0, "view"),
]
MARCH_2, MARCH_9, MARCH_10 = (dt.date(2026, 3, d) for d in (2, 9, 10))


def click_table(spark, rows, category="c"):
    """Clicks that arrive 30 s after they happen in Los Angeles."""
    data = []
    for event_id, product, user, seconds, kind in rows:
        time = NOON + dt.timedelta(seconds=seconds)
        hours = 8 if time < dt.datetime(2026, 3, 8, 2) else 7
        arrival = (time + dt.timedelta(hours=hours, seconds=30)).replace(tzinfo=dt.timezone.utc)
        data.append((event_id, category, product, user, time, kind, arrival))
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("clicks")
    click_table(spark, CLICKS).write.parquet(f"{path}/click_events.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query,columns,expected",
    [
        (
            clickstream.sessionize_custom_break,
            ["user_id", "session_no", "event_id"],
            [("a", 1, 1), ("a", 1, 2), ("a", 2, 8), ("a", 2, 3), ("a", 2, 7), ("a", 3, 4),
             ("a", 3, 4), ("a", 4, 6), ("b", 1, 5), ("b", 1, 9)],
        ),
        (
            clickstream.user_visits,
            ["user_id", "visit_no", "categories", "events"],
            [("a", 1, ["c"], 5), ("a", 2, ["c"], 2), ("a", 3, ["c"], 1), ("b", 1, ["c"], 2)],
        ),
        (
            clickstream.gap_histogram,
            ["band", "gaps"],
            [("0 s", 2), ("1 - 59 s", 3), ("60 - 299 s", 1), ("301 s - 1 h", 1), ("> 1 h", 1)],
        ),
        (
            clickstream.daily_session_metrics,
            ["day", "sessions", "mean_seconds", "median_seconds"],
            [(MARCH_2, 3, 110 / 3, 0.0), (MARCH_10, 1, 0.0, 0.0)],
        ),
        (clickstream.session_conversion_rate, ["sessions", "converted", "rate"], [(4, 1, 0.25)]),
        (
            clickstream.product_time_share,
            ["product", "seconds", "share"],
            [("x", 10, 0.25), ("y", 30, 0.75), (None, 0, 0.0)],
        ),
        (
            clickstream.retry_collapse,
            ["event_id", "copies"],
            [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 1), (7, 1), (8, 1)],
        ),
        (
            clickstream.late_arrival_report,
            ["day", "band", "rows"],
            [(MARCH_2, "< 1 min", 9), (MARCH_10, "< 1 min", 1)],
        ),
        (
            clickstream.session_length_events,
            ["band", "sessions", "events"],
            [("1", 1, 1), ("2 - 5", 3, 9)],
        ),
        (clickstream.returning_users, ["day", "returns", "users"], [(MARCH_10, 1, 1)]),
        (behaviour.cart_abandonment, ["product", "carts", "abandoned", "rate"], [("x", 2, 1, 0.5)]),
        (
            behaviour.session_product_paths,
            ["rank", "from_product", "to_product", "moves"],
            [(1, "x", "y", 1), (2, "y", "x", 1)],
        ),
        (
            behaviour.retention_cohorts,
            ["cohort_week", "weeks_later", "cohort_users", "active_users"],
            [(MARCH_2, 0, 2, 2), (MARCH_2, 1, 2, 1)],
        ),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_click_query(spark, folder, query, columns, expected):
    assert_same_rows(query(spark, folder).select(*columns).collect(), expected)


def test_scores_over_three_dumps(spark, tmp_path):
    """User 1 changes in dump 2 and goes in dump 3; user 2 never changes."""
    d = dt.date(2026, 1, 1)
    rows = [(1, 1, d, 5), (1, 2, d, 7), (1, 2, d, 7), (2, 1, d, 6), (2, 2, d, 7), (3, 2, d, 7)]
    snaps = spark.createDataFrame(rows, "snapshot_no int, user_id long, score_date date, score int")
    snaps.write.parquet(f"{tmp_path}/score_snapshots.parquet")
    assert_same_rows(scores.score_volatility(spark, str(tmp_path)).collect(), [(1, 2), (2, 0)])
    assert_same_rows(
        scores.score_history_scd2(spark, str(tmp_path)).collect(),
        [(1, d, 5, 1, 2), (1, d, 6, 2, 3), (2, d, 7, 1, None)],
    )
    assert_same_rows(
        scores.latest_score_per_user(spark, str(tmp_path)).collect(), sorted(set((n, u, d, s) for n, u, _, s in rows))
    )
    assert_same_rows(
        scores.snapshot_diff(spark, str(tmp_path)).collect(), [(2, 1, d, 6, "updated"), (3, 1, d, 6, "deleted")]
    )


def sessions_by(df, condition):
    """Session number of each event, in order of event id."""
    out = sessionize_where(df, ["category", "user_id"], condition)
    return [r.session_no for r in out.orderBy("event_id").collect()]


def test_break_conditions_as_text(spark):
    df = click_table(spark, [(1, "x", "a", 0, "view"), (2, "x", "a", 0, "login"), (3, "x", "a", 50, "view"),
                             (3, "x", "a", 50, "view"), (4, None, "a", 400, "view")])
    assert sessions_by(df, "lag_seconds >= 300") == [1, 1, 1, 1, 2]
    # The second copy of event 3 follows the first at once.
    assert sessions_by(df, "lag_seconds = 0") == [1, 1, 2, 2, 2]
    assert sessions_by(df, "lag_seconds > 40 and event_type = 'login'") == [1, 1, 1, 1, 1]
    # No product gives no result, which is no break.
    assert sessions_by(df, "product = 'x'") == [1, 1, 2, 2, 2]


def test_metrics_input_from_saved_events(spark):
    saved = sessionize_where(click_table(spark, CLICKS), ["category", "user_id"], "lag_seconds >= 300")
    found = summarize_events(saved, ["category", "user_id"]).select("user_id", "session_no", "events", "duration")
    assert_same_rows(found.collect(), [("a", 1, 5, 110), ("a", 2, 2, 0), ("a", 3, 1, 0), ("b", 1, 2, 0)])


def test_clean_clicks(spark, tmp_path):
    """Retries under another spelling are one event; unusable times are set aside."""
    clicks = click_table(spark, [(2, "x", "a", 0, "view")], " Toys ").unionByName(
        click_table(spark, [(1, "x", "a", 0, "view"), (3, "", "a", 0, "view")], "toys")
    )
    bad = clicks.where("event_id = 1")
    broken = bad.selectExpr("10L AS event_id", "category", "product", "user_id",
                            "timestamp_ntz'1970-01-01 00:00:00' AS event_time", "event_type", "received_at")
    missing = bad.selectExpr("11L AS event_id", "category", "product", "user_id",
                             "CAST(NULL AS timestamp_ntz) AS event_time", "event_type", "received_at")
    clicks.union(broken).union(missing).write.parquet(f"{tmp_path}/click_events.parquet")
    clean = event_jobs.clean_clicks_job(spark, str(tmp_path), f"{tmp_path}/out")
    found = clean.select("event_id", "category", "product").collect()
    assert_same_rows(found, [(1, "toys", "x"), (3, "toys", None)])
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").select("event_id", "reason").collect()
    assert_same_rows(aside, [(10, "broken clock"), (11, "no time")])


def test_automated_traffic(spark, tmp_path):
    """One account clicks in all hours of a date, another in 23 of them."""
    midnight = -12 * 3600
    rows = [(i, "x", "bot", midnight + 3600 * i, "view") for i in range(24)]
    rows += [(100 + i, "x", "shopper", midnight + 3600 * i, "view") for i in range(23)]
    rows += [(200, "x", None, 0, "view")]
    click_table(spark, rows).write.parquet(f"{tmp_path}/click_events.parquet")
    report = event_jobs.automated_traffic_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(report.collect(), [("bot", "c", 24, 0.5)])
    left = spark.read.parquet(f"{tmp_path}/out/clicks")
    assert left.groupBy("user_id").count().count() == 2 and left.count() == 24
