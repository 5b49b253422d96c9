"""Properties on random inputs: session laws, agreement of the routes,
independence from partitioning, and the table-wide helpers against naive
single-partition windows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionkit.operators.ordering import number_rows, previous_in_order
from sessionkit.operators.sessions import gap_rule, sessionize
from sessionkit.operators.snapshots import snapshot_diff

BASE = dt.datetime(2026, 3, 1)
SCHEMA = "event_id long, category string, product string, user_id string, event_time timestamp_ntz, event_type string"
KEYS = ["category", "user_id"]
SETTINGS = settings(
    max_examples=6,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)


def none_first(row):
    return tuple((v is not None, v) for v in row)

event = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(0, 4000)),
    st.sampled_from(["x", "y", None]),
    st.booleans(),
)


def to_df(spark, items):
    rows = []
    for i, (user, sec, product, copy) in enumerate(items):
        t = None if sec is None else BASE + dt.timedelta(seconds=sec)
        row = (i, "c", product, user, t, "view")
        rows.append(row)
        if copy:
            rows.append(row)
    return spark.createDataFrame(rows, SCHEMA)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40))
def test_gap_session_laws(spark, items):
    df = to_df(spark, items)
    out = sessionize(df, KEYS, rule=gap_rule(300)).collect()
    assert len(out) == df.where("event_time IS NOT NULL").count()
    by_key = {}
    for r in out:
        by_key.setdefault((r.category, r.user_id), {}).setdefault(r.session_no, []).append(r.event_time)
    for sessions in by_key.values():
        nos = sorted(sessions)
        assert nos == list(range(1, len(nos) + 1))
        prev_end = None
        for no in nos:
            times = sorted(sessions[no])
            gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
            assert all(g < 300 for g in gaps)
            if prev_end is not None:
                assert (times[0] - prev_end).total_seconds() >= 300
            prev_end = times[-1]


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 3 * 86_400), st.integers(0, 3 << 20), st.sampled_from(["x", "y", None])),
        min_size=1,
        max_size=60,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_previous_in_order_matches_global_lag(spark, rows):
    df = spark.createDataFrame(rows, "t long, id long, v string")
    naive = df.withColumn("want", F.lag("v").over(Window.orderBy("t", "id")))
    got = previous_in_order(naive, "t", "id", ["v"])
    assert all(r.prev_v == r.want for r in got.collect())


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 3 * 86_400), st.sampled_from(["a", "b", None]), st.sampled_from(["u", "v", "w", None])),
        min_size=1,
        max_size=60,
        unique=True,
    )
)
def test_number_rows_matches_row_number(spark, rows):
    df = spark.createDataFrame(rows, "e long, c string, u string")
    order = [F.col("e"), F.col("c").asc_nulls_first(), F.col("u").asc_nulls_first()]
    naive = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    got = number_rows(naive, ["e", "c", "u"], "n")
    assert all(r.n == r.want for r in got.collect())


@SETTINGS
@given(
    st.dictionaries(st.integers(0, 30), st.integers(0, 5), max_size=20),
    st.dictionaries(st.integers(0, 30), st.integers(0, 5), max_size=20),
)
def test_diff_applied_to_old_gives_new(spark, old, new):
    schema = "k long, v int"
    o = spark.createDataFrame(list(old.items()) or [(0, 0)][:0], schema)
    n = spark.createDataFrame(list(new.items()) or [(0, 0)][:0], schema)
    changes = {(r.k, r.status): r.v for r in snapshot_diff(o, n, ["k"], "v").collect()}
    applied = dict(old)
    for (k, status), v in changes.items():
        if status == "deleted":
            applied.pop(k)
        else:
            applied[k] = v
    assert applied == new
