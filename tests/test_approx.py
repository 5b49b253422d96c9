"""Approximate queries stay within their stated error bounds of exact answers."""

from __future__ import annotations

import os

import pytest

from sessionkit.plans import clickstream
from tests.conftest import duck_views

FOLDERS = ("sf0.001", "odd")


def exact_durations(base: str) -> dict:
    con = duck_views(base)
    rows = con.sql(clickstream.GAP_SESSIONS_SQL + " SELECT category, duration FROM sessions").fetchall()
    out: dict = {}
    for cat, d in rows:
        out.setdefault(cat, []).append(d)
    return {k: sorted(v) for k, v in out.items()}


def rank_ok(sorted_vals, value, q, tol=0.01) -> bool:
    """Some rank of ``value`` lies within ``tol * n`` of ``q * n``."""
    n = len(sorted_vals)
    lo = sum(1 for v in sorted_vals if v < value) + 1
    hi = sum(1 for v in sorted_vals if v <= value)
    target = q * n
    return value in sorted_vals and lo - tol * n - 1 <= target <= hi + tol * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_within_rank_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = exact_durations(base)
    rows = clickstream.approx_duration_percentiles(spark, base).collect()
    assert {r.category for r in rows} == set(exact)
    for r in rows:
        vals = exact[r.category]
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q), (r.category, q, v)
    for r in clickstream.approx_median_duration(spark, base).collect():
        assert rank_ok(exact[r.category], r.median_seconds, 0.5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(
        duck_views(base)
        .sql("SELECT category, count(DISTINCT user_id) FROM click_events GROUP BY category")
        .fetchall()
    )
    for r in clickstream.approx_distinct_users(spark, base).collect():
        want = exact[r.category]
        assert abs(r.users - want) <= 0.05 * want, (r.category, r.users, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duck_views(base)
    counts = con.sql(
        "SELECT category, product, count(*) AS c, sum(count(*)) OVER (PARTITION BY category) AS n "
        "FROM click_events GROUP BY category, product"
    ).fetchall()
    got = {(r.category, r.product): r.events for r in clickstream.approx_top_products(spark, base).collect()}
    for cat, prod, c, n in counts:
        if c >= 0.01 * n:
            assert (cat, prod) in got
        if c < 0.005 * n:
            assert (cat, prod) not in got
        if (cat, prod) in got:
            assert abs(got[(cat, prod)] - c) <= 0.001 * n
