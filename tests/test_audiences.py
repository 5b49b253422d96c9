"""Journeys, baskets, sketches and level shifts against plain counterparts. All shoppers are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest

from sessionkit.operators.asof import last_earlier
from sessionkit.operators.baskets import frequent_sets, overlapping_sets
from sessionkit.operators.concurrency import open_per_minute
from sessionkit.operators.funnels import funnel_progress
from sessionkit.operators.shifts import hourly_level_shifts, level_shifts
from sessionkit.plans import audiences
from tests.conftest import duck_views
from tests.helpers import rows_of

START = dt.datetime(2026, 3, 1)


def test_last_earlier_match(spark):
    rng = random.Random(1)

    def rows(n):
        return [
            (i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, START + dt.timedelta(minutes=20 * rng.randrange(400))]) if rng.random() < 0.9 else None)
            for i in range(n)
        ]

    events, others = rows(300), rows(200)
    expected = set()
    for i, key, at in events:
        fits = [(t, j) for j, k, t in others if key and k == key and at and t and dt.timedelta() < at - t <= dt.timedelta(hours=5)]
        expected.add((i, key, at, *max(fits, default=(None, None))))
    schema = "id long, key string, at timestamp_ntz"
    both = [spark.createDataFrame(r, schema) for r in (events, others)]
    got = last_earlier(*both, ["key"], "at", "id", 5, "seen_").collect()
    assert len(got) == 300 and {tuple(r) for r in got} == expected
    assert last_earlier(both[0].limit(0), both[1], ["key"], "at", "id", 5, "seen_").count() == 0
    assert last_earlier(both[0], both[1].limit(0), ["key"], "at", "id", 5, "seen_").where("seen_id IS NOT NULL").count() == 0


def test_funnel_of_four_steps(spark):
    rng = random.Random(2)
    steps = ["a", "b", "c", "d"]
    rows = [(rng.choice(["x", "y", None, *"klmnop"]), rng.choice([*steps, "e"]), START + dt.timedelta(seconds=5 * rng.randrange(120))) for _ in range(400)]
    times = defaultdict(lambda: defaultdict(set))
    for key, kind, at in rows:
        times[key][kind].add(at)

    def furthest(seen, first, last, step):
        later = [t for t in seen[steps[step]] if last < t <= first + dt.timedelta(seconds=60)] if step < 4 else []
        return max((furthest(seen, first, t, step + 1) for t in later), default=step)

    expected = {k: max(furthest(seen, t, t, 1) for t in seen["a"]) for k, seen in times.items() if seen["a"]}
    df = spark.createDataFrame([*rows, ("x", "a", None)], "key string, event_type string, event_time timestamp_ntz")
    got = {r.key: r.reached for r in funnel_progress(df, ["key"], steps, 60).collect()}
    assert got == expected and len(set(got.values())) > 1


def test_open_intervals(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", None]), s := rng.randrange(3000), s + rng.choice([0, 1, 59, 60, 61, 700])) for _ in range(60)]
    levels, opened = defaultdict(Counter), defaultdict(set)
    for i, (group, start, end) in enumerate(rows):
        for second in range(start, end + 1):
            levels[group, second // 60][second] += 1
            opened[group, second // 60].add(i)
    expected = {(g, dt.datetime(1970, 1, 1) + dt.timedelta(minutes=m), len(opened[g, m]), max(c.values())) for (g, m), c in levels.items()}
    got = open_per_minute(spark.createDataFrame(rows, "g string, s long, e long"), "g", "s", "e").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    made = {i: {f"p{min(int(rng.expovariate(0.15)), 30)}" for _ in range(rng.randint(1, 7))} for i in range(150)}
    made[999] = {f"p{n}" for n in range(31)}  # one customer buys everything
    return made


def test_overlapping_sets(spark, baskets):
    buyers = defaultdict(set)
    for basket, items in baskets.items():
        for item in items:
            buyers[item].add(basket)
    rows = [(i, b) for b, items in baskets.items() for i in items]
    df = spark.createDataFrame([*rows, *rows[:9], (None, 1), ("p1", None)], "item string, buyer long")
    for least in (0.5, 0.2):
        expected = {
            (a, b, len(buyers[a]), len(buyers[b]), len(buyers[a] & buyers[b]))
            for a, b in combinations(sorted(buyers), 2)
            if len(buyers[a] & buyers[b]) >= Fraction(str(least)) * min(len(buyers[a]), len(buyers[b]))
        }
        got = overlapping_sets(df, "item", "buyer", least).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_frequent_sets(spark, baskets):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    df = spark.createDataFrame([*rows, *rows[:9], (None, "p1"), (1, None)], "buyer long, item string")
    least = ceil(0.03 * len(baskets))
    expected, size = {}, 2
    while True:
        counts = Counter(c for items in baskets.values() if len(items) < 31 for c in combinations(sorted(items), size))
        found = {c: n + 1 for c, n in counts.items() if n + 1 >= least}
        if not found:
            break
        expected |= found
        size += 1
    got = frequent_sets(df, "buyer", "item", 0.03).collect()
    assert len(got) == len(expected) and {tuple(r["items"]): r.baskets for r in got} == expected
    assert all(r.share == pytest.approx(r.baskets / len(baskets)) for r in got)
    assert frequent_sets(df.limit(0), "buyer", "item", 0.03).count() == 0


def test_rolling_users_are_near_the_exact_number(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = duck_views(base).sql("""
        WITH e AS (SELECT DISTINCT category, user_id, CAST(event_time AS DATE) AS d FROM click_events
                   WHERE user_id IS NOT NULL AND event_time NOT IN (TIMESTAMP '1970-01-01', TIMESTAMP '2099-12-31 23:59:59')),
        days AS (SELECT category, CAST(unnest(range(min(d), max(d) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM e GROUP BY category)
        SELECT y.category, day, count(DISTINCT user_id) FILTER (WHERE d > day - 7), count(DISTINCT user_id)
        FROM days y LEFT JOIN e ON e.category IS NOT DISTINCT FROM y.category AND d <= day AND d > day - 28
        GROUP BY ALL""").fetchall()
    got = {r[:2]: r[2:] for r in rows_of(audiences.rolling_active_users(spark, base).collect())}
    assert len(got) == len(exact)
    for category, day, *numbers in exact:
        assert all(abs(g - n) <= 0.05 * n for g, n in zip(got[category, day], numbers, strict=True))


def plain_shifts(x):
    """Recursion in exact fractions."""
    def cuts(a, b):
        n = b - a
        if n < 2:
            return []
        mean = Fraction(sum(x[a:b]), n)
        strays = [abs(sum(x[a : a + k]) - k * mean) for k in range(1, n)]
        variance = sum((v - mean) ** 2 for v in x[a:b]) / n
        if max(strays) ** 2 <= Fraction("1.36") ** 2 * variance * n:
            return []
        k = a + 1 + strays.index(max(strays))
        return [*cuts(a, k), k, *cuts(k, b)]

    ends = [0, *cuts(0, len(x)), len(x)]
    means = [sum(x[a:b]) / (b - a) for a, b in zip(ends, ends[1:], strict=False) if b > a]
    return list(zip(ends[1:-1], means, means[1:], strict=False))


def test_level_shifts(spark):
    rng = random.Random(5)
    series = [[rng.choice([2, 20, 5]) + rng.randrange(4) for _ in range(1)] * rng.randint(1, 30) for _ in range(40)]
    for size in (1, 2, 5, 12):
        for _ in range(10):
            x = [v + rng.randrange(3) for part in rng.sample(series, size) for v in part]
            assert level_shifts(x) == plain_shifts(x)
    counts = [3] * 30 + [0] * 5 + [9] * 40
    rows = [(g, START + dt.timedelta(hours=h, minutes=n)) for g in ("a", None) for h, c in enumerate(counts) for n in range(c)]
    df = spark.createDataFrame([*rows, ("a", None), ("once", START)], "g string, at timestamp_ntz")
    expected = {(g, START + dt.timedelta(hours=h), b, a) for g in ("a", None) for h, b, a in plain_shifts(counts)}
    assert {tuple(r) for r in hourly_level_shifts(df, "g", "at").collect()} == expected and expected
    assert hourly_level_shifts(df.limit(0), "g", "at").count() == 0
