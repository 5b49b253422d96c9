"""Cases that only show in large or unusual inputs, with answers worked out by hand."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sessionkit.functions.rounding import mean_half_up
from sessionkit.operators.snapshots import mark_latest_one


def test_means_round_exactly_over_many_rows(spark):
    cases = [
        (50_000, 10_000_001, 0.00),
        (50_000, 10_000_000, 0.01),
        (-50_000, 10_000_001, 0.00),
        (-50_000, 10_000_000, -0.01),
        (1, 8, 0.13),
        (10**15, 3, 333333333333333.33),
    ]
    frame = spark.createDataFrame(cases, "total long, n long, expected double")
    got = frame.select(mean_half_up(F.col("total"), F.col("n")).alias("m"), "expected").collect()
    assert all(r.m == r.expected for r in got)


def test_one_latest_row_after_repartitioning(spark):
    rows = [(u, d, s, "note") for u in range(50) for d in range(3) for s in (d, d)]
    rows += [(None, 1, 5, None), (None, 1, 5, None), (99, None, 1, None)]
    frame = spark.createDataFrame(rows, "user int, day int, score int, note string").repartition(8)
    marked = mark_latest_one(frame, ["user"], "day", "score")
    latest = marked.where("status = 'most_recent'").groupBy("user").count().collect()
    assert {r.user: r["count"] for r in latest} == {**{u: 1 for u in range(50)}, None: 1}
    assert Counter(tuple(r)[:4] for r in marked.collect()) == Counter(rows)
    assert marked.select("user").count() == len(rows)
