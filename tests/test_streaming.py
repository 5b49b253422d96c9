"""Streaming and incremental jobs on small invented inputs: results equal the
batch answers, and stopping and restarting neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sessionkit.operators.incremental import merge_batch, numbered_sessions
from sessionkit.operators.sessions import gap_rule, session_summary
from sessionkit.plans.jobs import apply_dumps, merge_arrival_days
from sessionkit.streaming import dedup, sessions

BASE = dt.datetime(2026, 3, 1)
EVENT_SCHEMA = (
    "event_id long, category string, product string, user_id string, "
    "event_time timestamp_ntz, event_type string, received_at timestamp"
)
KEYS = ["category", "user_id"]


def random_events(n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = BASE + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        delay = dt.timedelta(seconds=rng.choice([1, 30, 4000, 90000]))
        # Client time is Los Angeles (UTC-8 in early March); arrival is UTC.
        received = (t + dt.timedelta(hours=8) + delay).replace(tzinfo=dt.timezone.utc)
        row = (i, rng.choice(["books", None]), rng.choice(["x", "y"]), rng.choice(["u1", "u2", None]),
               t if rng.random() > 0.05 else None, "view", received)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def write_waves(spark, rows, root, waves=2):
    """Write rows in arrival order as numbered folders, one per wave.

    Each wave's files are 20 days older than the ones before, as in a backfill.
    """
    rows = sorted(rows, key=lambda r: r[-1])
    size = len(rows) // waves + 1
    for w in range(waves):
        part = rows[w * size : (w + 1) * size]
        folder = os.path.join(root, f"wave={w}")
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.parquet(folder)
        stamp = 1_700_000_000 - w * 20 * 86_400
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (stamp, stamp))
        yield


def test_session_stream_resumes_and_matches_batch(spark, tmp_path):
    rows = random_events(300, 1)
    files, state, ckpt = (str(tmp_path / p) for p in ("files", "state", "ckpt"))
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    for _ in write_waves(spark, rows, files):
        sessions.run_session_stream(spark, files, schema, state, ckpt, max_files_per_trigger=1)
    got = {tuple(r) for r in sessions.current_sessions(spark, state).collect()}
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    kept = df.where(~sessions.is_late("event_time", "received_at"))
    want = {
        (r.category, r.user_id, r.session_no, r.session_start, r.session_end, r.events)
        for r in numbered_sessions(
            session_summary(kept, KEYS, rule=gap_rule()).select(*KEYS, "_start", "_end", "events"), KEYS
        ).collect()
    }
    assert got == want
    late = sessions.late_rows(spark, state).agg(F.sum("count")).first()[0]
    assert late == df.where(sessions.is_late("event_time", "received_at")).count()


def test_dedup_stream_keeps_each_id_once(spark, tmp_path):
    rows = random_events(200, 2)
    files, out, ckpt = (str(tmp_path / p) for p in ("files", "out", "ckpt"))
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    for _ in write_waves(spark, rows, files, waves=3):
        dedup.run_dedup(spark, files, schema, out, ckpt, max_files_per_trigger=1)
    got = dedup.deduped_events(spark, out)
    assert got.count() == got.select("event_id").distinct().count() == len({r[0] for r in rows})


def test_dedup_stream_keeps_rows_of_a_backfilled_day(spark, tmp_path):
    days = [10, 2, 10, 2]
    files, out, ckpt = (str(tmp_path / p) for p in ("files", "out", "ckpt"))
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    for wave, day in enumerate(days):
        at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
        rows = [(day * 100 + i, "books", "x", "u1", BASE, "view", at) for i in range(wave, wave + 3)]
        spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(os.path.join(files, f"wave={wave}"))
        dedup.run_dedup(spark, files, schema, out, ckpt)
    got = sorted(r.event_id for r in dedup.deduped_events(spark, out).collect())
    assert got == [201, 202, 203, 204, 205, *range(1000, 1005)]


def test_merge_batches_equals_batch_sessions(spark):
    rows = random_events(300, 3)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    stored = None
    for lo, hi in ((0, 1000), (1000, 2000), (2000, 4000)):
        batch = df.where((F.col("event_id") % 4000 >= lo) & (F.col("event_id") % 4000 < hi))
        stored = merge_batch(stored, batch, KEYS)
    got = {tuple(r) for r in numbered_sessions(stored, KEYS).collect()}
    want = {
        tuple(r)
        for r in numbered_sessions(
            session_summary(df, KEYS, rule=gap_rule()).select(*KEYS, "_start", "_end", "events"), KEYS
        ).collect()
    }
    assert got == want


def test_arrival_day_merge_resumes(spark, tmp_path):
    rows = random_events(300, 4)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    state = str(tmp_path / "state")
    first_day = df.agg(F.min(F.to_date("received_at"))).first()[0]
    merge_arrival_days(df.where(F.to_date("received_at") == first_day), state)
    written = {f: f.stat().st_mtime_ns for f in tmp_path.glob("state/sessions/*/*.parquet")}
    # Half of the second day has arrived; it waits until it is complete.
    second_day = first_day + dt.timedelta(days=1)
    half = df.where((F.to_date("received_at") <= second_day) & (F.hour("received_at") < 12))
    merge_arrival_days(half, state, through=first_day)
    got = {tuple(r) for r in merge_arrival_days(df, state).collect()}
    want = {
        tuple(r)
        for r in numbered_sessions(
            session_summary(df, KEYS, rule=gap_rule()).select(*KEYS, "_start", "_end", "events"), KEYS
        ).collect()
    }
    assert got == want
    # Later days leave the files of the first as they are.
    assert written and all(f.stat().st_mtime_ns == at for f, at in written.items())
    days = {r[0] for r in df.select(F.to_date("received_at")).collect()}
    assert {f"arrival_day={d}" for d in days} >= {f for f in os.listdir(os.path.join(state, "sessions")) if "=" in f}
    assert merge_arrival_days(df.limit(0), str(tmp_path / "none")).count() == 0


def test_dump_merge_resumes_without_reapplying(spark, tmp_path):
    d = dt.date(2026, 3, 1)
    rows = [
        (1, 1, d, 5), (1, 1, d, 5), (1, 2, d, 7), (1, None, d, 1),
        (2, 1, d, 6), (2, 3, d, None),
        (3, 3, d, None), (3, 4, d, 9),
    ]
    snaps = spark.createDataFrame(rows, "snapshot_no int, user_id long, score_date date, score int")
    state = str(tmp_path / "state")
    apply_dumps(snaps.where("snapshot_no <= 2"), state)
    final = apply_dumps(snaps, state)
    assert sorted(tuple(r) for r in final.collect()) == [(3, d, None), (4, d, 9)]
    steps = spark.read.parquet(os.path.join(state, "changes")).groupBy("snapshot_no").count().collect()
    # Each dump stored only what it changed.
    assert sorted(tuple(r) for r in steps) == [(1, 2), (2, 3), (3, 2)]
    assert sorted(tuple(r) for r in apply_dumps(snaps, state).collect()) == [(3, d, None), (4, d, 9)]
    assert apply_dumps(snaps.limit(0), str(tmp_path / "none")).count() == 0
