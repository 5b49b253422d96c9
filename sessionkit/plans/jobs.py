"""End-to-end jobs: read the raw tables, compute, write the results.

Every job takes an output folder (by default a fresh folder under the
session's ``spark.checkpoint.dir``), writes its tables there as Parquet and
returns the main table read back from storage, so the returned DataFrame
has a short lineage and survives lost executors.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import job_folder, run_folder
from sessionkit.functions.time import epoch_ntz, epoch_seconds, local_to_utc
from sessionkit.operators import metrics
from sessionkit.operators.incremental import (
    batch_sessions,
    combined_sessions,
    numbered_sessions,
)
from sessionkit.operators.keys import join_null_safe
from sessionkit.operators.ordering import dense_rank_seconds
from sessionkit.operators.session_routes import (
    assign_session_ids,
    attach_sessions,
    session_table,
)
from sessionkit.operators.sessions import (
    Sessionizer,
    change_rule,
    gap_rule,
    session_summary,
    sessionize,
)
from sessionkit.operators.snapshots import keys_not_null, mark_latest
from sessionkit.operators.cleaning import utc_day
from sessionkit.plans.clickstream import (
    EVENT_COLUMNS,
    GAP,
    GAP_SESSIONS_SQL,
    KEPT_ROWS_CTE,
    KEYS,
    PRODUCT_SESSION_ROWS_SQL,
    product_seconds,
    SESSION_ROWS_TEMPLATE,
)
from sessionkit.plans.scores import SCORE_COLUMNS, SNAPSHOT_DIFF_SQL, dump_changes
from sessionkit.sources.csv import click_ingest, score_ingest
from sessionkit.sources.tables import (
    click_events,
    csv_lines,
    read_partitions,
    score_snapshots,
    write_partitions,
    write_table,
)

SESSIONIZED_VIEW = "sessionized_events"

# Oracle SQL (DuckDB): rows with a time, ``t`` their UTC time in whole seconds.
_UTC_KEPT_ROWS_CTE = """
kept AS (
  SELECT *, date_trunc('second', timezone('UTC', timezone('America/Los_Angeles', event_time))) AS t,
         CAST(epoch(date_trunc('second',
           timezone('UTC', timezone('America/Los_Angeles', event_time)))) AS BIGINT) AS ts
  FROM click_events WHERE event_time IS NOT NULL
)"""

_UTC_SESSION_SELECT = """
SELECT event_id, category, product, user_id, t AS event_time, event_type,
       session_no, session_start, session_end,
       dense_rank() OVER (ORDER BY session_end) AS session_id
FROM session_rows"""


# ---------------------------------------------------------------------------
# Sessionized event tables in UTC


def sessionize_utc(events: DataFrame, rule: Sessionizer, out: str) -> DataFrame:
    """Sessionize events on their UTC time (event_time read as client local
    time) and number sessions table-wide by the dense rank of their end.

    The events with their sessions are written to ``out`` first, as the ranking
    reads them twice.
    """
    timed = events.where("event_time IS NOT NULL")
    # A time that can't be null needs no later check, which would convert it once more.
    utc = timed.withColumn("event_time", F.coalesce(local_to_utc("event_time"), epoch_ntz()))
    found = write_table(sessionize(utc, KEYS, rule=rule), os.path.join(out, "sessions"))
    ranked = dense_rank_seconds(found.withColumn("_end", epoch_seconds("session_end")), "_end", "session_id")
    return ranked.drop("_end")


def gap_session_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessionize the clickstream in UTC by 300 s gaps, number sessions by end
    time, write the sessionized events and register them as a view."""
    out = job_folder(spark, out_dir, "gap_sessions")
    events = click_events(spark, base_dir).select(*EVENT_COLUMNS)
    result = write_table(sessionize_utc(events, gap_rule(GAP), out), os.path.join(out, "events"))
    result.createOrReplaceTempView(SESSIONIZED_VIEW)
    return result


GAP_SESSION_JOB_SQL = (
    SESSION_ROWS_TEMPLATE.format(prev_cols="NULL AS unused", gap=GAP, extra="").replace(
        KEPT_ROWS_CTE, _UTC_KEPT_ROWS_CTE
    )
    + _UTC_SESSION_SELECT
)


def product_change_session_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the clickstream in UTC at 300 s gaps or product changes
    within a series and write the sessionized events."""
    out = job_folder(spark, out_dir, "product_sessions")
    events = click_events(spark, base_dir).select(*EVENT_COLUMNS)
    return write_table(sessionize_utc(events, change_rule("product", GAP), out), os.path.join(out, "events"))


PRODUCT_CHANGE_SESSION_JOB_SQL = (
    PRODUCT_SESSION_ROWS_SQL.replace(KEPT_ROWS_CTE, _UTC_KEPT_ROWS_CTE) + _UTC_SESSION_SELECT
)


# ---------------------------------------------------------------------------
# Report


def session_metrics_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Per category: mean gap-session duration by event, median of distinct
    durations, sessions per duration band and the ten products with most
    time over product-change sessions. Writes one table per metric, then the
    joined report."""
    out = job_folder(spark, out_dir, "session_report")
    events = click_events(spark, base_dir).select(*EVENT_COLUMNS)
    durations = write_table(
        metrics.duration_report(session_summary(events, KEYS, rule=gap_rule(GAP)), ["category"]),
        os.path.join(out, "durations"),
    )
    top = metrics.top_items(product_seconds(spark, base_dir, change_rule("product", GAP)), ["category"], "product")
    top = top.groupBy("category").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "product"))), lambda x: x.getField("product")
        ).alias("top_products")
    )
    tables = {
        "mean_by_event": durations.select("category", "mean_by_event"),
        "median_distinct": durations.select("category", "median_distinct"),
        "duration_bands": durations.select("category", "lt_1min", "min_1_5", "gt_5min"),
        "top_products": top,
    }
    saved = {name: write_table(df, os.path.join(out, name)) for name, df in tables.items()}
    report = join_null_safe(durations, saved["top_products"], ["category"], "left")
    return write_table(
        report.select(
            "category", "mean_by_event", "median_distinct", "lt_1min", "min_1_5", "gt_5min", "top_products"
        ),
        os.path.join(out, "report"),
    )


# ---------------------------------------------------------------------------
# Session table route with unique ids


def session_fold_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the gap session table, give sessions unique ids by (end,
    category, user_id), expand to events and join event details back."""
    out = job_folder(spark, out_dir, "session_fold")
    events = click_events(spark, base_dir).select(*EVENT_COLUMNS)
    table = session_table(events, KEYS, rule=gap_rule(GAP), every_event=False)
    table = table.withColumn("_end", epoch_seconds("session_end"))
    ided = assign_session_ids(table, KEYS, mode="unique")
    attached = attach_sessions(ided, events, KEYS, carry=["session_id"])
    return write_table(
        attached.select(
            "category",
            "user_id",
            "event_time",
            F.col("session_id").cast("long"),
            "session_start",
            "session_end",
            "product",
            "event_type",
        ),
        os.path.join(out, "events"),
    )


# ---------------------------------------------------------------------------
# Scores


def latest_score_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark every score row at its user's latest date within each dump and
    write the marked table."""
    out = job_folder(spark, out_dir, "latest_scores")
    snaps = score_snapshots(spark, base_dir).select(*SCORE_COLUMNS)
    marked = mark_latest(snaps, ["snapshot_no", "user_id"], "score_date")
    return write_table(marked, os.path.join(out, "marked"))


def snapshot_diff_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare each score dump with the next and write the change set,
    partitioned by the newer dump."""
    out = job_folder(spark, out_dir, "snapshot_diff")
    changes = dump_changes(score_snapshots(spark, base_dir))
    saved = write_table(changes, os.path.join(out, "changes"), partition_by=["new_snapshot_no"])
    return saved.select("new_snapshot_no", "user_id", "score_date", "score", "status")


def apply_dumps(snaps: DataFrame, state_dir: str) -> DataFrame:
    """Merge each dump, in dump order, into a current score table.

    For each (user_id, score_date) with both non-NULL, the newest dump's rows
    replace the key's rows and keys absent from it are deleted. A dump adds one
    partition with the keys that it changed and their new scores, so what is
    unchanged is never written again. Dumps up to the newest partition are done; a
    restart goes on behind it, and a dump applied twice changes nothing. Returns
    the current table: each key as its last change left it.
    """
    spark = snaps.sparkSession
    keys = ["user_id", "score_date"]
    path = os.path.join(state_dir, "changes")
    # A deleted key has no scores; a score may itself be NULL.
    states = (
        snaps.where(keys_not_null(keys) & F.col("snapshot_no").isNotNull())
        .groupBy("snapshot_no", *keys)
        .agg(F.array_sort(F.collect_set(F.struct("score"))).alias("scores"))
    )

    def current() -> DataFrame:
        changes = read_partitions(spark, path, states.schema)
        last = changes.groupBy(*keys).agg(F.max_by("scores", "snapshot_no").alias("scores"))
        return last.where(F.size("scores") > 0)

    done = read_partitions(spark, path, states.schema).agg(F.max("snapshot_no")).first()[0]
    known = snaps.select("snapshot_no").where("snapshot_no IS NOT NULL").distinct()
    # One row per dump number: a tiny list that drives the loop.
    for (number,) in sorted(known.collect()):
        if done is not None and number <= done:
            continue
        dump = states.where(F.col("snapshot_no") == number).select(*keys, F.col("scores").alias("_new"))
        both = current().join(dump, keys, "full_outer").where(~F.col("scores").eqNullSafe(F.col("_new")))
        left = F.coalesce("_new", F.slice("scores", 1, 0)).alias("scores")
        changed = both.select(F.lit(number).cast(states.schema["snapshot_no"].dataType).alias("snapshot_no"), *keys, left)
        write_partitions(changed, path, "snapshot_no")
    return current().select(*keys, F.inline("scores"))


def score_snapshot_upsert(
    spark: SparkSession, base_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Apply dumps 1..n to a current score table by merge, resuming after a stop."""
    state = state_dir or run_folder(spark, "score_upsert")
    return apply_dumps(score_snapshots(spark, base_dir), state).select(
        "user_id", "score_date", "score"
    )


# ---------------------------------------------------------------------------
# Incremental sessions by arrival day


def merge_arrival_days(
    events: DataFrame, state_dir: str, gap: int = GAP, through: dt.date | None = None
) -> DataFrame:
    """Keep a gap-session table up to date by UTC arrival days.

    A day is merged once, so it must be complete. While rows of the newest day
    still arrive, pass the last complete day as ``through``; later days then
    wait for a later call. Without it all days given count as complete.

    Each new day adds a partition with its own sessions; those of earlier days
    stay as they are, and a restart goes on behind the newest one. Sessions of
    several days that touch become one when the table is read. Returns it with
    session numbers.
    """
    spark = events.sparkSession
    path = os.path.join(state_dir, "sessions")
    arrived = events.select(*KEYS, "event_time", utc_day(F.col("received_at")).alias("arrival_day"))
    arrived = arrived.where("arrival_day IS NOT NULL")
    sessions = batch_sessions(arrived, ["arrival_day", *KEYS], gap)
    done = read_partitions(spark, path, sessions.schema).agg(F.max("arrival_day")).first()[0]
    if done is not None:
        arrived = arrived.where(F.col("arrival_day") > F.lit(done))
    if through is not None:
        arrived = arrived.where(F.col("arrival_day") <= F.lit(through))
    write_partitions(batch_sessions(arrived, ["arrival_day", *KEYS], gap), path, "arrival_day")
    stored = read_partitions(spark, path, sessions.schema)
    return numbered_sessions(combined_sessions(stored, KEYS), KEYS)


def incremental_session_merge(
    spark: SparkSession, base_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Gap sessions maintained by merging click batches per UTC arrival day."""
    state = state_dir or run_folder(spark, "incremental_sessions")
    events = click_events(spark, base_dir).select(*EVENT_COLUMNS, "received_at")
    return merge_arrival_days(events, state)


# ---------------------------------------------------------------------------
# Landing CSV ingest


def click_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landing clickstream CSV lines into a typed event table and a
    quarantine of unusable lines."""
    out = job_folder(spark, out_dir, "click_ingest")
    good, bad = click_ingest(csv_lines(spark, base_dir))
    write_table(bad, os.path.join(out, "quarantine"))
    return write_table(good, os.path.join(out, "events"))


def score_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landing score CSV lines into a typed score table per snapshot and
    a quarantine of unusable lines."""
    out = job_folder(spark, out_dir, "score_ingest")
    good, bad = score_ingest(csv_lines(spark, base_dir))
    write_table(bad, os.path.join(out, "quarantine"))
    return write_table(good, os.path.join(out, "scores"))


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) for the jobs

_PRODUCT_TOP_LISTS = (
    PRODUCT_SESSION_ROWS_SQL
    + """
, pairs AS (SELECT DISTINCT category, user_id, session_no, product, duration FROM session_rows),
spent AS (SELECT category, product, sum(duration) AS seconds FROM pairs GROUP BY ALL),
ranked AS (
  SELECT category, product, row_number() OVER (PARTITION BY category
           ORDER BY seconds DESC, product ASC NULLS LAST) AS rank
  FROM spent
)
SELECT category, list(product ORDER BY rank) AS top_products FROM ranked WHERE rank <= 10
GROUP BY category"""
)

_GAP_METRICS = (
    GAP_SESSIONS_SQL
    + """
, med AS (SELECT category, CAST(median(duration) AS DOUBLE) AS median_distinct
          FROM (SELECT DISTINCT category, duration FROM sessions) GROUP BY category)
SELECT s.category,
       CAST((200 * sum(duration * events) + sum(events)) // (2 * sum(events)) AS DOUBLE) / 100
         AS mean_by_event,
       any_value(med.median_distinct) AS median_distinct,
       count(*) FILTER (WHERE duration < 60) AS lt_1min,
       count(*) FILTER (WHERE duration >= 60 AND duration <= 300) AS min_1_5,
       count(*) FILTER (WHERE duration > 300) AS gt_5min
FROM sessions s JOIN med ON s.category IS NOT DISTINCT FROM med.category
GROUP BY s.category"""
)

SESSION_METRICS_REPORT_SQL = f"""
SELECT g.category, g.mean_by_event, g.median_distinct, g.lt_1min, g.min_1_5, g.gt_5min,
       t.top_products
FROM ({_GAP_METRICS}) g
LEFT JOIN ({_PRODUCT_TOP_LISTS}) t ON g.category IS NOT DISTINCT FROM t.category"""

SESSION_FOLD_JOB_SQL = (
    GAP_SESSIONS_SQL
    + """
, ids AS (
  SELECT category, user_id, session_no,
         row_number() OVER (ORDER BY session_end, category NULLS FIRST, user_id NULLS FIRST)
           AS session_id
  FROM sessions
)
SELECT r.category, r.user_id, r.t AS event_time, i.session_id, r.session_start, r.session_end,
       r.product, r.event_type
FROM session_rows r JOIN ids i
  ON r.category IS NOT DISTINCT FROM i.category AND r.user_id IS NOT DISTINCT FROM i.user_id
 AND r.session_no = i.session_no"""
)

LATEST_SCORE_JOB_SQL = """
SELECT snapshot_no, taken_at, user_id, score_date, score,
       CASE WHEN score_date IS NOT NULL
             AND score_date = max(score_date) OVER (PARTITION BY snapshot_no, user_id)
            THEN 'most_recent' ELSE '' END AS status
FROM score_snapshots"""

SNAPSHOT_DIFF_JOB_SQL = SNAPSHOT_DIFF_SQL

SCORE_SNAPSHOT_UPSERT_SQL = """
SELECT DISTINCT user_id, score_date, score FROM score_snapshots
WHERE snapshot_no = (SELECT max(snapshot_no) FROM score_snapshots)
  AND user_id IS NOT NULL AND score_date IS NOT NULL"""

INCREMENTAL_SESSION_MERGE_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, user_id, session_no, session_start, session_end, events FROM sessions"""
)
