"""Jobs that clean the click log, compare break conditions and set bots apart.

Like the jobs in :mod:`sessionkit.plans.jobs` they write Parquet tables to an
output folder and return the main table as read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import job_folder
from sessionkit.operators.cleaning import has_client_time, round_the_clock_accounts
from sessionkit.operators.keys import join_null_safe
from sessionkit.operators.metrics import duration_report
from sessionkit.operators.sessions import sessionize_where, summarize_events
from sessionkit.plans.clickstream import CONTENT, EVENT_COLUMNS, KEYS, SESSION_ROWS_TEMPLATE
from sessionkit.sources.tables import click_events, write_table

BREAK_CONDITIONS = (
    "lag_seconds >= 300",
    "lag_seconds >= 1800 or (lag_seconds >= 300 and event_type = 'view')",
)


def clean_clicks_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each real event once, under one category spelling.

    Rows without a usable time go to the table ``quarantine`` with a reason.
    Categories lose outer spaces and capitals, and empty texts become NULL.
    Deliveries and retries that then agree in content are one event, under the
    lowest event id.
    """
    out = job_folder(spark, out_dir, "clean_clicks")
    clicks = click_events(spark, base_dir).select(*EVENT_COLUMNS, "received_at")
    usable = has_client_time("event_time")
    reason = F.when(F.col("event_time").isNull(), F.lit("no time")).otherwise(F.lit("broken clock"))
    write_table(clicks.where(~usable).withColumn("reason", reason), os.path.join(out, "quarantine"))

    texts = {c: F.nullif(F.col(c), F.lit("")) for c in ("product", "user_id", "event_type")}
    texts["category"] = F.nullif(F.lower(F.trim("category")), F.lit(""))
    events = (
        clicks.where(usable)
        .withColumns(texts)
        .groupBy(*CONTENT)
        .agg(F.min(F.struct("event_id", "received_at")).alias("_first"))
        .select("_first.event_id", *CONTENT, "_first.received_at")
    )
    return write_table(events, os.path.join(out, "events"))


CLEAN_CLICKS_JOB_SQL = """
WITH c AS (
  SELECT event_id, nullif(lower(trim(category, ' ')), '') AS category, nullif(product, '') AS product,
         nullif(user_id, '') AS user_id, event_time, nullif(event_type, '') AS event_type, received_at
  FROM click_events
  WHERE event_time IS NOT NULL
    AND event_time NOT IN (TIMESTAMP '1970-01-01 00:00:00', TIMESTAMP '2099-12-31 23:59:59')
)
SELECT * FROM c QUALIFY row_number() OVER (
  PARTITION BY category, product, user_id, event_time, event_type ORDER BY event_id) = 1"""


def automated_traffic_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rows and share of each category that come from accounts clicking round the clock.

    Such an account has events in all 24 clock hours of some date. The click log
    without their rows is written to the table ``clicks``.
    """
    out = job_folder(spark, out_dir, "automated_traffic")
    clicks = click_events(spark, base_dir)
    accounts = write_table(
        round_the_clock_accounts(clicks, "user_id", "event_time"), os.path.join(out, "accounts")
    )
    write_table(clicks.join(accounts, "user_id", "left_anti").select(*clicks.columns), os.path.join(out, "clicks"))
    counts = clicks.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("events"))
    totals = counts.groupBy("category").agg(F.sum("events").alias("_all"))
    report = join_null_safe(counts.join(accounts, "user_id", "left_semi"), totals, ["category"])
    return write_table(
        report.select("user_id", "category", "events", (F.col("events") / F.col("_all")).alias("share")),
        os.path.join(out, "report"),
    )


AUTOMATED_TRAFFIC_JOB_SQL = """
WITH days AS (
  SELECT user_id FROM click_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY user_id, CAST(event_time AS DATE) HAVING count(DISTINCT hour(event_time)) = 24
),
totals AS (SELECT category, count(*) AS n FROM click_events GROUP BY category)
SELECT c.user_id, c.category, count(*) AS events, count(*) / any_value(t.n) AS share
FROM click_events c JOIN totals t ON c.category IS NOT DISTINCT FROM t.category
WHERE c.user_id IN (SELECT user_id FROM days)
GROUP BY c.user_id, c.category"""


def break_rule_comparison(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    conditions: Sequence[str] = BREAK_CONDITIONS,
) -> DataFrame:
    """Session durations per category under each of several break conditions.

    Conditions are SQL texts (see :func:`sessionize_where`). The sessionized
    events of the n-th are written to ``sessions-<n>``, and the metrics are
    computed from these tables alone.
    """
    out = job_folder(spark, out_dir, "break_rules")
    clicks = click_events(spark, base_dir).select(*EVENT_COLUMNS)
    reports = []
    for number, condition in enumerate(conditions, 1):
        saved = write_table(
            sessionize_where(clicks, KEYS, condition), os.path.join(out, f"sessions-{number}")
        )
        report = duration_report(summarize_events(saved, KEYS), ["category"])
        reports.append(report.select(F.lit(condition).alias("condition"), "*"))
    return write_table(reduce(DataFrame.unionByName, reports), os.path.join(out, "report"))


_RULE_METRICS = """
, s AS (SELECT category, user_id, session_no, any_value(duration) AS d, count(*) AS n
        FROM session_rows GROUP BY category, user_id, session_no)
SELECT category,
       CAST((200 * sum(d * n) + sum(n)) // (2 * sum(n)) AS DOUBLE) / 100 AS mean_by_event,
       CAST(median(DISTINCT d) AS DOUBLE) AS median_distinct,
       count(*) FILTER (WHERE d < 60) AS lt_1min,
       count(*) FILTER (WHERE d BETWEEN 60 AND 300) AS min_1_5,
       count(*) FILTER (WHERE d > 300) AS gt_5min
FROM s GROUP BY category"""

BREAK_RULE_COMPARISON_SQL = " UNION ALL ".join(
    "SELECT '{}' AS condition, * FROM ({})".format(
        condition.replace("'", "''"),
        SESSION_ROWS_TEMPLATE.format(prev_cols="NULL AS unused", gap=gap, extra=extra) + _RULE_METRICS,
    )
    for condition, gap, extra in zip(
        BREAK_CONDITIONS,
        (300, 1800),
        ("", "OR (ts - prev_ts >= 300 AND event_type = 'view')"),
        strict=True,
    )
)
