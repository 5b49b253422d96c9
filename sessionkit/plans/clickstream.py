"""Queries over the click event log (``click_events``).

Series are keyed by ``(category, user_id)`` exactly as stored; NULL is a key
value of its own. Rows without ``event_time`` are dropped and times are used
in whole seconds with no zone shift. Exact copies of a row count as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import ntz_from_seconds, truncate_to_second, local_to_utc
from sessionkit.operators import cleaning, metrics
from sessionkit.operators.keys import join_null_safe
from sessionkit.operators.session_routes import (
    assign_session_ids,
    attach_sessions,
    event_gaps as event_gaps_op,
    number_events,
    session_table as session_table_op,
    sessionize_by_gathering,
)
from sessionkit.operators.sessions import (
    SECOND,
    change_rule,
    gap_rule,
    previous_value_rule,
    second_sessions,
    session_summary,
    sessionize,
    table_change_rule,
    with_seconds,
)
from sessionkit.sources.tables import click_events

KEYS = ["category", "user_id"]
GAP = 300
EVENT_COLUMNS = ["event_id", "category", "product", "user_id", "event_time", "event_type"]
SESSION_COLUMNS = [*EVENT_COLUMNS, "session_no", "session_start", "session_end"]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_events(spark, base_dir).select(*EVENT_COLUMNS)


def _gap_sessions(spark: SparkSession, base_dir: str, flags=None) -> DataFrame:
    """One row per 300 s gap session of each series."""
    return session_summary(_events(spark, base_dir), KEYS, rule=gap_rule(GAP), flags=flags)


# ---------------------------------------------------------------------------
# Oracle SQL building blocks (DuckDB). ``kept`` holds the rows with a time,
# ``t`` the time truncated to seconds and ``ts`` its epoch seconds.

KEPT_ROWS_CTE = """
kept AS (
  SELECT *, date_trunc('second', event_time) AS t,
         CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS ts
  FROM click_events WHERE event_time IS NOT NULL
)"""

# Row-level sessions for a break expression over ``prev_ts`` (the previous
# event's seconds in the series), the row and ``prev_*`` columns. A second is
# a session start when any of its rows breaks.
SESSION_ROWS_TEMPLATE = (
    "WITH"
    + KEPT_ROWS_CTE
    + """,
lagged AS (
  SELECT *, lag(ts) OVER (PARTITION BY category, user_id ORDER BY ts, event_id) AS prev_ts,
         {prev_cols}
  FROM kept
),
flagged AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR ts - prev_ts >= {gap} {extra} THEN 1 ELSE 0 END AS brk
  FROM lagged
),
seconds AS (
  SELECT *, max(brk) OVER (PARTITION BY category, user_id, ts) AS sec_brk,
         row_number() OVER (PARTITION BY category, user_id, ts ORDER BY event_id) AS rn_in_sec
  FROM flagged
),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN sec_brk = 1 AND rn_in_sec = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY category, user_id ORDER BY ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_no
  FROM seconds
),
session_rows AS (
  SELECT *, min(t) OVER (PARTITION BY category, user_id, session_no) AS session_start,
            max(t) OVER (PARTITION BY category, user_id, session_no) AS session_end,
            max(ts) OVER (PARTITION BY category, user_id, session_no)
            - min(ts) OVER (PARTITION BY category, user_id, session_no) AS duration
  FROM numbered
)
"""
)

GAP_SESSION_ROWS_SQL = SESSION_ROWS_TEMPLATE.format(prev_cols="NULL AS unused", gap=GAP, extra="")
PRODUCT_SESSION_ROWS_SQL = SESSION_ROWS_TEMPLATE.format(
    prev_cols="lag(product) OVER (PARTITION BY category, user_id ORDER BY ts, event_id) AS prev_product",
    gap=GAP,
    extra="OR product <> prev_product",
)
GLOBAL_PRODUCT_SESSION_ROWS_SQL = SESSION_ROWS_TEMPLATE.format(
    prev_cols="lag(product) OVER (ORDER BY ts, event_id) AS prev_product",
    gap=GAP,
    extra="OR product <> prev_product",
)
CUSTOM_BREAK_SESSION_ROWS_SQL = SESSION_ROWS_TEMPLATE.format(
    prev_cols="lag(event_type) OVER (PARTITION BY category, user_id ORDER BY ts, event_id) AS prev_type",
    gap=120,
    extra="OR prev_type = 'purchase'",
)

_SESSION_ROW_SELECT = """
SELECT event_id, category, product, user_id, t AS event_time, event_type,
       session_no, session_start, session_end
FROM session_rows"""

# One row per gap session.
GAP_SESSIONS_SQL = (
    GAP_SESSION_ROWS_SQL
    + """, sessions AS (
  SELECT category, user_id, session_no, min(session_start) AS session_start,
         max(session_end) AS session_end, max(duration) AS duration,
         count(*) AS events
  FROM session_rows GROUP BY ALL
)
"""
)


# ---------------------------------------------------------------------------
# Per-row sessions


def sessionize_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept click with its 300 s gap session."""
    return sessionize(_events(spark, base_dir), KEYS, rule=gap_rule(GAP)).select(*SESSION_COLUMNS)


SESSIONIZE_GAP_SQL = GAP_SESSION_ROWS_SQL + _SESSION_ROW_SELECT


def sessionize_custom_break(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions broken at gaps of 120 s or more or right after a purchase."""
    rule = previous_value_rule("event_type", "purchase", gap_seconds=120)
    return sessionize(_events(spark, base_dir), KEYS, rule=rule).select(*SESSION_COLUMNS)


SESSIONIZE_CUSTOM_BREAK_SQL = CUSTOM_BREAK_SESSION_ROWS_SQL + _SESSION_ROW_SELECT


def sessionize_product_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions broken at 300 s gaps or where the series' product changes."""
    rule = change_rule("product", GAP)
    return sessionize(_events(spark, base_dir), KEYS, rule=rule).select(*SESSION_COLUMNS)


SESSIONIZE_PRODUCT_CHANGE_SQL = PRODUCT_SESSION_ROWS_SQL + _SESSION_ROW_SELECT


def sessionize_product_change_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-change sessions where the previous product is that of the
    event just before in the whole table."""
    rule = table_change_rule("product", GAP)
    return sessionize(_events(spark, base_dir), KEYS, rule=rule).select(*SESSION_COLUMNS)


SESSIONIZE_PRODUCT_CHANGE_GLOBAL_SQL = GLOBAL_PRODUCT_SESSION_ROWS_SQL + _SESSION_ROW_SELECT


def session_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions via the session table, expanded and joined back to events."""
    events = _events(spark, base_dir)
    table = session_table_op(events, KEYS, rule=gap_rule(GAP), every_event=False)
    return attach_sessions(table, events, KEYS).select(*SESSION_COLUMNS)


SESSION_ATTACH_SQL = SESSIONIZE_GAP_SQL


def sessionize_aggregator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions computed by gathering each series' active seconds."""
    return sessionize_by_gathering(_events(spark, base_dir), KEYS, gap_seconds=GAP)


SESSIONIZE_AGGREGATOR_SQL = (
    GAP_SESSION_ROWS_SQL
    + """
SELECT category, user_id, t AS event_time, session_no, session_start, session_end
FROM session_rows"""
)


# ---------------------------------------------------------------------------
# Event numbering, gaps, time zones


def event_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' events numbered from 1 by full-precision time, then id."""
    out = number_events(_events(spark, base_dir), KEYS)
    return out.select("event_id", "category", "user_id", "event_time", "seq")


EVENT_SEQUENCE_SQL = """
SELECT event_id, category, user_id, event_time,
       row_number() OVER (PARTITION BY category, user_id ORDER BY event_time, event_id) AS seq
FROM click_events WHERE event_time IS NOT NULL"""


def event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous event's time in the series and whole seconds since it."""
    out = event_gaps_op(_events(spark, base_dir), KEYS)
    return out.select("event_id", "category", "user_id", "event_time", "prev_time", "gap_seconds")


EVENT_GAPS_SQL = (
    "WITH"
    + KEPT_ROWS_CTE
    + """
SELECT event_id, category, user_id, t AS event_time,
       lag(t) OVER w AS prev_time,
       ts - lag(ts) OVER w AS gap_seconds
FROM kept
WINDOW w AS (PARTITION BY category, user_id ORDER BY ts, event_id)"""
)


def event_time_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click's Los Angeles wall-clock time as a UTC time in whole seconds."""
    ev = click_events(spark, base_dir)
    return ev.select(
        "event_id",
        "event_time",
        truncate_to_second(local_to_utc("event_time")).alias("event_time_utc"),
    )


EVENT_TIME_UTC_SQL = """
SELECT event_id, event_time,
       date_trunc('second', timezone('UTC', timezone('America/Los_Angeles', event_time)))
         AS event_time_utc
FROM click_events"""


# ---------------------------------------------------------------------------
# Session tables and ids


def session_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per gap session with the sorted list of its event times."""
    return session_table_op(_events(spark, base_dir), KEYS, rule=gap_rule(GAP))


SESSION_TABLE_SQL = (
    GAP_SESSION_ROWS_SQL
    + """
SELECT category, user_id, session_no, min(session_start) AS session_start,
       max(session_end) AS session_end, list(t ORDER BY t) AS times
FROM session_rows GROUP BY category, user_id, session_no"""
)


def _sessions_with_ids(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    sessions = _gap_sessions(spark, base_dir)
    ided = assign_session_ids(sessions, KEYS, mode)
    return ided.select(
        *KEYS,
        "session_no",
        ntz_from_seconds("_start").alias("session_start"),
        ntz_from_seconds("_end").alias("session_end"),
        F.col("session_id").cast("long"),
    )


def session_ids_end_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gap session with the dense rank of its end time as id."""
    return _sessions_with_ids(spark, base_dir, "end_rank")


SESSION_IDS_END_RANK_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, user_id, session_no, session_start, session_end,
       dense_rank() OVER (ORDER BY session_end) AS session_id
FROM sessions"""
)


def session_ids_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gap session with a unique id ordered by end time, then key."""
    return _sessions_with_ids(spark, base_dir, "unique")


SESSION_IDS_UNIQUE_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, user_id, session_no, session_start, session_end,
       row_number() OVER (ORDER BY session_end, category NULLS FIRST, user_id NULLS FIRST)
         AS session_id
FROM sessions"""
)


# ---------------------------------------------------------------------------
# Duration metrics over gap sessions


def mean_duration_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean gap-session duration per category, weighted by events."""
    return metrics.mean_duration(_gap_sessions(spark, base_dir), ["category"], "event")


MEAN_DURATION_BY_EVENT_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category,
       CAST((200 * sum(duration * events) + sum(events)) // (2 * sum(events)) AS DOUBLE) / 100
         AS mean_duration
FROM sessions GROUP BY category"""
)


def mean_duration_by_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean gap-session duration per category, each session once."""
    return metrics.mean_duration(_gap_sessions(spark, base_dir), ["category"], "session")


MEAN_DURATION_BY_SESSION_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category,
       CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS mean_duration
FROM sessions GROUP BY category"""
)


def median_duration_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the distinct gap-session durations per category."""
    return metrics.median_duration(_gap_sessions(spark, base_dir), ["category"], distinct=True)


MEDIAN_DURATION_DISTINCT_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, CAST(median(duration) AS DOUBLE) AS median_duration
FROM (SELECT DISTINCT category, duration FROM sessions) GROUP BY category"""
)


def median_duration_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median gap-session duration per category, each session once."""
    return metrics.median_duration(_gap_sessions(spark, base_dir), ["category"], distinct=False)


MEDIAN_DURATION_SESSIONS_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, CAST(median(duration) AS DOUBLE) AS median_duration
FROM sessions GROUP BY category"""
)


def duration_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions and their distinct users per category and duration band."""
    out = metrics.duration_buckets(_gap_sessions(spark, base_dir), ["category"], "user_id")
    return out.select("category", "band", "session_count", "user_count")


_BAND_CASE = """CASE WHEN duration < 60 THEN '< 1 min'
            WHEN duration <= 300 THEN '1 - 5 min' ELSE '> 5 mins' END"""

DURATION_BUCKETS_SQL = (
    GAP_SESSIONS_SQL
    + f"""
SELECT category, {_BAND_CASE} AS band,
       count(*) AS session_count, count(DISTINCT user_id) AS user_count
FROM sessions GROUP BY ALL"""
)


def user_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: gap sessions, total and longest duration, events."""
    s = _gap_sessions(spark, base_dir)
    return s.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration").alias("total_seconds"),
        F.max("duration").alias("longest_seconds"),
        F.sum("events").alias("events"),
    )


USER_SESSION_SUMMARY_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, user_id, count(*) AS sessions, CAST(sum(duration) AS BIGINT) AS total_seconds,
       max(duration) AS longest_seconds, CAST(sum(events) AS BIGINT) AS events
FROM sessions GROUP BY category, user_id"""
)


def daily_session_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and day of session start: sessions, mean and median duration."""
    s = _gap_sessions(spark, base_dir).withColumn(
        "day", F.to_date(ntz_from_seconds("_start"))
    )
    return s.groupBy("category", "day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration").alias("mean_seconds"),
        F.median("duration").cast("double").alias("median_seconds"),
    )


DAILY_SESSION_METRICS_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category, CAST(session_start AS DATE) AS day, count(*) AS sessions,
       avg(duration) AS mean_seconds, CAST(median(duration) AS DOUBLE) AS median_seconds
FROM sessions GROUP BY ALL"""
)


def session_conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: gap sessions, those holding a purchase, and their ratio."""
    flag = {"_purchase": F.col("event_type") == F.lit("purchase")}
    s = _gap_sessions(spark, base_dir, flags=flag)
    agg = s.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("_purchase").cast("long")).alias("converted"),
    )
    return agg.withColumn("rate", F.col("converted") / F.col("sessions"))


SESSION_CONVERSION_RATE_SQL = (
    GAP_SESSION_ROWS_SQL
    + """
, s AS (
  SELECT category, user_id, session_no,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS conv
  FROM session_rows GROUP BY ALL
)
SELECT category, count(*) AS sessions, CAST(sum(conv) AS BIGINT) AS converted,
       sum(conv) / count(*) AS rate
FROM s GROUP BY category"""
)


def approx_median_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median gap-session duration per category."""
    q = metrics.duration_percentiles(_gap_sessions(spark, base_dir), ["category"], [0.5])
    return q.select("category", F.col("_q")[0].cast("long").alias("median_seconds"))


def approx_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of gap-session duration."""
    q = metrics.duration_percentiles(
        _gap_sessions(spark, base_dir), ["category"], [0.5, 0.9, 0.99]
    )
    return q.select(
        "category",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# ---------------------------------------------------------------------------
# Time spent per product (product-change sessions)


def product_seconds(spark: SparkSession, base_dir: str, rule) -> DataFrame:
    """Seconds per (category, product) over the sessions of ``rule``, each
    session counted once per distinct product in it."""
    rows = with_seconds(_events(spark, base_dir), "event_time")
    secs = second_sessions(rows, KEYS, rule=rule, sets={"_items": "product"})
    spent = metrics.item_time_spent(secs, KEYS, ["category"], "_items")
    return spent.withColumnRenamed("_item", "product")


def product_time_spent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per category and product over product-change sessions."""
    return product_seconds(spark, base_dir, change_rule("product", GAP)).select(
        "category", "product", "seconds"
    )


_PRODUCT_SECONDS_TAIL = """
, pairs AS (SELECT DISTINCT category, user_id, session_no, product, duration FROM session_rows)
"""

PRODUCT_TIME_SPENT_SQL = (
    PRODUCT_SESSION_ROWS_SQL
    + _PRODUCT_SECONDS_TAIL
    + """
SELECT category, product, CAST(sum(duration) AS BIGINT) AS seconds FROM pairs GROUP BY ALL"""
)


def product_time_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's share of its category's time spent."""
    spent = product_seconds(spark, base_dir, change_rule("product", GAP))
    return metrics.share_of_group(spent, ["category"]).select(
        "category", "product", "seconds", "share"
    )


PRODUCT_TIME_SHARE_SQL = (
    PRODUCT_SESSION_ROWS_SQL
    + _PRODUCT_SECONDS_TAIL
    + """
, spent AS (SELECT category, product, CAST(sum(duration) AS BIGINT) AS seconds FROM pairs GROUP BY ALL)
SELECT category, product, seconds,
       CASE WHEN sum(seconds) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE seconds / sum(seconds) OVER (PARTITION BY category) END AS share
FROM spent"""
)


def _top(spent: DataFrame) -> DataFrame:
    top = metrics.top_items(spent, ["category"], "product", 10)
    return top.select("category", F.col("rank").cast("int"), "product", "seconds")


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products with most seconds per category, product-change sessions."""
    return _top(product_seconds(spark, base_dir, change_rule("product", GAP)))


_TOP_TAIL = """
, spent AS (SELECT category, product, CAST(sum(duration) AS BIGINT) AS seconds FROM pairs GROUP BY ALL),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category
           ORDER BY seconds DESC, product ASC NULLS LAST) AS INTEGER) AS rank, product, seconds
  FROM spent
)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_PRODUCTS_SQL = PRODUCT_SESSION_ROWS_SQL + _PRODUCT_SECONDS_TAIL + _TOP_TAIL


def top_products_global_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten products per category over sessions split by the table-wide
    previous product."""
    return _top(product_seconds(spark, base_dir, table_change_rule("product", GAP)))


TOP_PRODUCTS_GLOBAL_SCOPE_SQL = (
    GLOBAL_PRODUCT_SESSION_ROWS_SQL + _PRODUCT_SECONDS_TAIL + _TOP_TAIL
)


# ---------------------------------------------------------------------------
# Gaps


GAP_BANDS = ("0 s", "1 - 59 s", "60 - 299 s", "300 s", "301 s - 1 h", "> 1 h")


def gap_band(gap):
    """Band of a gap in seconds: 0, 1-59, 60-299, exactly 300, 301-3600, above."""
    return (
        F.when(gap == 0, F.lit(GAP_BANDS[0]))
        .when(gap < 60, F.lit(GAP_BANDS[1]))
        .when(gap < 300, F.lit(GAP_BANDS[2]))
        .when(gap == 300, F.lit(GAP_BANDS[3]))
        .when(gap <= 3600, F.lit(GAP_BANDS[4]))
        .otherwise(F.lit(GAP_BANDS[5]))
    )


def gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive events of a series, counted per category and band.

    Only the first event of a second can follow a gap above 0; the others in
    that second, copies included, add ``rows - 1`` gaps of 0 s. So the
    histogram comes from the second-level table without any per-row window.
    """
    rows = with_seconds(_events(spark, base_dir), "event_time")
    secs = second_sessions(rows, KEYS, rule=gap_rule(GAP))
    gaps = F.array(
        F.struct(
            gap_band(F.col(SECOND) - F.col("_prev_t")).alias("band"),
            F.col("_prev_t").isNotNull().cast("long").alias("gaps"),
        ),
        F.struct(F.lit(GAP_BANDS[0]).alias("band"), (F.col("_n") - 1).alias("gaps")),
    )
    counted = secs.select("category", F.inline(gaps)).where("gaps > 0")
    return counted.groupBy("category", "band").agg(F.sum("gaps").alias("gaps"))


GAP_HISTOGRAM_SQL = (
    "WITH"
    + KEPT_ROWS_CTE
    + """,
g AS (
  SELECT category, ts - lag(ts) OVER (PARTITION BY category, user_id ORDER BY ts, event_id) AS gap
  FROM kept
)
SELECT category,
       CASE WHEN gap = 0 THEN '0 s' WHEN gap < 60 THEN '1 - 59 s' WHEN gap < 300 THEN '60 - 299 s'
            WHEN gap = 300 THEN '300 s' WHEN gap <= 3600 THEN '301 s - 1 h' ELSE '> 1 h' END AS band,
       count(*) AS gaps
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""
)


# ---------------------------------------------------------------------------
# Visits across categories


def user_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessionize each user across all categories at 300 s gaps."""
    rows = with_seconds(_events(spark, base_dir), "event_time")
    secs = second_sessions(rows, ["user_id"], rule=gap_rule(GAP), sets={"_cats": "category"})
    # One aggregation per visit over the seconds exploded by category: the
    # row count is taken once per second (position 0), categories are a set.
    exploded = secs.select("user_id", "session_no", SECOND, "_n", F.posexplode("_cats"))
    visits = exploded.groupBy("user_id", "session_no").agg(
        F.min(SECOND).alias("_start"),
        F.max(SECOND).alias("_end"),
        F.sum(F.when(F.col("pos") == 0, F.col("_n"))).alias("events"),
        F.array_sort(F.collect_set(F.col("col.v"))).alias("categories"),
    )
    return visits.select(
        "user_id",
        F.col("session_no").alias("visit_no"),
        ntz_from_seconds("_start").alias("visit_start"),
        ntz_from_seconds("_end").alias("visit_end"),
        "categories",
        "events",
    )


USER_VISITS_SQL = (
    "WITH"
    + KEPT_ROWS_CTE
    + """,
lagged AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_ts FROM kept),
flagged AS (SELECT *, CASE WHEN prev_ts IS NULL OR ts - prev_ts >= 300 THEN 1 ELSE 0 END AS brk FROM lagged),
numbered AS (
  SELECT *, CAST(sum(brk) OVER (PARTITION BY user_id ORDER BY ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS visit_no
  FROM flagged
)
SELECT user_id, visit_no, min(t) AS visit_start, max(t) AS visit_end,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))),
                []::VARCHAR[]) AS categories,
       count(*) AS events
FROM numbered GROUP BY user_id, visit_no"""
)


# ---------------------------------------------------------------------------
# Route agreement


def session_route_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, second) pairs where the three gap-sessionizing routes disagree.

    Routes: per-event sessionizing, the session table expanded and joined
    back, and gathering each key's times. A correct build returns no rows.
    """
    events = _events(spark, base_dir)
    rule = gap_rule(GAP)

    def bounds(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *KEYS,
            "event_time",
            F.struct("session_start", "session_end").alias(name),
        ).distinct()

    by_row = bounds(sessionize(events, KEYS, rule=rule), "a")
    table = session_table_op(events, KEYS, rule=rule, every_event=False)
    by_table = bounds(attach_sessions(table, events, KEYS), "b")
    by_gather = bounds(sessionize_by_gathering(events, KEYS, gap_seconds=GAP), "c")
    on = [*KEYS, "event_time"]
    both = join_null_safe(by_row, by_table, on, "full")
    all3 = join_null_safe(both, by_gather, on, "full")

    def fmt(c: str):
        span = F.concat_ws(
            " .. ",
            F.col(c + ".session_start").cast("string"),
            F.col(c + ".session_end").cast("string"),
        )
        return F.when(F.col(c).isNull(), F.lit("none")).otherwise(span)

    differs = ~(F.col("a").eqNullSafe(F.col("b")) & F.col("a").eqNullSafe(F.col("c")))
    return all3.where(differs).select(
        *KEYS,
        "event_time",
        F.concat(
            F.lit("per-event: "), fmt("a"), F.lit("; table: "), fmt("b"), F.lit("; gathered: "), fmt("c")
        ).alias("detail"),
    )


SESSION_ROUTE_AGREEMENT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS user_id,
       CAST(NULL AS TIMESTAMP) AS event_time, CAST(NULL AS VARCHAR) AS detail
WHERE false"""


# ---------------------------------------------------------------------------
# Cleaning, delivery and approximate counts


def click_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event_id; client retries under new ids stay."""
    return cleaning.drop_redelivered(click_events(spark, base_dir))


CLICK_DEDUP_SQL = """
SELECT DISTINCT event_id, category, product, user_id, event_time, event_type, received_at
FROM click_events"""


CONTENT = ["category", "product", "user_id", "event_time", "event_type"]


def retry_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct event content with its lowest id and id count."""
    out = cleaning.collapse_retries(click_events(spark, base_dir), CONTENT)
    return out.select("event_id", *CONTENT, "copies")


RETRY_COLLAPSE_SQL = """
SELECT min(event_id) AS event_id, category, product, user_id, event_time, event_type,
       count(DISTINCT event_id) AS copies
FROM click_events GROUP BY category, product, user_id, event_time, event_type"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per UTC arrival day by delay band between event and arrival."""
    return cleaning.late_arrivals(click_events(spark, base_dir), "event_time", "received_at")


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, event_time,
         epoch_us(received_at)
           - epoch_us(timezone('UTC', timezone('America/Los_Angeles', event_time))) AS delay
  FROM click_events
)
SELECT day,
       CASE WHEN event_time IS NULL THEN 'no time' WHEN delay < 0 THEN 'negative'
            WHEN delay < 60000000 THEN '< 1 min' WHEN delay < 3600000000 THEN '1 min - 1 h'
            WHEN delay < 86400000000 THEN '1 h - 1 d' ELSE '>= 1 d' END AS band,
       count(*) AS rows
FROM d GROUP BY ALL"""


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct non-NULL users per category (HyperLogLog++, 1% rsd)."""
    ev = click_events(spark, base_dir)
    return ev.groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd=0.01).alias("users")
    )


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least 1% of their category's click rows."""
    ev = click_events(spark, base_dir)
    return cleaning.frequent_items(ev, ["category"], "product", 0.01)


# ---------------------------------------------------------------------------
# Session depth


EVENT_COUNT_BANDS = ("1", "2 - 5", "6 - 20", "> 20")


def session_length_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions per category by how many events (rows, copies counted)
    they hold: '1', '2 - 5', '6 - 20' or '> 20'; empty bands have no row."""
    s = _gap_sessions(spark, base_dir)
    n = F.col("events")
    band = (
        F.when(n == 1, F.lit(EVENT_COUNT_BANDS[0]))
        .when(n <= 5, F.lit(EVENT_COUNT_BANDS[1]))
        .when(n <= 20, F.lit(EVENT_COUNT_BANDS[2]))
        .otherwise(F.lit(EVENT_COUNT_BANDS[3]))
    )
    return s.groupBy("category", band.alias("band")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events")
    )


SESSION_LENGTH_EVENTS_SQL = (
    GAP_SESSIONS_SQL
    + """
SELECT category,
       CASE WHEN events = 1 THEN '1' WHEN events <= 5 THEN '2 - 5'
            WHEN events <= 20 THEN '6 - 20' ELSE '> 20' END AS band,
       count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events
FROM sessions GROUP BY ALL"""
)


def returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and day of session start: series that return, that is
    start a gap session more than a day (86,400 s) after their previous
    session in that category ended. A series' first session is not a return.

    The previous session comes from a window over each series' sessions,
    which holds one row per session, not per event.
    """
    s = _gap_sessions(spark, base_dir)
    w = Window.partitionBy(*KEYS).orderBy("session_no")
    away = F.col("_start") - F.lag("_end").over(w)
    back = s.withColumn("_away", away).where(F.col("_away") > 86_400)
    return back.groupBy("category", F.to_date(ntz_from_seconds("_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("returns"), F.count_distinct("user_id").alias("users")
    )


RETURNING_USERS_SQL = (
    GAP_SESSIONS_SQL
    + """
, gaps AS (
  SELECT category, user_id, session_start,
         epoch(session_start) - epoch(lag(session_end) OVER (
           PARTITION BY category, user_id ORDER BY session_no)) AS away
  FROM sessions
)
SELECT category, CAST(session_start AS DATE) AS day, count(*) AS returns,
       count(DISTINCT user_id) AS users
FROM gaps WHERE away > 86400 GROUP BY ALL"""
)
