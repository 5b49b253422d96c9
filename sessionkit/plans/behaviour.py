"""What shoppers do within and across sessions: carts, paths, retention.

Series are keyed by ``(category, user_id)`` as stored, NULL being a value, and
sessions are the 300 s gap sessions of :mod:`sessionkit.plans.clickstream`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.operators.cleaning import has_client_time
from sessionkit.operators.keys import join_null_safe
from sessionkit.operators.sessions import (
    SECOND,
    change_rule,
    gap_rule,
    second_sessions,
    with_seconds,
)
from sessionkit.plans.clickstream import (
    EVENT_COLUMNS,
    GAP,
    GAP_SESSION_ROWS_SQL,
    KEYS,
    PRODUCT_SESSION_ROWS_SQL,
)
from sessionkit.sources.tables import click_events

CART_EVENTS = ("add_to_cart", "remove_from_cart", "purchase")


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and product: gap sessions that put it in the cart, and those
    that end with it still there.

    A product lies in the cart at the end if its last cart event in the session
    adds it. The last event is a maximum, first per second and then per session,
    so no window runs over a series' events.
    """
    rows = with_seconds(click_events(spark, base_dir).select(*EVENT_COLUMNS), "event_time")
    sessions = second_sessions(rows, KEYS, rule=gap_rule(GAP)).select(*KEYS, SECOND, "session_no")
    adds = F.col("event_type") == "add_to_cart"
    last = F.max(F.struct("event_time", "event_id", adds.alias("adds")))
    touched = (
        rows.where(F.col("product").isNotNull() & F.col("event_type").isin(*CART_EVENTS))
        .groupBy(*KEYS, SECOND, "product")
        .agg(last.alias("_last"), F.max(adds).alias("_added"))
    )
    carts = (
        join_null_safe(touched, sessions, [*KEYS, SECOND])
        .groupBy(*KEYS, "session_no", "product")
        .agg(F.max("_last").alias("_last"), F.max("_added").alias("_added"))
        .where("_added")
    )
    return (
        carts.groupBy("category", "product")
        .agg(F.count(F.lit(1)).alias("carts"), F.count_if("_last.adds").alias("abandoned"))
        .withColumn("rate", F.col("abandoned") / F.col("carts"))
    )


CART_ABANDONMENT_SQL = (
    GAP_SESSION_ROWS_SQL
    + """
, touched AS (
  SELECT *, row_number() OVER (PARTITION BY category, user_id, session_no, product
                               ORDER BY event_time DESC, event_id DESC) AS from_end,
         bool_or(event_type = 'add_to_cart') OVER (
           PARTITION BY category, user_id, session_no, product) AS added
  FROM session_rows
  WHERE product IS NOT NULL AND event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
)
SELECT category, product, count(*) AS carts,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS abandoned,
       count(*) FILTER (WHERE event_type = 'add_to_cart') / count(*) AS rate
FROM touched WHERE from_end = 1 AND added GROUP BY category, product"""
)


def session_product_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent moves from one product to another per category.

    A move leads from one product-change session to the next inside the same
    gap session. A session's product is that of its last event with one.
    """
    rows = with_seconds(click_events(spark, base_dir).select(*EVENT_COLUMNS), "event_time")
    seconds = second_sessions(rows, KEYS, rule=change_rule("product", GAP), last={"_product": "product"})
    seen = F.when(F.col("_product").isNotNull(), F.struct(SECOND, "_product"))
    sessions = seconds.groupBy(*KEYS, "session_no").agg(
        F.min(SECOND).alias("_start"),
        F.max(SECOND).alias("_end"),
        F.max(seen).getField("_product").alias("to_product"),
    )
    series = Window.partitionBy(*KEYS).orderBy("session_no")
    moves = (
        sessions.select(
            "category",
            F.lag("to_product").over(series).alias("from_product"),
            "to_product",
            (F.col("_start") - F.lag("_end").over(series)).alias("_away"),
        )
        .where((F.col("_away") < GAP) & (F.col("from_product") != F.col("to_product")))
        .groupBy("category", "from_product", "to_product")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    best = Window.partitionBy("category").orderBy(F.desc("moves"), "from_product", "to_product")
    return (
        moves.withColumn("rank", F.row_number().over(best))
        .where("rank <= 10")
        .select("category", "rank", "from_product", "to_product", "moves")
    )


SESSION_PRODUCT_PATHS_SQL = (
    PRODUCT_SESSION_ROWS_SQL
    + """
, s AS (
  SELECT category, user_id, session_no, min(ts) AS s_start, max(ts) AS s_end,
         arg_max(product, (ts, event_id)) FILTER (WHERE product IS NOT NULL) AS product
  FROM session_rows GROUP BY category, user_id, session_no
),
m AS (
  SELECT category, product AS to_product, lag(product) OVER w AS from_product,
         s_start - lag(s_end) OVER w AS away
  FROM s WINDOW w AS (PARTITION BY category, user_id ORDER BY session_no)
),
c AS (SELECT category, from_product, to_product, count(*) AS moves
      FROM m WHERE away < 300 AND from_product <> to_product GROUP BY ALL)
SELECT category, CAST(row_number() OVER (PARTITION BY category
         ORDER BY moves DESC, from_product, to_product) AS INTEGER) AS rank,
       from_product, to_product, moves
FROM c QUALIFY rank <= 10"""
)


def _monday(ts: str) -> Column:
    """First day of the week of a ``timestamp_ntz``."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Events collapse to one row per user and week before anything else, so a
    user's window holds at most the weeks of the calendar.
    """
    events = click_events(spark, base_dir).select("user_id", "event_time")
    weeks = (
        events.where(F.col("user_id").isNotNull() & has_client_time("event_time"))
        .select("user_id", _monday("event_time").alias("_week"))
        .distinct()
    )
    first = F.min("_week").over(Window.partitionBy("user_id"))
    later = F.floor(F.datediff("_week", "cohort_week") / 7).cast("int")
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user of a cohort is active in its first week.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users")))
    return active.select(
        "cohort_week",
        "weeks_later",
        everyone.over(Window.partitionBy("cohort_week")).alias("cohort_users"),
        "active_users",
    )


RETENTION_COHORTS_SQL = """
WITH e AS (
  SELECT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM click_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND event_time NOT IN (TIMESTAMP '1970-01-01 00:00:00', TIMESTAMP '2099-12-31 23:59:59')
),
c AS (SELECT user_id, min(week) AS cohort_week FROM e GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
       any_value(cohort_users) AS cohort_users, count(DISTINCT user_id) AS active_users
FROM e JOIN c USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY ALL"""
