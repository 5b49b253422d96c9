"""How shoppers get to a purchase, and how many are in the shop at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators.asof import last_earlier
from sessionkit.operators.concurrency import open_per_minute
from sessionkit.operators.funnels import funnel_progress
from sessionkit.operators.sessions import gap_rule, session_summary
from sessionkit.plans.clickstream import EVENT_COLUMNS, GAP, GAP_SESSION_ROWS_SQL, KEYS
from sessionkit.sources.tables import click_events

#: Days after which a view no longer counts as what led to a purchase.
TOUCH_DAYS = 7
FUNNEL = ("view", "add_to_cart", "purchase")


def last_touch_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the user's last view of the same product in the seven days before.

    The view is strictly earlier; of several at that time the one with the highest
    id counts. Purchases without one, without a time, or with a null category,
    user or product have a null view. Re-delivered copies of a purchase count once.
    """
    clicks = click_events(spark, base_dir)
    columns = ["event_id", "category", "product", "user_id", "event_time"]
    purchases = clicks.where("event_type = 'purchase'").select(*columns).dropDuplicates(["event_id"])
    views = clicks.where("event_type = 'view'").select(*columns)
    same = ["category", "user_id", "product"]
    found = last_earlier(purchases, views, same, "event_time", "event_id", TOUCH_DAYS * 24, "view_")
    return found.select(
        "event_id",
        "category",
        "product",
        "user_id",
        F.col("event_time").alias("purchase_time"),
        "view_event_id",
        F.col("view_event_time").alias("view_time"),
    )


LAST_TOUCH_PURCHASES_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (received_at) FROM click_events WHERE event_type = 'purchase'),
v AS (SELECT * FROM click_events WHERE event_type = 'view')
SELECT p.event_id, any_value(p.category) AS category, any_value(p.product) AS product,
       any_value(p.user_id) AS user_id, any_value(p.event_time) AS purchase_time,
       arg_max(v.event_id, (v.event_time, v.event_id)) AS view_event_id,
       max(v.event_time) AS view_time
FROM p LEFT JOIN v ON v.category = p.category AND v.user_id = p.user_id AND v.product = p.product
  AND v.event_time < p.event_time AND v.event_time >= p.event_time - INTERVAL 168 HOURS
GROUP BY p.event_id"""


def concurrent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions open at the same time, per category and minute.

    A session is open from its first to its last second, both included, also in
    minutes without an event of its own.
    """
    sessions = session_summary(click_events(spark, base_dir).select(*EVENT_COLUMNS), KEYS, rule=gap_rule(GAP))
    return open_per_minute(sessions, "category", "_start", "_end").withColumnRenamed("open", "open_sessions")


CONCURRENT_SESSIONS_SQL = (
    GAP_SESSION_ROWS_SQL
    + """
, s AS (SELECT category, user_id, session_no, min(ts) AS a, max(ts) AS b
        FROM session_rows GROUP BY ALL),
open_seconds AS (SELECT category, user_id, session_no, unnest(range(a, b + 1)) AS ts FROM s),
levels AS (SELECT category, ts, count(*) AS n FROM open_seconds GROUP BY ALL),
peaks AS (SELECT category, ts // 60 AS m, max(n) AS peak FROM levels GROUP BY ALL),
opened AS (SELECT category, ts // 60 AS m, count(DISTINCT (user_id, session_no)) AS open_sessions
           FROM open_seconds GROUP BY ALL)
SELECT o.category, CAST(make_timestamp(o.m * 60000000) AS TIMESTAMP) AS minute, open_sessions, peak
FROM opened o JOIN peaks p ON o.m = p.m AND o.category IS NOT DISTINCT FROM p.category"""
)


def ordered_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the users who view, then add to cart, then buy within an hour of the view.

    Each step comes strictly later than the one before. Products may differ.
    """
    clicks = click_events(spark, base_dir).where("user_id IS NOT NULL")
    reached = funnel_progress(clicks, KEYS, FUNNEL, within_seconds=3600)
    steps = zip(("viewed", "carted", "bought"), range(1, 4), strict=True)
    return reached.groupBy("category").agg(*(F.count_if(F.col("reached") >= n).alias(name) for name, n in steps))


ORDERED_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT category, user_id, event_type, event_time FROM click_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT * FROM e WHERE event_type = 'view'),
c AS (SELECT v.category, v.user_id, v.event_time AS viewed_at, c.event_time AS carted_at
      FROM v JOIN e c ON c.event_type = 'add_to_cart' AND c.user_id = v.user_id
        AND c.category IS NOT DISTINCT FROM v.category
        AND c.event_time > v.event_time AND c.event_time <= v.event_time + INTERVAL 1 HOUR),
b AS (SELECT c.category, c.user_id
      FROM c JOIN e p ON p.event_type = 'purchase' AND p.user_id = c.user_id
        AND p.category IS NOT DISTINCT FROM c.category
        AND p.event_time > c.carted_at AND p.event_time <= c.viewed_at + INTERVAL 1 HOUR),
steps AS (SELECT category, user_id, 1 AS step FROM v UNION ALL SELECT category, user_id, 2 FROM c
          UNION ALL SELECT category, user_id, 3 FROM b)
SELECT category, count(DISTINCT user_id) FILTER (WHERE step = 1) AS viewed,
       count(DISTINCT user_id) FILTER (WHERE step = 2) AS carted,
       count(DISTINCT user_id) FILTER (WHERE step = 3) AS bought
FROM steps GROUP BY category"""
