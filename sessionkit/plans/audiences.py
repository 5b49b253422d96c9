"""Who buys what together, and how many shoppers are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.functions.time import ntz_from_seconds
from sessionkit.operators.baskets import frequent_sets, overlapping_sets
from sessionkit.operators.cleaning import has_client_time
from sessionkit.operators.sessions import gap_rule, session_summary
from sessionkit.operators.shifts import hourly_level_shifts
from sessionkit.plans.clickstream import EVENT_COLUMNS, GAP, GAP_SESSION_ROWS_SQL, KEYS
from sessionkit.sources.tables import click_events

#: Share of all customers that must have bought a set of products.
BOUGHT_TOGETHER_SHARE = 0.002
#: Sketches of 2 ** 14 registers are off by less than 1% as a rule, and 5% is six times that.
SKETCH_SIZE = 14


def _bought(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with one spelling of each category and all of category, product and user."""
    rows = click_events(spark, base_dir).where("event_type = 'purchase'")
    rows = rows.select(F.lower(F.trim("category")).alias("category"), "product", "user_id")
    return rows.where("category != '' AND product != '' AND user_id != ''")


BOUGHT_SQL = """
WITH bought AS (
  SELECT DISTINCT lower(trim(category, ' ')) AS category, product, user_id FROM click_events
  WHERE event_type = 'purchase' AND trim(category, ' ') <> '' AND product <> '' AND user_id <> ''
)"""


def similar_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share at least half of the buyers of the one with fewer buyers."""
    buyers = _bought(spark, base_dir).select(F.struct("category", "product").alias("item"), "user_id")
    pairs = overlapping_sets(buyers, "item", "user_id", least=0.5)
    return pairs.select(
        F.col("a.category").alias("category_a"),
        F.col("a.product").alias("product_a"),
        F.col("b.category").alias("category_b"),
        F.col("b.product").alias("product_b"),
        F.col("size_a").alias("buyers_a"),
        F.col("size_b").alias("buyers_b"),
        "shared",
        (F.col("shared") / F.least("size_a", "size_b")).alias("overlap"),
    )


SIMILAR_AUDIENCES_SQL = (
    BOUGHT_SQL
    + """
, sizes AS (SELECT category, product, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.category AS ca, a.product AS pa, b.category AS cb, b.product AS pb, count(*) AS shared
  FROM bought a JOIN bought b ON a.user_id = b.user_id
   AND (a.category < b.category OR (a.category = b.category AND a.product < b.product))
  GROUP BY ALL
)
SELECT ca AS category_a, pa AS product_a, cb AS category_b, pb AS product_b, a.n AS buyers_a,
       b.n AS buyers_b, shared, shared / least(a.n, b.n) AS overlap
FROM pairs JOIN sizes a ON a.category = ca AND a.product = pa JOIN sizes b ON b.category = cb AND b.product = pb
WHERE 2 * shared >= least(a.n, b.n)"""
)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sets of two or more products that at least 0.2% of customers, and two, have bought.

    A customer's basket holds whatever they bought at any time. Products are named
    by category, a slash and their name.
    """
    # A null character keeps "a/b" and "c" apart from "a" and "b/c" until the end.
    item = F.concat_ws("\0", "category", "product").alias("item")
    found = frequent_sets(_bought(spark, base_dir).select("user_id", item), "user_id", "item", BOUGHT_TOGETHER_SHARE)
    names = F.transform("items", lambda x: F.replace(x, F.lit("\0"), F.lit("/")))
    return found.select(
        F.array_sort(names).alias("products"), F.col("baskets").alias("customers"), "share"
    )


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and day, about how many users were active in the last 7 and the last 28 days.

    Each day's users are kept as a sketch, and the sketches of a window are merged,
    so no user is counted anew for each window. Days without events are listed from
    a category's first to its last day. Broken clock times don't count.
    """
    events = click_events(spark, base_dir).where(F.col("user_id").isNotNull() & has_client_time("event_time"))
    # The hash makes a value of the empty text, which sketches leave out.
    days = events.groupBy("category", F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE).alias("users")
    )
    later = F.explode(F.sequence(F.lit(0), F.lit(27))).alias("later")
    spans = days.groupBy("category").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("category", F.explode(F.sequence("first", "last")).alias("day"))
    none = F.lit(None)
    seen = days.select("category", F.col("day").alias("active"), "users", later).select(
        "category", F.date_add("active", F.col("later")).alias("day"), "users", "later"
    )
    both = seen.unionByName(calendar.select("category", "day", none.cast("binary").alias("users"), none.cast("int").alias("later")))

    def merged(rows: F.Column) -> F.Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(rows, F.col("users")))), F.lit(0)).cast("long")

    return (
        both.groupBy("category", "day")
        .agg(
            merged(F.col("later") < 7).alias("users_7"),
            merged(F.col("later") < 28).alias("users_28"),
            F.max(F.col("later").isNull()).alias("listed"),
        )
        .where("listed")
        .drop("listed")
    )


def traffic_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours at which a category's traffic shifts to another level. Broken clock times don't count."""
    events = click_events(spark, base_dir).where(has_client_time("event_time"))
    return hourly_level_shifts(events.select("category", "event_time"), "category", "event_time")


def session_report_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, their users and mean duration by category and day, by either, and overall.

    Sessions are first added up per category, user and day, so what is repeated for
    each level is small. A category that is null keeps rows of its own at the levels
    that have categories.
    """
    sessions = session_summary(click_events(spark, base_dir).select(*EVENT_COLUMNS), KEYS, rule=gap_rule(GAP))
    daily = sessions.groupBy(*KEYS, F.to_date(ntz_from_seconds("_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration").alias("seconds")
    )
    level = F.element_at(F.array(*map(F.lit, ("category and day", "category", "day", "all"))), F.grouping_id().cast("int") + 1)
    return (
        daily.groupingSets([["category", "day"], ["category"], ["day"], []], "category", "day")
        .agg(
            level.alias("level"),
            F.sum("n").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            (F.sum("seconds") / F.sum("n")).alias("mean_seconds"),
        )
        .where("sessions > 0")
        .select("level", "category", "day", "sessions", "users", "mean_seconds")
    )


SESSION_REPORT_LEVELS_SQL = (
    GAP_SESSION_ROWS_SQL
    + """
, s AS (SELECT category, user_id, session_no, max(ts) - min(ts) AS duration, CAST(min(t) AS DATE) AS day
        FROM session_rows GROUP BY category, user_id, session_no)
SELECT CASE GROUPING(category, day) WHEN 0 THEN 'category and day' WHEN 1 THEN 'category'
            WHEN 2 THEN 'day' ELSE 'all' END AS level,
       category, day, count(*) AS sessions, count(DISTINCT user_id) AS users, avg(duration) AS mean_seconds
FROM s GROUP BY GROUPING SETS ((category, day), (category), (day), ())
HAVING count(*) > 0"""
)
