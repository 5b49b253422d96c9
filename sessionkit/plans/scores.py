"""Queries over the score dumps (``score_snapshots``).

Each dump (``snapshot_no``) is a full copy of the user score table. Within a
dump a user is ``(snapshot_no, user_id)``; NULL ``user_id`` is a user of its
own. ``(user_id, score_date)`` is called the key but may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators.snapshots import (
    label_changes,
    latest_row,
    mark_latest,
    mark_latest_one,
    snapshot_steps,
    validity_history,
)
from sessionkit.sources.tables import score_snapshots

USER = ["snapshot_no", "user_id"]
SCORE_COLUMNS = ["snapshot_no", "taken_at", "user_id", "score_date", "score"]
DIFF_KEYS = ["new_snapshot_no", "user_id", "score_date"]


def mark_latest_all_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """All score rows; every row at its user's latest date is 'most_recent'."""
    snaps = score_snapshots(spark, base_dir).select(*SCORE_COLUMNS)
    return mark_latest(snaps, USER, "score_date")


MARK_LATEST_ALL_TIES_SQL = """
SELECT snapshot_no, taken_at, user_id, score_date, score,
       CASE WHEN score_date IS NOT NULL
             AND score_date = max(score_date) OVER (PARTITION BY snapshot_no, user_id)
            THEN 'most_recent' ELSE '' END AS status
FROM score_snapshots"""


def mark_latest_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """All score rows; exactly one latest row per user is 'most_recent'."""
    snaps = score_snapshots(spark, base_dir).select(*SCORE_COLUMNS)
    return mark_latest_one(snaps, USER, "score_date", "score")


MARK_LATEST_SINGLE_SQL = """
SELECT snapshot_no, taken_at, user_id, score_date, score,
       CASE WHEN score_date IS NOT NULL AND row_number() OVER (
              PARTITION BY snapshot_no, user_id
              ORDER BY score_date DESC NULLS LAST, score DESC NULLS LAST) = 1
            THEN 'most_recent' ELSE '' END AS status
FROM score_snapshots"""


def latest_score_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single latest score row of each user in each dump."""
    snaps = score_snapshots(spark, base_dir).select(*USER, "score_date", "score")
    return latest_row(snaps, USER, "score_date", "score").select(
        *USER, "score_date", "score"
    )


LATEST_SCORE_PER_USER_SQL = """
SELECT snapshot_no, user_id, score_date, score FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_no, user_id
             ORDER BY score_date DESC NULLS LAST, score DESC NULLS LAST) AS rn
  FROM score_snapshots WHERE score_date IS NOT NULL
) WHERE rn = 1"""


def dump_changes(snaps: DataFrame) -> DataFrame:
    """Change set of every dump against the one before it.

    Columns: ``new_snapshot_no``, ``user_id``, ``score_date``, ``score``,
    ``status``; distinct rows.
    """
    steps = snapshot_steps(snaps, "snapshot_no")
    # One row per dump, so broadcasting is safe.
    rows = snaps.join(F.broadcast(steps), F.col("snapshot_no") == F.col("_new_no")).select(
        "user_id", "score_date", "score", F.explode("_steps").alias("_step")
    )
    rows = rows.select(
        F.col("_step.into").alias("new_snapshot_no"), "user_id", "score_date", "score", "_step.is_old"
    )
    return label_changes(rows, DIFF_KEYS, "score", "is_old").select(*DIFF_KEYS, "score", "status")


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, updated and deleted score rows between each dump and the next."""
    return dump_changes(score_snapshots(spark, base_dir))


SNAPSHOT_DIFF_SQL = """
WITH nums AS (SELECT DISTINCT snapshot_no FROM score_snapshots),
pairs AS (SELECT snapshot_no AS new_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS old_no FROM nums),
o AS (SELECT p.new_no, s.user_id, s.score_date, s.score
      FROM score_snapshots s JOIN pairs p ON s.snapshot_no = p.old_no),
n AS (SELECT p.new_no, s.user_id, s.score_date, s.score
      FROM score_snapshots s JOIN pairs p ON s.snapshot_no = p.new_no WHERE p.old_no IS NOT NULL),
j AS (
  SELECT coalesce(o.new_no, n.new_no) AS new_snapshot_no,
         CASE WHEN o.new_no IS NOT NULL THEN o.user_id ELSE n.user_id END AS user_id,
         CASE WHEN o.new_no IS NOT NULL THEN o.score_date ELSE n.score_date END AS score_date,
         o.new_no IS NOT NULL AS o_present, o.score AS o, n.new_no IS NOT NULL AS n_present, n.score AS n
  FROM o FULL OUTER JOIN n
    ON o.new_no = n.new_no AND o.user_id = n.user_id AND o.score_date = n.score_date
),
lab AS (
  SELECT new_snapshot_no, user_id, score_date, coalesce(n, o) AS score,
         CASE WHEN NOT o_present OR o IS NULL THEN 'inserted'
              WHEN n_present AND n IS NOT NULL AND o <> n THEN 'updated'
              WHEN NOT n_present OR n IS NULL THEN 'deleted' END AS status
  FROM j
)
SELECT DISTINCT new_snapshot_no, user_id, score_date, score, status FROM lab WHERE status IS NOT NULL"""


def snapshot_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of inserted, updated and deleted rows per dump."""
    return (
        dump_changes(score_snapshots(spark, base_dir))
        .groupBy("new_snapshot_no", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


SNAPSHOT_CHANGE_COUNTS_SQL = (
    SNAPSHOT_DIFF_SQL.replace(
        "SELECT DISTINCT new_snapshot_no, user_id, score_date, score, status FROM lab WHERE status IS NOT NULL",
        """, d AS (SELECT DISTINCT new_snapshot_no, user_id, score_date, score, status FROM lab
            WHERE status IS NOT NULL)
SELECT new_snapshot_no, status, count(*) AS rows FROM d GROUP BY ALL""",
    )
)


def score_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity history of distinct score rows across the dumps."""
    snaps = score_snapshots(spark, base_dir)
    return validity_history(snaps, "snapshot_no", ["user_id", "score_date", "score"]).select(
        "user_id", "score_date", "score", F.col("valid_from").cast("int"), F.col("valid_to").cast("int")
    )


SCORE_HISTORY_SCD2_SQL = """
WITH nums AS (SELECT snapshot_no AS no, row_number() OVER (ORDER BY snapshot_no) AS pos,
                     lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_no
              FROM (SELECT DISTINCT snapshot_no FROM score_snapshots)),
p AS (SELECT DISTINCT user_id, score_date, score, snapshot_no FROM score_snapshots),
q AS (SELECT p.*, nums.pos, nums.next_no,
             nums.pos - row_number() OVER (PARTITION BY user_id, score_date, score ORDER BY nums.pos) AS isl
      FROM p JOIN nums ON p.snapshot_no = nums.no)
SELECT user_id, score_date, score, CAST(min(snapshot_no) AS INTEGER) AS valid_from,
       CAST(arg_max_null(next_no, pos) AS INTEGER) AS valid_to
FROM q GROUP BY user_id, score_date, score, isl"""


def score_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the dumps after the first in which any of the user's score rows
    came or went; 0 for users whose rows never change."""
    snaps = score_snapshots(spark, base_dir)
    history = validity_history(snaps, "snapshot_no", ["user_id", "score_date", "score"])
    # One number, read from the table's statistics.
    first = snaps.agg(F.min("snapshot_no")).first()[0]
    changes = history.select("user_id", F.explode(F.array("valid_from", "valid_to")).alias("_no"))
    return changes.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("_no") > F.lit(first), F.col("_no"))).alias("changed_dumps")
    )


SCORE_VOLATILITY_SQL = """
WITH nums AS (SELECT snapshot_no AS no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS before
              FROM (SELECT DISTINCT snapshot_no FROM score_snapshots)),
states AS (
  SELECT snapshot_no, user_id,
         list_sort(list(DISTINCT concat_ws('|', coalesce(CAST(score_date AS VARCHAR), 'none'),
                                           coalesce(CAST(score AS VARCHAR), 'none')))) AS state
  FROM score_snapshots GROUP BY snapshot_no, user_id
),
users AS (SELECT DISTINCT user_id FROM score_snapshots)
SELECT u.user_id, count(*) FILTER (WHERE n.before IS NOT NULL AND a.state IS DISTINCT FROM b.state)
         AS changed_dumps
FROM users u CROSS JOIN nums n
LEFT JOIN states a ON a.snapshot_no = n.no AND a.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN states b ON b.snapshot_no = n.before AND b.user_id IS NOT DISTINCT FROM u.user_id
GROUP BY u.user_id"""
