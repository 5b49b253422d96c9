"""Snapshot operators: latest-record marking, snapshot diff, validity history.

Keys may repeat (several rows per key) and one key may hold a large share of
the rows (a shared test account). Operators therefore aggregate per key with
partial aggregation and join the small result back, instead of running a
window over all of a key's rows, and never pair rows within a key: the diff
is derived from per-key value summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.operators.keys import join_null_safe

MOST_RECENT = "most_recent"
# Copies of one row that are expanded from one array.
_COPIES_PER_STEP = 100_000


def mark_latest(
    df: DataFrame, keys: Sequence[str], order_by: str, status: str = "status"
) -> DataFrame:
    """Keep every row; ``status`` is 'most_recent' on every row whose
    ``order_by`` is not NULL and equals the key's greatest, else ''.

    NULL key values form a key of their own. The greatest value per key is a
    partial aggregation joined back on the key, so a key holding many rows
    (or many copies of one row) is split by AQE on the row side.
    """
    keys = list(keys)
    latest = df.groupBy(*keys).agg(F.max(order_by).alias("_latest"))
    joined = join_null_safe(df, latest, keys)
    flag = F.col(order_by).isNotNull() & (F.col(order_by) == F.col("_latest"))
    return joined.select(
        *df.columns, F.when(flag, F.lit(MOST_RECENT)).otherwise(F.lit("")).alias(status)
    )


def mark_latest_one(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreak: str,
    status: str = "status",
) -> DataFrame:
    """Keep every row and mark exactly one row per key 'most_recent': the
    greatest ``order_by``, then the greatest ``tiebreak`` (NULL lowest).
    Rows still tied are identical, so which copy is marked does not matter.
    Keys whose ``order_by`` is always NULL get no mark; every other row gets ''.

    The winning content of each key joins back on all columns, so the result
    does not depend on how rows are partitioned. Its copies are counted, and
    the counts expanded in bounded steps, one copy marked.
    """
    best = latest_row(df, keys, order_by, tiebreak).withColumn("_wins", F.lit(True))
    rows = join_null_safe(df, best.select(*df.columns, "_wins"), df.columns, "left")
    others = rows.where(F.col("_wins").isNull()).select(*df.columns, F.lit("").alias(status))
    counted = rows.where("_wins").groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    steps = F.sequence(F.lit(1).cast("long"), F.col("_copies"), F.lit(_COPIES_PER_STEP))
    last = F.least(F.col("_first") + (_COPIES_PER_STEP - 1), F.col("_copies"))
    copies = (
        counted.withColumn("_first", F.explode(steps))
        .withColumn("_copy", F.explode(F.sequence(F.col("_first"), last)))
        .select(
            *df.columns,
            F.when(F.col("_copy") == 1, F.lit(MOST_RECENT)).otherwise(F.lit("")).alias(status),
        )
    )
    return others.unionByName(copies)


def latest_row(
    df: DataFrame, keys: Sequence[str], order_by: str, tiebreak: str
) -> DataFrame:
    """The row with greatest ``order_by``, then greatest ``tiebreak`` (NULL
    lowest), of each key that has a non-NULL ``order_by``.

    A plain aggregation: struct ordering compares fields left to right with
    NULL lowest, and partial aggregation runs before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        F.col(order_by).alias("_o"),
        F.col(tiebreak).alias("_b"),
        *[F.col(c) for c in others],
    )
    best = df.where(F.col(order_by).isNotNull()).groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best." + c).alias(c) for c in others])


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    value: str,
    status: str = "status",
) -> DataFrame:
    """Label value changes between two snapshots.

    Rows pair many-to-many on equal keys; a NULL in any key column never
    matches; unmatched rows pair with an absent row. For a pair with old value
    ``o`` and new value ``n``: ``o`` NULL or absent gives 'inserted'; both
    present and different give 'updated'; ``o`` present and ``n`` NULL or
    absent give 'deleted'; equal values drop the pair. The value returned is
    ``n`` when not NULL, else ``o``. Result rows are distinct: ``keys``,
    ``value`` and ``status``.
    """
    rows = old.select(*keys, value, F.lit(True).alias("_is_old")).unionByName(
        new.select(*keys, value, F.lit(False).alias("_is_old"))
    )
    return label_changes(rows, keys, value, "_is_old", status)


def label_changes(
    rows: DataFrame, keys: Sequence[str], value: str, is_old: str, status: str = "status"
) -> DataFrame:
    """:func:`snapshot_diff` of the rows where ``is_old`` is true and those where it is false.

    The pairs are never built. A key's results only depend on its distinct
    values on each side: whether a side has rows or a NULL value, how many
    distinct non-NULL values it has, and the value when there is only one. So
    rows collapse to distinct values, and a window over each key's values, never
    more than the values there are, labels them.
    """
    keys = list(keys)
    sides = rows.groupBy(*keys, value).agg(
        F.max(is_old).alias("_old"), F.max(~F.col(is_old)).alias("_new")
    )
    v, old, new = F.col(value), F.col("_old"), F.col("_new")
    key = Window.partitionBy(*keys)
    sides = sides.select(
        "*",
        F.max(old).over(key).alias("_any_old"),
        F.max(new).over(key).alias("_any_new"),
        F.max(old & v.isNull()).over(key).alias("_null_old"),
        F.max(new & v.isNull()).over(key).alias("_null_new"),
        F.count_if(old & v.isNotNull()).over(key).alias("_old_values"),
    )
    # A row with a NULL key column meets no row of the other side.
    matches = keys_not_null(keys)
    meets_old, meets_new = matches & F.col("_any_old"), matches & F.col("_any_new")
    # Non-NULL old values other than this one.
    others = F.col("_old_values") - (old & v.isNotNull()).cast("int")
    inserted = (new & (~meets_old | F.col("_null_old"))) | (old & v.isNull() & ~meets_new)
    updated = new & v.isNotNull() & meets_old & (others > 0)
    deleted = old & v.isNotNull() & (~meets_new | F.col("_null_new"))
    labels = F.array(
        F.when(inserted, F.lit("inserted")),
        F.when(updated, F.lit("updated")),
        F.when(deleted, F.lit("deleted")),
    )
    return sides.select(*keys, value, F.explode(F.array_compact(labels)).alias(status))


def snapshot_steps(snapshots: DataFrame, number: str) -> DataFrame:
    """One row per snapshot number, in ``_new_no``, and the comparisons it takes part in.

    ``_steps`` is an array of ``into`` (the newer number of a pair of consecutive
    snapshots) and ``is_old``. Built from the distinct numbers only, so it is as
    small as the number of snapshots.
    """
    w = Window.orderBy("_new_no")
    as_new = F.when(F.lag("_new_no").over(w).isNotNull(), F.struct(F.col("_new_no").alias("into"), F.lit(False).alias("is_old")))
    following = F.lead("_new_no").over(w)
    as_old = F.when(following.isNotNull(), F.struct(following.alias("into"), F.lit(True).alias("is_old")))
    numbers = snapshots.select(F.col(number).alias("_new_no")).distinct()
    return numbers.select("_new_no", F.array_compact(F.array(as_new, as_old)).alias("_steps"))


def validity_history(
    snapshots: DataFrame, number: str, row_cols: Sequence[str]
) -> DataFrame:
    """One row per maximal run of consecutive snapshots in which a distinct row
    (``row_cols``, NULLs as values) is present: ``valid_from`` is the run's
    first snapshot number, ``valid_to`` the number of the snapshot after its
    last, or NULL when the run reaches the latest snapshot.
    """
    row_cols = list(row_cols)
    nums = snapshots.select(F.col(number).alias("_no")).distinct()
    ordw = Window.orderBy("_no")
    # One row per snapshot: its position and the next number. Safe to broadcast.
    nums = nums.withColumn("_pos", F.row_number().over(ordw)).withColumn(
        "_next_no", F.lead("_no").over(ordw)
    )
    present = snapshots.select(*row_cols, F.col(number).alias("_no")).distinct()
    present = present.join(F.broadcast(nums), "_no")
    w = Window.partitionBy(*row_cols).orderBy("_pos")
    islands = present.withColumn("_island", F.col("_pos") - F.row_number().over(w))
    runs = islands.groupBy(*row_cols, "_island").agg(
        F.min("_no").alias("valid_from"),
        F.max_by("_next_no", F.col("_pos")).alias("valid_to"),
    )
    return runs.select(*row_cols, "valid_from", "valid_to")


def keys_not_null(keys: Sequence[str]) -> Column:
    """True where every key column is non-NULL."""
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return cond

