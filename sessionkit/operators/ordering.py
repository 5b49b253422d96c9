"""Table-wide order without one big partition.

A window with an ORDER BY but no PARTITION BY moves every row into a single
task. The helpers here give the same answers with a plan in levels: rows are
split into small blocks that are contiguous in the order, each block is
handled by an ordinary partitioned window, and only one row per block (then
per day) is carried across blocks. The day table is bounded
by the number of calendar days the data spans, so broadcasting it is safe at
any data volume. Row numbers come from ranges of the order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.config import run_folder
from sessionkit.operators.keys import join_null_safe
from sessionkit.sources.tables import write_table

SECONDS_PER_DAY = 86_400

SERIES = "_series"  # the key columns in one value, in which NULL equals NULL
DAY = "_day"  # days since 1970

ROWS_PER_PARTITION = 500_000


def partitions_for(df: DataFrame) -> int | None:
    """How many partitions hold half a million rows of ``df`` each; None where the
    session's own number of shuffle partitions is as high."""
    needed = -(-df.count() // ROWS_PER_PARTITION)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def in_days(
    df: DataFrame, keys: Sequence[str], second: str, keep: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Put the key columns into ``_series`` and add the ``_day`` of ``second``, which is never null.

    Key columns stay as columns only if ``keep`` names them. Windows, groups and
    joins on both new columns share one shuffle, in which a hot key is spread
    over its days. ``partitions`` is their number in that shuffle, if not the session's.
    """
    kept = [c for c in df.columns if c not in keys or c in keep]
    # A day that can't be null needs no filter before a join on it, which one use of
    # the rows would have and another not, so that they could not share a shuffle.
    day = F.coalesce(F.floor(F.col(second) / SECONDS_PER_DAY), F.lit(0).cast("long"))
    rows = df.select(*kept, F.struct(*keys).alias(SERIES), day.alias(DAY))
    return rows.repartition(partitions, SERIES, DAY) if partitions else rows


def shared_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with a condition that always holds and reads all ``columns``.

    A table that is used twice below windows is shuffled twice if the two uses
    need different columns. With this, both need the same and share one shuffle.
    """
    return df.where(F.xxhash64(*columns) >= F.lit(-(1 << 63)))


def _previous(
    items: DataFrame, order: Sequence[str], levels: Sequence[Sequence[str]], values: Sequence[str], prefix: str
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: its value on the item just before in ``order``.

    ``levels[0]`` partitions the items into blocks contiguous in the order;
    each coarser level groups the blocks of the one before, and the last level
    is empty (one partition over the coarsest groups). Within a block a
    window gives the previous value; the first item of a block takes the last
    value of the block before, found the same way one level up.
    """
    part = list(levels[0])
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    columns = items.columns
    items = items.withColumns({prefix + v: F.lag(v).over(w) for v in values})
    if not part:
        return items
    items = items.withColumn("_first", F.row_number().over(w) == 1).withColumn(
        "_last", F.lead(F.lit(1)).over(w).isNull()
    )
    items = shared_columns(items, columns)
    coarser = [c for level in levels[1:] for c in level]
    group_cols = list(dict.fromkeys([*part, *coarser]))
    # The last item of each block carries the block's value to the next one.
    groups = items.where(F.col("_last")).select(*group_cols, *values)
    groups = _previous(groups, part, levels[1:], values, prefix)
    carry = groups.select(*part, *[F.col(prefix + v).alias(f"_carried_{v}") for v in values])
    if len(levels) == 2:
        # The coarsest groups are calendar days: bounded, safe to broadcast.
        carry = F.broadcast(carry)
    out = items.join(carry, part)
    prev = {prefix + v: F.when(F.col("_first"), F.col(f"_carried_{v}")).otherwise(F.col(prefix + v)) for v in values}
    return out.withColumns(prev).drop("_first", "_last", *[f"_carried_{v}" for v in values])


def previous_in_order(
    df: DataFrame,
    t: str,
    tiebreak: str,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the row just
    before in the order ``(t, tiebreak)`` over the whole table.

    ``t`` is a whole-seconds ``long``. Rows equal in ``(t, tiebreak)`` must be
    identical in ``values`` (copies); then their relative order does not
    matter. The first row of the table gets NULLs.

    Levels: rows of one minute, minutes per day, then days. A window never
    holds more than a minute of rows, the minutes of a day, or the days of the
    calendar, and rows are shuffled once.
    """
    rows = (
        df.withColumn("_min", F.floor(F.col(t) / 60))
        .withColumn("_day", F.floor(F.col(t) / SECONDS_PER_DAY))
        .where("_min IS NOT NULL AND _day IS NOT NULL")
    )
    levels = [["_min"], ["_day"], []]
    return _previous(rows, [t, tiebreak], levels, list(values), prefix).drop("_min", "_day")


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... n over the whole table in ascending ``order``
    (NULLs first). The order must be total, or ties get an arbitrary order.

    Rows are sorted by ranges of the order, which split wherever many rows lie
    close together, and written with their place in their range. Only the number
    of rows of each range, one row per task, crosses ranges.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id counts a task's rows from 0 in its low 33 bits; the task is above them.
    placed = (
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright("_id", 33))
        .withColumn("_place", F.col("_id").bitwiseAND((1 << 33) - 1) + 1)
        .drop("_id")
    )
    placed = write_table(placed, run_folder(spark, "numbered_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    out = placed.join(F.broadcast(tasks), "_task")
    return out.withColumn(name, F.col("_before") + F.col("_place")).drop("_task", "_place", "_before")


def dense_rank_seconds(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name``: the dense rank from 1 of the whole-seconds column ``col``
    among all rows of the table.

    The seconds in use are kept as the bits of one number per minute. A rank is
    the count of bits in earlier minutes and in the minute up to the second, so
    the rows themselves never move, however many share a second.
    """
    minute = F.floor(F.col(col) / 60)
    bit = f"shiftleft(1L, cast(pmod(`{col}`, 60) as int))"
    minutes = df.where(F.col(col).isNotNull()).groupBy(minute.alias("_minute")).agg(F.expr(f"bit_or({bit})").alias("_used"))
    minutes = minutes.withColumn("_day", F.floor(F.col("_minute") / 1440)).withColumn("_n", F.bit_count("_used"))
    earlier = (Window.unboundedPreceding, -1)
    in_day = F.sum("_n").over(Window.partitionBy("_day").orderBy("_minute").rowsBetween(*earlier))
    days = minutes.groupBy("_day").agg(F.sum("_n").alias("_n"))
    before_day = F.sum("_n").over(Window.orderBy("_day").rowsBetween(*earlier))
    days = days.select("_day", F.coalesce(before_day, F.lit(0)).alias("_before_day"))
    # At most one row per day and per minute of the calendar, safe to broadcast.
    ranked = minutes.withColumn("_in_day", F.coalesce(in_day, F.lit(0))).join(F.broadcast(days), "_day")
    ranked = ranked.select("_minute", "_used", (F.col("_before_day") + F.col("_in_day")).alias("_before"))
    up_to = F.expr(f"bit_count(_used & (2 * {bit} - 1))")
    out = df.join(F.broadcast(ranked), minute == F.col("_minute"), "left")
    return out.select(*df.columns, (F.col("_before") + up_to).alias(name))


def rows_before(
    items: DataFrame,
    levels: Sequence[tuple[Sequence[str], Sequence[str]]],
    size: str | None = None,
) -> DataFrame:
    """Add ``_before``: how many rows come before each row in a nested order.

    ``levels`` lists ``(partition, order)`` from the finest to the coarsest;
    each level's partition is the next level's partition plus its order
    columns. Rows are counted within the finest partition by a running sum,
    the partitions are summed into one row each and counted the same way one
    level up, and the offsets are added back with joins (NULL matching NULL).
    No window ever holds more than one partition of its level.
    """
    part, order = (list(x) for x in levels[0])
    if size is None:
        items = items.withColumn("_size", F.lit(1).cast("long"))
        size = "_size"
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    items = items.withColumn("_off", F.coalesce(F.sum(size).over(w), F.lit(0)).cast("long"))
    if len(levels) == 1:
        return items.withColumnRenamed("_off", "_before")
    groups = items.groupBy(*part).agg(F.sum(size).alias("_gsize"))
    groups = rows_before(groups, levels[1:], "_gsize").select(
        *part, F.col("_before").alias("_gbefore")
    )
    # There can be as many groups as rows: too many to broadcast.
    out = join_null_safe(items, groups.hint("merge"), part)
    return out.withColumn("_before", F.col("_off") + F.col("_gbefore")).drop("_off", "_gbefore")
