"""Sets that overlap, and items that occur together in many sets."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.config import run_folder
from sessionkit.operators.ordering import rows_before
from sessionkit.sources.tables import write_table

#: Members of a set that are put in order together.
_BUCKETS = 64


def overlapping_sets(members: DataFrame, set_col: str, member: str, least: float = 0.5) -> DataFrame:
    """Pairs of sets that share at least ``least`` of the smaller one's members.

    ``members`` has a row for each set and member; rows with a null and repeated
    rows don't count. Columns: ``a`` and ``b`` (``a`` is the smaller value),
    ``size_a``, ``size_b``, ``shared``.

    With members in one common order, the rarest first, two such sets share one
    of the smaller set's first members: leaving out all of those leaves too few.
    So only these look for partners, and a member of very many sets is hardly ever
    among them. What they find is counted exactly. The common order is built from
    buckets, so no large set is sorted in one task. Members are never broadcast, as
    their number grows without bound.
    """
    spark = members.sparkSession
    rows = members.select(F.col(set_col).alias("a"), F.col(member).alias("m")).dropna().distinct()
    sizes = rows.groupBy("a").agg(F.count(F.lit(1)).alias("size"))
    spread = rows.groupBy("m").agg(F.count(F.lit(1)).alias("sets"))
    known = write_table(rows.join(sizes, "a").join(spread.hint("merge"), "m"), run_folder(spark, "set_members"))

    bucket = F.pmod(F.xxhash64("m"), F.lit(_BUCKETS))
    order = [(["a", "sets", "bucket"], ["m"]), (["a", "sets"], ["bucket"]), (["a"], ["sets"])]
    placed = rows_before(known.withColumn("bucket", bucket), order)
    # Whole numbers, as 0.2 * 15 must not need 4 members.
    needed = F.ceil(F.col("size") * F.lit(f"{least:.6f}").cast("decimal(8,6)"))
    first = placed.where(F.col("_before") <= F.col("size") - needed).select("a", "size", "m")
    others = known.select(F.col("a").alias("b"), F.col("size").alias("size_b"), "m")
    # Of two sets of one size either finds the other.
    candidates = (
        first.join(others.hint("merge"), "m").where("a != b AND size <= size_b").select("a", "b", "size", "size_b").distinct()
    )
    shared = (
        candidates.join(known.select("a", "m").hint("merge"), "a")
        .join(known.select(F.col("a").alias("b"), "m").hint("merge"), ["b", "m"])
        .groupBy("a", "b", "size", "size_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= needed)
    )
    swapped = F.col("a") > F.col("b")
    return shared.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.when(swapped, F.col("size_b")).otherwise(F.col("size")).alias("size_a"),
        F.when(swapped, F.col("size")).otherwise(F.col("size_b")).alias("size_b"),
        "shared",
    ).distinct()


def frequent_sets(members: DataFrame, basket: str, item: str, least_share: float, least_count: int = 2) -> DataFrame:
    """All sets of two or more items that lie together in enough baskets.

    ``members`` has a row for each basket and item (a string); rows with a null
    and repeated rows don't count. Enough is ``least_share`` of all baskets and at
    least ``least_count``. Columns: ``items`` (ascending), ``baskets`` and
    ``share``.

    Items that are too rare alone are dropped first, so a basket is no longer than
    the list of frequent items.
    """
    spark = members.sparkSession
    rows = members.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    rows = write_table(rows, run_folder(spark, "baskets"))
    total = rows.select("basket").distinct().count()
    least = max(least_count, ceil(round(least_share * total, 6)))
    frequent = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    baskets = (
        rows.join(frequent.select("item"), "item", "left_semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .where(F.size("items") > 1)
    )
    baskets = write_table(baskets.select("items"), run_folder(spark, "frequent_items"))
    # The share is taken of these baskets; half a basket less keeps rounding from raising the bar.
    share = min(1.0, (least - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("baskets"), (F.col("freq") / max(1, total)).alias("share")
    )
