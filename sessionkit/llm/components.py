"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.storage import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link ``(node, other)`` with the smallest ``other`` of its node."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``links`` has two columns of numbers, ``node`` and ``other``. Roots do not
    get a row. Each pass links every node's larger neighbours to its smallest
    one, then its smaller neighbours to the smallest of those, until only
    stars are left. The passes grow with the logarithm of the longest path;
    each ends in a written table, so lineage stays short. No node's neighbours
    are ever gathered.
    """
    links = stored(links.select("node", "other").where("node != other").distinct(), "components")
    while True:
        both = links.union(links.select("other", "node")).distinct()
        up = (
            _with_least(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct()
        )
        near = _with_least(up)
        down = (
            near.select("node", F.col("least").alias("other"))
            .union(near.where("other != least").select("other", "least"))
            .distinct()
        )
        links, before = stored(down, "components"), links
        if _fingerprint(links) == _fingerprint(before):
            return links.withColumnRenamed("other", "root")


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("node", "other")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFF))).first())
