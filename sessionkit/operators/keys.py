"""Joins on keys where NULL matches NULL.

Clickstream keys such as ``(category, user_id)`` may be NULL, and a NULL key
is a group of its own. Equi-joins on such keys use ``<=>`` so Spark still
plans them as hash or sort-merge joins on the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``on`` with NULL equal to NULL, keeping one copy of each key column.

    For outer joins the key columns are coalesced from both sides.
    """
    suffix = "__r"
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, c + suffix)
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(c + suffix))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        return joined
    if how in ("inner", "left", "left_outer", "leftouter"):
        return joined.drop(*[c + suffix for c in on])
    if how in ("right", "right_outer", "rightouter"):
        out = joined
        for c in on:
            out = out.withColumn(c, F.col(c + suffix))
        return out.drop(*[c + suffix for c in on])
    out = joined
    for c in on:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(c + suffix)))
    return out.drop(*[c + suffix for c in on])
