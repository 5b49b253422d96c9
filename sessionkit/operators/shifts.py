"""Times at which the level of a series of counts shifts."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: By chance, sums of a steady series stray this many deviations in one of 20 cases.
LEAST_STRAY = Fraction("1.36")


def level_shifts(counts: np.ndarray, least_stray: Fraction = LEAST_STRAY) -> list[tuple[int, float, float]]:
    """``(first place of the new level, mean before, mean after)`` of each shift, in order.

    The running sum of a stretch is compared with that of a steady series. Where it
    strays most, and by more than ``least_stray`` standard deviations times the root
    of the length, the stretch is cut, and both parts are searched likewise. Sums are
    whole numbers, so equal strays are told apart from nearly equal ones, and the
    earliest counts. Means are those of the final stretches on both sides.
    """
    counts = np.asarray(counts, np.int64)
    cuts, waiting = {0, len(counts)}, [(0, len(counts))]
    while waiting:
        start, end = waiting.pop()
        part, n = counts[start:end], end - start
        if n < 2:
            continue
        total = int(part.sum())
        stray = np.abs(n * np.cumsum(part)[:-1] - total * np.arange(1, n))
        most = int(stray.argmax())
        # All multiplied by n and squared: stray > least_stray * deviation * sqrt(n).
        spread = n * sum(int(x) ** 2 for x in part) - total**2
        if int(stray[most]) ** 2 > least_stray**2 * n * spread:
            cut = start + most + 1
            cuts.add(cut)
            waiting += [(start, cut), (cut, end)]
    ends = sorted(cuts)
    means = [int(counts[a:b].sum()) / (b - a) for a, b in zip(ends, ends[1:], strict=False)]
    return list(zip(ends[1:-1], means, means[1:], strict=False))


def hourly_level_shifts(df: DataFrame, group: str, ts: str, least_stray: Fraction = LEAST_STRAY) -> DataFrame:
    """Shifts in the number of rows per clock hour of each group.

    Columns: ``group``, ``changed_at`` (the first hour of the new level),
    ``mean_before`` and ``mean_after``. A group's series runs from its first to its
    last hour with a row, with 0 for hours without. Null is a group of its own; rows
    without a time don't count.

    Rows are counted by hour before anything else, so a group's series, which one
    task searches, is as long as the calendar and not as the table.
    """
    hours = df.where(F.col(ts).isNotNull()).groupBy(group, F.date_trunc("hour", ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    schema = T.StructType(
        [df.schema[group], T.StructField("changed_at", T.TimestampNTZType())]
        + [T.StructField(c, T.DoubleType()) for c in ("mean_before", "mean_after")]
    )
    return hours.groupBy(group).applyInPandas(_search(group, least_stray), schema)


def _search(group: str, least_stray: Fraction) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(hours: pd.DataFrame) -> pd.DataFrame:
        begin = hours["hour"].min()
        places = ((hours["hour"] - begin) // pd.Timedelta(hours=1)).to_numpy()
        counts = np.zeros(places.max() + 1, np.int64)
        counts[places] = hours["rows"]
        found = [
            (hours[group].iloc[0], begin + pd.Timedelta(hours=int(at)), before, after)
            for at, before, after in level_shifts(counts, least_stray)
        ]
        return pd.DataFrame(found, columns=[group, "changed_at", "mean_before", "mean_after"])

    return search
