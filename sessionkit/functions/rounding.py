"""Exact decimal rounding of means.

``round(avg(x), 2)`` rounds a binary double and can land on the wrong side of
a tie. These helpers round the exact fraction ``total / count`` half up in
integer arithmetic and only then convert to ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``digits`` decimals."""
    scale = 10**digits
    num = total.cast("decimal(38,0)") * F.lit(2 * scale)
    den = count.cast("decimal(38,0)") * F.lit(2)
    # (2*scale*total + count) div (2*count) for non-negative totals; mirrored for
    # negative ones so that halves round away from zero. Whole-number division
    # never rounds the quotient first, however large the count.
    half_up = F.call_function("div", F.abs(num) + count, den)
    q = F.when(total >= 0, half_up).otherwise(-half_up)
    return F.when(count > 0, q.cast("double") / F.lit(float(scale)))
