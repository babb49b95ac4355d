"""Exact percentages and ratios, rounded half away from zero.

Counts are integers, so the rounding is done in integer arithmetic:
``round(100*n/d, 2) = floor((20000*n + d) / (2*d)) / 100`` for n, d >= 0.  This avoids
both binary floating point and the intermediate rounding of decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact (``a - a mod b`` divides evenly)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def pct(n, d, decimals: int = 2) -> Column:
    """``100*n/d`` rounded half away from zero to ``decimals``; null when ``d`` is 0 or null."""
    return round_ratio(_c(n).cast("long") * F.lit(100), d, decimals)


def round_ratio(num, den, decimals: int = 1) -> Column:
    """``num/den`` rounded half away from zero to ``decimals`` as a double (num of any sign)."""
    num, den = _c(num).cast("long"), _c(den).cast("long")
    scale = 10 ** decimals
    mag = _int_div(F.abs(num) * F.lit(2 * scale) + den, F.lit(2) * den)
    val = (F.signum(num) * mag.cast("double")) / F.lit(float(scale))
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(val)
