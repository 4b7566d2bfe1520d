"""Rounding that matches the dashboard's figures.

Every rounded figure is rounded half to even at N decimals on doubles: scale by
10^N, round to the nearest integer with ties to even, unscale. Adding 0.0 turns
a negative zero into 0, so -0.04 rounded to one decimal reads 0.0, not -0.0.

Spark's ``round`` rounds half up and ``bround`` on doubles works on the decimal
expansion of the binary value, so neither gives the same digits; ``rint`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round ``col`` (cast to double) half to even at ``digits`` decimals."""
    scale = float(10**digits)
    value = col.cast("double")
    if digits == 0:
        return F.rint(value) + F.lit(0.0)
    return F.rint(value * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round0(col: Column) -> Column:
    return round_half_even(col, 0)


def round1(col: Column) -> Column:
    return round_half_even(col, 1)


def round2(col: Column) -> Column:
    return round_half_even(col, 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` on doubles, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
