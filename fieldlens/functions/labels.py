"""Display labels for amounts and percentages, as column expressions.

All three round half to even before printing, so the digits shown are those of
the rounded figures used everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.functions.rounding import round0, round1


def format_amount(amount: Column) -> Column:
    """Compact euro label: ``1.2M€`` from a million, ``12K€`` from a thousand, else ``12€``.

    The unit is chosen on the unrounded amount, so 999,999 reads ``1000K€``.
    Negative amounts are never scaled (``-1500€``).
    """
    value = amount.cast("double")
    return (
        F.when(value >= 1e6, F.format_string("%.1fM€", round1(value / 1e6)))
        .when(value >= 1e3, F.format_string("%.0fK€", round0(value / 1e3)))
        .otherwise(F.format_string("%.0f€", round0(value)))
    )


def format_percent(pct: Column) -> Column:
    """Signed percentage with one decimal: ``+4.2%``, ``-75.0%``, ``+0.0%``."""
    return F.format_string("%+.1f%%", round1(pct))


def format_thousands(amount: Column) -> Column:
    """Amount in thousands of euros with one decimal: ``0.6K€``."""
    return F.format_string("%.1fK€", round1(amount.cast("double") / 1e3))


def format_euros(amount: Column) -> Column:
    """Whole euros: ``200€``."""
    return F.format_string("%.0f€", round0(amount))
