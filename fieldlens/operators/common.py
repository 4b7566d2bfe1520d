"""Building blocks shared by the report operators.

Conventions used across the package:

* Amounts are summed as exact decimals, so a total does not depend on how rows
  are split into partitions, and are cast to double only when returned or
  divided. A sum over no values is 0, as on the dashboard, not null.
* Grouped results never contain a null key: a null customer, product or city is
  kept in table totals but forms no group of its own.
* Picks and top-N lists order by the metric descending, then by the key
  ascending (Unicode code point order, which is Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.rounding import round1


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum of the non-null values, 0 when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,4)"))


def as_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def top_n(df: DataFrame, metric: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``metric``, ties to the smallest ``key``, ranked from 1.

    Spark plans ``orderBy().limit()`` as a distributed top-k (each partition
    keeps its own best ``n``), so only ``n`` rows per partition meet in the final
    task; the rank window then runs over at most ``n`` rows.
    """
    order = [F.col(metric).desc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in df.columns])


def pick_best(df: DataFrame, metric: str, key: str) -> DataFrame:
    """The single row with the largest non-null ``metric``, ties to the smallest ``key``."""
    return df.where(F.col(metric).isNotNull()).orderBy(F.col(metric).desc(), F.col(key).asc()).limit(1)


def frequency_with_share(df: DataFrame, key: str, count_name: str = "calls") -> DataFrame:
    """Row count per non-null ``key`` and its share of all counted rows, ``round1`` percent.

    The share's denominator sums the grouped result (one row per key), so the
    unpartitioned window runs over the distinct keys only, never over raw rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return with_share(counts, count_name)


def with_share(counts: DataFrame, count_name: str) -> DataFrame:
    """Add ``share_pct = round1(count / total * 100)`` over a small grouped result."""
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("share_pct", round1(F.col(count_name) / total * F.lit(100.0)))
