"""Exact medians without gathering every value in one task.

Spark's ``median`` keeps one entry per distinct value in a single final
aggregation buffer, so its memory grows with the number of customers. Here the
median is selected in three distributed steps:

1. a quantile sketch (``percentile_approx``, fixed memory per task) brackets the
   middle ranks between two observed values ``lo`` and ``hi``, using a margin
   far wider than the sketch's rank error;
2. rows above ``hi`` are dropped and rows below ``lo`` fall into one bucket that
   is only counted, while rows inside ``[lo, hi]`` become (value, count) pairs,
   a set bounded by the margin;
3. a window over those few pairs finds the two middle values.

Several columns share one pass: they are stacked into (column, value) rows and
the median is taken per (group, column). The result equals the exact median
(mean of the two middle values for an even count). Should the bracket ever
miss the middle ranks, the query fails rather than returning a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy (rank error about count / SKETCH_ACCURACY) and the bracket's
# half-width in quantile units, a hundred times that error.
SKETCH_ACCURACY = 100_000
BRACKET = 0.001


def exact_medians(df: DataFrame, columns: dict[str, Column], *group: str) -> DataFrame:
    """One row per ``group`` (exactly one row without a group) holding the median of each
    of ``columns``, named by its key; null where there is no value."""
    entries = [
        F.struct(F.lit(name).alias("_which"), value.cast("double").alias("_x")) for name, value in columns.items()
    ]
    stacked = df.select(*group, F.explode(F.array(*entries)).alias("_e")).select(*group, "_e._which", "_e._x")
    keys = [*group, "_which"]
    rows = stacked.where(F.col("_x").isNotNull())

    bounds = F.percentile_approx("_x", [0.5 - BRACKET, 0.5 + BRACKET], SKETCH_ACCURACY)
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), bounds.alias("_b")).select(
        *keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")
    )
    # Without a group, stats has one row per column: a proven bound, so broadcast it.
    tagged = rows.join(stats if group else F.broadcast(stats), keys)
    bucket = F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))
    counted = (
        tagged.where(F.col("_x") <= F.col("_hi"))
        .groupBy(*keys, bucket.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    )
    # The null bucket (rows below the bracket) sorts first, so each value's first
    # rank is the count of every row before it.
    running = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.select(*keys, "_v", "_c", "_n", (F.sum("_c").over(running) - F.col("_c")).alias("_first"))
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("_first") <= k) & (k < F.col("_first") + F.col("_c")), F.col("_v")))

    picked = ranked.where(F.col("_v").isNotNull()).groupBy(*keys).agg(at(k1).alias("_v1"), at(k2).alias("_v2"))
    found = F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    median = F.when(found, F.col("_v1") + (F.col("_v2") - F.col("_v1")) * F.lit(0.5)).otherwise(
        F.raise_error(F.lit("median bracket missed the middle ranks")).cast("double")
    )
    per_column = stats.select(*keys).join(picked, keys, "left").select(*keys, median.alias("_m"))
    return per_column.groupBy(*group).agg(
        *[F.max(F.when(F.col("_which") == F.lit(name), F.col("_m"))).alias(name) for name in columns]
    )


def exact_median(df: DataFrame, value: Column, name: str, *group: str) -> DataFrame:
    """The median of one column: ``group..., name``, one row per group."""
    return exact_medians(df, {name: value}, *group)
