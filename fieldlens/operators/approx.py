"""Approximate coverage and profiles for very large call and sales tables.

Exact distinct counts shuffle every (customer) key, and exact medians gather
every customer's value in one aggregation buffer. These variants keep a
fixed-size sketch per task instead: HyperLogLog for distinct customers and
Greenwald-Khanna quantile summaries for medians, merged on the way to the
final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.activity import coverage_pct
from fieldlens.operators.effectiveness import classify_customers

# Buckets of the distinct-count sketch, as a power of two: 2^16 buckets give a relative
# standard error of about 0.4%, so a 2% error is about five standard errors away.
SKETCH_LG_K = 16

# Rank accuracy of the median summaries: the returned value's rank lies within
# row_count / MEDIAN_ACCURACY of the middle rank.
MEDIAN_ACCURACY = 10_000


def approx_call_coverage(calls: DataFrame, sales_all: DataFrame) -> DataFrame:
    """Exact call count; distinct called and sales customers estimated with HyperLogLog sketches.

    The sketches (Apache DataSketches HLL) have a fixed size per task and merge
    across partitions, so no customer key is shuffled.
    """
    tagged = calls.select(
        F.lit(True).alias("is_call"),
        F.col("customer").alias("call_customer"),
        F.lit(None).cast("string").alias("sales_customer"),
    ).unionByName(
        sales_all.select(
            F.lit(False).alias("is_call"),
            F.lit(None).cast("string").alias("call_customer"),
            F.col("customer").alias("sales_customer"),
        )
    )
    counts = tagged.agg(
        F.count_if(F.col("is_call")).alias("calls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("call_customer", SKETCH_LG_K)).alias("called_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sales_customer", SKETCH_LG_K)).alias("customers"),
    )
    return counts.select("calls", "called_customers", "customers", coverage_pct("called_customers", "customers"))


def approx_medians(roi: DataFrame, *group: str) -> DataFrame:
    """Observed values near the middle rank of calls and net sales, per ``group``."""
    return roi.groupBy(*group).agg(
        F.percentile_approx(F.col("calls").cast("double"), 0.5, MEDIAN_ACCURACY).alias("median_calls"),
        F.percentile_approx("net_sales", 0.5, MEDIAN_ACCURACY).alias("median_sales"),
    )


def approx_customer_profiles(roi: DataFrame) -> DataFrame:
    """``customer_profiles`` against approximate medians.

    A profile can differ from the exact one only for customers whose calls or
    net sales lie between the exact and the approximate median.
    """
    return classify_customers(roi, approx_medians(roi))
