"""Call activity report: volume, coverage, mix, durations and who gets called.

The activity report sets the (filtered) calls against the unfiltered sales
table: coverage and segment lookups always use every sales customer.

Calls and sales meet only through the customer name, compared as exact text.
Every join here first reduces each side to one row per customer (or per
customer and attribute), so a customer holding a large share of the lines or
calls turns into one row before any shuffle join; partial aggregation absorbs
the skew on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.rounding import ratio, round1
from fieldlens.operators.common import frequency_with_share, pick_best, top_n, with_share
from fieldlens.operators.sales import dense_month_grid

UNSEGMENTED = "unsegmented"


def call_coverage(calls: DataFrame, sales_all: DataFrame) -> DataFrame:
    """Calls, distinct called customers, distinct sales customers and coverage.

    ``coverage_pct = round1(called / customers * 100)``, 0 without customers.
    Called customers need not buy, so coverage can exceed 100. Both tables feed
    one aggregate over their union, so no join is needed.
    """
    no_name = F.lit(None).cast("string")
    tagged = calls.select(
        F.lit(True).alias("is_call"), F.col("customer").alias("call_customer"), no_name.alias("sales_customer")
    ).unionByName(
        sales_all.select(
            F.lit(False).alias("is_call"), no_name.alias("call_customer"), F.col("customer").alias("sales_customer")
        )
    )
    counts = tagged.agg(
        F.count_if(F.col("is_call")).alias("calls"),
        F.count_distinct("call_customer").alias("called_customers"),
        F.count_distinct("sales_customer").alias("customers"),
    )
    return counts.select("calls", "called_customers", "customers", coverage_pct("called_customers", "customers"))


def coverage_pct(called: str, customers: str):
    """``round1(called / customers * 100)`` as ``coverage_pct``, 0 when there are no customers."""
    return F.coalesce(round1(ratio(F.col(called), F.col(customers)) * F.lit(100.0)), F.lit(0.0)).alias(
        "coverage_pct"
    )


def call_duration(calls: DataFrame) -> DataFrame:
    """Total minutes (exact sum truncated) and mean minutes of calls with a known duration.

    Both are null when no duration is known; zero durations count as known.
    """
    return calls.agg(
        F.sum("duration").cast("long").alias("total_minutes"),
        ratio(F.sum("duration"), F.count("duration")).alias("mean_minutes"),
    )


def monthly_calls_by_type(calls: DataFrame) -> DataFrame:
    """Calls per observed month and call type, zero-filled.

    The month axis holds months of dated calls; the type axis every non-null
    type, dated or not, so a type seen only on undated calls gets zeros.
    """
    return dense_month_grid(calls, "call_type", "calls", F.count(F.lit(1)), F.lit(0).cast("long"))


def call_type_mix(calls: DataFrame) -> DataFrame:
    """Calls per non-null call type and its share of typed calls."""
    return frequency_with_share(calls, "call_type")


def call_status_mix(calls: DataFrame) -> DataFrame:
    """Calls per non-null status and its share of calls with a status."""
    return frequency_with_share(calls, "status")


def product_mentions(calls: DataFrame) -> DataFrame:
    """How often each product fills one of the three product slots.

    A product named in two slots of one call counts twice; names are exact
    text. Mentions add up to the number of filled slots.
    """
    slots = calls.select(F.explode(F.array("product_1", "product_2", "product_3")).alias("product"))
    return slots.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("mentions"))


def top_mentioned_product(calls: DataFrame) -> DataFrame:
    """The most presented product; no row when no slot is filled."""
    return pick_best(product_mentions(calls), "mentions", "product")


def calls_per_customer(calls: DataFrame) -> DataFrame:
    """Calls per customer name, the null name included as its own group."""
    return calls.groupBy("customer").agg(F.count(F.lit(1)).alias("calls"))


def top_customers_by_calls(calls: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-called customers, whether or not they buy: rank, customer, calls."""
    counted = calls_per_customer(calls).where(F.col("customer").isNotNull())
    return top_n(counted, "calls", "customer", n)


def _calls_by_attribute(call_counts: DataFrame, sales_all: DataFrame, attribute: str) -> DataFrame:
    """Spread each customer's calls over the distinct values of ``attribute`` it has in sales.

    A null call customer matches the null-customer sales lines. Returns
    ``(value, calls)`` rows with ``value`` null for calls that matched nothing;
    a customer with two values contributes its calls to both.
    """
    pairs = sales_all.select("customer", attribute).distinct()
    joined = call_counts.alias("c").join(
        pairs.alias("p"), F.col("c.customer").eqNullSafe(F.col("p.customer")), "left"
    )
    return joined.select(F.col(f"p.{attribute}").alias(attribute), F.col("c.calls").alias("calls"))


def _segment_mix(call_counts: DataFrame, sales_all: DataFrame) -> DataFrame:
    spread = _calls_by_attribute(call_counts, sales_all, "segment")
    label = F.coalesce(F.col("segment"), F.lit(UNSEGMENTED)).alias("segment")
    return spread.groupBy(label).agg(F.sum("calls").alias("calls"))


def calls_by_segment(calls: DataFrame, sales_all: DataFrame) -> DataFrame:
    """Calls per segment, each call counted once for every segment its customer has in sales.

    Calls whose customer matches no sales line, or only lines without a
    segment, count as ``unsegmented``; totals can exceed the number of calls.
    """
    return with_share(_segment_mix(calls_per_customer(calls), sales_all), "calls")


def top_call_cities(calls: DataFrame, sales_all: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` ship-to cities whose customers got the most calls: rank, city, calls.

    Each call counts once for every non-null city its customer ships to;
    unmatched calls count nowhere.
    """
    spread = _calls_by_attribute(calls_per_customer(calls), sales_all, "city")
    per_city = spread.where(F.col("city").isNotNull()).groupBy("city").agg(F.sum("calls").alias("calls"))
    return top_n(per_city, "calls", "city", n)


def top_called_segment_mix(calls: DataFrame, sales_all: DataFrame, n: int = 20) -> DataFrame:
    """Segment mix of the calls made to the ``n`` most-called customers.

    Counts calls, not customers, with the rule of ``calls_by_segment``. The
    top list holds at most ``n`` rows, so it is broadcast to pick their counts.
    """
    top = top_customers_by_calls(calls, n).select("customer")
    top_counts = calls_per_customer(calls).join(F.broadcast(top), "customer", "left_semi")
    return _segment_mix(top_counts, sales_all)
