"""Calls against sales: sales per call, correlation, customer profiles and scorecards.

This report uses both filtered views. "Sales per call" (ROI) has five distinct
formulas, none involving a cost. For a customer let ``n`` be its calls in the
group, ``S`` its sales total, ``f`` the amount of its first sales line and ``L``
its number of sales lines:

===================  =====================================  ============================
operator             formula                                meaning
===================  =====================================  ============================
``global_roi``       all sales / all calls                  sales per call
``customer_roi``     ``S / n``                              one customer's sales per call
``segment_roi``      ``sum(n * f) / sum(n)``                call-weighted first-line amount
``call_type_roi``    ``sum(n * S) / sum(n)``                call-weighted customer total
``roi_matrix``       ``sum(n * S) / sum(n * L)``            mean amount over call-line pairs
===================  =====================================  ============================

The last three weight by calls in a way that a row-level join of calls to sales
lines would produce. They are computed without that join: each side is first
reduced to one row per customer (and attribute), then joined, so the work grows
with customers, not with calls times lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.labels import format_euros, format_thousands
from fieldlens.functions.rounding import ratio, round0, round1, round2
from fieldlens.operators import quantiles
from fieldlens.operators.common import as_double, exact_sum, pick_best, top_n
from fieldlens.operators.sales import last_two_month_rows

# Profile labels of customer_profiles.
HIGH_POTENTIAL = "high_potential"
TOP_PERFORMER = "top_performer"
STANDARD = "standard"

# Correlation strength labels, strongest first.
STRONG, MODERATE, WEAK = "strong", "moderate", "weak"


def customer_sales_totals(sales: DataFrame) -> DataFrame:
    """Exact net sales per non-null customer (0 when every amount is null)."""
    return (
        sales.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(exact_sum("net_sales").alias("sales_total"))
    )


def customer_call_counts(calls: DataFrame) -> DataFrame:
    """Calls per non-null customer, repeats included."""
    return calls.where(F.col("customer").isNotNull()).groupBy("customer").agg(F.count(F.lit(1)).alias("calls"))


def customer_roi(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per customer found in both tables: calls, net sales and ``round0(net_sales / calls)``."""
    joined = customer_call_counts(calls).join(customer_sales_totals(sales), "customer")
    return joined.select(
        "customer",
        "calls",
        as_double("sales_total").alias("net_sales"),
        round0(ratio(F.col("sales_total"), F.col("calls"))).alias("roi"),
    )


def exact_medians(roi: DataFrame, *group: str) -> DataFrame:
    """Exact medians of calls and net sales per ``group`` (mean of the two middle values for an
    even count), selected without gathering every customer in one task."""
    return quantiles.exact_medians(
        roi, {"median_calls": F.col("calls"), "median_sales": F.col("net_sales")}, *group
    )


def profile_of(calls, net_sales, median_calls, median_sales):
    """``high_potential``: called at least as often as the median but buying below it;
    ``top_performer``: called at most as often but buying at or above it; else ``standard``."""
    return (
        F.when((calls >= median_calls) & (net_sales < median_sales), F.lit(HIGH_POTENTIAL))
        .when((calls <= median_calls) & (net_sales >= median_sales), F.lit(TOP_PERFORMER))
        .otherwise(F.lit(STANDARD))
    )


def classify_customers(roi: DataFrame, medians: DataFrame, *group: str) -> DataFrame:
    """Attach ``profile`` to ``customer_roi`` rows given medians per ``group`` (one row when no group)."""
    if group:
        # One median row per group; adaptive execution broadcasts it when small.
        joined = roi.join(medians, list(group))
    else:
        joined = roi.crossJoin(F.broadcast(medians))
    profile = profile_of(F.col("calls"), F.col("net_sales"), F.col("median_calls"), F.col("median_sales"))
    return joined.select(*group, "customer", "calls", "net_sales", "roi", profile.alias("profile"))


def customer_profiles(roi: DataFrame) -> DataFrame:
    """Classify ``customer_roi`` rows against the exact medians of calls and net sales.

    The medians are one row, broadcast to every task; see ``quantiles`` for how
    they are selected without gathering every customer in one task.
    """
    return classify_customers(roi, exact_medians(roi))


def customer_scorecard(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Every profiled customer, largest net sales first, then by name."""
    profiles = customer_profiles(customer_roi(sales, calls))
    return profiles.orderBy(F.col("net_sales").desc(), F.col("customer").asc())


def high_potential_customers(profiles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` high-potential customers with the most calls: rank, customer, calls, net_sales."""
    chosen = profiles.where(F.col("profile") == HIGH_POTENTIAL).select("customer", "calls", "net_sales")
    return top_n(chosen, "calls", "customer", n)


def top_performers(profiles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` top performers with the most net sales: rank, customer, calls, net_sales."""
    chosen = profiles.where(F.col("profile") == TOP_PERFORMER).select("customer", "calls", "net_sales")
    return top_n(chosen, "net_sales", "customer", n)


def global_roi(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """All net sales over all calls, matched or not, unrounded; 0 without calls.

    Both tables feed one aggregate over their union.
    """
    both = sales.select(F.col("net_sales"), F.lit(False).alias("is_call")).unionByName(
        calls.select(F.lit(None).cast("decimal(18,4)").alias("net_sales"), F.lit(True).alias("is_call"))
    )
    totals = both.agg(exact_sum("net_sales").alias("sales"), F.count_if(F.col("is_call")).alias("calls"))
    return totals.select(F.coalesce(ratio(F.col("sales"), F.col("calls")), F.lit(0.0)).alias("roi"))


def correlation_strength(r):
    size = F.abs(r)
    return F.when(size > 0.6, F.lit(STRONG)).when(size > 0.3, F.lit(MODERATE)).otherwise(F.lit(WEAK))


def pearson_r(x, y):
    """Sample Pearson correlation as an aggregate, null when either variance is 0.

    ``corr`` raises on a zero variance under ANSI mode; dividing with
    ``try_divide`` returns null instead.
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def calls_sales_correlation(roi: DataFrame) -> DataFrame:
    """``round2`` of Pearson's r between calls and net sales over ``customer_roi``, with a label.

    Null under three customers or with a zero variance; the label is decided on
    the rounded value and is ``weak`` when r is null.
    """
    stats = roi.agg(
        F.count(F.lit(1)).alias("n"),
        pearson_r(F.col("calls").cast("double"), F.col("net_sales")).alias("r_raw"),
    )
    r = F.when(F.col("n") >= 3, round2(F.col("r_raw")))
    return stats.select(r.alias("r")).select("r", correlation_strength(F.col("r")).alias("strength"))


def customers_above_roi(roi: DataFrame, overall: DataFrame) -> DataFrame:
    """Customers analysed, and those whose rounded ROI is strictly above the unrounded global ROI."""
    marked = roi.crossJoin(F.broadcast(overall.select(F.col("roi").alias("global_roi"))))
    counts = marked.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("roi") > F.col("global_roi")).alias("above"),
    )
    return counts


def roi_summary(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """One row of ``global_roi``, ``customers``, ``above``, ``r`` and ``strength``.

    They equal ``global_roi``, ``customers_above_roi`` and ``calls_sales_correlation``. All come from one
    aggregate per customer over both tables. It is read twice, by the same columns, so that Spark
    shuffles it once.
    """
    both = sales.select("customer", "net_sales", F.lit(False).alias("is_call")).unionByName(
        calls.select("customer", F.lit(None).cast("decimal(18,4)").alias("net_sales"), F.lit(True).alias("is_call"))
    )
    per_customer = both.groupBy("customer").agg(
        exact_sum("net_sales").alias("total"),
        F.count_if(F.col("is_call")).alias("calls"),
        F.count_if(~F.col("is_call")).alias("lines"),
    )
    in_both = F.col("customer").isNotNull() & (F.col("calls") > 0) & (F.col("lines") > 0)
    overall = per_customer.agg(
        F.coalesce(ratio(exact_sum("total"), F.sum("calls")), F.lit(0.0)).alias("global_roi"),
        F.count_if(in_both).alias("customers"),
        pearson_r(F.when(in_both, F.col("calls").cast("double")), F.when(in_both, as_double("total"))).alias("r_raw"),
    )
    is_above = in_both & (round0(ratio(F.col("total"), F.col("calls"))) > F.col("limit"))
    above = per_customer.crossJoin(F.broadcast(overall.select(F.col("global_roi").alias("limit"), "customers", "r_raw"))).agg(
        F.coalesce(F.max("limit"), F.lit(0.0)).alias("global_roi"),
        F.coalesce(F.max("customers"), F.lit(0).cast("long")).alias("customers"),
        F.count_if(is_above).alias("above"),
        F.max("r_raw").alias("r_raw"),
    )
    r = F.when(F.col("customers") >= 3, round2(F.col("r_raw"))).alias("r")
    return above.select("global_roi", "customers", "above", r).withColumn("strength", correlation_strength(F.col("r")))


def segment_roi(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per segment: ``round0(sum(n * f) / sum(n))`` by each customer's first sales line.

    The first line is the one with the smallest ``row_seq``; each call takes its
    segment and amount. A null call customer takes the first null-customer line
    and adds to ``sales`` but not to ``calls``. Calls without a line drop out;
    ``roi`` is null when ``calls`` is 0. Reordering rows can change the result.
    """
    first = sales.groupBy("customer").agg(
        F.min_by(F.struct("segment", "net_sales"), F.col("row_seq")).alias("first")
    )
    counts = calls.groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.alias("c").join(first.alias("f"), F.col("c.customer").eqNullSafe(F.col("f.customer")))
    per_segment = (
        joined.where(F.col("first.segment").isNotNull())
        .groupBy(F.col("first.segment").alias("segment"))
        .agg(
            exact_sum(F.col("n") * F.col("first.net_sales")).alias("sales"),
            F.coalesce(F.sum(F.when(F.col("c.customer").isNotNull(), F.col("n"))), F.lit(0).cast("long")).alias(
                "calls"
            ),
        )
    )
    roi = round0(ratio(F.col("sales"), F.col("calls")))
    return per_segment.select("segment", as_double("sales").alias("sales"), "calls", roi.alias("roi"))


def call_type_roi(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per call type: ``round0(sum(n * S) / sum(n))`` with ``S`` each called customer's total sales.

    Named customers absent from sales take 0 but stay in ``calls``; calls
    without a customer take nothing and are not counted.
    """
    counts = (
        calls.where(F.col("call_type").isNotNull())
        .groupBy("customer", "call_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = counts.join(customer_sales_totals(sales), "customer", "left")
    per_type = joined.groupBy("call_type").agg(
        exact_sum(F.col("n") * F.col("sales_total")).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("customer").isNotNull(), F.col("n"))), F.lit(0).cast("long")).alias(
            "calls"
        ),
    )
    roi = round0(ratio(F.col("sales"), F.col("calls")))
    return per_type.select("call_type", as_double("sales").alias("sales"), "calls", roi.alias("roi"))


def roi_matrix(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per (segment, call type): pairs, sales and ``round0(sales / pairs)`` over call-line pairs.

    Every call pairs with every sales line of the same customer (null with
    null). ``pairs = sum(n * L)`` counts lines with a null amount too and
    ``sales = sum(n * S)``; both are computed from per-customer aggregates.
    """
    lines = (
        sales.where(F.col("segment").isNotNull())
        .groupBy("customer", "segment")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("net_sales").alias("amount"))
    )
    counts = (
        calls.where(F.col("call_type").isNotNull())
        .groupBy("customer", "call_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = counts.alias("c").join(lines.alias("l"), F.col("c.customer").eqNullSafe(F.col("l.customer")))
    cells = joined.groupBy("segment", "call_type").agg(
        F.sum(F.col("n") * F.col("lines")).alias("pairs"),
        exact_sum(F.col("n") * F.col("amount")).alias("sales"),
    )
    return cells.select(
        "segment",
        "call_type",
        "pairs",
        as_double("sales").alias("sales"),
        round0(ratio(F.col("sales"), F.col("pairs"))).alias("roi"),
    )


def roi_matrix_pivot(matrix: DataFrame, call_types: list[str] | None = None) -> DataFrame:
    """``roi_matrix`` in wide form: one row per segment, one column per call type, 0 in empty cells.

    Without ``call_types`` Spark first runs a job to list the types.
    """
    wide = matrix.groupBy("segment").pivot("call_type", call_types).agg(F.first("roi"))
    quoted = {name: "`" + name.replace("`", "``") + "`" for name in wide.columns[1:]}
    return wide.select("segment", *(F.coalesce(F.col(column), F.lit(0.0)).alias(name) for name, column in quoted.items()))


def best_segment(roi_by_segment: DataFrame) -> DataFrame:
    """The segment with the largest non-null rounded ROI, ties to the smallest name."""
    return pick_best(roi_by_segment.select("segment", "roi"), "roi", "segment")


def best_call_type(roi_by_type: DataFrame) -> DataFrame:
    """The call type with the largest non-null rounded ROI, ties to the smallest name."""
    return pick_best(roi_by_type.select("call_type", "roi"), "roi", "call_type")


def visit_pressure(sales: DataFrame, calls: DataFrame, segment: str | None = None) -> DataFrame:
    """Per (segment, customer) active in the last two months: all its calls against its growth.

    The two months are the latest observed months of ``sales`` across all
    segments. ``growth_pct = round1((last - prev) / prev * 100)`` within the
    segment, or 0 when ``prev <= 0``; a customer that stopped buying shows -100.
    ``calls`` counts every call to the customer, any date, or 0. Empty with
    fewer than two months. ``segment`` keeps one segment; ``None`` keeps all.
    """
    months = sales.where(F.col("month_start").isNotNull()).select("month_start").distinct()
    pair = last_two_month_rows(months)
    scoped = sales.where(F.col("segment").isNotNull() & F.col("customer").isNotNull())
    if segment is not None:
        scoped = scoped.where(F.col("segment") == F.lit(segment))
    # A hash join on month against the two-row table keeps only the two months'
    # lines before they are shuffled by customer.
    in_pair = scoped.join(F.broadcast(pair), "month_start")
    sums = in_pair.groupBy("segment", "customer").agg(
        exact_sum(F.when(F.col("is_last"), F.col("net_sales"))).alias("last_total"),
        exact_sum(F.when(~F.col("is_last"), F.col("net_sales"))).alias("prev_total"),
    )
    return growth_with_calls(sums, customer_call_counts(calls))


def growth_with_calls(sums: DataFrame, call_counts: DataFrame, *group: str) -> DataFrame:
    """Attach each customer's calls (0 when none) and ``round1`` growth from ``last_total`` and
    ``prev_total`` (0 when ``prev_total <= 0``) to per (group, segment, customer) sums.

    ``call_counts`` has ``calls`` per customer and any further columns of ``sums``."""
    growth = F.when(
        F.col("prev_total") > 0,
        round1(
            (F.col("last_total") - F.col("prev_total")).cast("double")
            / F.col("prev_total").cast("double")
            * F.lit(100.0)
        ),
    ).otherwise(F.lit(0.0))
    joined = sums.join(call_counts, [name for name in call_counts.columns if name != "calls"], "left")
    return joined.select(
        *group,
        "segment",
        "customer",
        F.coalesce(F.col("calls"), F.lit(0).cast("long")).alias("calls"),
        growth.alias("growth_pct"),
    )


def scorecard_labels(scorecard: DataFrame) -> DataFrame:
    """Display form of the scorecard: sales as ``0.6K€`` and the ROI as ``roi_per_call`` in euros."""
    return scorecard.select(
        "customer",
        "calls",
        format_thousands(F.col("net_sales")).alias("net_sales"),
        format_euros(F.col("roi")).alias("roi_per_call"),
        "profile",
    )
