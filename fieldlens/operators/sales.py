"""Sales report: totals, breakdowns, monthly grids, top-N lists and growth.

Growth figures (``latest_month_growth``, ``product_momentum`` and
``product_quadrants``) always run on the unfiltered sales table: the dashboard
computes them before any filter applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.rounding import round1
from fieldlens.operators.common import as_double, exact_sum, pick_best, top_n

# Quadrant labels, in the order of the four growth/mean cases.
QUADRANTS = ("growing_above_mean", "declining_above_mean", "growing_below_mean", "declining_below_mean")


def sales_totals(sales: DataFrame) -> DataFrame:
    """Total net sales, total units (truncated after summing) and the number of lines.

    Lines with null keys or amounts count as transactions.
    """
    return sales.agg(
        as_double(exact_sum("net_sales")).alias("net_sales"),
        exact_sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )


def _sales_by(sales: DataFrame, key: str) -> DataFrame:
    return (
        sales.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(as_double(exact_sum("net_sales")).alias("net_sales"))
    )


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Net sales per non-null product group."""
    return _sales_by(sales, "product_group")


def sales_by_segment(sales: DataFrame) -> DataFrame:
    """Net sales per non-null segment; a line counts in the segment written on it."""
    return _sales_by(sales, "segment")


def sales_by_territory_and_year(sales: DataFrame) -> DataFrame:
    """Lines and net sales per territory and year; lines without a year are a year of their own."""
    totals = sales.groupBy("territory", "year").agg(F.count("*").alias("lines"), exact_sum("net_sales").alias("net_sales"))
    return totals.select("territory", "year", "lines", as_double("net_sales").alias("net_sales"))


def top_product(sales: DataFrame) -> DataFrame:
    """The product group with the largest net sales; no row without any product group."""
    return pick_best(sales_by_product(sales), "net_sales", "product_group")


def top_customers_by_sales(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest net sales: rank, customer, net_sales."""
    return top_n(_sales_by(sales, "customer"), "net_sales", "customer", n)


def top_cities_by_sales(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` ship-to cities with the largest net sales: rank, city, net_sales."""
    return top_n(_sales_by(sales, "city"), "net_sales", "city", n)


def _cells_by_key(table: DataFrame, key: str, measure: Column) -> DataFrame:
    """One row per ``key``, the null key included: ``cells`` maps its months to their measure, and
    ``months`` holds every observed month of the table, oldest first.

    Everything comes from one aggregate, so the table is scanned once. The unpartitioned window runs
    over one row per key, and a key has at most 12 months per calendar year.
    """
    totals = table.groupBy("month_start", key).agg(measure.alias("value"))
    cell = F.when(F.col("month_start").isNotNull(), F.struct("month_start", "value"))
    per_key = totals.groupBy(key).agg(F.collect_list(cell).alias("cells"))
    own_months = F.sort_array(F.transform("cells", lambda cell: cell["month_start"]))
    observed = F.array_distinct(F.flatten(F.collect_set(own_months).over(Window.partitionBy())))
    return per_key.select(key, F.map_from_entries("cells").alias("cells"), F.sort_array(observed).alias("months"))


def dense_month_grid(table: DataFrame, key: str, value: str, measure: Column, zero: Column) -> DataFrame:
    """The measure of every (observed month, non-null key) pair, or ``zero`` where no line falls.

    Months count as observed, and keys too, if any line of ``table`` names them.
    """
    cell = lambda month: F.struct(
        month.alias("month_start"), F.coalesce(F.try_element_at("cells", month), zero).alias(value)
    )
    per_key = _cells_by_key(table, key, measure).where(F.col(key).isNotNull())
    return per_key.select(key, F.inline(F.transform("months", cell))).select("month_start", key, value)


def _monthly_by_product(sales: DataFrame, measure: str) -> DataFrame:
    return dense_month_grid(sales, "product_group", measure, as_double(exact_sum(measure)), F.lit(0.0))


def monthly_sales_by_product(sales: DataFrame) -> DataFrame:
    """Net sales per observed month and product group, zero-filled.

    The product axis includes products seen only on lines without a month;
    lines lacking a month or product fall in no cell.
    """
    return _monthly_by_product(sales, "net_sales")


def monthly_quantity_by_product(sales: DataFrame) -> DataFrame:
    """Units per observed month and product group on the same zero-filled grid."""
    return _monthly_by_product(sales, "quantity")


def _newest_months(months: DataFrame) -> DataFrame:
    """Distinct observed months numbered from the latest (k = 1); a set bounded by the calendar."""
    newest_first = F.row_number().over(Window.orderBy(F.col("month_start").desc()))
    return months.select("month_start", newest_first.alias("k"))


def last_two_month_rows(months: DataFrame) -> DataFrame:
    """``(month_start, is_last)`` for the latest and previous observed month of the distinct
    ``months``; no row with fewer than two months. At most two rows, so joins broadcast it."""
    ranked = _newest_months(months).where(F.col("k") <= 2)
    count = F.count(F.lit(1)).over(Window.partitionBy())
    return ranked.select("month_start", (F.col("k") == 1).alias("is_last"), count.alias("n")).where(
        F.col("n") == 2
    ).select("month_start", "is_last")


def latest_month_growth(sales_all: DataFrame) -> DataFrame:
    """Growth of total net sales between the last two observed months, unrounded.

    ``growth_pct = (S(last) - S(prev)) / S(prev) * 100``, null when ``S(prev) <= 0``.
    With fewer than two months the single row is all nulls.
    """
    monthly = (
        sales_all.where(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(exact_sum("net_sales").alias("total"))
    )
    by_month = Window.orderBy("month_start")
    paired = monthly.select(
        "month_start",
        "total",
        F.lag("month_start").over(by_month).alias("prev_month_start"),
        F.lag("total").over(by_month).alias("prev_total"),
    )
    latest = paired.agg(
        F.max_by(
            F.struct("month_start", "prev_month_start", "total", "prev_total"), F.col("month_start")
        ).alias("r")
    )
    has_pair = F.col("r.prev_month_start").isNotNull()
    growth = F.when(
        has_pair & (F.col("r.prev_total") > 0),
        (F.col("r.total") - F.col("r.prev_total")).cast("double")
        / F.col("r.prev_total").cast("double")
        * F.lit(100.0),
    )
    return latest.select(
        F.when(has_pair, F.col("r.month_start")).alias("month_start"),
        F.col("r.prev_month_start").alias("prev_month_start"),
        growth.alias("growth_pct"),
    )


def product_momentum(sales_all: DataFrame) -> DataFrame:
    """Per product sold in the last month: growth on the previous month, share and gap to the mean.

    ``growth_pct = round1((last - prev) / prev * 100)``, or 0 when ``prev <= 0``;
    ``share_pct`` is the product's share of the listed products' last-month total
    (0 when that total is 0 or less); ``gap_to_mean`` is ``round1`` of the growth
    minus the plain mean of the listed rounded growths, computed in exact decimals.
    Products sold only in the previous month are absent; empty with fewer than
    two months.
    """
    total_of = lambda place: F.try_element_at("cells", F.try_element_at("months", F.lit(place)))
    per_product = (
        _cells_by_key(sales_all, "product_group", exact_sum("net_sales"))
        .where(F.col("product_group").isNotNull() & (F.size("months") >= 2))
        .select(
            "product_group",
            total_of(-1).alias("last_total"),
            F.coalesce(total_of(-2), F.lit(0).cast("decimal(38,4)")).alias("prev_total"),
        )
        .where(F.col("last_total").isNotNull())
    )
    growth = F.when(
        F.col("prev_total") > 0,
        round1(
            (F.col("last_total") - F.col("prev_total")).cast("double")
            / F.col("prev_total").cast("double")
            * F.lit(100.0)
        ),
    ).otherwise(F.lit(0.0))
    listed = Window.partitionBy()
    month_total = F.sum("last_total").over(listed)
    share = F.when(
        month_total > 0,
        round1(F.col("last_total").cast("double") / month_total.cast("double") * F.lit(100.0)),
    ).otherwise(F.lit(0.0))
    with_growth = per_product.select(
        "product_group", "last_total", growth.alias("growth_pct"), share.alias("share_pct")
    )
    growth_dec = F.col("growth_pct").cast("decimal(20,1)")
    mean_dec = F.sum(growth_dec).over(listed) / F.count(F.lit(1)).over(listed).cast("decimal(20,0)")
    gap = F.bround(growth_dec - mean_dec, 1).cast("double") + F.lit(0.0)
    return with_growth.select(
        "product_group",
        as_double("last_total").alias("net_sales"),
        "growth_pct",
        "share_pct",
        gap.alias("gap_to_mean"),
    )


def with_quadrant(momentum: DataFrame) -> DataFrame:
    """``product_momentum`` with each product's growth quadrant.

    Zero growth counts as growing and a zero gap as above the mean.
    """
    growing = F.col("growth_pct") >= 0
    above = F.col("gap_to_mean") >= 0
    quadrant = (
        F.when(growing & above, F.lit(QUADRANTS[0]))
        .when(~growing & above, F.lit(QUADRANTS[1]))
        .when(growing & ~above, F.lit(QUADRANTS[2]))
        .otherwise(F.lit(QUADRANTS[3]))
    )
    return momentum.withColumn("quadrant", quadrant)


def product_quadrants(momentum: DataFrame) -> DataFrame:
    """Growth, gap to the mean and growth quadrant of each product of ``product_momentum``."""
    return with_quadrant(momentum).select("product_group", "growth_pct", "gap_to_mean", "quadrant")
