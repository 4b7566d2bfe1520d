"""Per-territory reports, each territory on its own exports only.

A sales line or call belongs to the territory of the workbook it came from
(``workbooks.file_name``); rows from unlisted files belong to none. Lines are
first reduced to one row per (file, customer), so the join to the workbook
list carries aggregates, not raw rows, and a territory's size never lands in
one task: only the final per-territory aggregates meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.rounding import ratio, round0
from fieldlens.operators.activity import coverage_pct
from fieldlens.operators.common import as_double, exact_sum
from fieldlens.operators.effectiveness import classify_customers, exact_medians


def file_territories(workbooks: DataFrame) -> DataFrame:
    return workbooks.select("file_name", "territory")


def _sales_by_file_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("file_name", "customer").agg(
        exact_sum("net_sales").alias("sales_total"), F.count(F.lit(1)).alias("lines")
    )


def _calls_by_file_customer(calls: DataFrame) -> DataFrame:
    return calls.groupBy("file_name", "customer").agg(F.count(F.lit(1)).alias("calls"))


def territory_kpis(workbooks: DataFrame, sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Per territory: net sales, lines, calls, distinct called and sales customers,
    coverage ``round1(called / customers * 100)`` (0 without customers) and
    unrounded sales per call (0 without calls)."""
    files = file_territories(workbooks)
    s = _sales_by_file_customer(sales).join(files, "file_name").select(
        "territory",
        F.col("customer").alias("sales_customer"),
        F.lit(None).cast("string").alias("call_customer"),
        "sales_total",
        "lines",
        F.lit(0).cast("long").alias("calls"),
    )
    c = _calls_by_file_customer(calls).join(files, "file_name").select(
        "territory",
        F.lit(None).cast("string").alias("sales_customer"),
        F.col("customer").alias("call_customer"),
        F.lit(None).cast("decimal(38,4)").alias("sales_total"),
        F.lit(0).cast("long").alias("lines"),
        "calls",
    )
    per_territory = s.unionByName(c).groupBy("territory").agg(
        exact_sum("sales_total").alias("net_sales"),
        F.sum("lines").alias("transactions"),
        F.sum("calls").alias("calls"),
        F.count_distinct("call_customer").alias("called_customers"),
        F.count_distinct("sales_customer").alias("customers"),
    )
    return per_territory.select(
        "territory",
        as_double("net_sales").alias("net_sales"),
        "transactions",
        "calls",
        "called_customers",
        "customers",
        coverage_pct("called_customers", "customers"),
        F.coalesce(ratio(F.col("net_sales"), F.col("calls")), F.lit(0.0)).alias("roi"),
    )


def territory_customer_roi(workbooks: DataFrame, sales: DataFrame, calls: DataFrame) -> DataFrame:
    """``customer_roi`` per territory: customers found in both the territory's sales and calls."""
    files = file_territories(workbooks)
    s = (
        _sales_by_file_customer(sales.where(F.col("customer").isNotNull()))
        .join(files, "file_name")
        .groupBy("territory", "customer")
        .agg(exact_sum("sales_total").alias("sales_total"))
    )
    c = (
        _calls_by_file_customer(calls.where(F.col("customer").isNotNull()))
        .join(files, "file_name")
        .groupBy("territory", "customer")
        .agg(F.sum("calls").alias("calls"))
    )
    joined = c.join(s, ["territory", "customer"])
    return joined.select(
        "territory",
        "customer",
        "calls",
        as_double("sales_total").alias("net_sales"),
        round0(ratio(F.col("sales_total"), F.col("calls"))).alias("roi"),
    )


def territory_scorecards(workbooks: DataFrame, sales: DataFrame, calls: DataFrame) -> DataFrame:
    """The customer scorecard of every territory, with medians taken within the territory.

    A customer in several territories has one row in each.
    """
    roi = territory_customer_roi(workbooks, sales, calls)
    return classify_customers(roi, exact_medians(roi, "territory"), "territory")
