"""Runnable jobs: each reads the export tables under ``base_dir`` and returns one report.

Every job takes ``(spark, base_dir)`` and returns a lazy DataFrame; nothing
runs until the caller acts on it. Sales and calls are normalized on read, and
Spark prunes the columns and pushes filters each report does not need back
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import labels
from fieldlens.operators import activity, approx, audit, effectiveness, filters, forecast, names, response, restatements, sales
from fieldlens.plans import presets, refresh, reports, territory
from fieldlens.sources import export, export_versions, snapshot, tables, uploads
from fieldlens.sources.schema import normalize_calls, normalize_sales

# The example selection of the filter jobs: one year and one brand of sales,
# one month and one status of calls.
EXAMPLE_SALES_FILTER = {"year": 2024, "product": "VELORAX"}
EXAMPLE_CALLS_FILTER = {"month": "Mar-2025", "status": "Submitted"}


def load_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_sales(tables.read_table(spark, base_dir, tables.SALES_LINES))


def load_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_calls(tables.read_table(spark, base_dir, tables.REP_CALLS))


def load_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.WORKBOOKS)


def load_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.FILTER_PRESETS)


def load_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.WORKBOOK_UPLOADS)


# --- typing and filtering -------------------------------------------------------------


def normalize_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line typed: integer year and month start, text kept as exported."""
    return load_sales(spark, base_dir)


def normalize_calls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call typed: creation date read leniently, month, quarter and year derived."""
    return load_calls(spark, base_dir)


def filter_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines of the example selection (year 2024, one brand): row_seq, customer, product_group, net_sales."""
    picked = filters.filter_sales(load_sales(spark, base_dir), **EXAMPLE_SALES_FILTER)
    return picked.select("row_seq", "customer", "product_group", "net_sales")


def filter_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls of the example selection (one month, one status): row_seq, customer, status, month_label."""
    picked = filters.filter_calls(load_calls(spark, base_dir), **EXAMPLE_CALLS_FILTER)
    return picked.select("row_seq", "customer", "status", "month_label")


def sales_filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices of the seven sales filters in display order."""
    return filters.sales_filter_domains(load_sales(spark, base_dir))


def call_filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices of the two calls filters: months of dated calls by date, statuses as text."""
    return filters.call_filter_domains(load_calls(spark, base_dir))


def month_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed months in date order; the last two are the latest and previous month."""
    return filters.month_axis(load_sales(spark, base_dir)).select("month_start", "month_label", "position")


# --- sales report ---------------------------------------------------------------------


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total net sales, total units (truncated after summing) and the number of lines."""
    return sales.sales_totals(load_sales(spark, base_dir))


def sales_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per non-null product group."""
    return sales.sales_by_product(load_sales(spark, base_dir))


def sales_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per non-null segment; a line counts in the segment written on it."""
    return sales.sales_by_segment(load_sales(spark, base_dir))


def monthly_sales_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per observed month and product group, zero-filled."""
    return sales.monthly_sales_by_product(load_sales(spark, base_dir))


def monthly_quantity_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per observed month and product group on the same zero-filled grid."""
    return sales.monthly_quantity_by_product(load_sales(spark, base_dir))


def top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product group with the largest net sales; no row without any product group."""
    return sales.top_product(load_sales(spark, base_dir))


def top_customers_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 customers with the largest net sales: rank, customer, net_sales."""
    return sales.top_customers_by_sales(load_sales(spark, base_dir))


def top_cities_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 ship-to cities with the largest net sales: rank, city, net_sales."""
    return sales.top_cities_by_sales(load_sales(spark, base_dir))


def latest_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of total net sales between the last two observed months, unrounded."""
    return sales.latest_month_growth(load_sales(spark, base_dir))


def product_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product sold in the last month: growth on the previous month, share and gap to the mean."""
    return sales.product_momentum(load_sales(spark, base_dir))


def product_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place each product of ``product_momentum`` in a growth quadrant."""
    return sales.product_quadrants(sales.product_momentum(load_sales(spark, base_dir)))


def sales_report_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales report's headline row with no filter set."""
    s = load_sales(spark, base_dir)
    return reports.sales_report_kpis(s, s)


# --- activity report ------------------------------------------------------------------


def call_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, distinct called customers, distinct sales customers and coverage."""
    return activity.call_coverage(load_calls(spark, base_dir), load_sales(spark, base_dir))


def call_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total minutes (exact sum truncated) and mean minutes of calls with a known duration."""
    return activity.call_duration(load_calls(spark, base_dir))


def monthly_calls_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per observed month and call type, zero-filled."""
    return activity.monthly_calls_by_type(load_calls(spark, base_dir))


def call_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per non-null call type and its share of typed calls."""
    return activity.call_type_mix(load_calls(spark, base_dir))


def call_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per non-null status and its share of calls with a status."""
    return activity.call_status_mix(load_calls(spark, base_dir))


def product_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each product fills one of the three product slots."""
    return activity.product_mentions(load_calls(spark, base_dir))


def top_mentioned_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most presented product; no row when no slot is filled."""
    return activity.top_mentioned_product(load_calls(spark, base_dir))


def top_customers_by_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most-called customers, whether or not they buy: rank, customer, calls."""
    return activity.top_customers_by_calls(load_calls(spark, base_dir))


def calls_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per segment, each call counted once for every segment its customer has in sales."""
    return activity.calls_by_segment(load_calls(spark, base_dir), load_sales(spark, base_dir))


def top_call_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 ship-to cities whose customers got the most calls: rank, city, calls."""
    return activity.top_call_cities(load_calls(spark, base_dir), load_sales(spark, base_dir))


def top_called_segment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment mix of the calls made to the 20 most-called customers."""
    return activity.top_called_segment_mix(load_calls(spark, base_dir), load_sales(spark, base_dir))


def activity_report_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and coverage, the most presented product, and call durations."""
    return reports.activity_report_kpis(load_calls(spark, base_dir), load_sales(spark, base_dir))


def approx_call_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact call count; distinct called and sales customers estimated with HyperLogLog++."""
    return approx.approx_call_coverage(load_calls(spark, base_dir), load_sales(spark, base_dir))


# --- calls against sales --------------------------------------------------------------


def customer_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer found in both tables: calls, net sales and rounded net sales per call."""
    return effectiveness.customer_roi(load_sales(spark, base_dir), load_calls(spark, base_dir))


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers found in both tables, classified against the median calls and net sales."""
    return effectiveness.customer_profiles(customer_roi(spark, base_dir))


def approx_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``customer_profiles`` against approximate medians."""
    return approx.approx_customer_profiles(customer_roi(spark, base_dir))


def customer_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profiled customer, largest net sales first, then by name."""
    return effectiveness.customer_scorecard(load_sales(spark, base_dir), load_calls(spark, base_dir))


def scorecard_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display form of the scorecard: sales as ``0.6K€`` and the ROI as ``roi_per_call`` in euros."""
    return effectiveness.scorecard_labels(customer_scorecard(spark, base_dir))


def high_potential_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 high-potential customers with the most calls: rank, customer, calls, net_sales."""
    return effectiveness.high_potential_customers(customer_profiles(spark, base_dir))


def top_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 top performers with the most net sales: rank, customer, calls, net_sales."""
    return effectiveness.top_performers(customer_profiles(spark, base_dir))


def global_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """All net sales over all calls, matched or not, unrounded; 0 without calls."""
    return effectiveness.global_roi(load_sales(spark, base_dir), load_calls(spark, base_dir))


def calls_sales_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """``round2`` of Pearson's r between calls and net sales over ``customer_roi``, with a label."""
    return effectiveness.calls_sales_correlation(customer_roi(spark, base_dir))


def customers_above_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers analysed, and those whose rounded ROI is strictly above the unrounded global ROI."""
    summary = effectiveness.roi_summary(load_sales(spark, base_dir), load_calls(spark, base_dir))
    return summary.select("customers", "above")


def segment_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: ``round0(sum(n * f) / sum(n))`` by each customer's first sales line."""
    return effectiveness.segment_roi(load_sales(spark, base_dir), load_calls(spark, base_dir))


def call_type_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call type: ``round0(sum(n * S) / sum(n))`` with ``S`` each called customer's total sales."""
    return effectiveness.call_type_roi(load_sales(spark, base_dir), load_calls(spark, base_dir))


def best_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment with the largest non-null rounded ROI, ties to the smallest name."""
    return effectiveness.best_segment(segment_roi(spark, base_dir))


def best_call_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The call type with the largest non-null rounded ROI, ties to the smallest name."""
    return effectiveness.best_call_type(call_type_roi(spark, base_dir))


def roi_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (segment, call type): pairs, sales and ``round0(sales / pairs)`` over call-line pairs."""
    return effectiveness.roi_matrix(load_sales(spark, base_dir), load_calls(spark, base_dir))


def roi_matrix_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """``roi_matrix`` in wide form: one row per segment, one column per call type, 0 in empty cells."""
    return effectiveness.roi_matrix_pivot(roi_matrix(spark, base_dir))


def visit_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (segment, customer) active in the last two months: all its calls against its growth."""
    return effectiveness.visit_pressure(load_sales(spark, base_dir), load_calls(spark, base_dir))


def correlation_report_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global sales per call, best segment and call type, correlation and customers above the global figure."""
    return reports.correlation_report_kpis(load_sales(spark, base_dir), load_calls(spark, base_dir))


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three reports with no filter set."""
    nothing_set = reports.FilterSelection()
    return reports.dashboard_refresh(load_sales(spark, base_dir), load_calls(spark, base_dir), nothing_set)


# --- labels ---------------------------------------------------------------------------


def format_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's net sales with its compact euro label."""
    totals = effectiveness.customer_sales_totals(load_sales(spark, base_dir))
    return totals.select(
        "customer",
        F.col("sales_total").cast("double").alias("net_sales"),
        labels.format_amount(F.col("sales_total")).alias("label"),
    )


def format_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each last-month product's growth with its signed percent label."""
    momentum = sales.product_momentum(load_sales(spark, base_dir))
    return momentum.select("product_group", "growth_pct", labels.format_percent(F.col("growth_pct")).alias("label"))


# --- saved presets and territories ----------------------------------------------------


def preset_sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per preset over its filtered sales: net sales, units (truncated), lines and top product."""
    return presets.preset_sales_kpis(load_presets(spark, base_dir), load_sales(spark, base_dir))


def preset_activity_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per preset over its filtered calls: calls, called customers, coverage of all sales customers, durations."""
    return presets.preset_activity_kpis(
        load_presets(spark, base_dir), load_calls(spark, base_dir), load_sales(spark, base_dir)
    )


def preset_correlation_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per preset, on its filtered views: customers analysed and above the global sales per call, that figure, r."""
    return presets.preset_correlation_kpis(
        load_presets(spark, base_dir), load_sales(spark, base_dir), load_calls(spark, base_dir)
    )


def preset_visit_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    """``visit_pressure`` for every preset on its filtered sales and calls, kept to its focus segment."""
    return presets.preset_visit_pressure(
        load_presets(spark, base_dir), load_sales(spark, base_dir), load_calls(spark, base_dir)
    )


def territory_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per territory: net sales, lines, calls, called and sales customers, coverage and sales per call."""
    return territory.territory_kpis(
        load_workbooks(spark, base_dir), load_sales(spark, base_dir), load_calls(spark, base_dir)
    )


def territory_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer scorecard of every territory, with medians taken within the territory."""
    return territory.territory_scorecards(
        load_workbooks(spark, base_dir), load_sales(spark, base_dir), load_calls(spark, base_dir)
    )


# --- publishing and export ------------------------------------------------------------


def export_scorecard_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the customer scorecard as one CSV file (by default in a new folder under the
    session's shared folder) and return the rows read back from it."""
    target = path or tables.new_run_dir(spark, "scorecard-csv")
    return export.export_scorecard_csv(spark, customer_scorecard(spark, base_dir), target)


def publish_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Normalize both tables and publish them as the current snapshot under ``root``."""
    target = root or tables.new_run_dir(spark, "snapshot")
    return snapshot.publish_snapshot(spark, load_sales(spark, base_dir), load_calls(spark, base_dir), target)


def replace_territory_snapshot(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Upsert each territory's latest export into the published sales table ``table``."""
    target = table or tables.new_run_dir(spark, "territory-sales")
    return snapshot.replace_territory_snapshot(
        spark, load_sales(spark, base_dir), load_workbooks(spark, base_dir), target
    )


# --- landed workbook files ------------------------------------------------------------


def ingest_workbook_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files that must be skipped: upload_id, file_name, reason and missing columns."""
    return uploads.bad_uploads(load_uploads(spark, base_dir))


def refresh_territories(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish every territory's newest good export under ``root`` and return its headline figures."""
    run_dir = tables.new_run_dir(spark, "territories")
    return refresh.refresh_territories(spark, load_uploads(spark, base_dir), root or f"{run_dir}/published", f"{run_dir}/work")


def restated_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per territory and month: lines removed and added by the newest export, and the change in net sales."""
    found = uploads.decode(load_uploads(spark, base_dir), tables.new_run_dir(spark, "restated"))
    return restatements.restated_sales(found.files, found.sales)


def sales_line_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of each territory's sales lines, with the exports that first and last held it."""
    found = uploads.decode(load_uploads(spark, base_dir), tables.new_run_dir(spark, "history"))
    return restatements.sales_line_history(found.files, found.sales)


def compact_published_sales(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Publish every good export as a version of ``table``, compact it, and total its current lines.

    Returns lines and net sales per territory and year.
    """
    run_dir = tables.new_run_dir(spark, "export-versions")
    found = uploads.decode(load_uploads(spark, base_dir), f"{run_dir}/work")
    table = table or f"{run_dir}/published"
    export_versions.publish_exports(found.files, found.sales, table)
    export_versions.compact(spark, table)
    lines = export_versions.read_current_lines(spark, table)
    return sales.sales_by_territory_and_year(lines)


# --- data quality and effects of calls ------------------------------------------------


def audit_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exported workbook: repeated, undated and unmatched rows, and the sales counted twice."""
    raw_sales, raw_calls = (tables.read_table(spark, base_dir, name) for name in (tables.SALES_LINES, tables.REP_CALLS))
    return audit.audit_exports(load_workbooks(spark, base_dir), raw_sales, raw_calls)


def reconcile_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Called customers without sales under their exact name, and the sales name each stands for."""
    return names.reconcile_customer_names(load_calls(spark, base_dir), load_sales(spark, base_dir))


def sales_response_by_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of a customer's calls with its sales zero to six months later."""
    return response.sales_response_by_lag(load_sales(spark, base_dir), load_calls(spark, base_dir))


def sales_after_presentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: sales to a customer in the three months before and after a call that presented it."""
    return response.sales_after_presentation(load_sales(spark, base_dir), load_calls(spark, base_dir))


def forecast_customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: sales of the latest three months, what was expected, and a forecast of the next three."""
    return forecast.forecast_customer_sales(load_sales(spark, base_dir))
