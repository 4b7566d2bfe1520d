"""Each report job against its DuckDB statement, on the sf0.01 tables and on a copy
with extra nulls, repeated rows and repeated keys.

The statements recompute every report from the raw tables, with the ROI
fan-outs written as literal row-level joins, so agreement checks the Spark
plans (pre-aggregation, null-safe joins, rounding) independently.
"""

from __future__ import annotations

import os

import pytest

from fieldlens import jobs
from fieldlens.operators import activity_sql, effectiveness_sql, sales_sql
from fieldlens.plans import presets_sql, territory_sql
from fieldlens.sources import schema_sql

from .compare import assert_same_rows, duckdb_rows

CASES = [
    (jobs.normalize_sales_job, schema_sql.NORMALIZE_SALES),
    (jobs.normalize_calls_job, schema_sql.NORMALIZE_CALLS),
    (jobs.filter_sales, sales_sql.FILTER_SALES),
    (jobs.filter_calls, sales_sql.FILTER_CALLS),
    (jobs.sales_filter_domains, sales_sql.SALES_FILTER_DOMAINS),
    (jobs.call_filter_domains, sales_sql.CALL_FILTER_DOMAINS),
    (jobs.month_axis, sales_sql.MONTH_AXIS),
    (jobs.sales_totals, sales_sql.SALES_TOTALS),
    (jobs.sales_by_product, sales_sql.SALES_BY_PRODUCT),
    (jobs.sales_by_segment, sales_sql.SALES_BY_SEGMENT),
    (jobs.monthly_sales_by_product, sales_sql.MONTHLY_SALES_BY_PRODUCT),
    (jobs.monthly_quantity_by_product, sales_sql.MONTHLY_QUANTITY_BY_PRODUCT),
    (jobs.top_product, sales_sql.TOP_PRODUCT),
    (jobs.top_customers_by_sales, sales_sql.TOP_CUSTOMERS_BY_SALES),
    (jobs.top_cities_by_sales, sales_sql.TOP_CITIES_BY_SALES),
    (jobs.latest_month_growth, sales_sql.LATEST_MONTH_GROWTH),
    (jobs.product_momentum, sales_sql.PRODUCT_MOMENTUM),
    (jobs.product_quadrants, sales_sql.PRODUCT_QUADRANTS),
    (jobs.format_percent, sales_sql.FORMAT_PERCENT),
    (jobs.format_amount, sales_sql.FORMAT_AMOUNT),
    (jobs.sales_report_kpis, sales_sql.SALES_REPORT_KPIS),
    (jobs.call_coverage, activity_sql.CALL_COVERAGE),
    (jobs.call_duration, activity_sql.CALL_DURATION),
    (jobs.monthly_calls_by_type, activity_sql.MONTHLY_CALLS_BY_TYPE),
    (jobs.call_type_mix, activity_sql.CALL_TYPE_MIX),
    (jobs.call_status_mix, activity_sql.CALL_STATUS_MIX),
    (jobs.product_mentions, activity_sql.PRODUCT_MENTIONS),
    (jobs.top_mentioned_product, activity_sql.TOP_MENTIONED_PRODUCT),
    (jobs.top_customers_by_calls, activity_sql.TOP_CUSTOMERS_BY_CALLS),
    (jobs.calls_by_segment, activity_sql.CALLS_BY_SEGMENT),
    (jobs.top_call_cities, activity_sql.TOP_CALL_CITIES),
    (jobs.top_called_segment_mix, activity_sql.TOP_CALLED_SEGMENT_MIX),
    (jobs.activity_report_kpis, activity_sql.ACTIVITY_REPORT_KPIS),
    (jobs.customer_roi, effectiveness_sql.CUSTOMER_ROI),
    (jobs.customer_profiles, effectiveness_sql.CUSTOMER_PROFILES),
    (jobs.scorecard_labels, effectiveness_sql.SCORECARD_LABELS),
    (jobs.high_potential_customers, effectiveness_sql.HIGH_POTENTIAL_CUSTOMERS),
    (jobs.top_performers, effectiveness_sql.TOP_PERFORMERS),
    (jobs.global_roi, effectiveness_sql.GLOBAL_ROI),
    (jobs.calls_sales_correlation, effectiveness_sql.CALLS_SALES_CORRELATION),
    (jobs.customers_above_roi, effectiveness_sql.CUSTOMERS_ABOVE_ROI),
    (jobs.segment_roi, effectiveness_sql.SEGMENT_ROI),
    (jobs.call_type_roi, effectiveness_sql.CALL_TYPE_ROI),
    (jobs.best_segment, effectiveness_sql.BEST_SEGMENT),
    (jobs.best_call_type, effectiveness_sql.BEST_CALL_TYPE),
    (jobs.roi_matrix, effectiveness_sql.ROI_MATRIX),
    (jobs.visit_pressure, effectiveness_sql.VISIT_PRESSURE),
    (jobs.correlation_report_kpis, effectiveness_sql.CORRELATION_REPORT_KPIS),
    (jobs.territory_kpis, territory_sql.TERRITORY_KPIS),
    (jobs.territory_scorecards, territory_sql.TERRITORY_SCORECARDS),
    (jobs.preset_sales_kpis, presets_sql.PRESET_SALES_KPIS),
    (jobs.preset_activity_kpis, presets_sql.PRESET_ACTIVITY_KPIS),
    (jobs.preset_correlation_kpis, presets_sql.PRESET_CORRELATION_KPIS),
    (jobs.preset_visit_pressure, presets_sql.PRESET_VISIT_PRESSURE),
]


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, sql)
    assert_same_rows(df.columns, df.collect(), columns, expected)


def test_scorecard_order(spark, sf_medium):
    df = jobs.customer_scorecard(spark, sf_medium)
    columns, expected = duckdb_rows(sf_medium, effectiveness_sql.CUSTOMER_SCORECARD)
    assert_same_rows(df.columns, df.collect(), columns, expected, ordered=True)
