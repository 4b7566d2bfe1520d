"""Properties that hold for any input: exact medians, partition invariance, laws
stated by the reports, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.operators import activity, effectiveness, filters, quantiles, sales
from fieldlens.plans import reports

from . import fixtures as fx


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    groups = {
        g: [float(rng.choice([rng.randint(0, 20), rng.random() * 1000])) for _ in range(rng.randint(1, 3000))]
        for g in range(4)
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = {r.g: r.m for r in quantiles.exact_median(df, F.col("v"), "m", "g").collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}
    overall = quantiles.exact_median(df, F.col("v"), "m").first().m
    assert overall == statistics.median([v for _, v in rows])


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "v double")
    assert quantiles.exact_median(df, F.col("v"), "m").collect()[0].m is None


@pytest.mark.parametrize("partitions", [1, 5])
def test_results_survive_repartitioning(spark, partitions):
    s, c = fx.sales(spark), fx.calls(spark)
    s2, c2 = s.repartition(partitions), c.repartition(partitions)
    for op in (effectiveness.customer_roi, effectiveness.segment_roi, effectiveness.roi_matrix, effectiveness.call_type_roi):
        assert sorted(op(s, c).collect()) == sorted(op(s2, c2).collect())
    assert sorted(sales.product_momentum(s).collect()) == sorted(sales.product_momentum(s2).collect())
    assert sorted(activity.calls_by_segment(c, s).collect()) == sorted(activity.calls_by_segment(c2, s2).collect())


def test_filters_commute_and_never_add_rows(spark):
    s = fx.sales(spark)
    a = filters.filter_sales(filters.filter_sales(s, year=2024), segment="Silver")
    b = filters.filter_sales(filters.filter_sales(s, segment="Silver"), year=2024)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() <= filters.filter_sales(s, year=2024).count() <= s.count()


def test_mentions_add_up_to_filled_slots(spark):
    c = fx.calls(spark)
    filled = c.select(sum(F.col(f"product_{i}").isNotNull().cast("int") for i in (1, 2, 3)).alias("n")).agg(F.sum("n")).first()[0]
    assert activity.product_mentions(c).agg(F.sum("mentions")).first()[0] == filled


def test_breakdown_adds_up_to_total(spark):
    s = fx.sales(spark)
    total = sales.sales_totals(s.where("product_group IS NOT NULL")).first().net_sales
    assert sales.sales_by_product(s).agg(F.sum("net_sales")).first()[0] == pytest.approx(total)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_reports_run_without_python(spark):
    s, c = fx.sales(spark), fx.calls(spark)
    plan = _plan(reports.dashboard_refresh(s, c, reports.FilterSelection()))
    assert not any(node in plan for node in PYTHON_NODES)


def test_sales_per_call_plans_join_aggregates_not_rows(spark):
    s, c = fx.sales(spark), fx.calls(spark)
    for op in (effectiveness.roi_matrix, effectiveness.segment_roi, effectiveness.call_type_roi, effectiveness.customer_roi):
        plan = _plan(op(s, c))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert plan.count("HashAggregate") >= 4


def test_roi_summary_equals_its_parts_and_shuffles_once(spark, sf_small):
    s, c = jobs.load_sales(spark, sf_small), jobs.load_calls(spark, sf_small)
    for lines, visits in ((s, c), (s.limit(0), c), (s, c.limit(0)), (s.limit(0), c.limit(0))):
        roi, overall = effectiveness.customer_roi(lines, visits), effectiveness.global_roi(lines, visits)
        parts = overall.first(), effectiveness.customers_above_roi(roi, overall).first(), effectiveness.calls_sales_correlation(roi).first()
        assert tuple(effectiveness.roi_summary(lines, visits).first()) == tuple(value for part in parts for value in part)
    found = effectiveness.roi_summary(s, c)
    found.collect()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain()
    final = plan.getvalue().partition("Initial Plan")[0]
    assert final.count("FileScan parquet") == 2 and "ReusedExchange" in final


def test_month_grids_and_momentum_scan_their_table_once(spark, sf_small):
    for job in (
        jobs.monthly_sales_by_product,
        jobs.monthly_quantity_by_product,
        jobs.monthly_calls_by_type,
        jobs.product_momentum,
        jobs.product_quadrants,
    ):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            job(spark, sf_small).explain()
        assert plan.getvalue().count("FileScan parquet") == 1, job.__name__
