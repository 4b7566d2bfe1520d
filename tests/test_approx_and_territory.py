"""Approximate queries stay within their stated error of the exact ones, and the
per-territory reports agree with their SQL on tables holding several territories."""

from __future__ import annotations

import os

import pytest

from fieldlens import jobs
from fieldlens.operators import approx
from fieldlens.operators.effectiveness import exact_medians
from fieldlens.plans import territory_sql

from .compare import assert_same_rows, duckdb_rows


@pytest.fixture(params=["sf0.01", "sf0.1"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_call_coverage_within_bounds(spark, tables_dir):
    got = jobs.approx_call_coverage(spark, tables_dir).first()
    exact = jobs.call_coverage(spark, tables_dir).first()
    assert got.calls == exact.calls
    assert abs(got.called_customers - exact.called_customers) <= 0.02 * exact.called_customers
    assert abs(got.customers - exact.customers) <= 0.02 * exact.customers
    assert abs(got.coverage_pct - exact.coverage_pct) <= 0.04 * exact.coverage_pct


def test_approx_profiles_differ_only_between_medians(spark, tables_dir):
    roi = jobs.customer_roi(spark, tables_dir)
    medians = approx.approx_medians(roi).first()
    n = roi.count()
    for column, median in (("calls", medians.median_calls), ("net_sales", medians.median_sales)):
        values = sorted(float(r[0]) for r in roi.select(column).collect())
        assert median in values
        ranks = [i for i, v in enumerate(values) if v == median]
        middle = (n - 1) / 2
        assert min(abs(r - middle) for r in ranks) <= 0.01 * n
    exact = {r.customer: r for r in jobs.customer_profiles(spark, tables_dir).collect()}
    approximate = {r.customer: r for r in jobs.approx_customer_profiles(spark, tables_dir).collect()}
    assert set(exact) == set(approximate)
    em = exact_medians(roi).first()
    lo_c, hi_c = sorted((em.median_calls, medians.median_calls))
    lo_s, hi_s = sorted((em.median_sales, medians.median_sales))
    for name, row in exact.items():
        if row.profile != approximate[name].profile:
            assert lo_c <= row.calls <= hi_c or lo_s <= row.net_sales <= hi_s


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.territory_kpis, territory_sql.TERRITORY_KPIS), (jobs.territory_scorecards, territory_sql.TERRITORY_SCORECARDS)],
    ids=["territory_kpis", "territory_scorecards"],
)
def test_territories_on_several_exports(spark, data_root, job, sql):
    base = os.path.join(data_root, "sf0.1")
    df = job(spark, base)
    columns, expected = duckdb_rows(base, sql)
    assert_same_rows(df.columns, df.collect(), columns, expected)
    assert df.select("territory").distinct().count() == 4
