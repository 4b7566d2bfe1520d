"""Preset figures against a brute-force loop that filters and reports one preset at a time."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import activity, effectiveness, filters, sales
from fieldlens.plans import presets

from . import fixtures as fx

PRESET_COLUMNS = (
    "preset_id long, title string, year int, quarter_label string, month_label string, product_group string, "
    "product_pack string, segment string, city string, call_month string, call_status string, focus_segment string"
)

# Made-up saved views: none set, single filters, combinations, values matching nothing.
PRESET_ROWS = [
    (1, "all", None, None, None, None, None, None, None, None, None, None),
    (2, "2024", 2024, None, None, None, None, None, None, None, None, None),
    (3, "gold P1", None, None, None, "P1", None, "Gold", None, None, None, "Gold"),
    (4, "december", None, None, "Dec-2023", None, None, None, None, "Feb-2024", "Done", None),
    (5, "lowercase month", None, None, "feb-2024", None, None, None, None, "feb-2024", None, None),
    (6, "paris done", None, "Q4-2023", None, None, None, None, "Paris", None, "Done", "Silver"),
    (7, "Q1", None, "Q1-2024", None, None, None, None, None, "Dec-2023", None, "Silver"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(PRESET_ROWS, PRESET_COLUMNS), fx.sales(spark), fx.calls(spark)


def _filtered(s, c, p):
    fs = filters.filter_sales(
        s,
        year=p[2], quarter=p[3], month=p[4], product=p[5], pack=p[6], segment=p[7], city=p[8],
    )
    fc = filters.filter_calls(c, month=p[9], status=p[10])
    return fs, fc


def _brute_sales(s, c):
    out = {}
    for p in PRESET_ROWS:
        fs, _ = _filtered(s, c, p)
        t = sales.sales_totals(fs).first()
        top = sales.top_product(fs).collect()
        out[p[0]] = (t.net_sales, t.units, t.transactions, top[0].product_group if top else None)
    return out


@pytest.fixture(params=[4096, 1])
def plan(request, monkeypatch):
    """With a single number for all values, every value counts as named by some preset."""
    monkeypatch.setattr(presets, "VALUE_NUMBERS", request.param)


def test_preset_sales(inputs, plan):
    p, s, c = inputs
    got = {r.preset_id: (r.net_sales, r.units, r.transactions, r.top_product) for r in presets.preset_sales_kpis(p, s).collect()}
    assert got == _brute_sales(s, c)


def test_preset_activity(inputs, plan):
    p, s, c = inputs
    got = {r.preset_id: tuple(r)[1:] for r in presets.preset_activity_kpis(p, c, s).collect()}
    for row in PRESET_ROWS:
        _, fc = _filtered(s, c, row)
        cov = activity.call_coverage(fc, s).first()
        dur = activity.call_duration(fc).first()
        assert got[row[0]] == (cov.calls, cov.called_customers, cov.customers, cov.coverage_pct, dur.total_minutes, dur.mean_minutes)


def test_preset_correlation(inputs, plan):
    p, s, c = inputs
    got = {r.preset_id: tuple(r)[1:] for r in presets.preset_correlation_kpis(p, s, c).collect()}
    for row in PRESET_ROWS:
        fs, fc = _filtered(s, c, row)
        roi = effectiveness.customer_roi(fs, fc)
        overall = effectiveness.global_roi(fs, fc)
        above = effectiveness.customers_above_roi(roi, overall).first()
        corr = effectiveness.calls_sales_correlation(roi).first()
        expected = (above.customers, above.above, overall.first().roi, corr.r, corr.strength)
        assert got[row[0]][:2] == expected[:2]
        assert got[row[0]][2] == pytest.approx(expected[2])
        assert got[row[0]][3:] == expected[3:]


def test_preset_visit_pressure(inputs, plan):
    p, s, c = inputs
    got = sorted(tuple(r) for r in presets.preset_visit_pressure(p, s, c).collect())
    expected = []
    for row in PRESET_ROWS:
        fs, fc = _filtered(s, c, row)
        for r in effectiveness.visit_pressure(fs, fc, row[11]).collect():
            expected.append((row[0], r.segment, r.customer, r.calls, r.growth_pct))
    assert got == sorted(expected)
    assert any(g[0] == 1 for g in got) and not any(g[0] == 4 for g in got)


def test_presets_never_match_null_data(spark):
    s = fx.sales(spark).withColumn("city", F.lit(None).cast("string"))
    p = spark.createDataFrame([(1, "city", None, None, None, None, None, None, "Paris", None, None, None)], PRESET_COLUMNS)
    assert presets.preset_sales_kpis(p, s).first().transactions == 0


def test_presets_meet_their_cells_by_equal_keys(inputs):
    p, s, c = inputs
    for found in (
        presets.preset_sales_kpis(p, s),
        presets.preset_correlation_kpis(p, s, c),
        presets.preset_visit_pressure(p, s, c),
    ):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            found.explain()
        assert "NestedLoop" not in plan.getvalue() and "Cartesian" not in plan.getvalue()


def _calls_matched(monkeypatch, report, *tables) -> int:
    """Rows that ``report`` gets from matching calls with presets."""
    found, match = [], presets.match_presets

    def match_and_note(cells, views, filters):
        matched = match(cells, views, filters)
        found.extend([matched] if filters is presets.CALLS_FILTERS else [])
        return matched

    with monkeypatch.context() as patch:
        patch.setattr(presets, "match_presets", match_and_note)
        report(*tables)
    return sum(matched.count() for matched in found)


def _with_twins(p):
    return p.union(p.withColumn("preset_id", F.col("preset_id") + 100))


def test_visit_pressure_counts_calls_once_for_equal_calls_filters(inputs, monkeypatch):
    p, s, c = inputs
    alone = _calls_matched(monkeypatch, presets.preset_visit_pressure, p, s, c)
    assert 0 < alone == _calls_matched(monkeypatch, presets.preset_visit_pressure, _with_twins(p), s, c)


def test_activity_counts_calls_once_for_equal_calls_filters(inputs, monkeypatch):
    p, s, c = inputs
    alone = _calls_matched(monkeypatch, presets.preset_activity_kpis, p, c, s)
    assert 0 < alone == _calls_matched(monkeypatch, presets.preset_activity_kpis, _with_twins(p), c, s)


def _with_repeated_id(spark):
    """Preset 3 stands on two rows: once as preset 1, once as preset 2."""
    unset = [None] * 7
    rows = [(1, "all", *unset, None, None, None), (2, "done", *unset, None, "Done", None)]
    return spark.createDataFrame([*rows, *[(3, *row[1:]) for row in rows]], PRESET_COLUMNS)


def test_visit_pressure_of_a_repeated_preset_id_adds_its_calls(spark, inputs):
    _, s, c = inputs
    found = {tuple(r)[:3]: tuple(r)[3:] for r in presets.preset_visit_pressure(_with_repeated_id(spark), s, c).collect()}
    customers = [key[1:] for key in found if key[0] == 1]
    assert len(found) == 3 * len(customers) > 0
    for key in customers:
        (every, growth), (done, _) = found[1, *key], found[2, *key]
        assert found[3, *key] == (every + done, growth)


def test_activity_of_a_repeated_preset_id_adds_its_calls(spark, inputs):
    _, s, c = inputs
    found = presets.preset_activity_kpis(_with_repeated_id(spark), c, s).collect()
    every, done, *repeated = sorted(found, key=lambda row: row.preset_id)
    assert [row.preset_id for row in repeated] == [3, 3] and repeated[0] == repeated[1]
    assert repeated[0].calls == every.calls + done.calls
    assert repeated[0].called_customers == every.called_customers
    assert repeated[0].total_minutes == int(160.5 + 155)


def test_correlation_shuffles_no_pairs_of_preset_and_customer(spark, inputs, scratch_dir):
    views, s, c = inputs
    # Spark knows the size of a stored table and sends a small one to every task.
    views.write.parquet(f"{scratch_dir}/presets")
    found = presets.preset_correlation_kpis(spark.read.parquet(f"{scratch_dir}/presets"), s, c)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer#" in plan
    assert not re.search(r"hashpartitioning\([^)]*preset[^)]*customer#", plan)
