"""The one-job dashboard refresh returns, item by item, what each report returns on its own."""

from __future__ import annotations

import json

import pytest

from fieldlens.operators import activity, effectiveness, filters, sales
from fieldlens.plans import reports

from . import fixtures as fx


def _items(refresh) -> dict:
    grouped = {}
    for row in refresh.collect():
        grouped.setdefault((row.report, row.item), []).append(json.loads(row.row))
    return grouped


def _as_json_rows(df) -> list:
    return [json.loads(r) for r in df.toJSON().collect()]


def _key(row: dict) -> str:
    return json.dumps(row, sort_keys=True)


def _same(left: list, right: list) -> bool:
    return sorted(map(_key, left)) == sorted(map(_key, right))


@pytest.mark.parametrize(
    "selection",
    [reports.FilterSelection(), reports.FilterSelection(segment="Gold", call_status="Done", focus_segment="Gold")],
    ids=["nothing set", "gold and done"],
)
def test_refresh_matches_each_report(spark, selection):
    s_all, c_all = fx.sales(spark), fx.calls(spark)
    got = _items(reports.dashboard_refresh(s_all, c_all, selection))
    s = filters.filter_sales(s_all, segment=selection.segment)
    c = filters.filter_calls(c_all, status=selection.call_status)
    roi = effectiveness.customer_roi(s, c)
    profiles = effectiveness.customer_profiles(roi)
    expected = {
        ("sales", "kpis"): reports.sales_report_kpis(s, s_all),
        ("sales", "monthly_sales_by_product"): sales.monthly_sales_by_product(s),
        ("sales", "top_customers_by_sales"): sales.top_customers_by_sales(s),
        ("sales", "product_quadrants"): sales.with_quadrant(sales.product_momentum(s_all)),
        ("activity", "kpis"): reports.activity_report_kpis(c, s_all),
        ("activity", "calls_by_segment"): activity.calls_by_segment(c, s_all),
        ("activity", "top_call_cities"): activity.top_call_cities(c, s_all),
        ("correlation", "kpis"): reports.correlation_report_kpis(s, c),
        ("correlation", "segment_roi"): effectiveness.segment_roi(s, c),
        ("correlation", "visit_pressure"): effectiveness.visit_pressure(s, c, selection.focus_segment),
        ("correlation", "customer_scorecard"): profiles,
        ("correlation", "roi_matrix"): effectiveness.roi_matrix(s, c),
    }
    for item, df in expected.items():
        assert _same(got.get(item, []), _as_json_rows(df)), item


def test_selection_from_saved_preset():
    # A made-up saved view.
    preset = {"preset_id": 7, "title": "Gold 2024", "year": 2024, "segment": "Gold", "call_status": "Done"}
    selection = reports.FilterSelection.from_preset(preset)
    assert (selection.year, selection.segment, selection.call_status, selection.month) == (2024, "Gold", "Done", None)
