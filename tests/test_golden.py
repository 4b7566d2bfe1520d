"""Worked results on the hand-made tables of ``fixtures.py``, with no filter set."""

from __future__ import annotations

import pytest

from fieldlens.operators import activity, effectiveness, sales
from fieldlens.plans import reports

from . import fixtures as fx


@pytest.fixture(scope="module")
def tables(spark):
    return fx.sales(spark), fx.calls(spark)


def _pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_sales_totals_keep_null_keys(tables):
    s, _ = tables
    row = sales.sales_totals(s).first()
    assert (row.net_sales, row.units, row.transactions) == (2203.0, 23, 13)


def test_breakdowns(tables):
    s, _ = tables
    assert _pairs(sales.sales_by_product(s), "product_group", "net_sales") == {
        "P1": 1301.0, "P2": 310.0, "P3": 120.0, "P4": 80.0, "P5": 392.0
    }
    assert _pairs(sales.sales_by_segment(s), "segment", "net_sales") == {"Bronze": 452.0, "Silver": 550.0, "Gold": 1201.0}
    assert sales.top_product(s).first().product_group == "P1"


def test_top_lists_drop_null_keys(tables):
    s, _ = tables
    top = sales.top_customers_by_sales(s).orderBy("rank").collect()
    assert [(r.rank, r.customer, r.net_sales) for r in top] == [
        (1, "B", 901.0), (2, "A", 600.0), (3, "E", 392.0), (4, "C", 200.0), (5, "D", 50.0)
    ]
    cities = sales.top_cities_by_sales(s).orderBy("rank").collect()
    assert [(r.city, r.net_sales) for r in cities] == [("Paris", 1101.0), ("Nice", 452.0), ("Lyon", 400.0), ("Lille", 200.0)]


def test_latest_month_growth_uses_observed_months(tables):
    s, _ = tables
    row = sales.latest_month_growth(s).first()
    assert str(row.month_start) == "2024-02-01" and str(row.prev_month_start) == "2023-12-01"
    assert row.growth_pct == pytest.approx(40.3529, abs=1e-4)


def test_product_momentum_and_quadrants(tables):
    s, _ = tables
    got = {r.product_group: (r.growth_pct, r.share_pct, r.gap_to_mean) for r in sales.product_momentum(s).collect()}
    assert got == {
        "P1": (100.2, 67.1, 94.9),
        "P2": (-75.0, 4.2, -80.3),
        "P3": (0.0, 12.6, -5.3),
        "P5": (-4.0, 16.1, -9.3),
    }
    quads = _pairs(sales.product_quadrants(sales.product_momentum(s)), "product_group", "quadrant")
    assert quads == {
        "P1": "growing_above_mean",
        "P2": "declining_below_mean",
        "P3": "growing_below_mean",
        "P5": "declining_below_mean",
    }


def test_fourth_quadrant_without_p1(spark):
    rows = [r for r in fx.SALES_ROWS if r[4] != "P1"]
    s = fx.sales(spark, rows)
    quads = _pairs(sales.product_quadrants(sales.product_momentum(s)), "product_group", "quadrant")
    assert quads["P5"] == "declining_above_mean"


def test_monthly_grid_is_dense_and_adds_up(tables):
    s, _ = tables
    grid = sales.monthly_sales_by_product(s).collect()
    assert len(grid) == 3 * 5
    per_product = {}
    for r in grid:
        per_product[r.product_group] = per_product.get(r.product_group, 0.0) + r.net_sales
    assert per_product == _pairs(sales.sales_by_product(s), "product_group", "net_sales")


def test_activity_figures(tables):
    s, c = tables
    cov = activity.call_coverage(c, s).first()
    assert (cov.calls, cov.called_customers, cov.customers, cov.coverage_pct) == (12, 6, 5, 120.0)
    dur = activity.call_duration(c).first()
    assert (dur.total_minutes, dur.mean_minutes) == (160, pytest.approx(20.0625))
    assert _pairs(activity.call_type_mix(c), "call_type", "calls") == {"Visit": 5, "Phone": 4, "Email": 2}
    assert _pairs(activity.call_status_mix(c), "status", "calls") == {"Done": 9, "Planned": 2}
    assert _pairs(activity.product_mentions(c), "product", "mentions") == {"P1": 5, "P2": 3, "P3": 2, "P4": 1}
    assert activity.top_mentioned_product(c).first().product == "P1"


def test_top_called_ties_by_name(tables):
    _, c = tables
    top = activity.top_customers_by_calls(c).orderBy("rank").collect()
    assert [(r.customer, r.calls) for r in top] == [("A", 3), ("C", 3), ("B", 2), ("D", 1), ("X", 1), ("Y", 1)]


def test_segment_and_city_lookups(tables):
    s, c = tables
    assert _pairs(activity.calls_by_segment(c, s), "segment", "calls") == {
        "Silver": 7, "Gold": 5, "unsegmented": 2, "Bronze": 1
    }
    cities = activity.top_call_cities(c, s).orderBy("rank").collect()
    assert [(r.city, r.calls) for r in cities] == [("Paris", 5), ("Lille", 4), ("Lyon", 3), ("Nice", 1)]
    assert _pairs(activity.top_called_segment_mix(c, s), "segment", "calls") == {
        "Silver": 7, "Gold": 5, "unsegmented": 2
    }


def test_scorecard(tables):
    s, c = tables
    card = effectiveness.customer_scorecard(s, c).collect()
    assert [(r.customer, r.calls, r.net_sales, r.roi, r.profile) for r in card] == [
        ("B", 2, 901.0, 450.0, "top_performer"),
        ("A", 3, 600.0, 200.0, "standard"),
        ("C", 3, 200.0, 67.0, "high_potential"),
        ("D", 1, 50.0, 50.0, "standard"),
    ]


def test_roi_variants(tables):
    s, c = tables
    seg = {r.segment: (r.sales, r.calls, r.roi) for r in effectiveness.segment_roi(s, c).collect()}
    assert seg == {"Bronze": (60.0, 0, None), "Gold": (1100.0, 5, 220.0), "Silver": (230.0, 4, 58.0)}
    assert effectiveness.best_segment(effectiveness.segment_roi(s, c)).first().segment == "Gold"
    typ = {r.call_type: (r.sales, r.calls, r.roi) for r in effectiveness.call_type_roi(s, c).collect()}
    assert typ == {"Email": (901.0, 2, 450.0), "Phone": (1000.0, 3, 333.0), "Visit": (2151.0, 5, 430.0)}
    assert effectiveness.best_call_type(effectiveness.call_type_roi(s, c)).first().call_type == "Email"
    matrix = {(r.segment, r.call_type): (r.pairs, r.roi) for r in effectiveness.roi_matrix(s, c).collect()}
    assert matrix == {
        ("Bronze", "Phone"): (1, 60.0),
        ("Gold", "Email"): (3, 300.0),
        ("Gold", "Phone"): (2, 150.0),
        ("Gold", "Visit"): (7, 214.0),
        ("Silver", "Phone"): (5, 140.0),
        ("Silver", "Visit"): (4, 162.0),
    }
    wide = {r.segment: r.asDict() for r in effectiveness.roi_matrix_pivot(effectiveness.roi_matrix(s, c)).collect()}
    assert wide["Bronze"]["Email"] == 0.0 and wide["Silver"]["Email"] == 0.0 and wide["Bronze"]["Visit"] == 0.0


def test_visit_pressure(tables):
    s, c = tables
    got = {(r.segment, r.customer): (r.calls, r.growth_pct) for r in effectiveness.visit_pressure(s, c).collect()}
    assert got == {
        ("Bronze", "E"): (0, -4.0),
        ("Gold", "A"): (3, -100.0),
        ("Gold", "B"): (2, 25.2),
        ("Silver", "A"): (3, 0.0),
        ("Silver", "C"): (3, 0.0),
        ("Silver", "D"): (1, -100.0),
    }
    gold = effectiveness.visit_pressure(s, c, "Gold").collect()
    assert {r.customer for r in gold} == {"A", "B"}


def test_global_figures(tables):
    s, c = tables
    assert effectiveness.global_roi(s, c).first().roi == pytest.approx(183.5833, abs=1e-4)
    roi = effectiveness.customer_roi(s, c)
    corr = effectiveness.calls_sales_correlation(roi).first()
    assert (corr.r, corr.strength) == (0.28, "weak")
    above = effectiveness.customers_above_roi(roi, effectiveness.global_roi(s, c)).first()
    assert (above.customers, above.above) == (4, 2)


def test_headline_rows(tables):
    s, c = tables
    kpis = reports.correlation_report_kpis(s, c).first()
    assert (kpis.best_segment, kpis.best_call_type, kpis.customers, kpis.above) == ("Gold", "Email", 4, 2)
    sk = reports.sales_report_kpis(s, s).first()
    assert (sk.top_product, sk.top_product_sales, sk.transactions) == ("P1", 1301.0, 13)


def test_single_month_empties_growth_views(spark):
    s = fx.sales(spark, [r for r in fx.SALES_ROWS if r[6] == "Feb-2024"])
    c = fx.calls(spark)
    row = sales.latest_month_growth(s).first()
    assert (row.month_start, row.prev_month_start, row.growth_pct) == (None, None, None)
    assert sales.product_momentum(s).count() == 0
    assert effectiveness.visit_pressure(s, c).count() == 0


def test_reversed_row_order_changes_only_first_line_rule(spark, tables):
    s, c = tables
    flipped = fx.sales(spark, [(100 - r[0],) + r[1:] for r in fx.SALES_ROWS])
    before = {r.segment: r.roi for r in effectiveness.segment_roi(s, c).collect()}
    after = {r.segment: r.roi for r in effectiveness.segment_roi(flipped, c).collect()}
    assert before != after
    for op in (effectiveness.customer_roi, effectiveness.call_type_roi, effectiveness.roi_matrix):
        assert sorted(op(s, c).collect()) == sorted(op(flipped, c).collect())


def test_one_call_per_customer_gives_null_correlation(spark, tables):
    s, _ = tables
    firsts = {}
    for row in fx.CALL_ROWS:
        firsts.setdefault(row[0], row)
    c = fx.calls(spark, list(firsts.values()))
    corr = effectiveness.calls_sales_correlation(effectiveness.customer_roi(s, c)).first()
    assert (corr.r, corr.strength) == (None, "weak")


def test_no_calls_keeps_schemas(spark, tables):
    s, _ = tables
    c = fx.calls(spark, [])
    assert effectiveness.global_roi(s, c).first().roi == 0.0
    assert activity.call_type_mix(c).count() == 0
    assert effectiveness.customer_roi(s, c).columns == ["customer", "calls", "net_sales", "roi"]
    assert effectiveness.customer_scorecard(s, c).count() == 0
    cov = activity.call_coverage(c, s).first()
    assert (cov.calls, cov.coverage_pct) == (0, 0.0)


def test_every_duration_unknown(spark):
    rows = [r[:4] + (None,) + r[5:] for r in fx.CALL_ROWS]
    dur = activity.call_duration(fx.calls(spark, rows)).first()
    assert (dur.total_minutes, dur.mean_minutes) == (None, None)


def test_calls_of_unknown_customers_only(spark, tables):
    s, _ = tables
    c = fx.calls(spark, [r for r in fx.CALL_ROWS if r[0] in ("X", "Y")])
    assert effectiveness.customer_roi(s, c).count() == 0
    assert effectiveness.segment_roi(s, c).count() == 0
    assert effectiveness.roi_matrix(s, c).count() == 0
