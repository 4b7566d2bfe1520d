"""Growth figures against a direct computation on random tables.

The generated rows are made up for the test: a few months (one label in French,
one null), products and customers that repeat, null amounts and negative ones.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldlens.operators import effectiveness, sales
from fieldlens.sources.schema import normalize_sales

from . import fixtures as fx

MONTHS = {"Nov-2023": 1, "Dec-2023": 2, "Feb-2024": 3}
LABELS = st.sampled_from(["Nov-2023", "Dec-2023", "Feb-2024", "févr.-2024", None])
PRODUCTS = st.sampled_from(["P1", "P2", "P3", None])
CUSTOMERS = st.sampled_from(["A", "B", None])
SEGMENTS = st.sampled_from(["Gold", "Silver", None])
AMOUNTS = st.one_of(st.none(), st.integers(-40, 400).map(lambda v: Decimal(v) / 4))

rows = st.lists(st.tuples(CUSTOMERS, SEGMENTS, PRODUCTS, LABELS, AMOUNTS), min_size=0, max_size=14)


def _r1(x: float) -> float:
    return float(round(x * 10)) / 10 + 0.0


def _momentum(data):
    months = sorted({MONTHS[m] for _, _, _, m, _ in data if m in MONTHS})
    if len(months) < 2:
        return {}
    last, prev = months[-1], months[-2]
    totals, sold = defaultdict(Decimal), set()
    for _, _, prod, m, amt in data:
        if prod is None or m not in MONTHS:
            continue
        if MONTHS[m] == last:
            sold.add(prod)
        if amt is not None:
            totals[(prod, MONTHS[m])] += amt
    out = {}
    if not sold:
        return out
    month_total = sum((totals[(p, last)] for p in sold), Decimal(0))
    growths = {}
    for p in sold:
        lt, pt = totals[(p, last)], totals[(p, prev)]
        growths[p] = _r1(float(lt - pt) / float(pt) * 100) if pt > 0 else 0.0
    mean = sum((Decimal(str(g)) for g in growths.values()), Decimal(0)) / len(growths)
    for p in sold:
        share = _r1(float(totals[(p, last)]) / float(month_total) * 100) if month_total > 0 else 0.0
        gap = float((Decimal(str(growths[p])) - mean).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)) + 0.0
        out[p] = (float(totals[(p, last)]), growths[p], share, gap)
    return out


def _pressure(data, calls):
    months = sorted({MONTHS[m] for _, _, _, m, _ in data if m in MONTHS})
    if len(months) < 2:
        return {}
    last, prev = months[-1], months[-2]
    sums, present = defaultdict(Decimal), set()
    for cust, seg, _, m, amt in data:
        if cust is None or seg is None or m not in MONTHS or MONTHS[m] not in (last, prev):
            continue
        present.add((seg, cust))
        if amt is not None:
            sums[(seg, cust, MONTHS[m])] += amt
    counts = defaultdict(int)
    for cust in calls:
        if cust is not None:
            counts[cust] += 1
    out = {}
    for seg, cust in present:
        lt, pt = sums[(seg, cust, last)], sums[(seg, cust, prev)]
        growth = _r1(float(lt - pt) / float(pt) * 100) if pt > 0 else 0.0
        out[(seg, cust)] = (counts[cust], growth)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, calls=st.lists(CUSTOMERS, max_size=6))
def test_growth_matches_direct_computation(spark, data, calls):
    df = normalize_sales(
        spark.createDataFrame(
            [
                (i + 1, "book.xlsx", cust, seg, "Lyon", prod, "pack", label, "Q", "2024", Decimal(1), amt)
                for i, (cust, seg, prod, label, amt) in enumerate(data)
            ],
            fx.RAW_SALES_SCHEMA,
        )
    )
    calls_df = fx.calls(spark, [(cust, "2024-02-01", "Visit", "Done", 10, None, None, None) for cust in calls])
    got = {
        r.product_group: (r.net_sales, r.growth_pct, r.share_pct, r.gap_to_mean)
        for r in sales.product_momentum(df).collect()
    }
    assert got == _momentum(data)
    pressure = {(r.segment, r.customer): (r.calls, r.growth_pct) for r in effectiveness.visit_pressure(df, calls_df).collect()}
    assert pressure == _pressure(data, calls)
