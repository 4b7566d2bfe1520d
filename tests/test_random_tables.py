"""The sales-per-call operators against a literal row-by-row computation on random tables.

The generated rows are made up for the test: few customer names (so keys repeat
and collide across tables), nulls in every nullable column, repeated rows and
zero or negative amounts.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldlens.operators import effectiveness

from . import fixtures as fx

NAMES = st.sampled_from(["A", "B", "A ", "c", None])
SEGMENTS = st.sampled_from(["Gold", "Silver", None])
TYPES = st.sampled_from(["Visit", "Phone", None])
AMOUNTS = st.one_of(st.none(), st.integers(-50, 500).map(lambda v: Decimal(v) / 4))

sales_rows = st.lists(st.tuples(NAMES, SEGMENTS, AMOUNTS), min_size=0, max_size=12)
call_rows = st.lists(st.tuples(NAMES, TYPES), min_size=0, max_size=12)


def _round0(x: float) -> float:
    return float(round(x)) + 0.0


def _expected(sales, calls):
    """Literal pairings of calls with sales lines, as the reports define them."""
    first = {}
    for seq, (cust, seg, amt) in enumerate(sales):
        first.setdefault(cust, (seg, amt))
    seg_sales, seg_calls = defaultdict(Decimal), defaultdict(int)
    seen_segments = set()
    for cust, _ in calls:
        if cust in first:
            seg, amt = first[cust]
            if seg is None:
                continue
            seen_segments.add(seg)
            if amt is not None:
                seg_sales[seg] += amt
            if cust is not None:
                seg_calls[seg] += 1
    segment = {
        s: (float(seg_sales[s]), seg_calls[s], _round0(float(seg_sales[s]) / seg_calls[s]) if seg_calls[s] else None)
        for s in seen_segments
    }

    totals = defaultdict(Decimal)
    for cust, _, amt in sales:
        if cust is not None and amt is not None:
            totals[cust] += amt
    named = {cust for cust, _, _ in sales if cust is not None}
    type_sales, type_calls, seen_types = defaultdict(Decimal), defaultdict(int), set()
    for cust, ctype in calls:
        if ctype is None:
            continue
        seen_types.add(ctype)
        if cust is not None:
            type_calls[ctype] += 1
            if cust in named:
                type_sales[ctype] += totals[cust]
    call_type = {
        t: (float(type_sales[t]), type_calls[t], _round0(float(type_sales[t]) / type_calls[t]) if type_calls[t] else None)
        for t in seen_types
    }

    pairs, pair_sales = defaultdict(int), defaultdict(Decimal)
    for cust, ctype in calls:
        for lcust, seg, amt in sales:
            if lcust == cust and seg is not None and ctype is not None:
                pairs[(seg, ctype)] += 1
                if amt is not None:
                    pair_sales[(seg, ctype)] += amt
    matrix = {k: (pairs[k], float(pair_sales[k]), _round0(float(pair_sales[k]) / pairs[k])) for k in pairs}
    return segment, call_type, matrix


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sales=sales_rows, calls=call_rows)
def test_fan_out_operators_match_literal_pairing(spark, sales, calls):
    sales_df = fx.sales(
        spark,
        [(i + 1, cust, seg, "Paris", "P1", "P1-S", "Feb-2024", 1, amt) for i, (cust, seg, amt) in enumerate(sales)],
    )
    calls_df = fx.calls(spark, [(cust, "2024-02-01", ctype, "Done", 10, None, None, None) for cust, ctype in calls])
    segment, call_type, matrix = _expected(sales, calls)
    got_segment = {r.segment: (r.sales, r.calls, r.roi) for r in effectiveness.segment_roi(sales_df, calls_df).collect()}
    got_type = {r.call_type: (r.sales, r.calls, r.roi) for r in effectiveness.call_type_roi(sales_df, calls_df).collect()}
    got_matrix = {
        (r.segment, r.call_type): (r.pairs, r.sales, r.roi) for r in effectiveness.roi_matrix(sales_df, calls_df).collect()
    }
    assert got_segment == segment
    assert got_type == call_type
    assert got_matrix == matrix
