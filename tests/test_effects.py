"""Audit, name matching, effects of calls and forecasts on worked values."""

from __future__ import annotations

import datetime
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import audit, forecast, names, response
from fieldlens.sources.schema import normalize_calls, normalize_sales

SALES = (
    "row_seq long, file_name string, customer string, segment string, city string, product_group string, product_pack string, "
    "month_label string, quarter_label string, year string, quantity decimal(18,4), net_sales decimal(18,4)"
)
CALLS = (
    "row_seq long, file_name string, customer string, created_at string, call_type string, status string, "
    "duration decimal(18,4), product_1 string, product_2 string, product_3 string"
)
MONTHS = [datetime.date(2024 + number // 12, number % 12 + 1, 1) for number in range(30)]


def _label(month: int) -> str:
    return MONTHS[month].strftime("%b-%Y")


def _sales(spark, rows):
    """Raw lines from (file, customer, month label, product, amount)."""
    full = [
        (n, file, who, None, None, product, None, month, None, "2024", None, None if amount is None else Decimal(str(amount)))
        for n, (file, who, month, product, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SALES)


def _calls(spark, rows):
    """Raw calls from (file, customer, created_at, up to three products)."""
    full = [(n, file, who, at, None, None, None, *products, *[None] * (3 - len(products))) for n, (file, who, at, products) in enumerate(rows)]
    return spark.createDataFrame(full, CALLS)


def test_audit_counts_rows_repeated_at_once(spark):
    books = spark.createDataFrame([("a",), ("b",), ("empty",)], "file_name string")
    line, undated = ("a", "X", "Jan-2024", "P", 5), ("a", None, "janv.-2024", None, None)
    lines = [line, line, line, undated, undated, line, ("b", "X", "Jan-2024", "P", 5), ("gone", "Z", None, "P", 1)]
    call = ("b", "X", "2024-01-01", [])
    calls = [call, call, ("b", "x", "2024-02-30", []), call, ("b", None, None, []), ("b", None, None, []), ("b", "Z", "2024-01-01 25:00:00", [])]
    found = audit.audit_exports(books, _sales(spark, lines), _calls(spark, calls)).collect()
    assert {row.file_name: tuple(row)[1:] for row in found} == {
        "a": (6, 3, 10.0, 2, 0, 0, 0, 0),
        "b": (1, 0, 0.0, 0, 7, 2, 4, 3),
        "empty": (0, 0, 0.0, 0, 0, 0, 0, 0),
    }


def test_audit_compares_rows_without_moving_their_texts(spark):
    lines = _sales(spark, [("a", "X", "Jan-2024", "P", 5)] * 2)
    # Equal texts in other columns, or split otherwise between two columns, make another row.
    moved = lines.withColumn("segment", F.when(F.col("row_seq") == 1, F.lit("1:P")))
    assert [row.is_repeated for row in audit.with_repeats(lines).orderBy("row_seq").collect()] == [False, True]
    assert [row.is_repeated for row in audit.with_repeats(moved).orderBy("row_seq").collect()] == [False, False]
    plan = audit.with_repeats(lines).select("file_name", "is_repeated")._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.splitlines() if "Window [" in line)
    below = plan[plan.index(window) + len(window) :].strip().splitlines()[0]
    assert "named_struct" not in plan and "sha2" in below


def test_names_match_in_any_case_and_spacing(spark):
    # Made-up names whose letters change length or shape with case.
    bought = ["Straße Apotheke", "ΟΔΟΣ Νίκης", "Café  du Port", "café du port", "café du port", "ILE ẞ", "İzmir", "Exact"]
    sales = normalize_sales(_sales(spark, [("a", name, None, None, 2 if name != "ILE ẞ" else None) for name in bought]))
    called = ["STRASSE APOTHEKE", "οδος  νίκης ", "\tCAFÉ DU PORT", "Cafe du port", "ile ß", "i̇zmir", "Exact", "Exact", "exact", None, "Nobody", "Nobody"]
    calls = normalize_calls(_calls(spark, [("a", name, None, []) for name in called]))
    found = {row.customer: tuple(row)[1:] for row in names.reconcile_customer_names(calls, sales).collect()}
    assert found == {
        "STRASSE APOTHEKE": (1, "Straße Apotheke", 2.0),
        "οδος  νίκης ": (1, "ΟΔΟΣ Νίκης", 2.0),
        "\tCAFÉ DU PORT": (1, "café du port", 4.0),
        "Cafe du port": (1, None, None),
        "ile ß": (1, "ILE ẞ", 0.0),
        "i̇zmir": (1, "İzmir", 2.0),
        "exact": (1, "Exact", 2.0),
        "Nobody": (2, None, None),
    }


def test_response_by_lag_equals_dense_correlation(spark):
    rng = random.Random(9)
    months = [0, 1, 2, 4, 5, 6, 7, 9, 12]
    lines = [("a", rng.choice("ABCD"), _label(rng.choice(months)), "P", rng.randint(-5, 90)) for _ in range(60)]
    lines += [("a", "nobody", _label(month), "P", 1) for month in months] + [("a", "A", "janv.-2024", "P", 900)]
    calls = [("a", rng.choice("ABCDE"), str(MONTHS[rng.choice(months)]), []) for _ in range(40)]
    calls += [("a", "A", str(MONTHS[3]), []), ("a", "A", "soon", []), ("a", None, str(MONTHS[0]), [])]
    found = response.sales_response_by_lag(normalize_sales(_sales(spark, lines)), normalize_calls(_calls(spark, calls))).collect()

    place = {_label(month): number for number, month in enumerate(months)}
    bought, called = np.zeros((4, len(months))), np.zeros((4, len(months)))
    for _, who, label, _, amount in lines:
        if who in "ABCD" and label in place:
            bought["ABCD".index(who), place[label]] += amount
    for _, who, day, _ in calls:
        month = months.index(MONTHS.index(datetime.date.fromisoformat(day))) if day != "soon" and day != str(MONTHS[3]) else None
        if who and who in "ABCD" and month is not None:
            called["ABCD".index(who), month] += 1
    bought -= bought.mean(axis=1, keepdims=True)
    called -= called.mean(axis=1, keepdims=True)
    assert sorted(row.lag for row in found) == list(range(7))
    for row in found:
        x, y = called[:, : len(months) - row.lag], bought[:, row.lag :]
        assert row.pairs == x.size
        assert row.r == pytest.approx(np.corrcoef(x.ravel(), y.ravel())[0, 1], abs=1e-9)


def test_response_without_variation_has_no_correlation(spark):
    lines = [("a", "A", _label(month), "P", 0.1) for month in range(3)]
    calls = [("a", "A", str(MONTHS[month]), []) for month in (0, 0, 1)]
    found = response.sales_response_by_lag(normalize_sales(_sales(spark, lines)), normalize_calls(_calls(spark, calls))).collect()
    assert sorted(map(tuple, found)) == [(0, 3, None), (1, 2, None), (2, 1, None)]


def test_sales_after_presentation_on_worked_values(spark):
    lines = [("a", "A", _label(month), " velorax ", 10 + month) for month in range(8)]
    lines += [("a", "B", _label(month), "VELORAX", 100) for month in range(8)] + [("a", None, _label(2), "Velorax", 50), ("a", "A", _label(2), "OTHER", 999)]
    calls = [
        ("a", "A", str(MONTHS[3]), ["Velorax", "VELORAX "]),
        ("a", "A", str(MONTHS[3]), ["velorax"]),
        ("a", "A", str(MONTHS[4]), [None, "velorax", "unsold"]),
        ("a", "A", str(MONTHS[5]), ["velorax"]),
        ("a", "prospect", str(MONTHS[3]), ["velorax"]),
    ]
    found = response.sales_after_presentation(normalize_sales(_sales(spark, lines)), normalize_calls(_calls(spark, calls))).collect()
    before, after = (10 + 11 + 12) + (11 + 12 + 13), (14 + 15 + 16) + (15 + 16 + 17)
    market = before + 600 + 2 * 50, after + 600
    by_product = {row.product: tuple(row)[1:] for row in found}
    assert by_product["VELORAX"][:5] == (2, before, after, *market)
    assert by_product["VELORAX"][5] == pytest.approx((after / before) / (market[1] / market[0]))
    assert by_product["UNSOLD"] == (1, 0.0, 0.0, 0.0, 0.0, None) and len(by_product) == 2


def test_sales_after_presentation_equals_a_loop_over_presentations(spark):
    rng = random.Random(5)
    customers, products = ["A", "B", "C", None], ["P", " q", "Q", None]
    lines = [("a", rng.choice(customers), _label(rng.randrange(16)), rng.choice(products), rng.choice([None, -3, 10, 25])) for _ in range(150)]
    lines += lines[:20] + [("a", "undated", None, "P", 70), ("a", "A", _label(0), None, 1), ("a", "A", _label(15), None, 1)]
    who_is_called = [*customers, "undated", "prospect"]
    calls = [("a", rng.choice(who_is_called), rng.choice([str(MONTHS[rng.randrange(16)]), None]), [rng.choice(["p ", "Q", "R", None])]) for _ in range(60)]
    calls += calls[:10]
    found = response.sales_after_presentation(normalize_sales(_sales(spark, lines)), normalize_calls(_calls(spark, calls))).collect()

    sold = [(who, MONTHS.index(datetime.datetime.strptime(label, "%b-%Y").date()), (product or "").strip().upper(), amount or 0) for _, who, label, product, amount in lines if label]
    presented = {(who, MONTHS.index(datetime.date.fromisoformat(day)), names[0].strip().upper()) for _, who, day, names in calls if who in ("A", "B", "C") and day and names[0]}
    expected = {}
    for who, month, product in presented:
        if 3 <= month <= 12:
            sums = expected.setdefault(product, [0] * 5)
            sums[0] += 1
            for buyer, at, name, amount in sold:
                if name == product and 0 < abs(at - month) <= 3:
                    side = 1 if at < month else 2
                    sums[side] += amount if buyer == who else 0
                    sums[side + 2] += amount
    assert set(expected) == {"P", "Q", "R"}
    assert {row.product: list(row)[1:6] for row in found} == expected


def test_sales_after_presentation_moves_few_rows(spark):
    line, call = ("a", "A", _label(3), "P", 1), ("a", "A", str(MONTHS[3]), ["P"])
    found = response.sales_after_presentation(normalize_sales(_sales(spark, [line])), normalize_calls(_calls(spark, [call])))
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # Presentations aren't repeated for each month around them, and only one sum is kept per customer.
    assert all("product_1" in step for step in steps if "Generate" in step)
    assert len([step for step in steps if "Aggregate [customer" in step and "sum(net_sales" in step]) == 1


def test_forecast_beats_repeating_the_last_quarter(spark):
    rng = random.Random(12)
    levels = {f"C{number}": rng.uniform(50, 5000) for number in range(150)}
    lines = [("a", who, _label(month), "P", round(level * rng.uniform(0, 2))) for who, level in levels.items() for month in range(30) if rng.random() < 0.5]
    lines += [("a", "new", _label(29), "P", 40), ("a", "undated", None, "P", 40), ("a", None, _label(29), "P", 40), ("a", "returns", _label(20), "P", -30)]

    def run(rows):
        return {row.customer: row for row in forecast.forecast_customer_sales(normalize_sales(_sales(spark, rows))).collect()}

    found = run(lines)
    assert set(found) == {*levels, "new", "returns"} and all(row.expected >= 0 and row.forecast >= 0 for row in found.values())
    assert (found["new"].actual, found["new"].expected) == (40.0, 0.0) and found["new"].forecast > 0

    def sold(who, first, last):
        labels = {_label(month) for month in range(first, last)}
        return max(0, sum(line[4] for line in lines if line[1] == who and line[2] in labels))

    errors = [sum((math.sqrt(guess) - math.sqrt(sold(who, 27, 30))) ** 2 for who, guess in guesses.items())
              for guesses in ({who: row.expected for who, row in found.items()}, {who: sold(who, 24, 27) for who in found})]
    assert errors[0] < 0.8 * errors[1]
    # What happened in the latest quarter has no say in what was expected for it.
    late = {_label(month) for month in range(27, 30)}
    changed = run([(*line[:4], 7777) if line[2] in late else line for line in reversed(lines)])
    assert all(changed[who].expected == pytest.approx(found[who].expected, rel=1e-9) for who in found)
