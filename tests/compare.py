"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("sales_lines", "rep_calls", "workbooks", "filter_presets")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, float)):
        return ("num", float(value))
    if isinstance(value, datetime.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if value is None:
        return ("null", "")
    return ("str", str(value))


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_columns, spark_rows, sql_columns, sql_rows, ordered: bool = False):
    assert list(spark_columns) == list(sql_columns), (spark_columns, sql_columns)
    left = [tuple(_norm(v) for v in row) for row in spark_rows]
    right = [tuple(_norm(v) for v in row) for row in sql_rows]
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    if not ordered:
        left.sort()
        right.sort()
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {spark_columns[j]}: {x} != {y}\n{a}\n{b}"
