"""Small hand-made sales and calls tables with the awkward cases the reports must handle.

The values are made up for the tests. January is missing on purpose (months
are observed, not calendar); there is a null customer on both sides, a null
city, a customer in two segments and two cities, a negative line, a line with
null amounts, a call with an unreadable date, calls to customers who never
bought (X, Y), and products repeated within one call.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldlens.sources.schema import normalize_calls, normalize_sales

RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("product_pack", T.StringType()),
        T.StructField("month_label", T.StringType()),
        T.StructField("quarter_label", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("quantity", T.DecimalType(18, 4)),
        T.StructField("net_sales", T.DecimalType(18, 4)),
    ]
)

RAW_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration", T.DecimalType(18, 4)),
        T.StructField("product_1", T.StringType()),
        T.StructField("product_2", T.StringType()),
        T.StructField("product_3", T.StringType()),
    ]
)

QUARTER = {"Nov-2023": ("Q4-2023", "2023"), "Dec-2023": ("Q4-2023", "2023.0"), "Feb-2024": ("Q1-2024", "2024")}

# row_seq, customer, segment, city, product_group, product_pack, month_label, quantity, net_sales
SALES_ROWS = [
    (1, "A", "Gold", "Lyon", "P1", "P1-S", "Nov-2023", 1, 100),
    (2, "A", "Gold", "Paris", "P2", "P2-S", "Dec-2023", 2, 200),
    (3, "A", "Silver", "Lyon", "P1", "P1-L", "Feb-2024", 3, 300),
    (4, "B", "Gold", "Paris", "P1", "P1-S", "Dec-2023", 4, 400),
    (5, "B", "Gold", "Paris", "P1", "P1-S", "Feb-2024", 5, 501),
    (6, "C", "Silver", None, "P2", "P2-S", "Feb-2024", 1, 50),
    (7, "C", "Silver", "Lille", "P3", "P3-S", "Feb-2024", 2, 150),
    (8, "D", "Silver", "Lille", "P4", "P4-S", "Dec-2023", 1, 80),
    (9, "D", "Silver", "Lille", "P3", "P3-S", "Dec-2023", -1, -30),
    (10, "E", "Bronze", "Nice", "P5", "P5-S", "Dec-2023", 2, 200),
    (11, "E", "Bronze", "Nice", "P5", "P5-S", "Feb-2024", 2, 192),
    (12, None, "Bronze", "Nice", "P2", "P2-S", "Nov-2023", 1, 60),
    (13, "B", "Gold", "Paris", "P2", "P2-S", "Nov-2023", None, None),
]

# customer, created_at, call_type, status, duration, product_1, product_2, product_3
CALL_ROWS = [
    ("A", "2023-12-05", "Visit", "Done", 30, "P1", "P2", None),
    ("A", "2024-02-01", "Visit", "Done", 20, "P1", "P1", None),
    ("A", "2024-02-10", "Phone", "Planned", None, "P2", None, None),
    ("B", "2023-12-12", "Visit", "Done", 45, "P1", None, "P3"),
    ("B", "2024-02-15", "Email", "Done", None, None, None, None),
    ("C", "2024-02-20", "Phone", "Done", 10, "P3", None, None),
    ("C", "not a date", "Phone", None, 5.5, "P2", None, None),
    ("C", "2024-02-21", None, "Done", 15, None, None, None),
    ("D", "2023-12-20", "Visit", "Planned", None, "P4", None, None),
    ("X", "2024-02-22", "Visit", "Done", 25, "P1", None, None),
    ("Y", "2024-02-23", "Email", "Done", None, None, None, None),
    (None, "2024-02-24", "Phone", "Done", 10, None, None, None),
]


def _dec(value):
    return None if value is None else Decimal(str(value))


def raw_sales(spark: SparkSession, rows=None) -> DataFrame:
    rows = SALES_ROWS if rows is None else rows
    data = [
        (seq, "book.xlsx", cust, seg, city, prod, pack, month, QUARTER[month][0], QUARTER[month][1], _dec(q), _dec(v))
        for seq, cust, seg, city, prod, pack, month, q, v in rows
    ]
    return spark.createDataFrame(data, RAW_SALES_SCHEMA)


def raw_calls(spark: SparkSession, rows=None) -> DataFrame:
    rows = CALL_ROWS if rows is None else rows
    data = [
        (1000 + i, "book.xlsx", cust, created, ctype, status, _dec(dur), p1, p2, p3)
        for i, (cust, created, ctype, status, dur, p1, p2, p3) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_CALLS_SCHEMA)


def sales(spark: SparkSession, rows=None) -> DataFrame:
    return normalize_sales(raw_sales(spark, rows))


def calls(spark: SparkSession, rows=None) -> DataFrame:
    return normalize_calls(raw_calls(spark, rows))


def as_dicts(df: DataFrame, key: str | None = None) -> dict | list:
    rows = [r.asDict() for r in df.collect()]
    if key is None:
        return rows
    return {r[key]: r for r in rows}
