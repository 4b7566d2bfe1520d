"""Typing raw exports into the sales and calls tables every report reads.

``normalize_sales`` and ``normalize_calls`` are pure projections: one output row
per input row, text copied as exported (no trimming or case folding), so that a
customer name typed differently in the two sheets stays different. They check
that every required column exists before any row is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.functions.dates import (
    month_label_of,
    month_start_from_label,
    parse_call_timestamp,
    quarter_label_of,
    year_from_text,
)

AMOUNT = T.DecimalType(18, 4)

SALES_RAW_COLUMNS = (
    "row_seq",
    "file_name",
    "customer",
    "segment",
    "city",
    "product_group",
    "product_pack",
    "month_label",
    "quarter_label",
    "year",
    "quantity",
    "net_sales",
)

CALLS_RAW_COLUMNS = (
    "row_seq",
    "file_name",
    "customer",
    "created_at",
    "call_type",
    "status",
    "duration",
    "product_1",
    "product_2",
    "product_3",
)

SALES_SCHEMA = T.StructType(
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
        T.StructField("year", T.IntegerType()),
        T.StructField("quantity", AMOUNT),
        T.StructField("net_sales", AMOUNT),
        T.StructField("month_start", T.DateType()),
    ]
)

CALLS_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration", AMOUNT),
        T.StructField("product_1", T.StringType()),
        T.StructField("product_2", T.StringType()),
        T.StructField("product_3", T.StringType()),
        T.StructField("month_label", T.StringType()),
        T.StructField("quarter_label", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_start", T.DateType()),
    ]
)


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Fail, naming the first missing column, before any row is read."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise MissingColumnError(f"{table} is missing required column '{name}'")


def _text(name: str):
    return F.col(name).cast("string").alias(name)


def normalize_sales(raw: DataFrame) -> DataFrame:
    """Type raw sales lines.

    ``year`` becomes an integer read through a number ('2024.0' gives 2024,
    junk gives null); ``month_start`` is the first day of an English
    ``Mon-yyyy`` label, else null. Quarter labels are kept as text.
    """
    require_columns(raw, SALES_RAW_COLUMNS, "sales")
    return raw.select(
        F.col("row_seq").cast("long").alias("row_seq"),
        _text("file_name"),
        _text("customer"),
        _text("segment"),
        _text("city"),
        _text("product_group"),
        _text("product_pack"),
        _text("month_label"),
        _text("quarter_label"),
        year_from_text(F.col("year")).alias("year"),
        F.col("quantity").cast(AMOUNT).alias("quantity"),
        F.col("net_sales").cast(AMOUNT).alias("net_sales"),
        month_start_from_label(F.col("month_label").cast("string")).alias("month_start"),
    )


def normalize_calls(raw: DataFrame) -> DataFrame:
    """Type raw rep calls, keeping calls whose creation date cannot be read.

    ``created_at`` is read as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; the
    month label, quarter label, year and month start derive from it and are
    null with it.
    """
    require_columns(raw, CALLS_RAW_COLUMNS, "calls")
    created = F.col("created_at")
    if dict(raw.dtypes)["created_at"] == "string":
        created = parse_call_timestamp(created)
    else:
        created = created.cast("timestamp_ntz")
    typed = raw.select(
        F.col("row_seq").cast("long").alias("row_seq"),
        _text("file_name"),
        _text("customer"),
        created.alias("created_at"),
        _text("call_type"),
        _text("status"),
        F.col("duration").cast(AMOUNT).alias("duration"),
        _text("product_1"),
        _text("product_2"),
        _text("product_3"),
    )
    ts = F.col("created_at")
    return typed.select(
        "*",
        month_label_of(ts).alias("month_label"),
        quarter_label_of(ts).alias("quarter_label"),
        F.year(ts).alias("year"),
        F.trunc(ts.cast("date"), "month").alias("month_start"),
    )
