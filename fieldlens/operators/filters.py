"""Dashboard filters and the choices they offer.

Sales filters and calls filters are independent: a sales filter never reaches
the calls, so one year's sales can be set against every year's calls. Each set
filter is an exact equality (null data never matches); an unset filter
(``None``) passes every row. Spark pushes these equalities into the Parquet
scan, so a filtered report reads only the row groups it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.dates import month_label_of

# Sales filter name -> column of the normalized sales table, in dashboard order.
SALES_FILTER_COLUMNS = {
    "year": "year",
    "quarter": "quarter_label",
    "month": "month_label",
    "product": "product_group",
    "pack": "product_pack",
    "segment": "segment",
    "city": "city",
}


def _all_of(conditions: list[Column]) -> Column | None:
    combined = None
    for cond in conditions:
        combined = cond if combined is None else (combined & cond)
    return combined


def filter_sales(
    sales: DataFrame,
    year: int | None = None,
    quarter: str | None = None,
    month: str | None = None,
    product: str | None = None,
    pack: str | None = None,
    segment: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Sales lines matching every set filter; ``year`` compares with the integer year."""
    chosen = {
        "year": year,
        "quarter": quarter,
        "month": month,
        "product": product,
        "pack": pack,
        "segment": segment,
        "city": city,
    }
    conditions = [
        F.col(SALES_FILTER_COLUMNS[name]) == F.lit(value)
        for name, value in chosen.items()
        if value is not None
    ]
    cond = _all_of(conditions)
    return sales if cond is None else sales.where(cond)


def filter_calls(calls: DataFrame, month: str | None = None, status: str | None = None) -> DataFrame:
    """Calls of one ``Mon-yyyy`` month and/or one status; undated calls never match a month."""
    conditions = []
    if month is not None:
        conditions.append(F.col("month_label") == F.lit(month))
    if status is not None:
        conditions.append(F.col("status") == F.lit(status))
    cond = _all_of(conditions)
    return calls if cond is None else calls.where(cond)


def _domain_entry(dimension: str, value: Column, order_num: Column | None = None) -> Column:
    return F.struct(
        F.lit(dimension).alias("dimension"),
        value.cast("string").alias("value"),
        (order_num if order_num is not None else F.lit(None)).cast("long").alias("order_num"),
    )


def _number_domains(entries: list[Column], df: DataFrame) -> DataFrame:
    """Distinct (dimension, value) pairs numbered from 1 within each dimension.

    One scan emits every dimension's value per row, partial aggregation removes
    repeats before the shuffle, and the numbering window is partitioned by
    dimension, so each task holds one dimension's distinct choices.
    """
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    distinct = exploded.where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("dimension").orderBy(F.col("order_num").asc_nulls_last(), F.col("value"))
    return distinct.select(
        "dimension", "value", F.row_number().over(order).alias("position")
    )


def sales_filter_domains(sales: DataFrame) -> DataFrame:
    """Choices of the seven sales filters in display order.

    Years descend; months follow the calendar and only English ``Mon-yyyy``
    labels are listed; every other dimension, quarters included, sorts as text.
    """
    entries = [
        _domain_entry("year", F.col("year"), -F.col("year")),
        _domain_entry("quarter", F.col("quarter_label")),
        _domain_entry(
            "month",
            F.when(F.col("month_start").isNotNull(), F.col("month_label")),
            F.unix_date(F.col("month_start")),
        ),
        _domain_entry("product", F.col("product_group")),
        _domain_entry("pack", F.col("product_pack")),
        _domain_entry("segment", F.col("segment")),
        _domain_entry("city", F.col("city")),
    ]
    return _number_domains(entries, sales)


def call_filter_domains(calls: DataFrame) -> DataFrame:
    """Choices of the two calls filters: months of dated calls by date, statuses as text."""
    entries = [
        _domain_entry("month", F.col("month_label"), F.unix_date(F.col("month_start"))),
        _domain_entry("status", F.col("status")),
    ]
    return _number_domains(entries, calls)


def month_axis(df: DataFrame) -> DataFrame:
    """Observed months in date order; the last two are the latest and previous month.

    Months without rows do not exist here: "previous" is the previous month
    that has data. The window runs over distinct months only, a set bounded by
    the calendar.
    """
    months = df.where(F.col("month_start").isNotNull()).select("month_start").distinct()
    return months.select(
        "month_start",
        month_label_of(F.col("month_start")).alias("month_label"),
        F.row_number().over(Window.orderBy("month_start")).alias("position"),
    )
