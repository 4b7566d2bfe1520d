"""Data-quality report on exported workbooks.

A row is *repeated* when it equals the row just before it in the same sheet, position aside:
the CRM sometimes writes a row twice. Equal rows further apart are separate sales or calls. Rows are
compared as exported, before any typing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.dates import month_start_from_label, parse_call_timestamp
from fieldlens.operators.common import as_double, exact_sum


def _digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values, each with its length, so that only equal rows (null equal to null) share it."""
    texts = [F.col(name).cast("string") for name in columns]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def with_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``is_repeated``; nulls count as equal. A file's rows meet in one task, at most a full sheet.

    Rows are compared by their digests, so that only these and the columns used later are shuffled.
    """
    digested = rows.withColumn("_digest", _digest([name for name in rows.columns if name not in ("row_seq", "file_name")]))
    before = F.lag("_digest").over(Window.partitionBy("file_name").orderBy("row_seq"))
    return digested.withColumn("is_repeated", F.coalesce(before == F.col("_digest"), F.lit(False))).drop("_digest")


def audit_exports(workbooks: DataFrame, raw_sales: DataFrame, raw_calls: DataFrame) -> DataFrame:
    """Per file of ``workbooks``: its rows, those repeated or undated, and calls of unknown customers.

    ``repeated_sales`` is what the repeated lines count twice. A call is unmatched when its customer is
    null or has no sales line in any file. Files without rows show zeros.
    """
    lines = with_repeats(raw_sales).groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if("is_repeated").alias("repeated_lines"),
        exact_sum(F.when(F.col("is_repeated"), F.col("net_sales"))).alias("repeated_sales"),
        F.count_if(month_start_from_label(F.col("month_label")).isNull()).alias("undated_lines"),
    )
    # One row per file and customer meets the sales customers, so a busy customer is a row per file.
    calls = with_repeats(raw_calls).groupBy("file_name", "customer").agg(
        F.count("*").alias("calls"),
        F.count_if("is_repeated").alias("repeated_calls"),
        F.count_if(parse_call_timestamp(F.col("created_at")).isNull()).alias("undated_calls"),
    )
    buyers = raw_sales.select("customer").distinct().withColumn("buys", F.lit(True))
    calls = calls.join(buyers, "customer", "left").groupBy("file_name").agg(
        F.sum("calls").alias("calls"),
        F.sum("repeated_calls").alias("repeated_calls"),
        F.sum("undated_calls").alias("undated_calls"),
        F.sum(F.when(F.col("buys").isNull(), F.col("calls")).otherwise(0)).alias("unmatched_calls"),
    )
    joined = workbooks.select("file_name").join(lines, "file_name", "left").join(calls, "file_name", "left")
    counts = ["lines", "repeated_lines", "repeated_sales", "undated_lines", "calls", "repeated_calls", "undated_calls", "unmatched_calls"]
    filled = {name: F.coalesce(F.col(name), F.lit(0)) for name in counts}
    filled["repeated_sales"] = as_double(filled["repeated_sales"])
    return joined.select("file_name", *[column.alias(name) for name, column in filled.items()])
