"""Exporting the customer scorecard as one CSV file.

The file is UTF-8 with a header line, no index column and numbers written in
plain notation (no thousands separators, units or exponents), ordered by net
sales descending then customer. Text is quoted where needed, with quotes
doubled inside quoted text, and kept exactly (leading and trailing spaces
included).

The sort runs distributed; ``coalesce(1)`` then streams the sorted partitions,
in order, into the single output file without gathering them in memory. Each
export goes to its own versioned folder, so a new export supersedes the earlier
ones without deleting them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORECARD_CSV_SCHEMA = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("calls", T.LongType()),
        T.StructField("net_sales", T.DoubleType()),
        T.StructField("roi", T.DoubleType()),
        T.StructField("profile", T.StringType()),
    ]
)

# Spark trims spaces around values when writing CSV unless told not to; names
# that differ only by a trailing space are different customers.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_number(amount: Column) -> Column:
    """A double with at most four decimals as plain text: 1234.5, 75779, -0.25."""
    text = F.round(amount, 4).cast("decimal(38,4)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def _new_version() -> str:
    # Zero-padded nanoseconds sort in time order; the suffix keeps concurrent exports apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def export_scorecard_csv(spark: SparkSession, scorecard: DataFrame, path: str, one_file: bool = True) -> DataFrame:
    """Write ``scorecard`` as one CSV file in a new folder ``path/<version>``.

    The newest version supersedes every earlier export (``latest_export``);
    nothing already under ``path`` is touched. Returns the rows read back from
    the file just written. Without ``one_file`` the sort is distributed and writes
    several files, ordered by name.
    """
    target = f"{path.rstrip('/')}/{_new_version()}"
    order = F.col("net_sales").desc(), F.col("customer").asc()
    # One file is one task, so the rows are sorted inside it.
    ordered = scorecard.repartition(1).sortWithinPartitions(*order) if one_file else scorecard.orderBy(*order)
    text = ordered.select(
        "customer",
        F.col("calls").cast("string").alias("calls"),
        plain_number(F.col("net_sales")).alias("net_sales"),
        plain_number(F.col("roi")).alias("roi"),
        "profile",
    )
    text.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(target)
    return read_scorecard_csv(spark, target)


def read_scorecard_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of one export folder."""
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").schema(SCORECARD_CSV_SCHEMA).csv(folder)


def latest_export(spark: SparkSession, path: str) -> str:
    """The folder of the newest export under ``path``."""
    folders = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{path.rstrip('/')}/*")
    newest = folders.select(F.regexp_extract("path", r"/([^/]+)/[^/]+\.csv$", 1).alias("v")).agg(F.max("v")).first()[0]
    return f"{path.rstrip('/')}/{newest}"
