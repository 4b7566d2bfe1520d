"""Continuous ingestion of workbook files as they land.

Each micro-batch of uploads is decoded once and appended to three tables: ``sales``, ``calls`` and
``bad_files``. A batch writes a folder of its own in each table, then a one-row commit that names
the batch and its folders. Spark replays a batch that failed before its progress was recorded; the
replay writes new folders and a new commit, and readers take one commit per batch. So no row is
lost or counted twice, whenever the query stops, and nothing is ever deleted.

Layout under the root::

    <table>/attempt=<attempt>/part-*.parquet
    commits/<attempt>/part-*.parquet   (batch_id, attempt)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldlens.sources import uploads as landed

SALES, CALLS, BAD_FILES = "sales", "calls", "bad_files"


def append_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Decode one batch of uploads and commit its rows."""
    attempt = f"batch-{batch_id:012d}-{uuid.uuid4().hex}"
    rows = landed.decoded_rows(batch).persist()
    try:
        found = landed.split_rows(rows, batch)
        for name, table in ((SALES, found.sales), (CALLS, found.calls), (BAD_FILES, found.bad_files)):
            table.write.mode("errorifexists").parquet(f"{root}/{name}/attempt={attempt}")
    finally:
        rows.unpersist()
    commit = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{root}/commits/{attempt}")


def ingest_uploads(uploads: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows of every workbook in the stream ``uploads`` to the tables under ``root``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, root)

    writer = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables: the rows of every committed batch, once each."""
    commits = spark.read.parquet(f"{root}/commits/*").groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return spark.read.parquet(f"{root}/{name}").join(commits.select("attempt"), "attempt").drop("attempt")


def read_both_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines and calls in one table, told apart by ``sheet``; the other's columns are null."""
    sales, calls = (
        read_ingested(spark, root, name).withColumn("sheet", F.lit(name)).drop("row_seq", "file_name") for name in (SALES, CALLS)
    )
    both = sales.unionByName(calls, allowMissingColumns=True)
    return both.select(
        "upload_id", "sheet", "line", "customer", "segment", "city", "product_group", "product_pack", "quantity", "net_sales",
        "created_at", "call_type", "status", "duration", "product_1", "product_2", "product_3",
        "month_label", "quarter_label", "year", "month_start",
    )
