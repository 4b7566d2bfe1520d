"""Continuous ingestion of sales lines and calls into the published tables.

Rows arrive as new files in a landing folder (one file per workbook slice, in
sheet order). Each micro-batch is normalized exactly like a batch load and
appended to a Parquet table by Spark's file sink. The sink records every
committed batch in the table's ``_spark_metadata`` log and the source records
its progress in the checkpoint folder, so a restarted query resumes after the
last committed batch: no row is lost or written twice, and readers of the
table only ever see committed files. Calls entered late are plain rows here
and are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldlens.sources.schema import normalize_calls, normalize_sales


def _start_append(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None, partition_by: str | None):
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest_sales(raw_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append normalized sales lines from ``raw_stream`` to ``table``, partitioned by year."""
    return _start_append(normalize_sales(raw_stream), table, checkpoint, trigger, "year")


def ingest_calls(raw_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append normalized calls from ``raw_stream`` to ``table``, bad dates included."""
    return _start_append(normalize_calls(raw_stream), table, checkpoint, trigger, None)
