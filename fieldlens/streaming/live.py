"""Aggregates kept current while sales lines and calls arrive.

Each live aggregate is a stateful streaming ``groupBy`` in update mode: after
every micro-batch Spark emits the new totals of the groups that batch touched.
No watermark is set, so a row that arrives late (a call entered months after
it happened) still updates its own month; nothing is dropped for lateness. The
state holds one entry per group (months x products, months x call types, or
customers) and lives in the checkpoint folder; for very many customers run the
session with the RocksDB state store provider.

Results go to an upsert log: each micro-batch appends its changed groups,
tagged with the batch id, to a Parquet table. The current result is the row of
the latest batch for every group (``read_current``). A batch replayed after a
failure starts from the same state and input, so it appends the same rows
again; the reader's pick is unchanged, and restarts neither lose nor
double-count anything. Nothing is ever deleted from the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldlens.functions.rounding import ratio, round0
from fieldlens.sources.schema import normalize_calls, normalize_sales


def _upsert_batches(changes: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_current(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every group in an upsert log."""
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def live_monthly_sales_by_product(
    raw_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep net sales per (month, product group) current; lines without a month or product count nowhere."""
    sales = normalize_sales(raw_stream).where(F.col("month_start").isNotNull() & F.col("product_group").isNotNull())
    totals = sales.groupBy("month_start", "product_group").agg(F.sum("net_sales").alias("net_sales"))
    return _upsert_batches(totals, table, checkpoint, trigger)


def read_monthly_sales_by_product(spark: SparkSession, table: str) -> DataFrame:
    current = read_current(spark, table, ["month_start", "product_group"])
    return current.select(
        "month_start", "product_group", F.coalesce(F.col("net_sales"), F.lit(0)).cast("double").alias("net_sales")
    )


def live_monthly_calls_by_type(
    raw_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep calls per (month of a dated call, call type) current; late calls update their own month."""
    calls = normalize_calls(raw_stream).where(F.col("month_start").isNotNull() & F.col("call_type").isNotNull())
    counts = calls.groupBy("month_start", "call_type").agg(F.count(F.lit(1)).alias("calls"))
    return _upsert_batches(counts, table, checkpoint, trigger)


def read_monthly_calls_by_type(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ["month_start", "call_type"]).select("month_start", "call_type", "calls")


def live_customer_roi(
    sales_stream: DataFrame, calls_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each named customer's calls, sales lines and net sales current as both streams arrive.

    Both streams feed one aggregation over their union, keyed by customer.
    """
    lines = normalize_sales(sales_stream).where(F.col("customer").isNotNull()).select(
        "customer", "net_sales", F.lit(1).cast("long").alias("line"), F.lit(0).cast("long").alias("call")
    )
    calls = normalize_calls(calls_stream).where(F.col("customer").isNotNull()).select(
        "customer",
        F.lit(None).cast("decimal(18,4)").alias("net_sales"),
        F.lit(0).cast("long").alias("line"),
        F.lit(1).cast("long").alias("call"),
    )
    per_customer = lines.unionByName(calls).groupBy("customer").agg(
        F.sum("net_sales").alias("sales_total"), F.sum("line").alias("lines"), F.sum("call").alias("calls")
    )
    return _upsert_batches(per_customer, table, checkpoint, trigger)


def read_customer_roi(spark: SparkSession, table: str) -> DataFrame:
    """Customers seen in both streams so far: calls, net sales and ``round0(net_sales / calls)``."""
    current = read_current(spark, table, ["customer"]).where((F.col("lines") > 0) & (F.col("calls") > 0))
    total = F.coalesce(F.col("sales_total"), F.lit(0))
    return current.select(
        "customer",
        "calls",
        total.cast("double").alias("net_sales"),
        round0(ratio(total, F.col("calls"))).alias("roi"),
    )
