"""Streaming jobs over rows that arrive as files, with a restart between waves.

After all files have arrived, every streamed result must equal the batch
operator on the whole table, with nothing lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldlens.operators import effectiveness
from fieldlens.streaming import ingest, live

from . import fixtures as fx

ONCE = {"availableNow": True}


def _land_waves(spark, raw, folder, waves=3):
    """Split ``raw`` into files in row_seq order; yield after landing each wave."""
    ordered = raw.orderBy("row_seq").collect()
    size = -(-len(ordered) // waves)
    for w in range(waves):
        part = ordered[w * size:(w + 1) * size]
        if part:
            spark.createDataFrame(part, raw.schema).coalesce(1).write.mode("append").parquet(folder)
        yield


def _run(spark, raws, start, scratch):
    landings = [os.path.join(scratch, f"landing{i}") for i in range(len(raws))]
    waves = [_land_waves(spark, raw, landing) for raw, landing in zip(raws, landings)]
    for _ in range(3):
        for w in waves:
            next(w)
        streams = [
            spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(landing)
            for raw, landing in zip(raws, landings)
        ]
        query = start(streams)
        query.awaitTermination()
        assert query.exception() is None


def test_ingest_sales_exactly_once(spark, scratch_dir):
    raw = fx.raw_sales(spark)
    table, cp = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "cp")
    _run(spark, [raw], lambda s: ingest.ingest_sales(s[0], table, cp, ONCE), scratch_dir)
    published = spark.read.parquet(table)
    expected = fx.sales(spark)
    assert sorted(published.select(*expected.columns).collect()) == sorted(expected.collect())
    # A further restart with nothing new writes nothing.
    stream = spark.readStream.schema(raw.schema).parquet(os.path.join(scratch_dir, "landing0"))
    ingest.ingest_sales(stream, table, cp, ONCE).awaitTermination()
    assert spark.read.parquet(table).count() == 13


def test_ingest_calls_keeps_bad_dates(spark, scratch_dir):
    raw = fx.raw_calls(spark)
    table, cp = os.path.join(scratch_dir, "calls"), os.path.join(scratch_dir, "cp")
    _run(spark, [raw], lambda s: ingest.ingest_calls(s[0], table, cp, ONCE), scratch_dir)
    published = spark.read.parquet(table)
    expected = fx.calls(spark)
    assert sorted(published.select(*expected.columns).collect()) == sorted(expected.collect())
    assert published.where(F.col("created_at").isNull()).count() == 1


def test_live_monthly_sales(spark, scratch_dir):
    raw = fx.raw_sales(spark)
    table, cp = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "cp")
    _run(spark, [raw], lambda s: live.live_monthly_sales_by_product(s[0], table, cp, ONCE), scratch_dir)
    got = {(str(r.month_start), r.product_group): r.net_sales for r in live.read_monthly_sales_by_product(spark, table).collect()}
    batch = (
        fx.sales(spark)
        .where("month_start IS NOT NULL AND product_group IS NOT NULL")
        .groupBy("month_start", "product_group")
        .agg(F.coalesce(F.sum("net_sales"), F.lit(0)).cast("double").alias("v"))
    )
    assert got == {(str(r.month_start), r.product_group): r.v for r in batch.collect()}
    assert got[("2023-11-01", "P2")] == 60.0


def test_live_monthly_calls_counts_late_calls(spark, scratch_dir):
    # The December call arrives last, after the February ones.
    rows = [r for r in fx.CALL_ROWS if not r[1].startswith("2023-12")] + [r for r in fx.CALL_ROWS if r[1].startswith("2023-12")]
    raw = fx.raw_calls(spark, rows)
    table, cp = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "cp")
    _run(spark, [raw], lambda s: live.live_monthly_calls_by_type(s[0], table, cp, ONCE), scratch_dir)
    got = {(str(r.month_start), r.call_type): r.calls for r in live.read_monthly_calls_by_type(spark, table).collect()}
    assert got == {("2023-12-01", "Visit"): 3, ("2024-02-01", "Visit"): 2, ("2024-02-01", "Phone"): 3, ("2024-02-01", "Email"): 2}


def test_live_customer_roi(spark, scratch_dir):
    table, cp = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "cp")
    _run(
        spark,
        [fx.raw_sales(spark), fx.raw_calls(spark)],
        lambda s: live.live_customer_roi(s[0], s[1], table, cp, ONCE),
        scratch_dir,
    )
    got = sorted(live.read_customer_roi(spark, table).collect())
    expected = sorted(effectiveness.customer_roi(fx.sales(spark), fx.calls(spark)).collect())
    assert got == expected
