"""Round trips through the publishing, export and ingestion jobs, each in a fresh folder."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fieldlens.operators import effectiveness
from fieldlens.sources import export, snapshot
from fieldlens.sources.schema import MissingColumnError, normalize_sales

from . import fixtures as fx


def test_snapshot_round_trip_and_failed_load(spark, scratch_dir):
    s, c = fx.sales(spark), fx.calls(spark)
    first = snapshot.publish_snapshot(spark, s, c, scratch_dir).first()
    assert (first.sales_rows, first.call_rows) == (13, 12)
    assert len(first.loaded_at) == len("dd/mm/yyyy hh:mm")
    sales_back, calls_back = snapshot.read_snapshot(spark, scratch_dir)
    assert sorted(sales_back.select("row_seq").collect()) == sorted(s.select("row_seq").collect())
    assert calls_back.count() == 12
    assert {p for p in os.listdir(os.path.join(scratch_dir, "versions", os.listdir(os.path.join(scratch_dir, "versions"))[0], "sales")) if p.startswith("year=")} == {
        "year=2023",
        "year=2024",
    }

    # A load that fails while writing leaves the previous snapshot current.
    broken = s.withColumn("net_sales", F.when(F.col("row_seq") == 5, F.raise_error("corrupt line")).otherwise(F.col("net_sales")))
    with pytest.raises(Exception):
        snapshot.publish_snapshot(spark, broken, c, scratch_dir)
    assert snapshot.current_manifest(spark, scratch_dir).first().sales_rows == 13

    smaller = snapshot.publish_snapshot(spark, s.where("row_seq <= 3"), c, scratch_dir).first()
    assert smaller.sales_rows == 3
    assert snapshot.read_snapshot(spark, scratch_dir)[0].count() == 3


def test_snapshot_writes_years_side_by_side(spark, scratch_dir, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, write = spark.conf.get(setting), [], DataFrameWriter.parquet

    def watched(writer, path, **options):
        during.append(int(spark.conf.get(setting)))
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    # More years than are written side by side: the rows of the others are sorted.
    years = fx.sales(spark).limit(1).drop("year").crossJoin(spark.range(60).select(F.col("id").cast("int").alias("year")))
    assert snapshot.publish_snapshot(spark, years.coalesce(1), fx.calls(spark), scratch_dir).first().sales_rows == 60
    assert during[0] > 1 and spark.conf.get(setting) == before
    assert sorted(row.year for row in snapshot.read_snapshot(spark, scratch_dir)[0].collect()) == list(range(60))


def test_scorecard_csv(spark, scratch_dir):
    s, c = fx.sales(spark), fx.calls(spark)
    card = effectiveness.customer_scorecard(s, c)
    path = os.path.join(scratch_dir, "scorecard")
    back = export.export_scorecard_csv(spark, card, path)
    assert sorted(back.collect()) == sorted(card.collect())
    first = export.latest_export(spark, path)
    files = [f for f in os.listdir(first) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(first, files[0]), encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == "customer,calls,net_sales,roi,profile"
    assert lines[1:] == ["B,2,901,450,top_performer", "A,3,600,200,standard", "C,3,200,67,high_potential", "D,1,50,50,standard"]
    # A second export supersedes the first, which stays on disk untouched.
    export.export_scorecard_csv(spark, card.where("customer = 'B'"), path)
    newest = export.latest_export(spark, path)
    assert newest != first and os.path.isdir(first)
    assert export.read_scorecard_csv(spark, newest).count() == 1


def test_scorecard_csv_in_several_ordered_files(spark, scratch_dir):
    rows = [(f"C{number:03}", 1, float(number * 37 % 200), 1.0, "standard") for number in range(200)]
    card = spark.createDataFrame(rows, "customer string, calls long, net_sales double, roi double, profile string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export.export_scorecard_csv(spark, card, scratch_dir, one_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = export.latest_export(spark, scratch_dir)
    files = sorted(name for name in os.listdir(folder) if name.endswith(".csv"))
    lines = [line for name in files for line in open(os.path.join(folder, name), encoding="utf-8").read().splitlines()[1:]]
    assert len(files) > 1
    assert [line.split(",")[0] for line in lines] == [row[0] for row in sorted(rows, key=lambda row: -row[2])]


def test_csv_quotes_names(spark, scratch_dir):
    # Made-up customer names with a comma and quotes.
    card = spark.createDataFrame(
        [
            ('Pharmacie "du Centre", Lyon', 2, 12345678.5, 6172839.0, "standard"),
            ("Pharmacie Nord ", 1, 10.0, 10.0, "standard"),
            ("Pharmacie Nord", 1, 20.0, 20.0, "standard"),
        ],
        "customer string, calls long, net_sales double, roi double, profile string",
    )
    path = os.path.join(scratch_dir, "quoted")
    back = {r.customer: r for r in export.export_scorecard_csv(spark, card, path).collect()}
    assert set(back) == {'Pharmacie "du Centre", Lyon', "Pharmacie Nord ", "Pharmacie Nord"}
    assert back['Pharmacie "du Centre", Lyon'].net_sales == 12345678.5
    folder = export.latest_export(spark, path)
    text = open(os.path.join(folder, [f for f in os.listdir(folder) if f.endswith(".csv")][0]), encoding="utf-8").read()
    assert '"Pharmacie ""du Centre"", Lyon",2,12345678.5,6172839,standard' in text


def test_territory_upsert(spark, scratch_dir):
    raw = fx.raw_sales(spark)
    lines = raw.withColumn(
        "file_name", F.when(F.col("row_seq") <= 6, F.lit("t1_old.xlsx")).otherwise(F.lit("t1_new.xlsx"))
    ).unionByName(raw.limit(2).withColumn("file_name", F.lit("t2.xlsx")).withColumn("row_seq", F.col("row_seq") + 100))
    books = spark.createDataFrame(
        [
            ("t1_old.xlsx", "T1", "2026-01-01 00:00:00"),
            ("t1_new.xlsx", "T1", "2026-01-06 00:00:00"),
            ("t2.xlsx", "T2", "2026-01-02 00:00:00"),
        ],
        "file_name string, territory string, exported_at string",
    ).withColumn("exported_at", F.col("exported_at").cast("timestamp"))
    table = os.path.join(scratch_dir, "published")
    first = snapshot.replace_territory_snapshot(spark, normalize_sales(lines), books, table)
    got = sorted((r.row_seq, r.territory) for r in first.collect())
    assert got == [(seq, "T1") for seq in range(7, 14)] + [(101, "T2"), (102, "T2")]
    # Rerunning changes nothing; a new T2 export replaces only T2.
    snapshot.replace_territory_snapshot(spark, normalize_sales(lines), books, table)
    current = snapshot.read_territory_table(spark, table)
    assert sorted((r.row_seq, r.territory) for r in current.collect()) == got
    t2_only = normalize_sales(lines.where("file_name = 't2.xlsx'").limit(1))
    snapshot.upsert_territories(t2_only, books.where("territory = 'T2'"), table)
    after = sorted((r.row_seq, r.territory) for r in snapshot.read_territory_table(spark, table).collect())
    assert after == [(seq, "T1") for seq in range(7, 14)] + [(101, "T2")]
    # Lines of an upsert that failed before its manifest stay invisible.
    unfinished = f"{table}/lines/version=99999999999999999999-failed"
    snapshot.territory_lines(normalize_sales(lines), books).write.parquet(unfinished)
    current = snapshot.read_territory_table(spark, table)
    assert sorted((r.row_seq, r.territory) for r in current.collect()) == after
    # A territory whose newest export has no lines ends up empty.
    empty = books.where("file_name = 't1_new.xlsx'").withColumn("file_name", F.lit("t1_empty.xlsx"))
    snapshot.upsert_territories(normalize_sales(lines), empty, table)
    current = snapshot.read_territory_table(spark, table)
    assert [(r.row_seq, r.territory) for r in current.collect()] == [(101, "T2")]


SALES_HEADER = ["customer", "segment", "city", "product_group", "product_pack", "month_label", "quarter_label", "year", "quantity", "net_sales"]
CALLS_HEADER = ["customer", "created_at", "call_type", "status", "duration", "product_1", "product_2", "product_3"]


def test_normalize_requires_columns(spark):
    with pytest.raises(MissingColumnError, match="net_sales"):
        normalize_sales(fx.raw_sales(spark).drop("net_sales"))
