"""Publishing the sales and calls tables that every report reads.

A snapshot is both normalized tables plus the time they were loaded. Each
publish writes a new version folder and, only once both tables are fully
written, a one-row manifest naming that version. Readers take the newest
manifest, so they see the old snapshot or the new one, never a mix, and a
load that fails before its manifest leaves the previous snapshot current.

Layout under the snapshot root::

    versions/<version>/sales/year=<y>/part-*.parquet
    versions/<version>/calls/part-*.parquet
    versions/<version>/<other table>/part-*.parquet
    manifests/<version>/part-*.parquet   (version, sales_rows, call_rows, loaded_at)

Old versions are kept; removing them is left to the storage's retention rules.
The per-territory sales table follows the same rule. Each upsert writes its lines as a
new version and then a manifest naming the territories it replaces, those without lines
included; readers take each territory's newest version by the manifests::

    lines/version=<version>/part-*.parquet
    manifests/<version>/part-*.parquet   (territory, version)
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOADED_AT_FORMAT = "dd/MM/yyyy HH:mm"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Years that a task writes side by side; it sorts only the rows of further ones.
YEARS_AT_ONCE = 20


def _new_version() -> str:
    # Zero-padded nanoseconds sort in time order; the suffix keeps concurrent loads apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_by_year(sales: DataFrame, path: str) -> None:
    """Write ``sales`` partitioned by year, without holding a task's rows to sort them by year first."""
    spark = sales.sparkSession
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, YEARS_AT_ONCE)
    try:
        sales.write.mode("errorifexists").partitionBy("year").parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES, before)


def publish_snapshot(
    spark: SparkSession, sales: DataFrame, calls: DataFrame, root: str, others: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Write ``sales`` (partitioned by year) and ``calls`` as the new current snapshot.

    ``others`` are further tables, by name, that become current together with them.
    Returns one row read back from what was written: ``sales_rows``,
    ``call_rows`` and ``loaded_at`` (local time, ``dd/MM/yyyy HH:mm``).
    """
    version = _new_version()
    version_dir = f"{root}/versions/{version}"
    _write_by_year(sales, f"{version_dir}/sales")
    calls.write.mode("errorifexists").parquet(f"{version_dir}/calls")
    for name, table in (others or {}).items():
        table.write.mode("errorifexists").parquet(f"{version_dir}/{name}")
    sales_rows = spark.read.parquet(f"{version_dir}/sales").count()
    call_rows = spark.read.parquet(f"{version_dir}/calls").count()
    manifest = spark.range(1).select(
        F.lit(version).alias("version"),
        F.lit(sales_rows).cast("long").alias("sales_rows"),
        F.lit(call_rows).cast("long").alias("call_rows"),
        F.date_format(F.current_timestamp(), LOADED_AT_FORMAT).alias("loaded_at"),
    )
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/manifests/{version}")
    return current_manifest(spark, root).select("sales_rows", "call_rows", "loaded_at")


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest row of the newest fully published snapshot."""
    manifests = spark.read.parquet(f"{root}/manifests/*")
    return manifests.orderBy(F.col("version").desc()).limit(1)


def read_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The (sales, calls) tables of the current snapshot."""
    sales, calls = read_tables(spark, root, "sales", "calls")
    return sales, calls


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named tables of the current snapshot, all of one version."""
    version = current_manifest(spark, root).select("version").first()[0]
    return [spark.read.parquet(f"{root}/versions/{version}/{name}") for name in names]


def current_exports(workbooks: DataFrame) -> DataFrame:
    """Per territory, its latest export: the latest ``exported_at``, ties to the larger file name."""
    latest = F.max_by(F.col("file_name"), F.struct(F.col("exported_at"), F.col("file_name")))
    return workbooks.groupBy("territory").agg(latest.alias("file_name"))


def territory_lines(sales: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Sales lines of each territory's current export, with their territory.

    Lines from files missing from ``workbooks`` are left out; repeated lines
    of the current file all stay.
    """
    return sales.join(current_exports(workbooks), "file_name")


def upsert_territories(sales: DataFrame, workbooks: DataFrame, table: str) -> None:
    """Publish the lines of each territory's current export as that territory's new rows.

    Every territory in ``workbooks`` is replaced whole, so one whose current export has no
    lines ends up empty; other territories keep their rows. A rerun with the same input
    publishes the same rows again, a failed write changes nothing, and nothing is deleted.
    """
    version = _new_version()
    territory_lines(sales, workbooks).write.mode("errorifexists").parquet(f"{table}/lines/version={version}")
    replaced = workbooks.select("territory").distinct().withColumn("version", F.lit(version))
    replaced.coalesce(1).write.mode("errorifexists").parquet(f"{table}/manifests/{version}")


def read_territory_table(spark: SparkSession, table: str) -> DataFrame:
    """The published sales lines: each territory's newest version."""
    published = spark.read.parquet(f"{table}/lines")
    manifests = spark.read.parquet(f"{table}/manifests/*")
    newest = manifests.groupBy("territory").agg(F.max("version").alias("version"))
    return published.join(newest, ["territory", "version"]).drop("version")


def replace_territory_snapshot(spark: SparkSession, sales: DataFrame, workbooks: DataFrame, table: str) -> DataFrame:
    """Upsert each territory's current export into ``table`` and return its (row_seq, file_name, territory) rows."""
    upsert_territories(sales, workbooks, table)
    return read_territory_table(spark, table).select("row_seq", "file_name", "territory")
