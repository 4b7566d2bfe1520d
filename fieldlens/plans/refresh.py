"""From landed workbook files to current figures per territory, in one run.

All uploads are decoded once. Bad files go to a quarantine table with their reason; the sales and
calls of each territory's current export are published, normalized, next to it. One manifest,
written last, makes all of them current: readers see the old tables or the new, never a mix, and a
run that fails leaves what was published as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.plans.territory import territory_kpis
from fieldlens.sources import uploads as landed
from fieldlens.sources.snapshot import publish_snapshot, read_tables

#: Names, beside ``sales`` and ``calls``, of the tables published together.
EXPORTS, QUARANTINE = "exports", "quarantine"


def publish_current_exports(spark: SparkSession, uploads: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Publish every territory's current export and the quarantine under ``root``.

    Returns the manifest's row: sales_rows, call_rows and loaded_at.
    """
    found = landed.decode(uploads, work_dir)
    exports = landed.newest_first(found.files).where("age = 1").drop("age")
    current = exports.select("upload_id")
    return publish_snapshot(
        spark,
        found.sales.join(current, "upload_id"),
        found.calls.join(current, "upload_id"),
        root,
        {EXPORTS: exports, QUARANTINE: found.bad_files},
    )


def published_territory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every territory that has a current export, from the published tables.

    One without sales and calls shows zeros.
    """
    exports, sales, calls = read_tables(spark, root, EXPORTS, "sales", "calls")
    kpis = territory_kpis(exports, sales, calls)
    counts = ["transactions", "net_sales", "calls", "called_customers", "customers", "coverage_pct", "roi"]
    joined = exports.select("territory", "upload_id").join(kpis, "territory", "left")
    return joined.select("territory", "upload_id", *[F.coalesce(F.col(name), F.lit(0).cast(kpis.schema[name].dataType)).alias(name) for name in counts])


def refresh_territories(spark: SparkSession, uploads: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Publish the current exports of ``uploads`` under ``root`` and return their headline figures.

    ``work_dir`` is a new folder for the decoded rows.
    """
    publish_current_exports(spark, uploads, root, work_dir)
    return published_territory_kpis(spark, root)
