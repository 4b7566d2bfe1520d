"""A published sales table that grows by whole exports, and its compaction.

Every export is published as a version of its own. Readers see, per territory, the lines of the
export with the latest ``exported_at``, then the larger file name, even if an older export was
published after it. Compaction writes those current lines as one new version; reading then
starts there and leaves out everything older.

Layout under the table's folder::

    lines/version=<version>/part-*.parquet
    manifests/compacted=<true or false>/version=<version>/part-*.parquet   (territory, exported_at, file_name)

A version counts once its manifest is written, which comes last, so a publication or compaction
that fails changes nothing. A compacted version lists the same exports as the versions that it
replaces, and of equal exports the newest version is read: readers see the same lines before,
during and after. Nothing is deleted. Publications and compactions of one table must take turns;
readers need no care.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What tells how current an export is, from the weightiest on.
_CURRENCY = ("exported_at", "file_name")


def publish_exports(exports: DataFrame, sales: DataFrame, table: str) -> None:
    """Publish every export of ``exports`` as a version of its own, in the order of upload_id.

    ``exports`` has upload_id, territory, exported_at and file_name, ``sales`` the lines with their
    upload_id. One job writes all versions, so many exports can be loaded at once.
    """
    started = f"{time.time_ns():020d}-"
    version = F.concat(F.lit(started), F.lpad(F.col("upload_id").cast("string"), 20, "0"))
    named = exports.select("upload_id", "territory", *_CURRENCY, version.alias("version"))
    lines = sales.drop("file_name").join(named.select("upload_id", "territory", "version"), "upload_id")
    lines.repartition("version").write.mode("append").partitionBy("version").parquet(f"{table}/lines")
    manifest = named.drop("upload_id").withColumn("compacted", F.lit(False))
    manifest.repartition("version").write.mode("append").partitionBy("compacted", "version").parquet(f"{table}/manifests")


def _live_manifests(spark: SparkSession, table: str) -> tuple[DataFrame, str]:
    """Manifests from the newest compacted version on, and that version ('' without one)."""
    manifests = spark.read.parquet(f"{table}/manifests")
    newest = manifests.where("compacted = 'true'").agg(F.max("version")).first()[0] or ""
    return manifests.where(F.col("version") >= newest), newest


def _current(manifests: DataFrame) -> DataFrame:
    """The version that holds each territory's current lines, and which export they are."""
    latest = F.max(F.struct(*_CURRENCY, "version")).alias("latest")
    return manifests.groupBy("territory").agg(latest).select("territory", "latest.*")


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The current lines of every territory."""
    manifests, newest = _live_manifests(spark, table)
    lines = spark.read.parquet(f"{table}/lines").where(F.col("version") >= newest)
    return lines.join(_current(manifests).select("territory", "version"), ["territory", "version"]).drop("version")


def compact(spark: SparkSession, table: str) -> bool:
    """Write the current lines as one new version; returns whether there was anything to fold.

    The new version sorts right behind the last one it covers, so exports published later
    still replace their territory's lines.
    """
    manifests, newest = _live_manifests(spark, table)
    last = manifests.agg(F.max("version")).first()[0]
    if last is None or last == newest:
        return False
    version = f"{last}-compacted"
    read_current_lines(spark, table).write.mode("errorifexists").parquet(f"{table}/lines/version={version}")
    listed = _current(manifests).drop("version")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{table}/manifests/compacted=true/version={version}")
    return True
