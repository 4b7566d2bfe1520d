"""Reading the CRM export tables and locating the shared working folder.

The tables are Parquet folders or files under one base path: ``sales_lines``,
``rep_calls``, ``workbooks``, ``filter_presets`` and ``workbook_uploads``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SALES_LINES = "sales_lines"
REP_CALLS = "rep_calls"
WORKBOOKS = "workbooks"
FILTER_PRESETS = "filter_presets"
WORKBOOK_UPLOADS = "workbook_uploads"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the ``spark.checkpoint.dir`` setting of the session, which on a cluster
    must name storage every executor can reach (HDFS, S3, ...).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at storage shared by all executors"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
