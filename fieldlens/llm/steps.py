"""Results of a job's steps, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write a step's result to a new folder and read it from there.

    Later steps then don't depend on executors that may be lost, and the step's shuffle files
    are dropped at once instead of filling disks until the job ends.
    """
    spark = frame.sparkSession
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)
