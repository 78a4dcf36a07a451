"""Intermediate tables of jobs that shuffle much data in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from harrow.sources.scratch import scratch_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back: computed once, and safe from lost executors.

    The shuffles behind it leave the disk when the write ends.  By default they
    stay until the driver happens to collect garbage, often after the whole job.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)
