"""Shared working folders for job outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this names shared storage every executor can reach, and a
    cluster session without one is an error.  Only a local session without
    one (as in tests) gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage every executor shares")
        root = tempfile.mkdtemp(prefix="harrow-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/harrow-{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written to a new scratch path and read from there.

    For rows that a job reads several times: they are computed once, survive a
    lost executor, and a later run reads its source afresh.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
