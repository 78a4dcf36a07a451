"""Parquet tables in a folder, and the stored row order of a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Largest offset table (one row per file or per task) that is broadcast; a
# larger one is joined by key like any other table.
BROADCAST_OFFSET_ROWS = 100_000


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its known row count is within :data:`BROADCAST_OFFSET_ROWS`."""
    return F.broadcast(df) if rows <= BROADCAST_OFFSET_ROWS else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_stored_row_number(df: DataFrame, column: str = "stored_row") -> DataFrame:
    """Add the 0-based position of each row in the stored order of a Parquet table.

    The order is file name, then the row's index inside its file (Parquet's
    ``_metadata.row_index``).  Per-file row counts are aggregated map-side into
    one small row per file; their running offsets are then joined back, so the
    number is exact however the files are split into tasks.  The offset table
    has one row per file; it is broadcast only when the listed file count is
    small enough.
    A DataFrame that is not a file scan is numbered in its current order.
    """
    try:
        meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    except AnalysisException:
        from harrow.operators.ranking import with_row_index

        return with_row_index(df, column)
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per file: the window runs over the file list, not over the rows.
    offsets = per_file.select(
        "_file",
        (F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    files = len(df.inputFiles())
    return (
        meta.join(small_side(offsets, files), "_file")
        .withColumn(column, F.col("_offset") + F.col("_idx"))
        .drop("_file", "_idx", "_offset")
    )
