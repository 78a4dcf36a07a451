"""Current district figures, kept up to date while files keep landing.

For every state, district, year and crop, the latest line counts: the one of
the file modified last, then of the greatest path, then furthest down the file.
That order lies in the lines themselves, so neither the order of arrival nor a
restart changes the result, and a late file never replaces newer figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harrow.functions.text import parse_number
from harrow.operators.records import KEY_FIELDS, MEASURE_FIELDS, normalize_records

POSITION = ("file_modified", "file_path", "byte_offset")


def latest_figures(figures: DataFrame) -> DataFrame:
    """The latest row of each key; every task keeps one row per key before they are shuffled."""
    latest = F.max(F.struct(*POSITION, *MEASURE_FIELDS)).alias("latest")
    return figures.groupBy(*KEY_FIELDS).agg(latest).select(*KEY_FIELDS, "latest.*")


def maintain_figures(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the figures of ``lines``, a stream of whole files, readable under ``output``.

    ``lines`` has file_path, file_modified, byte_offset and value.  Each
    micro-batch writes the latest row of each key it saw to its own folder, and a
    replayed batch replaces it.  Read the table with :func:`read_figures`, at any time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = normalize_records(batch, keep=("file_modified",))
        typed = records.select(*KEY_FIELDS, *POSITION, *[parse_number(m).alias(m) for m in MEASURE_FIELDS])
        latest_figures(typed).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_figures(spark: SparkSession, output: str) -> DataFrame:
    """The current figures, with the file that reported them."""
    current = latest_figures(spark.read.parquet(output))
    return current.select(*KEY_FIELDS, *MEASURE_FIELDS, "file_path", "file_modified")
