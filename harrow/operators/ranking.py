"""Global ranks and first appearances without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harrow.sources.scratch import checkpoint_root
from harrow.sources.tables import small_side


def with_global_rank(df: DataFrame, order: list[Column | str], rank_col: str = "rank", start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order``, distributed.

    A plain ``row_number()`` over an unpartitioned window moves every row into
    one task.  Instead the rows are range-sorted across tasks and numbered with
    :func:`with_row_index`: task sizes (one row per task) give running offsets.
    """
    # The offsets table has one row per task, so its window runs over the
    # task list, not over the data.
    return with_row_index(df.orderBy(*order), rank_col, start)


def with_row_index(df: DataFrame, index_col: str = "row_index", start: int = 0) -> DataFrame:
    """Number rows in their current order (task by task), without sorting or an unpartitioned window.

    Each row gets its task number and position; the rows are written to the
    checkpoint folder so the numbering is stable, and per-task sizes give the
    offsets (one row per task, broadcast only when the task count is small).
    """
    checkpoint_root(df.sparkSession)
    tagged = df.select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_pos")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.select(
        "_task",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    tasks = tagged.rdd.getNumPartitions()
    return (
        tagged.join(small_side(offsets, tasks), "_task")
        .withColumn(index_col, F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(start))
        .drop("_task", "_pos", "_first", "_offset")
    )


def with_running_sums(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over all rows up to this one in ``order`` (values are distinct).

    Rows are range-sorted; each task sums its own range, and one total per task
    gives what came before.
    """
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(order).withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_task").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    # One row per task: the window runs over the task list, not over the data.
    earlier = totals.select("_task", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy("_task").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumns({c: F.sum(c).over(inside) for c in columns})
    joined = running.join(small_side(earlier, placed.rdd.getNumPartitions()), "_task")
    return joined.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).drop("_task", *[f"_{c}" for c in columns])


def first_appearances(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Distinct values of ``column`` with the smallest ``order_col`` holding each.

    NULL is a value of its own.  Output: ``value``, ``first_row`` and
    ``position`` (0 for the value seen first, then 1, 2, ... by ``first_row``).
    """
    firsts = df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.min(order_col).alias("first_row"))
    return with_global_rank(firsts, [F.col("first_row")], "position", start=0).withColumn(
        "position", F.col("position").cast("int")
    )
