"""How far the values of one table are from those of another, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.functions.missing import clean_number, missing
from harrow.operators.ranking import with_running_sums
from harrow.sources.scratch import saved

DRIFT = "feature string, train_values bigint, new_values bigint, new_missing double, distance double"


def value_counts(train: DataFrame, new: DataFrame, column: str, numeric: bool) -> DataFrame:
    """Rows of both tables per distinct value (``value``, ``train``, ``new``); missing values are left out."""
    sides = []
    for side, df in enumerate((train, new)):
        value = clean_number(df.schema[column]) if numeric else F.col(f"`{column}`")
        sides.append(df.where(~missing(df.schema[column])).select(value.alias("value"), F.lit(side).alias("side")))
    return sides[0].union(sides[1]).groupBy("value").agg(F.count_if(F.col("side") == 0).alias("train"), F.count_if(F.col("side") == 1).alias("new"))


def column_drift(train: DataFrame, new: DataFrame, numeric: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """One row per column: values on each side, share of new rows without one, and the distance from 0 to 1.

    For numbers, the distance is the largest difference between the shares of
    values up to any number; for labels, half the sum of the differences between
    each label's two shares.  NULL if a side has no values.  Rows are counted
    per distinct value first; running shares come from range-sorted counts.
    """
    spark, rows, results = new.sparkSession, new.count(), []
    for column in (*numeric, *labels):
        counts = saved(value_counts(train, new, column, column in numeric), "value-counts")
        total = counts.agg(F.sum("train").alias("train"), F.sum("new").alias("new")).first()
        sizes = [total["train"] or 0, total["new"] or 0]
        distance = None
        if all(sizes):
            if column in numeric:
                counts = with_running_sums(counts, "value", ["train", "new"])
            apart = F.abs(F.col("train") / F.lit(sizes[0]) - F.col("new") / F.lit(sizes[1]))
            distance = counts.agg((F.max(apart) if column in numeric else F.sum(apart) / 2).alias("d")).first()["d"]
        results.append((column, *sizes, 1 - sizes[1] / rows if rows else None, distance))
    return spark.createDataFrame(results, DRIFT)
