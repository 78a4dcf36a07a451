"""Robust yearly trends: medians, which single wrong figures hardly move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def yearly_trends(df: DataFrame, by: tuple[str, ...], year: str, value: str) -> DataFrame:
    """Years, typical value and typical yearly change of ``value`` in each group of ``by``.

    A year's value is the median of its rows; the typical value is the median
    over the years.  The yearly change is the median slope over all pairs of
    years, NULL for a single year.  Rows with a missing part are left out.  Rows
    are reduced to one per group and year first; a group's years, a few dozen,
    are then compared in one row.
    """
    yearly = df.dropna(subset=[*by, year, value]).groupBy(*by, year).agg(F.median(value).alias("_value"))
    years = F.sort_array(F.collect_list(F.struct(F.col(year).cast("double").alias("y"), F.col("_value").alias("v"))))
    grouped = yearly.groupBy(*by).agg(F.count(F.lit(1)).alias("years"), F.median("_value").alias("typical_yield"), years.alias("_years"))
    later = lambda a: F.filter("_years", lambda b: b["y"] > a["y"])
    slopes = F.flatten(F.transform("_years", lambda a: F.transform(later(a), lambda b: (b["v"] - a["v"]) / (b["y"] - a["y"]))))
    ordered = grouped.withColumn("_slopes", F.sort_array(slopes))
    n = F.size("_slopes")
    middle = (F.get("_slopes", F.floor((n - 1) / 2).cast("int")) + F.get("_slopes", F.floor(n / 2).cast("int"))) / 2
    return ordered.select(*by, "years", "typical_yield", F.when(n > 0, middle).alias("yearly_change"))
