"""One training table from tables that each describe countries year by year.

Every other table is first averaged to one row per country and year, so the
yield rows are joined with at most one row each and none is repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.functions.text import trim_whitespace

ALL_PESTICIDES = "Pesticides (total)"


def country_key(country: Column | str) -> Column:
    """A country's name regardless of case and of white space at either end."""
    return F.lower(trim_whitespace(country))


def mean_by_country_year(df: DataFrame, value: Column | str, name: str) -> DataFrame:
    """Mean of ``value`` for each country and year (``country_key``, ``year_key``, ``name``), repeats counted."""
    value = F.col(value) if isinstance(value, str) else value
    return (
        df.groupBy(country_key("country").alias("country_key"), F.col("year").cast("double").alias("year_key"))
        .agg(F.avg(value).alias(name))
        .where("country_key IS NOT NULL AND year_key IS NOT NULL")
    )


def total_pesticide_tonnes(pesticides: DataFrame) -> DataFrame:
    """The rows for all pesticides together that state a unit, with ``tonnes``; kilogram units are converted."""
    kilograms = F.lower("Unit").startswith("kg")
    tonnes = F.when(kilograms, F.col("Value") / 1000).otherwise(F.col("Value"))
    return pesticides.where((F.col("Item") == ALL_PESTICIDES) & F.col("Unit").isNotNull()).withColumn("tonnes", tonnes)


def merge_country_history(
    yields: DataFrame, rainfall: DataFrame, temperatures: DataFrame, pesticides: DataFrame
) -> DataFrame:
    """Each yield row with the rainfall, temperature and pesticide use of its country and year.

    Takes the cleaned tables.  Every yield row appears once; a measure is NULL
    where its table has nothing for the country and year.
    """
    measures = (
        mean_by_country_year(rainfall, "average_rain_fall_mm_per_year", "Rainfall"),
        mean_by_country_year(temperatures, "avg_temp", "Temperature"),
        mean_by_country_year(total_pesticide_tonnes(pesticides), "tonnes", "Pesticide"),
    )
    merged = yields.select(
        F.col("row_no").cast("long").alias("row_no"), F.col("country").alias("Country"), F.col("crop").alias("Crop"),
        F.col("year").cast("double").alias("Year"), F.col("yield_hg_per_ha").alias("Yield"),
        country_key("country").alias("country_key"), F.col("year").cast("double").alias("year_key"),
    )
    for measure in measures:
        merged = merged.join(measure, ["country_key", "year_key"], "left")
    return merged.drop("country_key", "year_key")
