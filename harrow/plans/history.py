"""Queries over the country-level history tables: yields, rainfall, temperature, pesticide use."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions.text import parse_number
from harrow.operators.features import FeatureSpec
from harrow.operators.merging import merge_country_history as merge_tables
from harrow.operators.profile import column_info, describe, head, tail
from harrow.operators.ranking import first_appearances
from harrow.operators.trends import yearly_trends
from harrow.plans.jobs import clean_pesticide_table as clean_pesticides
from harrow.plans.jobs import clean_table, publish_table, train_yield_main, write_and_reload
from harrow.sources.documents import read_collection
from harrow.sources.scratch import scratch_path
from harrow.sources.tables import read_table, with_stored_row_number

log = logging.getLogger("harrow")

RAINFALL_TEXT = "average_rain_fall_mm_per_year"


def parse_rainfall_text(spark: SparkSession, folder: str) -> DataFrame:
    """Rainfall text next to its value as a number (NULL unless the text is a plain number)."""
    rain = read_table(spark, folder, "rainfall_history")
    return rain.select("country", "year", F.col(RAINFALL_TEXT).alias("raw_text"), parse_number(RAINFALL_TEXT).alias("value"))


def clean_rainfall_table(spark: SparkSession, folder: str) -> DataFrame:
    """Blank country to NULL, rainfall text to numbers, mean fill; written as CSV and read back."""
    rain = read_table(spark, folder, "rainfall_history")
    return write_and_reload(clean_table(rain, [RAINFALL_TEXT]), scratch_path(spark, "rainfall-clean"))


def clean_temperature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Blank country to NULL, NaN and NULL temperatures mean-filled; written as CSV and read back."""
    temps = read_table(spark, folder, "temperature_history")
    return write_and_reload(clean_table(temps), scratch_path(spark, "temperature-clean"))


def clean_yield_history(spark: SparkSession, folder: str) -> DataFrame:
    """The yield table cleaned like the other history tables, written with its row index."""
    yields = read_table(spark, folder, "yield_history")
    return write_and_reload(
        clean_table(yields, [RAINFALL_TEXT]), scratch_path(spark, "yield-clean"), index_column="row_no"
    )


def clean_pesticide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pesticide values truncated to whole numbers; written as CSV and read back."""
    pesticides = read_table(spark, folder, "pesticide_use")
    return clean_pesticides(pesticides, scratch_path(spark, "pesticide-clean")).table


def distinct_unit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct non-NULL unit spellings."""
    return read_table(spark, folder, "pesticide_use").agg(F.count_distinct("Unit").alias("units"))


def distinct_domains_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct Domain values with the first stored row holding each and their order of appearance."""
    pesticides = with_stored_row_number(read_table(spark, folder, "pesticide_use").select("Domain"), "_row")
    return first_appearances(pesticides, "Domain", "_row").select(
        F.col("value").alias("domain"), "first_row", "position"
    )


def inspect_yield_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the yield table: position, type, present and missing (NULL or NaN) counts."""
    return column_info(read_table(spark, folder, "yield_history"), nan_is_missing=True)


def profile_yield_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric yield-table column, NaN skipped."""
    return describe(read_table(spark, folder, "yield_history"), exclude="nan")


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the smallest written row index."""
    return head(read_table(spark, folder, "yield_history"), "row_no", 5)


def last_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the largest written row index."""
    return tail(read_table(spark, folder, "yield_history"), "row_no", 5)


def merge_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned yield, rainfall, temperature and pesticide tables as one training table; written as CSV and read back."""
    cleaned = (clean_yield_history, clean_rainfall_table, clean_temperature_table, clean_pesticide_table)
    merged = merge_tables(*[clean(spark, folder) for clean in cleaned])
    return write_and_reload(merged, scratch_path(spark, "country-history"))


# The country tables have no area and production, so their measures take the place of those.
COUNTRY_SPEC = FeatureSpec(numeric=("Rainfall", "Temperature", "Pesticide"), key="row_no")


def train_from_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of a model trained on the merged country tables.

    The whole chain: clean and merge the tables, replace the training collection
    with the complete rows, train from the collection and save the model.  The
    counts and errors of each step are logged.
    """
    merged = merge_country_history(spark, folder)
    collection = scratch_path(spark, "country-collection")
    loaded = publish_table(merged, collection)
    log.info("merged %d rows, loaded %d", merged.count(), loaded)
    documents = read_collection(spark, collection, schema=merged.schema)
    run = train_yield_main(documents, scratch_path(spark, "country-model"), COUNTRY_SPEC)
    return run.tuned.predictions(run.rows.test).select("row_no", "Yield", "prediction")


def yield_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Typical yield and typical yearly change of each crop in each country."""
    return yearly_trends(read_table(spark, folder, "yield_history"), ("country", "crop"), "year", "yield_hg_per_ha")
