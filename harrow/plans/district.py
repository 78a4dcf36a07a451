"""Queries over raw district lines (``district_lines``: file_path, file_modified, byte_offset, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.ranking import with_global_rank
from harrow.operators.records import (
    MEASURE_FIELDS,
    line_rejects,
    normalize_records,
    skip_header,
    split_records,
    typed_records,
    yields_by_group,
)
from harrow.plans.jobs import normalize_lines
from harrow.sources.scratch import scratch_path
from harrow.sources.tables import read_table


def district_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "district_lines")


def skip_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left after dropping each file's header line (first line containing ``State``)."""
    return skip_header(district_lines(spark, folder)).select("file_path", "byte_offset", "value")


def split_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into nine untrimmed text fields; lines with another field count are dropped."""
    return split_records(district_lines(spark, folder))


def normalize_district_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the normalisation job into a new folder and return the written lines."""
    out = scratch_path(spark, "normalized-lines")
    normalize_lines(district_lines(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def raw_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, header dropped, bad field count and kept lines."""
    return line_rejects(district_lines(spark, folder))


def typed_district_records(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised lines with measures read as numbers (NULL where the text is not a number)."""
    return typed_records(normalize_records(district_lines(spark, folder)))


def profile_district_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure: rows, missing (NULL) and statistics over the finite values, in one aggregate."""
    typed = typed_district_records(spark, folder)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, m in enumerate(MEASURE_FIELDS):
        v = F.col(m)
        finite = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.avg(finite).alias(f"a{i}"),
            F.stddev_samp(finite).alias(f"s{i}"),
            F.min(finite).alias(f"lo{i}"),
            F.max(finite).alias(f"hi{i}"),
        ]
    structs = [
        F.struct(
            F.lit(m).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"n{i}").alias("missing"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, m in enumerate(MEASURE_FIELDS)
    ]
    return typed.agg(*aggs).select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def composite_key_order(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct composite keys of kept lines with their line counts and byte-order rank."""
    keys = (
        normalize_records(district_lines(spark, folder))
        .groupBy("composite_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ranked = with_global_rank(keys, [F.col("composite_key")], "key_rank")
    return ranked.select("composite_key", "key_rank", "lines")


def state_crop_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Total area and production per state, crop and year, and the yield they give."""
    return yields_by_group(typed_district_records(spark, folder))
