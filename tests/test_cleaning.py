"""Cleaning and profiling operators on small hand-built tables."""

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harrow.functions.text import parse_number
from harrow.operators.cleaning import MissingColumnsError, impute_mean, select_required, to_integer
from harrow.operators.outliers import filter_iqr
from harrow.sources.csv import NA_TOKENS, read_csv


def test_number_text(spark):
    good = {"12": 12.0, " 5 ": 5.0, "1e3": 1000.0, "inf": math.inf, "-Infinity": -math.inf, "5.": 5.0, ".5": 0.5}
    bad = ["..", "1,200", "1d", "1f", "0x10", "NaN", "", "1234mm", "-", "n/a", "+", "."]
    rows = [(k,) for k in [*good, *bad]]
    got = {r.t: r.v for r in spark.createDataFrame(rows, "t string").select("t", parse_number("t").alias("v")).collect()}
    for text, value in good.items():
        assert got[text] == value, text
    for text in bad:
        assert got[text] is None, text


def test_read_csv_nulls_every_token_and_infers_types(spark, workdir):
    path = os.path.join(workdir, "t.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d\n")
        for i, token in enumerate(NA_TOKENS):
            fh.write(f"{i},{token},{i}.5,x{i}\n")
        fh.write("99,7,1e3, padded \n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "bigint", "double", "string"]
    rows = df.orderBy("a").collect()
    assert all(r.b is None for r in rows[:-1])
    assert rows[-1].b == 7 and rows[-1].c == 1000.0 and rows[-1].d == " padded "


def test_to_integer_truncates_and_fails_on_missing(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,)], "v double")
    assert [r.v for r in to_integer(df, "v").collect()] == [2, -2]
    with pytest.raises(ValueError, match="v"):
        to_integer(spark.createDataFrame([(1.0,), (None,)], "v double"), "v")


def test_impute_mean(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, None, float("nan")), (None, None, 4.0)], "i int, n double, f double")
    rows = impute_mean(df).collect()
    assert [r.i for r in rows] == [1.0, 2.0, 1.5]
    assert [r.n for r in rows] == [None, None, None]
    assert [r.f for r in rows] == [1.0, 2.5, 4.0]


def test_required_columns_named_exactly(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "yield double, Area double")
    with pytest.raises(MissingColumnsError) as err:
        select_required(df, ["Area", "Yield", "Crop"])
    assert err.value.absent == ["Yield", "Crop"]


@pytest.mark.parametrize(
    "values,kept",
    [
        ([10, 11, 12, 13, 14, 15, 20, 100], [10, 11, 12, 13, 14, 15, 20]),
        ([-1, 0, 10, 11, 12, 13, 14, 100], [10, 11, 12, 13, 14]),
    ],
)
def test_iqr_fence(spark, values, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "y double")
    rows, step = filter_iqr(df, "y")
    assert sorted(r.y for r in rows.collect()) == kept


def test_cleaning_plans_stay_in_the_jvm(spark, sf001):
    from harrow.plans import crops, district, history

    frames = [
        history.clean_yield_history(spark, sf001),
        history.clean_temperature_table(spark, sf001),
        history.parse_rainfall_text(spark, sf001),
        history.profile_yield_history(spark, sf001),
        history.inspect_yield_history(spark, sf001),
        crops.profile_crop_collection(spark, sf001),
        crops.impute_crop_record_means(spark, sf001),
        crops.null_counts_with_nan(spark, sf001),
        crops.remove_yield_outliers_exact(spark, sf001),
        district.typed_district_records(spark, sf001),
        district.profile_district_records(spark, sf001),
        district.raw_line_rejects(spark, sf001),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
        assert "Window" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from harrow.plans import crops

    plan = crops.prepare_training_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Rainfall" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert F is not None


def test_written_row_index_follows_row_order(spark, workdir):
    from harrow.sources.csv import write_csv

    df = spark.createDataFrame([(f"r{i}", i * 1.5) for i in range(50)], "name string, v double").repartition(3)
    expected = [r.name for r in df.collect()]
    path = os.path.join(workdir, "indexed")
    write_csv(df, path, index=True)
    back = spark.read.option("header", "true").csv(path).collect()
    by_index = sorted((int(r[0]), r.name) for r in back)
    assert [name for _, name in by_index] == expected
    assert [i for i, _ in by_index] == list(range(50))


def test_removal_report_and_quartile_stats(spark):
    from harrow.operators.outliers import quartile_stats, remove_outliers

    rows = [(float(y), float(x)) for y, x in zip([10, 11, 12, 13, 14, 15, 20, 100] * 5, range(1, 41))]
    df = spark.createDataFrame(rows, "y double, x double")
    stats = quartile_stats(df, "y")
    assert (stats["q1"], stats["q3"], stats["lower_fence"], stats["upper_fence"]) == (11.0, 15.0, 5.0, 21.0)
    kept, steps, report = remove_outliers(df, "y", ["x"])
    assert report["rows_in"] == 40 and report["rows_out"] == kept.count() == steps[-1].rows_out
    assert report["removed"] == 40 - report["rows_out"]


def test_stored_row_number_over_several_files(spark, workdir):
    import glob

    import pyarrow.parquet as pq

    from harrow.sources.tables import with_stored_row_number

    path = os.path.join(workdir, "multi")
    spark.createDataFrame([(i, f"v{i % 7}") for i in range(300)], "k long, d string").repartition(3).write.parquet(path)
    expected = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        expected += pq.read_table(f).column("k").to_pylist()
    got = with_stored_row_number(spark.read.parquet(path), "row").orderBy("row").collect()
    assert [r.k for r in got] == expected and [r.row for r in got] == list(range(300))


def test_pesticide_job_fails_before_writing_on_missing_value(spark, workdir):
    from harrow.plans.jobs import clean_pesticide_table

    # Pesticide rows made up for the test.
    rows = [("Pesticides Use", "X", "Use", "Herbicides", 1990, "t", 2.7), ("Pesticides Use ", "X", "Use", "Total", 1991, "T", None)]
    df = spark.createDataFrame(rows, "Domain string, country string, Element string, Item string, year int, Unit string, Value double")
    out = os.path.join(workdir, "pesticides")
    with pytest.raises(ValueError, match="Value"):
        clean_pesticide_table(df, out)
    assert not os.path.exists(out)
    report = clean_pesticide_table(df.where("Value IS NOT NULL"), out)
    assert report.units == 1 and [r.Value for r in report.table.collect()] == [2]
    assert [(r.value, r.position) for r in report.domains.collect()] == [("Pesticides Use", 0)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)), min_size=1, max_size=40))
def test_imputation_preserves_the_mean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = [v for v in values if v is not None and not math.isnan(v)]
    filled = [r.x for r in impute_mean(df).collect()]
    assert len(filled) == len(values)
    if present:
        mean = sum(present) / len(present)
        assert sum(filled) / len(filled) == pytest.approx(mean, rel=1e-9, abs=1e-6)
        assert all(not math.isnan(v) for v in filled)
    else:
        assert all(v is None or math.isnan(v) for v in filled)


def test_csv_round_trip_keeps_text_exactly(spark, workdir):
    from harrow.sources.csv import read_written_csv, write_csv

    # Text values made up for the test: padding, quotes, commas, empty and NULL.
    rows = [(1, " padded ", 1.5), (2, 'say "hi", ok', None), (3, "", float("nan")), (4, None, -0.25)]
    df = spark.createDataFrame(rows, "k long, t string, v double")
    path = os.path.join(workdir, "rt")
    write_csv(df, path)
    back = {r.k: r for r in read_written_csv(spark, path, df.schema).collect()}
    assert back[1].t == " padded " and back[2].t == 'say "hi", ok' and back[4].t is None
    assert back[3].t == ""
    assert back[1].v == 1.5 and back[2].v is None and math.isnan(back[3].v) and back[4].v == -0.25


def test_blank_header_is_named_like_an_unnamed_index(spark, workdir):
    from harrow.sources.csv import write_csv

    df = spark.createDataFrame([("a", 1.0), ("b", None)], "name string, v double")
    path = os.path.join(workdir, "with-index")
    write_csv(df, path, index=True)
    back = read_csv(spark, path)
    assert back.columns == ["Unnamed: 0", "name", "v"]
    assert sorted((r["Unnamed: 0"], r.name) for r in back.collect()) == [(0, "a"), (1, "b")]
