"""Jobs on records that arrive later, on repeated records and on collections that are replaced."""

import math
import random
from bisect import bisect_right

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from harrow.operators.cleaning import remove_repeated
from harrow.operators.merging import merge_country_history
from harrow.operators.quantiles import close_quantiles, target_rank
from harrow.operators.features import keyed_split
from harrow.plans import crops, history
from harrow.plans.jobs import (
    backtest_by_year,
    remove_copies,
    score_new_records,
    train_yield_main,
)
from harrow.sources import read_collection, read_table, replace_collection


def test_backtest_ignores_later_years(spark, sf0001):
    records = read_table(spark, sf0001, "crop_records")
    early = backtest_by_year(records.where("Year < 2005")).collect()
    found = {r["year"]: r for r in backtest_by_year(records).collect()}
    assert len(early) > 5 and len(found) > len(early)
    for r in early:
        later = found[r["year"]]
        assert (r["train_rows"], r["test_rows"]) == (later["train_rows"], later["test_rows"])
        assert math.isclose(r["baseline_rmse"], later["baseline_rmse"], rel_tol=1e-9)
        assert math.isclose(r["test_rmse"], later["test_rmse"], rel_tol=1e-6)
    rows = crops.prepare_training_rows(spark, sf0001).join(records.select("_id", "Year"), "_id").where("Year IS NOT NULL").toPandas()
    for year in (2003, 2020):
        before, now = rows[rows["Year"] < year]["Yield"], rows[rows["Year"] == year]["Yield"]
        assert (found[year]["train_rows"], found[year]["test_rows"]) == (len(before), len(now))
        assert math.isclose(found[year]["baseline_rmse"], math.sqrt(((now - before.mean()) ** 2).mean()), rel_tol=1e-9)
    assert sum(r["test_rmse"] < r["baseline_rmse"] for r in found.values()) > len(found) / 2


def test_backtest_of_one_year_is_empty(spark, sf0001):
    assert backtest_by_year(read_table(spark, sf0001, "crop_records").where("Year = 2000")).collect() == []


def test_new_records_are_scored_without_training(spark, sf0001, workdir):
    records, path = read_table(spark, sf0001, "crop_records"), f"{workdir}/model"
    run = train_yield_main(records, path)
    new = read_table(spark, sf0001, "new_crop_records")
    scored = {r["_id"]: r for r in score_new_records(new, path).collect()}
    train = run.rows.train.select("Country", "Crop").toPandas()
    usable = [r for r in new.collect() if all(v is not None and not math.isnan(v) for v in (r["Production"], r["Area"], r["Temperature"]))]
    assert scored.keys() == {r["_id"] for r in usable} and len(usable) < new.count()
    countries, kinds = set(train["Country"]), set(train["Crop"])
    for r in usable:
        s = scored[r["_id"]]
        assert s["unseen_country"] == (r["Country"] not in countries) and s["unseen_crop"] == (r["Crop"] not in kinds)
        assert s["prediction"] is not None
    assert any(s["unseen_country"] for s in scored.values()) and not all(s["unseen_country"] for s in scored.values())
    # Known labels: the same formula as for the training records.
    known = records.where("Production IS NOT NULL AND Area IS NOT NULL AND Temperature IS NOT NULL").drop("Yield")
    again = {r["_id"]: r["prediction"] for r in score_new_records(known, path).collect()}
    for r in run.tuned.predictions(run.rows.test).select("_id", "prediction").collect():
        assert math.isclose(again[r["_id"]], r["prediction"], rel_tol=1e-12)


def test_copies_go_and_the_rest_stays_as_it_is(spark, sf0001):
    nan = float("nan")
    rows = [
        ("b", "x", 0.0), ("a", "x", -0.0), ("c", None, nan), ("d", None, nan), ("e", None, None), ("f", "X", 0.0), ("g", "x ", 0.0),
    ]
    df = spark.createDataFrame(rows, "_id string, name string, v double")
    kept = {r["_id"]: r["v"] for r in remove_repeated(df).collect()}
    assert kept.keys() == {"a", "c", "e", "f", "g"} and math.copysign(1, kept["a"]) == -1
    once = remove_copies(read_table(spark, sf0001, "crop_records"))
    assert once.count() < read_table(spark, sf0001, "crop_records").count()
    assert {r["_id"] for r in remove_copies(once).collect()} == {r["_id"] for r in once.collect()}


def test_merge_keeps_every_yield_row_once(spark):
    yields = spark.createDataFrame(
        [(1.0, " Chad", "Rice", 2000.0, 5.0), (2.0, None, "Rice", 2000.0, 6.0), (3.0, "CHAD", "Rye", 2001.0, 7.0)],
        "row_no double, country string, crop string, year double, yield_hg_per_ha double",
    )
    rain = spark.createDataFrame(
        [("chad", 2000.0, 10.0), ("Chad ", 2000.0, 30.0), (None, 2000.0, 1.0)],
        "country string, year double, average_rain_fall_mm_per_year double",
    )
    temps = spark.createDataFrame([("Chad", 2001.0, 20.0)], "country string, year double, avg_temp double")
    total = "Pesticides (total)"
    pests = spark.createDataFrame(
        [("Chad", 2000, total, "KG of product", 4000), ("Chad", 2000, total, "t", 2), ("Chad", 2000, total, None, 9), ("Chad", 2000, "Herbicides", "t", 9)],
        "country string, year int, Item string, Unit string, Value long",
    )
    found = {r["row_no"]: (r["Rainfall"], r["Temperature"], r["Pesticide"]) for r in merge_country_history(yields, rain, temps, pests).collect()}
    assert found == {1: (20.0, None, 3.0), 2: (None, None, None), 3: (None, 20.0, None)}


def test_close_quantiles_stay_within_the_rank_error(spark):
    rng = random.Random(11)
    values = [rng.choice([rng.gauss(0, 1), rng.randrange(50), 7.0]) for _ in range(200_000)] + [float("nan"), None]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double").repartition(64)
    probabilities = [0.05, 0.25, 0.75, 0.95]
    n, found = close_quantiles(df, "x", probabilities)
    ordered = sorted(v for v in values if v is not None and v == v)
    assert n == len(ordered)
    for p, value in zip(probabilities, found):
        ranks = [i for i, v in enumerate(ordered, 1) if v == value]
        wanted = target_rank(p, n)
        assert ranks and max(ranks[0] - wanted, wanted - ranks[-1], 0) <= n / 10_000
    assert close_quantiles(df.where("x IS NULL"), "x", [0.5]) == (0, [None])


def test_failed_replacement_leaves_the_old_documents(spark, workdir):
    path = f"{workdir}/collection"
    old = spark.createDataFrame([("a", 1), ("b", 2)], "_id string, n long")
    assert replace_collection(old, path) == 2
    rows = spark.range(0, 100, 1, 10).select(F.col("id").cast("string").alias("_id"), F.col("id").alias("n"))
    broken = rows.withColumn("n", F.when(F.col("n") == 95, F.raise_error(F.lit("unreadable")).cast("long")).otherwise(F.col("n")))
    with pytest.raises(PySparkException):
        replace_collection(broken, path)
    assert sorted(read_collection(spark, path).select("_id", "n").collect()) == [("a", 1), ("b", 2)]
    assert replace_collection(rows, path) == 100
    assert read_collection(spark, path).count() == 100


def test_errors_by_label_add_up(spark, sf0001):
    found = crops.errors_by_country_and_crop(spark, sf0001).toPandas()
    whole = found[found["country"].isna() & found["crop"].isna()]
    assert len(whole) == 1 and not found.duplicated(["country", "crop"]).any()
    for part in (found.dropna(), found[found["crop"].isna()].dropna(subset="country"), found[found["country"].isna()].dropna(subset="crop")):
        assert part["rows"].sum() == whole["rows"].iloc[0]
        assert math.isclose((part["rows"] * part["bias"]).sum() / part["rows"].sum(), whole["bias"].iloc[0], rel_tol=1e-6, abs_tol=1e-6)
    assert (found["rmse"] >= found["bias"].abs() - 1e-6).all()


def test_drift_equals_brute_force(spark, sf0001):
    train = crops.keyed_split(spark, sf0001).where("split = 'train'").join(crops.crop_records(spark, sf0001), "_id").toPandas()
    new = read_table(spark, sf0001, "new_crop_records").toPandas()
    found = {r["feature"]: r for r in crops.new_record_drift(spark, sf0001).collect()}
    assert list(found) == ["Production", "Area", "Temperature", "Country", "Crop"]
    for column, r in found.items():
        a, b = train[column].dropna(), new[column].dropna()
        assert (r["train_values"], r["new_values"]) == (len(a), len(b))
        assert math.isclose(r["new_missing"], 1 - len(b) / len(new), abs_tol=1e-12)
        if column in ("Country", "Crop"):
            x, y = a.value_counts(normalize=True), b.value_counts(normalize=True)
            distance = x.subtract(y, fill_value=0).abs().sum() / 2
        else:
            x, y = sorted(a), sorted(b)
            distance = max(abs(bisect_right(x, v) / len(x) - bisect_right(y, v) / len(y)) for v in {*x, *y})
        assert math.isclose(r["distance"], distance, abs_tol=1e-9), column


def test_chain_from_country_tables_predicts_every_test_row(spark, sf0001):
    found = history.train_from_source_tables(spark, sf0001).toPandas()
    complete = history.merge_country_history(spark, sf0001).dropna()
    split = keyed_split(complete, "row_no").toPandas()
    test, train = split[split["split"] == "test"], split[split["split"] == "train"]
    assert sorted(found["row_no"]) == sorted(test["row_no"])
    error = lambda prediction: math.sqrt(((found["Yield"] - prediction) ** 2).mean())
    assert error(found["prediction"]) < error(train["Yield"].mean())
