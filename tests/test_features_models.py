"""Features and models: label indexes, indicators, scaling, metrics, closed-form fit, save and reload."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from harrow.operators.features import (
    FeatureSpec,
    as_array,
    assign_folds,
    category_index,
    feature_pipeline,
    fitted_labels,
    keyed_split,
)
from harrow.operators.models import linear_regression, model_pipeline, regression_metrics, single_feature_fit
from harrow.plans import crops
from harrow.plans.jobs import prepare_training_data, split_rows

SPEC = FeatureSpec(numeric=("x",), categorical=("c",), target="y", key="k")


def test_labels_by_frequency_then_text_and_unseen_all_zero(spark):
    train = spark.createDataFrame([("1", 1.0, "b", 1.0), ("2", 2.0, "a", 2.0), ("3", 3.0, "c", 3.0), ("4", 4.0, "c", 4.0)],
                                  "k string, x double, c string, y double")
    index = {r.label: r.label_index for r in category_index(train, SPEC).collect()}
    assert index == {"c": 0, "a": 1, "b": 2}
    model = feature_pipeline(SPEC).fit(train)
    assert fitted_labels(model, SPEC) == {"c": ["c", "a", "b"]}
    test = spark.createDataFrame([("5", 5.0, "b", 0.0), ("6", 6.0, "zz", 0.0), ("7", 7.0, None, 0.0)], train.schema)
    vectors = {r.k: r.f for r in model.transform(test).select("k", as_array("features").alias("f")).collect()}
    assert vectors == {"5": [5.0, 0.0, 0.0, 1.0], "6": [6.0, 0.0, 0.0, 0.0], "7": [7.0, 0.0, 0.0, 0.0]}


def test_nan_numeric_feature_row_is_skipped(spark):
    df = spark.createDataFrame([("1", 1.0, "a", 1.0), ("2", float("nan"), "a", 1.0), ("3", None, "a", 1.0)],
                               "k string, x double, c string, y double")
    assert feature_pipeline(SPEC).fit(df).transform(df).count() == 1


def test_scaler_uses_sample_deviation(spark):
    df = spark.createDataFrame([(str(i), float(v), "a", 0.0) for i, v in enumerate([1, 2, 3, 6])],
                               "k string, x double, c string, y double")
    model = feature_pipeline(SPEC, scale=True).fit(df)
    got = sorted(r.f[0] for r in model.transform(df).select(as_array("features").alias("f")).collect())
    assert got == pytest.approx([(v - 3) / 2.160247 for v in [1, 2, 3, 6]], abs=1e-6)


def test_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "Yield double, prediction double")
    m = regression_metrics(df, None).first()
    assert (m.rmse, m.mae, m.r2) == (pytest.approx(1.224745, abs=1e-6), 1.0, pytest.approx(0.571429, abs=1e-6))
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "Yield double, prediction double")
    assert regression_metrics(constant, None).first().r2 is None


def test_keyed_split_and_folds_ignore_partitioning(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(2000)], "_id string")
    a = {r._id: (r.split, r.fold) for r in assign_folds(keyed_split(df)).collect()}
    b = {r._id: (r.split, r.fold) for r in assign_folds(keyed_split(df.repartition(7))).collect()}
    assert a == b
    train = sum(1 for s, _ in a.values() if s == "train")
    assert 0.75 < train / len(a) < 0.85 and {f for _, f in a.values()} == {0, 1, 2}


def test_closed_form_agrees_with_solver(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(100, 20, 400)
    y = 3 * x + rng.normal(0, 30, 400)
    df = spark.createDataFrame([(str(i), float(a), "a", float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "k string, x double, c string, y double")
    spec = FeatureSpec(numeric=("x",), categorical=(), target="y", key="k")
    settings = [(0.01, 0.0), (0.1, 0.5)]
    closed = {(r.reg_param, r.elastic_net_param): r for r in single_feature_fit(df, "x", "y", settings).collect()}
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    for reg, alpha in settings:
        fitted = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"),
                                  linear_regression("y", regParam=reg, elasticNetParam=alpha, tol=1e-10)]).fit(df)
        lr = fitted.stages[-1]
        assert lr.coefficients[0] == pytest.approx(closed[(reg, alpha)].coefficient, rel=1e-4)
        assert lr.intercept == pytest.approx(closed[(reg, alpha)].intercept, rel=1e-4)
    assert spec.required == ("x", "y")


def test_model_pipeline_refits_features_inside_each_fit(spark):
    pipeline = model_pipeline(linear_regression())
    names = [type(s).__name__ for s in pipeline.getStages()]
    assert names == ["StringIndexer", "OneHotEncoder", "VectorAssembler", "LinearRegression"]


def test_train_test_split_with_and_without_key(spark):
    from harrow.operators.features import train_test_split

    df = spark.createDataFrame([(f"id{i}", float(i)) for i in range(1000)], "_id string, v double")
    for key in ("_id", None):
        train, test = train_test_split(df, key)
        ids_train = {r._id for r in train.collect()}
        ids_test = {r._id for r in test.collect()}
        assert not ids_train & ids_test and len(ids_train | ids_test) == 1000


def test_best_model_prefers_linear_on_tie(spark):
    from harrow.operators.models import select_best_model

    tie = spark.createDataFrame([("forest", 1.0), ("linear", 1.0)], "family string, test_rmse double")
    assert select_best_model(tie).first().family == "linear"
    lower = spark.createDataFrame([("linear", 2.0), ("forest", 1.0)], "family string, test_rmse double")
    assert select_best_model(lower).first().family == "forest"


def test_leak_free_options_of_the_extended_job(spark, sf0001, workdir):
    from harrow.plans.jobs import compare_models, split_then_remove_outliers

    records = crops.crop_records(spark, sf0001)
    prepared, rows = split_then_remove_outliers(records)
    bounds = {s.column_name: (s.lower, s.upper) for s in prepared.steps}
    for column, (lo, hi) in bounds.items():
        if column == "Yield":
            continue
        outside = rows.test.where((F.col(column) < lo) | (F.col(column) > hi) | (F.col(column) <= 0)).count()
        assert outside == 0
    assert prepared.cleaned == rows.train.count() + rows.test.count()
    comparison = compare_models(rows, select_on="cv")
    cv_best = min(("linear", "forest"), key=lambda f: min(comparison.tuned[f].avg_metrics))
    assert comparison.best_family == cv_best


def test_model_comparison_laws(spark, sf0001):
    from harrow.plans.jobs import compare_models, comparison_table

    rows = split_rows(prepare_training_data(crops.crop_records(spark, sf0001), remove_outliers=True).rows)
    table = {r.family: r for r in comparison_table(compare_models(rows)).collect()}
    assert sorted(table) == ["forest", "linear"]
    assert sum(r.is_best for r in table.values()) == 1
    mean = rows.train.agg(F.avg("Yield")).first()[0]
    baseline = rows.test.agg(F.sqrt(F.avg((F.col("Yield") - F.lit(mean)) ** 2))).first()[0]
    for r in table.values():
        assert r.test_rmse < baseline
        assert r.overfit_ratio * r.train_rmse == pytest.approx(r.test_rmse, rel=1e-9)
        assert r.test_mae <= r.test_rmse
    best = min(table.values(), key=lambda r: (r.test_rmse, r.family != "linear"))
    assert best.is_best


@pytest.mark.parametrize("family, most_fits", [("linear", 0), ("forest", 3)])
def test_settings_of_a_fold_share_their_work(spark, sf0001, monkeypatch, family, most_fits):
    """Each setting's error is that of its own separate fit, without one fit on all rows for each."""
    from pyspark.ml import Pipeline

    from harrow.operators import models

    learner = models.linear_regression() if family == "linear" else models.random_forest()
    grid = models.param_grid(learner, f"v2_{family}")
    rows = split_rows(prepare_training_data(crops.crop_records(spark, sf0001)).rows).train.repartition(2, "_id").cache()
    train, test = rows.where("fold != 0"), rows.where("fold = 0")
    features = Pipeline(stages=models.feature_stages(scale=True)).fit(train)
    train, test = features.transform(train).cache(), features.transform(test).cache()
    separate = [models.rmse_evaluator().evaluate(learner.fit(train, s).transform(test)) for s in grid]

    on_all_rows, fit, size = [], type(learner).fit, train.count()
    monkeypatch.setattr(type(learner), "fit", lambda self, df, p=None: on_all_rows.append(df.count() == size) or fit(self, df, p))
    errors_of = models.linear_errors if family == "linear" else models.forest_errors
    found = [0.0] * len(grid)
    for settings in models.fitted_together(learner, grid):
        for i, error in zip(settings, errors_of(learner, [grid[i] for i in settings], train, test)):
            found[i] = error
    assert found == pytest.approx(separate, rel=1e-6)
    assert sum(on_all_rows) == most_fits
