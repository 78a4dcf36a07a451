"""Regression models, tuning grids, cross-validation and error metrics.

Solvers are MLlib's; this module wires them into pipelines, builds the tuning
grids, validates on keyed folds and reduces predictions to metrics with one
aggregate per report.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.features import YIELD_SPEC, FeatureSpec, feature_stages
from harrow.sources.scratch import saved, scratch_path

# Tuning grids.  v1: the first linear job.  v2: the extended job's linear and
# forest grids.  Values are listed in grid order (first parameter outermost).
GRIDS = {
    "v1_linear": {"regParam": [0.01, 0.1], "elasticNetParam": [0.0, 0.5]},
    "v2_linear": {"regParam": [0.001, 0.01, 0.1], "elasticNetParam": [0.0, 0.1, 0.5]},
    "v2_forest": {"numTrees": [30, 50, 100], "maxDepth": [5, 10, 15]},
}
# Fixed settings: the extended job's linear defaults and forest shape.
V2_LINEAR_DEFAULTS = {"regParam": 0.01, "elasticNetParam": 0.1}
FOREST_DEFAULTS = {"numTrees": 50, "maxDepth": 10, "seed": 42}
# How forests are grown, not what they learn: bigger node groups mean fewer
# passes over the data per tree level, and cached node ids spare deep trees
# from re-walking every tree on every pass (checkpointed every 10 levels).
FOREST_TRAINING = {"maxMemoryInMB": 1024, "cacheNodeIds": True, "checkpointInterval": 10}
CV_SEED = 42


def linear_regression(target: str = YIELD_SPEC.target, **params) -> LinearRegression:
    """Elastic-net least squares with an intercept."""
    return LinearRegression(labelCol=target, featuresCol="features", predictionCol="prediction", **params)


def random_forest(target: str = YIELD_SPEC.target, **params) -> RandomForestRegressor:
    """Regression forest with squared-error splits."""
    settings = {**FOREST_DEFAULTS, **FOREST_TRAINING, **params}
    return RandomForestRegressor(labelCol=target, featuresCol="features", predictionCol="prediction", **settings)


def model_pipeline(estimator, spec: FeatureSpec = YIELD_SPEC, scale: bool = False) -> Pipeline:
    """Feature preparation followed by ``estimator``, fitted together."""
    return Pipeline(stages=[*feature_stages(spec, scale), estimator])


def param_grid(estimator, preset: str) -> list:
    """The Cartesian grid of a preset for ``estimator``."""
    builder = ParamGridBuilder()
    for name, values in GRIDS[preset].items():
        builder = builder.addGrid(estimator.getParam(name), values)
    return builder.build()


def rmse_evaluator(target: str = YIELD_SPEC.target) -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=target, predictionCol="prediction", metricName="rmse")


def side_by_side(spark: SparkSession, tasks: Sequence[Callable], parallelism: int) -> list:
    """Results of ``tasks``, run in threads that each have their own copy of the session's job properties.

    Spark keeps the id of a running query in these properties.  Threads that
    share one copy clear it for each other, and queries then fail at random.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
        return [f.result() for f in futures]


# Up to this many features, linear settings are fitted on the moments of the rows (a square matrix of them).
MOMENT_FEATURES = 4096


def same_moments(rows: DataFrame, target: str) -> DataFrame:
    """A few rows with the same means and covariances of features and target as ``rows``.

    Least squares sees its rows only through these, so a linear model fitted on
    either is the same, whatever its penalty.  Two rows for each feature.
    """
    joined = VectorAssembler(inputCols=["features", target], outputCol="_all", handleInvalid="skip").transform(rows)
    stats = joined.select(Summarizer.metrics("count", "mean", "std").summary(F.col("_all")).alias("s")).first()["s"]
    mean, n = stats["mean"].toArray(), stats["count"]
    if n < 2 or len(mean) > MOMENT_FEATURES:
        return rows
    # Constant columns have no correlation; their deviation is 0.
    correlation = np.nan_to_num(Correlation.corr(joined, "_all").first()[0].toArray())
    values, vectors = np.linalg.eigh(correlation)
    spread = stats["std"].toArray() * np.sqrt((n - 1) / n)
    offsets = (vectors * np.sqrt(np.maximum(values, 0) * len(mean))).T * spread
    points = np.concatenate([mean + offsets, mean - offsets])
    few = rows.sparkSession.createDataFrame(pa.table({"point": list(points[:, :-1]), target: points[:, -1]}))
    return saved(few.select(array_to_vector("point").alias("features"), target).coalesce(1), "moments")


def errors_side_by_side(rows: DataFrame, vector: str, target: str, predictions: Callable, settings: int) -> list[float]:
    """RMSE of several settings in one pass; ``predictions`` gives a row of them per setting for a matrix of vectors."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                error = predictions(np.stack(batch["vector"].to_numpy())) - batch["target"].to_numpy()
                yield pd.DataFrame({"setting": range(settings), "rows": len(batch), "squares": np.square(error).sum(axis=1)})

    wanted = rows.select(vector_to_array(vector).alias("vector"), F.col(target).cast("double").alias("target"))
    sums = wanted.mapInPandas(add_up, "setting int, rows long, squares double").groupBy("setting")
    found = {r[0]: r[1] for r in sums.agg(F.sqrt(F.sum("squares") / F.sum("rows"))).collect()}
    return [found.get(i, math.nan) for i in range(settings)]


def linear_errors(learner: LinearRegression, grid: list, train: DataFrame, held_out: DataFrame) -> list[float]:
    """RMSE on ``held_out`` of each setting fitted on ``train``; the rows are added up once for all settings."""
    target = learner.getLabelCol()
    few = same_moments(train, target)
    models = [learner.fit(few, setting) for setting in grid]
    coefficients = np.array([m.coefficients.toArray() for m in models])
    intercepts = np.array([[m.intercept] for m in models])
    return errors_side_by_side(held_out, "features", target, lambda x: coefficients @ x.T + intercepts, len(grid))


def cut_leaf_values(nodes: pd.DataFrame, depths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """What each leaf of a forest predicts when its trees end at each of ``depths``.

    ``nodes`` has treeID, id (0 for a root, parents first, left before right),
    prediction, leftChild and rightChild (-1 in a leaf).  Returns the position of
    each tree's first leaf, and one row of values for each depth.
    """
    nodes = nodes.sort_values(["treeID", "id"])
    tree, left, right = (nodes[c].to_numpy() for c in ("treeID", "leftChild", "rightChild"))
    root = np.flatnonzero(nodes["id"].to_numpy() == 0)
    values = np.tile(nodes["prediction"].to_numpy(), (len(depths), 1))
    parents, level = root, 0
    while len(parents := parents[left[parents] >= 0]):
        for children in (left, right):
            at = root[tree[parents]] + children[parents]
            for row, depth in zip(values, depths):
                if level >= depth:
                    row[at] = row[parents]
        parents = np.concatenate([root[tree[parents]] + c[parents] for c in (left, right)])
        level += 1
    leaf = left < 0
    return (np.cumsum(leaf) - leaf)[root], values[:, leaf]


def forest_errors(learner: RandomForestRegressor, grid: list, train: DataFrame, held_out: DataFrame) -> list[float]:
    """RMSE on ``held_out`` of settings that differ in maxDepth alone, from one forest grown on ``train``.

    Trees are grown from the root down, one level after the other.  So those of
    a smaller depth are the upper levels of deeper ones, and need not be grown again.
    """
    spark, target = train.sparkSession, learner.getLabelCol()
    depths = [setting[learner.maxDepth] for setting in grid]
    forest = learner.fit(train, max(grid, key=lambda setting: setting[learner.maxDepth]))
    path = scratch_path(spark, "forest")
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", *[f"nodeData.{c}" for c in ("id", "prediction", "leftChild", "rightChild")]
    )
    shared = spark.sparkContext.broadcast(cut_leaf_values(nodes.toPandas(), depths))

    def predictions(leaves: np.ndarray) -> np.ndarray:
        first, values = shared.value
        at = leaves.astype(np.int64) + first
        return np.stack([row[at].mean(axis=1) for row in values])

    return errors_side_by_side(forest.setLeafCol("_leaves").transform(held_out), "_leaves", target, predictions, len(grid))


def fitted_together(learner, grid: list) -> list[list[int]]:
    """Positions of the settings whose errors come from one pass or one forest."""
    if isinstance(learner, LinearRegression):
        return [list(range(len(grid)))]
    together: dict = {}
    for i, setting in enumerate(grid):
        together.setdefault(setting[learner.numTrees], []).append(i)
    return list(together.values())


class KeyedCrossValidator(CrossValidator):
    """Cross-validation on a fold column; settings that share their work are fitted together, the others side by side."""

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        estimator, grid = self.getEstimator(), self.getEstimatorParamMaps()
        *preparation, learner = estimator.getStages()
        errors_of = linear_errors if isinstance(learner, LinearRegression) else forest_errors
        fold = F.col(self.getFoldCol())
        found = np.empty((self.getNumFolds(), len(grid)))

        def score(held_out: int, settings: list[int]) -> None:
            train, test = dataset.where(fold != held_out), dataset.where(fold == held_out)
            features = Pipeline(stages=preparation).fit(train)
            found[held_out, settings] = errors_of(
                learner, [grid[i] for i in settings], features.transform(train), features.transform(test)
            )

        tasks = [partial(score, i, s) for i in range(len(found)) for s in fitted_together(learner, grid)]
        side_by_side(dataset.sparkSession, tasks, self.getParallelism())
        means = found.mean(axis=0).tolist()
        best = estimator.fit(dataset, grid[best_index(means)])
        return self._copyValues(CrossValidatorModel(best, means, None, found.std(axis=0).tolist()))


def cross_validator(
    pipeline: Pipeline, grid: list, target: str = YIELD_SPEC.target, fold_col: str = "fold",
    num_folds: int = 3, parallelism: int = 4,
) -> CrossValidator:
    """Three-fold validation on precomputed keyed folds; lowest mean RMSE wins, then refit."""
    return KeyedCrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=rmse_evaluator(target),
        numFolds=num_folds,
        foldCol=fold_col,
        parallelism=parallelism,
        seed=CV_SEED,
    )


def cross_validate(
    pipeline: Pipeline, grid: list, train: DataFrame, target: str = YIELD_SPEC.target, fold_col: str = "fold",
    parallelism: int = 4,
):
    """Fit every grid setting on each keyed fold, keep the lowest mean RMSE, refit it on all rows."""
    return cross_validator(pipeline, grid, target, fold_col, parallelism=parallelism).fit(train)


def predict(model, rows: DataFrame) -> DataFrame:
    """The rows with the model's ``prediction`` appended (rows a model cannot score are dropped)."""
    return model.transform(rows)


def select_best_model(results: DataFrame, order: Sequence[str] = ("linear", "forest")) -> DataFrame:
    """The one result row with the lowest ``test_rmse``; ties go to the family first in ``order``."""
    position = F.array_position(F.array(*[F.lit(f) for f in order]), F.col("family"))
    return results.orderBy(F.col("test_rmse").asc(), position.asc()).limit(1)


def best_index(avg_metrics: Sequence[float]) -> int:
    """Index of the lowest metric; ties go to the first in grid order."""
    best = 0
    for i, m in enumerate(avg_metrics):
        if m < avg_metrics[best]:
            best = i
    return best


def grid_rows(grid: list, avg_metrics: Sequence[float], names: Sequence[str]) -> list[tuple]:
    """(values of ``names``..., avg_rmse, is_best) per grid setting, in grid order."""
    winner = best_index(avg_metrics)
    rows = []
    for i, (params, metric) in enumerate(zip(grid, avg_metrics)):
        by_name = {p.name: v for p, v in params.items()}
        rows.append((*[by_name[n] for n in names], float(metric), i == winner))
    return rows


def squared_error(target: str = YIELD_SPEC.target, prediction: str = "prediction") -> Column:
    e = F.col(target) - F.col(prediction)
    return e * e


def rmse_by(predictions: DataFrame, group: str | None = "split", target: str = YIELD_SPEC.target) -> DataFrame:
    """Rows and RMSE per group, one aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(squared_error(target))).alias("rmse")]
    return predictions.groupBy(group).agg(*aggs) if group else predictions.agg(*aggs)


def regression_metrics(
    predictions: DataFrame, group: str | None = "split", target: str = YIELD_SPEC.target
) -> DataFrame:
    """Rows, RMSE, MAE and R-squared per group, in one aggregate.

    R-squared is ``1 - mean squared error / population variance of the
    target``; NULL when the target is constant (or the group is empty).
    """
    e = F.col(target) - F.col("prediction")
    mse = F.avg(e * e)
    var = F.var_pop(F.col(target))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(var > 0, F.lit(1.0) - mse / var).alias("r2"),
    ]
    return predictions.groupBy(group).agg(*aggs) if group else predictions.agg(*aggs)


def errors_by_label(
    predictions: DataFrame, first: str, second: str, target: str = YIELD_SPEC.target, names: Sequence[str] | None = None
) -> DataFrame:
    """Rows, mean target, bias and RMSE of all predictions, of each label of two columns and of each pair.

    A NULL label stands for all.  Errors are added up for each pair before the
    totals are formed, so a very common label costs one row per task.  Rows
    whose own label is NULL count in the totals of the other column only.
    """
    error = F.col("prediction") - F.col(target)
    names = names or (first, second)
    grouped = predictions.cube(F.col(first).alias("_a"), F.col(second).alias("_b")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(target).alias("mean_yield"), F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.grouping_id().alias("_level"),
    )
    # grouping_id has a bit set for each column that was summed over.
    named = ((F.col("_level") >= 2) | F.col("_a").isNotNull()) & ((F.col("_level") % 2 == 1) | F.col("_b").isNotNull())
    return grouped.where(named).select(
        F.col("_a").alias(names[0]), F.col("_b").alias(names[1]), "rows", "mean_yield", "bias", "rmse"
    )


def overfit_ratio(train_rmse: Column, test_rmse: Column) -> Column:
    """test / train RMSE; NULL when the training error is 0."""
    return F.when(train_rmse != 0, test_rmse / train_rmse)


def single_feature_fit(rows: DataFrame, x: str, y: str, settings: Sequence[tuple[float, float]]) -> DataFrame:
    """Closed-form elastic-net fit of ``y`` on one feature, for each (reg_param, elastic_net_param).

    With standardisation on, MLlib's solution for one feature is
    ``sign(c) * max(|c|/sx - lambda*alpha, 0) / (sx * (1 + lambda*(1-alpha)/sy))``
    where ``c`` is the population covariance and ``sx``, ``sy`` the population
    standard deviations; the intercept is ``mean(y) - coefficient * mean(x)``.
    One aggregate; the settings are laid out on its single row.
    """
    stats = rows.agg(
        F.covar_pop(F.col(x), F.col(y)).alias("c"),
        F.stddev_pop(F.col(x)).alias("sx"),
        F.stddev_pop(F.col(y)).alias("sy"),
        F.avg(F.col(x)).alias("mx"),
        F.avg(F.col(y)).alias("my"),
    )
    c, sx, sy = F.col("c"), F.col("sx"), F.col("sy")
    structs = []
    for lam, alpha in settings:
        shrunk = F.greatest(F.abs(c) / sx - F.lit(lam * alpha), F.lit(0.0))
        coef = F.signum(c) * shrunk / (sx * (F.lit(1.0) + F.lit(lam * (1 - alpha)) / sy))
        # A constant label has no slope; a constant feature has no defined one.
        coef = F.when((sx > 0) & (sy > 0), coef).when(sx > 0, F.lit(0.0))
        structs.append(
            F.struct(
                F.lit(float(lam)).alias("reg_param"),
                F.lit(float(alpha)).alias("elastic_net_param"),
                coef.alias("coefficient"),
                (F.col("my") - coef * F.col("mx")).alias("intercept"),
            )
        )
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
