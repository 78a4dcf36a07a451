"""End-to-end jobs: raw-line normalisation, table cleaning, publishing, profiling and training.

Each job takes DataFrames and paths, so it runs the same on a laptop and on a
cluster; paths name shared storage on a cluster.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.operators.cleaning import (
    blanks_to_null,
    cast_double,
    drop_missing,
    impute_mean,
    missing_count,
    numeric_columns,
    remove_repeated,
    select_required,
    to_integer,
    to_numeric,
)
from harrow.operators.features import YIELD_SPEC, FeatureSpec, assign_folds, fitted_labels, keyed_split
from harrow.operators.models import (
    V2_LINEAR_DEFAULTS,
    best_index,
    cross_validate,
    linear_regression,
    model_pipeline,
    param_grid,
    predict,
    random_forest,
    regression_metrics,
    rmse_by,
    select_best_model,
    side_by_side as run_side_by_side,
)
from harrow.operators.outliers import CascadeStep, apply_bounds
from harrow.operators.outliers import remove_outliers as remove_outlier_rows
from harrow.operators.profile import profile_columns
from harrow.operators.ranking import first_appearances
from harrow.operators.records import normalize_records, sort_by_key
from harrow.sources.csv import read_written_csv, write_csv
from harrow.sources.documents import replace_collection
from harrow.sources.lines import write_lines
from harrow.sources.models import load_model, save_model
from harrow.sources.scratch import checkpoint_root, saved
from harrow.sources.tables import with_stored_row_number

log = logging.getLogger("harrow")

# A forest's training rows are dealt into partitions by key.  The bootstrap is
# drawn per partition, so their number depends on the rows alone: the same rows
# give the same forest on every machine.
FOREST_PARTITION_ROWS = 100_000
LEAST_FOREST_PARTITIONS = 8


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` while a job reads it repeatedly; released at the end, also on failure."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def settled(small: DataFrame) -> DataFrame:
    """A report of a few rows, computed now, that no longer depends on its source."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


# --- raw district lines ---------------------------------------------------------------


def normalize_lines(lines: DataFrame, output_path: str, marker: str = "State", keep_trailing: bool = False) -> None:
    """Normalise raw lines and write them in composite-key byte order as plain text.

    Fails if ``output_path`` exists.  Many ordered part files are written; read
    in name order they form one key-ordered sequence.
    """
    write_lines(sort_by_key(normalize_records(lines, marker, keep_trailing=keep_trailing)), output_path, "line")


# --- table cleaning ---------------------------------------------------------------------


def clean_table(df: DataFrame, number_text_columns: Sequence[str] = ()) -> DataFrame:
    """Blank text to NULL, number text to doubles, then every numeric column mean-filled (as double)."""
    cleaned = to_numeric(blanks_to_null(df), number_text_columns)
    return impute_mean(cleaned, numeric_columns(cleaned))


def write_and_reload(df: DataFrame, path: str, index_column: str | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header (replacing earlier output) and read the written table back."""
    schema: StructType = df.schema
    if index_column is not None:
        schema = StructType([schema[index_column], *[f for f in schema if f.name != index_column]])
    write_csv(df, path, index_column=index_column)
    reloaded = read_written_csv(df.sparkSession, path, schema)
    return reloaded.select(*df.columns)


@dataclass
class PesticideReport:
    units: int
    domains: DataFrame
    table: DataFrame


def clean_pesticide_table(df: DataFrame, path: str) -> PesticideReport:
    """Truncate ``Value`` to whole numbers, report units and domains, write the table.

    A missing ``Value`` fails the job before anything is written.  The check
    and the unit count share one aggregate.
    """
    stats = df.agg(missing_count(df, "Value").alias("bad"), F.count_distinct("Unit").alias("u")).first()
    truncated = to_integer(df, "Value", missing_rows=stats["bad"])
    units = stats["u"]
    domains = first_appearances(with_stored_row_number(df, "_row"), "Domain", "_row")
    log.info("distinct units: %s", units)
    return PesticideReport(int(units), domains, write_and_reload(truncated, path))


# --- document collection ----------------------------------------------------------------


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    return drop_missing(df)


def publish_table(df: DataFrame, path: str | None = None, fmt: str = "json", options=None) -> int:
    """Replace the collection's documents with the complete rows; return the number inserted."""
    inserted = replace_collection(complete_rows(df), path, fmt, options)
    log.info("inserted %d documents", inserted)
    return inserted


@dataclass
class Profile:
    rows: int
    schema: str
    sample: list
    columns: DataFrame
    distinct: DataFrame | None = None


def profile_table(df: DataFrame, sample_rows: int = 5) -> Profile:
    """Row count, schema, sample rows and per-column statistics of a table.

    The per-column report (types, NULL counts, numeric statistics, row count)
    is one aggregate with one row per column; the sample is a ``take`` of a
    few rows.  Both are logged.
    """
    report = settled(profile_columns(df))
    columns = report.collect()
    sample = df.take(sample_rows)
    schema = df.schema.treeString()
    rows = columns[0]["rows"] if columns else 0
    log.info("rows: %d\nschema:\n%s", rows, schema)
    for r in sample:
        log.info("sample: %s", r)
    for c in columns:
        log.info("column %s: %s nulls, mean %s", c["column_name"], c["nulls"], c["mean"])
    return Profile(rows, schema, sample, report)


def remove_copies(df: DataFrame, key: str = "_id") -> DataFrame:
    """One document of each distinct content, the one with the smallest key; the number removed is logged."""
    kept = saved(remove_repeated(df, key), "distinct-documents")
    log.info("removed %d repeated documents", df.count() - kept.count())
    return kept


# --- training rows ----------------------------------------------------------------------


@dataclass
class Prepared:
    rows: DataFrame
    loaded: int
    prepared: int
    steps: list[CascadeStep] = field(default_factory=list)
    kept: int | None = None

    @property
    def null_removed(self) -> int:
        return self.loaded - self.prepared

    @property
    def cleaned(self) -> int:
        """Rows left after outlier removal (all prepared rows when none was done)."""
        if self.kept is not None:
            return self.kept
        return self.steps[-1].rows_out if self.steps else self.prepared


def prepare_training_rows(df: DataFrame, spec: FeatureSpec = YIELD_SPEC) -> DataFrame:
    """Check the model's columns, keep the row key and them, drop rows missing any of them."""
    return drop_missing(select_required(df, spec.required, carry=[spec.key] if spec.key else []), spec.required)


def prepare_training_data(
    df: DataFrame,
    spec: FeatureSpec = YIELD_SPEC,
    remove_outliers: bool = False,
) -> Prepared:
    """Prepared rows, with counts; optionally outlier-free and widened to double.

    The prepared rows are saved once and read from there by every later step,
    so the source is not read again, and the next run of a job reads it afresh.
    """
    selected = select_required(df, spec.required, carry=[spec.key] if spec.key else [])
    rows = saved(drop_missing(selected, spec.required), "training-rows")
    loaded, prepared = df.count(), rows.count()
    log.info("removed %d rows with missing values", loaded - prepared)
    if not remove_outliers:
        return Prepared(rows, loaded, prepared)
    kept, steps, report = remove_outlier_rows(rows, spec.target, spec.numeric)
    log.info("removed %d outlier rows (%s%%)", report["removed"], report["removed_percent"])
    return Prepared(cast_double(kept, [*spec.numeric, spec.target]), loaded, prepared, steps)


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Deal a forest's training rows into ``partitions`` by key, in key order.

    The same rows then give the same forest however they were stored.  By
    default the number grows with the rows.
    """
    if partitions is None:
        partitions = max(LEAST_FOREST_PARTITIONS, -(-df.count() // FOREST_PARTITION_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key)


@dataclass
class SplitRows:
    train: DataFrame
    test: DataFrame
    all_rows: DataFrame


def split_rows(prepared: DataFrame, spec: FeatureSpec = YIELD_SPEC) -> SplitRows:
    """Keyed 80/20 split; training rows carry their fold."""
    with_split = assign_folds(keyed_split(prepared, spec.key), spec.key)
    train = with_split.where(F.col("split") == "train")
    test = with_split.where(F.col("split") == "test")
    return SplitRows(train, test, with_split)


# --- tuning and evaluation --------------------------------------------------------------


@dataclass
class Tuned:
    family: str
    model: object
    grid: list
    avg_metrics: list[float]
    train: DataFrame
    test: DataFrame

    @property
    def best_params(self) -> dict:
        return {p.name: v for p, v in self.grid[best_index(self.avg_metrics)].items()}

    def predictions(self, rows: DataFrame) -> DataFrame:
        return predict(self.model, rows)

    def metrics(self) -> DataFrame:
        """Rows, RMSE, MAE and R-squared on the training and test rows, one aggregate."""
        both = self.predictions(self.train).unionByName(self.predictions(self.test))
        return regression_metrics(both, "split")


def tune(
    rows: SplitRows,
    family: str = "linear",
    preset: str = "v1_linear",
    scale: bool = False,
    spec: FeatureSpec = YIELD_SPEC,
    parallelism: int | None = None,
    partitions: int | None = None,
) -> Tuned:
    """Cross-validate a family over a preset grid on the keyed folds; refit the winner.

    ``parallelism`` is how many fits run at once (default: one per core for
    linear models, half the cores for forests; at least 2, at most the grid size).
    """
    estimator = linear_regression(spec.target) if family == "linear" else random_forest(spec.target)
    grid = param_grid(estimator, preset)
    if parallelism is None:
        # Linear fits are light passes, so up to one runs per core; forest fits
        # each spread over all cores, so half as many run at once.
        cores = rows.train.sparkSession.sparkContext.defaultParallelism
        share = cores if family == "linear" else cores // 2
        parallelism = min(len(grid), max(2, share))
    train = rows.train
    if family != "linear":
        checkpoint_root(train.sparkSession)
        train = spread(train, spec.key, partitions)
    pipeline = model_pipeline(estimator, spec, scale=scale)
    with cached(train):
        model = cross_validate(pipeline, grid, train, spec.target, parallelism=parallelism)
    return Tuned(family, model, grid, list(model.avgMetrics), rows.train, rows.test)


def train_linear(rows: SplitRows, spec: FeatureSpec = YIELD_SPEC, parallelism: int | None = None) -> Tuned:
    """The first training job's model: the v1 linear grid on unscaled features."""
    return tune(rows, "linear", "v1_linear", scale=False, spec=spec, parallelism=parallelism)


@dataclass
class Comparison:
    tuned: dict[str, Tuned]
    metrics: DataFrame
    best_family: str


FAMILIES = ("linear", "forest")


def compare_models(
    rows: SplitRows,
    spec: FeatureSpec = YIELD_SPEC,
    parallelism: int | None = None,
    side_by_side: bool = True,
    select_on: str = "test",
) -> Comparison:
    """Tune a scaled linear model and a forest on the same split and pick the better one.

    ``select_on="test"`` picks the lower test RMSE, as the original job does
    (which makes the reported test error optimistic); ``"cv"`` picks the lower
    cross-validation RMSE of the winning settings and leaves the test rows
    untouched by the choice.  Linear wins a tie.  Metrics of both families come
    back as one small table.
    """
    presets = {"linear": "v2_linear", "forest": "v2_forest"}
    # The two grids are independent; tuning them side by side lets the light
    # linear fits use cores the forest fits leave idle.
    tasks = [partial(tune, rows, family, presets[family], True, spec, parallelism) for family in FAMILIES]
    results = run_side_by_side(rows.train.sparkSession, tasks, len(FAMILIES) if side_by_side else 1)
    tuned = dict(zip(FAMILIES, results))
    per_family = None
    for family in FAMILIES:
        m = tuned[family].metrics()
        wide = m.groupBy().agg(
            *[
                F.max(F.when(F.col("split") == s, F.col(metric))).alias(f"{s}_{metric}")
                for s in ("train", "test")
                for metric in ("rmse", "mae", "r2")
            ]
        ).withColumn("family", F.lit(family))
        per_family = wide if per_family is None else per_family.unionByName(wide)
    metrics = settled(per_family)
    for r in metrics.collect():
        log.info("%s: %s", r["family"], {k: r[k] for k in r.asDict() if k != "family"})
    if select_on == "cv":
        cv_error = {f: min(tuned[f].avg_metrics) for f in FAMILIES}
        best = min(FAMILIES, key=lambda f: (cv_error[f], FAMILIES.index(f)))
    else:
        best = select_best_model(metrics, FAMILIES).first()["family"]
    log.info("best family: %s", best)
    show_predictions(tuned[best].predictions(rows.test), spec, 10)
    return Comparison(tuned, metrics, best)


def comparison_table(comparison: Comparison) -> DataFrame:
    """One row per family: errors on both splits, overfit ratio and which family is best."""
    m = comparison.metrics
    return m.select(
        "family",
        "train_rmse",
        "test_rmse",
        "train_mae",
        "test_mae",
        "train_r2",
        "test_r2",
        F.when(F.col("train_rmse") != 0, F.col("test_rmse") / F.col("train_rmse")).alias("overfit_ratio"),
        (F.col("family") == F.lit(comparison.best_family)).alias("is_best"),
    )


def show_predictions(predictions: DataFrame, spec: FeatureSpec = YIELD_SPEC, n: int = 100) -> list:
    """Log actual and predicted values of the ``n`` rows with the smallest keys (a top-k, not a sort)."""
    sample = predictions.select(spec.key, spec.target, "prediction").orderBy(spec.key).limit(n).collect()
    for r in sample:
        log.info("%s actual %s predicted %s", r[spec.key], r[spec.target], r["prediction"])
    return sample


def train_and_evaluate(
    rows: SplitRows, spec: FeatureSpec = YIELD_SPEC, sample_rows: int = 100
) -> tuple[Tuned, DataFrame, DataFrame]:
    """The first job's training step: tune the linear model, report its errors, show test predictions.

    Row counts and RMSE of both splits come from one aggregate (logged); the
    metrics table and the test predictions are returned.
    """
    tuned = train_linear(rows, spec)
    metrics = settled(tuned.metrics())
    for r in metrics.collect():
        log.info("%s rows: %d, RMSE %.4f", r["split"], r["rows"], r["rmse"])
    test_predictions = tuned.predictions(rows.test).select(spec.key, spec.target, "prediction")
    show_predictions(test_predictions, spec, sample_rows)
    return tuned, metrics, test_predictions


def score_new_records(records: DataFrame, model_path: str, spec: FeatureSpec = YIELD_SPEC) -> DataFrame:
    """Predictions of a saved model for records that arrived after its training.

    Records without one of the numeric features are left out.  ``unseen_<column>``
    is true where a label is missing or did not occur in the training rows; such
    a label adds nothing to the prediction.  Nothing is trained here: the known
    labels are those the model was saved with.
    """
    model = load_model(model_path)
    known = fitted_labels(model.bestModel, spec)
    unseen = {f"unseen_{c.lower()}": ~F.coalesce(F.col(c).isin(known[c]), F.lit(False)) for c in spec.categorical}
    scored = saved(
        predict(model, drop_missing(records, spec.numeric)).select(
            spec.key, "prediction", *[flag.alias(name) for name, flag in unseen.items()]
        ),
        "scored-records",
    )
    counts = scored.agg(F.count("*").alias("scored"), *[F.count_if(name).alias(name) for name in unseen]).first()
    log.info("left out %d records without usable measures", records.count() - counts["scored"])
    for name in unseen:
        log.info("%s: %d of %d scored records", name, counts[name], counts["scored"])
    return scored


def backtest_by_year(
    records: DataFrame, spec: FeatureSpec = YIELD_SPEC, year: str = "Year", parallelism: int | None = None
) -> DataFrame:
    """For each year, the error of a linear model trained on all earlier years.

    Columns: year, train_rows, test_rows, baseline_rmse (predicting the mean of
    the earlier years) and test_rmse.  Labels and coefficients come from the
    earlier years only, so later records never change a result.  The rows are
    saved by year, and each fit reads the years it needs.  Only one row per year
    comes back to the caller, so years are fitted in parallel from there.
    """
    spark = records.sparkSession
    rows = drop_missing(select_required(records, spec.required, carry=[spec.key, year]), [*spec.required, year])
    rows = saved(rows.repartitionByRange(year, spec.key), "rows-by-year", partition_by=year)
    target = F.col(spec.target).cast("double")
    years = rows.groupBy(year).agg(
        F.count("*").alias("rows"), F.avg(target).alias("mean"), F.var_pop(target).alias("variance")
    ).orderBy(year).collect()

    def test_rmse(tested: int) -> float:
        model = model_pipeline(linear_regression(spec.target, **V2_LINEAR_DEFAULTS), spec).fit(rows.where(F.col(year) < tested))
        return rmse_by(predict(model, rows.where(F.col(year) == tested)), None, spec.target).first()["rmse"]

    tasks = [partial(test_rmse, y[year]) for y in years[1:]]
    errors = run_side_by_side(spark, tasks, parallelism or spark.sparkContext.defaultParallelism)
    results, earlier, total = [], 0, 0.0
    for y, error in zip(years, [None, *errors]):
        if earlier:
            baseline = math.sqrt(y["variance"] + (y["mean"] - total / earlier) ** 2)
            results.append((int(y[year]), earlier, y["rows"], baseline, error))
        earlier, total = earlier + y["rows"], total + y["mean"] * y["rows"]
    return spark.createDataFrame(
        results, "year int, train_rows bigint, test_rows bigint, baseline_rmse double, test_rmse double"
    )


# --- whole training jobs ----------------------------------------------------------------


@dataclass
class TrainingRun:
    prepared: Prepared
    rows: SplitRows
    tuned: Tuned
    summary: DataFrame
    comparison: Comparison | None = None


def train_yield_main(collection: DataFrame, model_path: str, spec: FeatureSpec = YIELD_SPEC) -> TrainingRun:
    """Profile, prepare, split, tune the linear model, evaluate, save (path must not exist).

    Any failure is logged and re-raised; the model is saved only at the end,
    so an earlier failure saves nothing.
    """
    try:
        profile_table(collection)
        prepared = prepare_training_data(collection, spec)
        rows = split_rows(prepared.rows, spec)
        tuned, metrics, _ = train_and_evaluate(rows, spec)
        by_split = {r["split"]: r for r in metrics.collect()}
        best = tuned.best_params
        summary = collection.sparkSession.createDataFrame(
            [
                (
                    prepared.loaded,
                    prepared.prepared,
                    int(by_split["train"]["rows"]) if "train" in by_split else 0,
                    int(by_split["test"]["rows"]) if "test" in by_split else 0,
                    float(best["regParam"]),
                    float(best["elasticNetParam"]),
                    by_split.get("train", {}) and by_split["train"]["rmse"],
                    by_split.get("test", {}) and by_split["test"]["rmse"],
                )
            ],
            "loaded bigint, prepared bigint, train_rows bigint, test_rows bigint, reg_param double, "
            "elastic_net_param double, train_rmse double, test_rmse double",
        )
        save_model(tuned.model, model_path, overwrite=False)
        return TrainingRun(prepared, rows, tuned, summary)
    except Exception:
        log.exception("training job failed")
        raise


def with_derived_yield(records: DataFrame) -> DataFrame:
    """Records that don't report a yield, with the one their production and area give (hg/ha).

    Rows without a positive number in both are left out.
    """
    measured = drop_missing(records, ["Area", "Production"]).where("Area > 0 AND Production > 0")
    return measured.withColumn("Yield", F.col("Production") * 10000 / F.col("Area"))


def refresh_model(
    records: DataFrame, new_records: DataFrame, model_path: str, spec: FeatureSpec = YIELD_SPEC
) -> DataFrame:
    """Retrain a saved model with newly arrived records, and replace it only by a better one.

    ``records`` are those the saved model was trained on.  Sides of the split
    depend on the row key alone, so the saved model has seen none of the test
    rows, old or new, on which both models are compared.  On a tie the saved
    one stays.  Returns one row per model: model, train_rows, test_rows,
    test_rmse and in_use.
    """
    saved_model = load_model(model_path)
    former = split_rows(prepare_training_data(records, spec).rows, spec).train.count()
    rows = split_rows(prepare_training_data(records.unionByName(new_records), spec).rows, spec)
    tuned = train_linear(rows, spec)
    errors = [rmse_by(predict(m, rows.test), None, spec.target).first() for m in (saved_model, tuned.model)]
    better = (errors[1]["rmse"] or 0.0) < (errors[0]["rmse"] or 0.0)
    if better:
        save_model(tuned.model, model_path, overwrite=True)
    log.info("test RMSE saved %s, retrained %s: %s", errors[0]["rmse"], errors[1]["rmse"], "replaced" if better else "kept")
    results = [
        ("saved", former, errors[0]["rows"], errors[0]["rmse"], not better),
        ("retrained", rows.train.count(), errors[1]["rows"], errors[1]["rmse"], better),
    ]
    return records.sparkSession.createDataFrame(
        results, "model string, train_rows bigint, test_rows bigint, test_rmse double, in_use boolean"
    )


def split_then_remove_outliers(collection: DataFrame, spec: FeatureSpec = YIELD_SPEC) -> tuple[Prepared, SplitRows]:
    """Split first, fit the outlier bounds on the training rows only, apply them to both sides.

    The original job removes outliers before splitting, so the test rows help
    set the bounds they are filtered by; this variant keeps them out of it.
    """
    prepared = prepare_training_data(collection, spec)
    rows = split_rows(prepared.rows, spec)
    _, steps, _ = remove_outlier_rows(rows.train, spec.target, spec.numeric)
    train = cast_double(apply_bounds(rows.train, steps), [*spec.numeric, spec.target])
    test = cast_double(apply_bounds(rows.test, steps), [*spec.numeric, spec.target])
    kept = train.count() + test.count()
    cleaned = Prepared(train.unionByName(test).drop("split", "fold"), prepared.loaded, prepared.prepared, steps, kept)
    return cleaned, SplitRows(train, test, train.unionByName(test))


def train_yield_main_v2(
    collection: DataFrame,
    model_path: str,
    spec: FeatureSpec = YIELD_SPEC,
    train_only_bounds: bool = False,
    select_on: str = "test",
) -> TrainingRun:
    """Profile, prepare with outlier removal, compare families, save the best (overwriting).

    The defaults reproduce the original job: outliers are removed before the
    split and the family is chosen on the test rows.  ``train_only_bounds``
    and ``select_on="cv"`` keep the test rows out of both decisions.
    """
    try:
        profile_table(collection)
        if train_only_bounds:
            prepared, rows = split_then_remove_outliers(collection, spec)
        else:
            prepared = prepare_training_data(collection, spec, remove_outliers=True)
            rows = split_rows(prepared.rows, spec)
        comparison = compare_models(rows, spec, select_on=select_on)
        best = comparison.tuned[comparison.best_family]
        row = comparison.metrics.where(F.col("family") == comparison.best_family).first()
        summary = collection.sparkSession.createDataFrame(
            [
                (
                    prepared.loaded,
                    prepared.prepared,
                    prepared.cleaned,
                    comparison.best_family,
                    row["train_rmse"],
                    row["test_rmse"],
                )
            ],
            "loaded bigint, prepared bigint, cleaned bigint, best_family string, train_rmse double, "
            "test_rmse double",
        )
        save_model(best.model, model_path, overwrite=True)
        return TrainingRun(prepared, rows, best, summary, comparison)
    except Exception:
        log.exception("training job failed")
        raise


__all__ = [
    "backtest_by_year",
    "clean_pesticide_table",
    "clean_table",
    "compare_models",
    "comparison_table",
    "normalize_lines",
    "prepare_training_data",
    "prepare_training_rows",
    "profile_table",
    "publish_table",
    "refresh_model",
    "remove_copies",
    "score_new_records",
    "split_rows",
    "train_linear",
    "train_yield_main",
    "train_yield_main_v2",
    "tune",
    "write_and_reload",
]
