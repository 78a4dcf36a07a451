"""Queries over the crop records: collection I/O, profiling, preparation, outliers, features, models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions.missing import missing
from harrow.operators.cleaning import impute_mean, numeric_columns, select_required, unify_labels
from harrow.operators.drift import column_drift
from harrow.operators.features import (
    YIELD_SPEC,
    keyed_split as add_split,
    as_array,
    category_index as label_index_table,
    feature_pipeline,
    fitted_labels,
    slot_layout,
)
from harrow.operators.models import (
    GRIDS,
    V2_LINEAR_DEFAULTS,
    errors_by_label,
    grid_rows,
    linear_regression,
    model_pipeline,
    random_forest,
    select_best_model,
    single_feature_fit,
)
from harrow.operators.outliers import (
    TARGET_QUANTILES,
    filter_iqr,
    outlier_cascade,
    quartile_fences,
    quartile_stats,
    remove_outliers,
    steps_frame,
    trim_percentiles,
)
from harrow.operators.profile import column_info, correlations, distinct_counts, null_counts
from harrow.operators.quantiles import close_quantiles, exact_quantiles
from harrow.plans.jobs import (
    backtest_by_year,
    compare_models,
    comparison_table,
    prepare_training_data,
    profile_table,
    publish_table,
    refresh_model,
    remove_copies,
    score_new_records as score_records,
    split_rows,
    spread,
    train_and_evaluate,
    train_linear,
    train_yield_main as run_training_job,
    train_yield_main_v2 as run_training_job_v2,
    tune,
    with_derived_yield,
)
from harrow.sources.documents import read_collection, to_documents
from harrow.sources.models import load_model, save_model
from harrow.sources.scratch import checkpoint_root, scratch_path
from harrow.sources.tables import read_table

log = logging.getLogger("harrow")

SPLITS = ("train", "test")
PREPARED_COLUMNS = ("_id", *YIELD_SPEC.required)


def crop_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crop_records")


def _prepared(spark: SparkSession, folder: str):
    return prepare_training_data(crop_records(spark, folder))


def _split(spark: SparkSession, folder: str):
    return split_rows(_prepared(spark, folder).rows)


def _split_v2(spark: SparkSession, folder: str):
    return split_rows(prepare_training_data(crop_records(spark, folder), remove_outliers=True).rows)


# --- collection, documents, profile ---------------------------------------------------------


def publish_crop_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a collection with the complete crop records and return its content afterwards."""
    records = crop_records(spark, folder)
    target = scratch_path(spark, "crop-collection")
    publish_table(records, target)
    return read_collection(spark, target, schema=records.schema).select(*records.columns)


def crop_records_as_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each record as one flat JSON document of its ten non-key columns."""
    return to_documents(crop_records(spark, folder), "_id")


def profile_crop_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, type, NULL count and statistics (NaN kept) of every column, one aggregate.

    Runs the profiling job, which also logs the schema and five sample rows.
    """
    return profile_table(crop_records(spark, folder)).columns


def impute_crop_record_means(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns with NULL and NaN replaced by the column mean, as double."""
    records = crop_records(spark, folder)
    return impute_mean(records, numeric_columns(records))


def distinct_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values and NULL rows of Country, District and Crop."""
    return distinct_counts(crop_records(spark, folder), ["Country", "District", "Crop"])


def inspect_crop_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the crop records: position, type, present and missing (NULL or NaN) counts."""
    return column_info(crop_records(spark, folder), nan_is_missing=True)


def null_counts_with_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column, NaN counted as missing."""
    return null_counts(crop_records(spark, folder), nan_is_missing=True)


def correlate_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of numeric columns, over the rows where both have a value."""
    return correlations(crop_records(spark, folder))


def remove_repeated_crop_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record of each distinct content, so copies cannot fall on both sides of the training split."""
    return remove_copies(crop_records(spark, folder))


def unify_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The crop records with one spelling for each country and each crop."""
    return unify_labels(unify_labels(crop_records(spark, folder), "Country"), "Crop")


def new_record_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the new records are from the training rows in each feature of the model."""
    train = _split(spark, folder).train
    return column_drift(train, read_table(spark, folder, "new_crop_records"), YIELD_SPEC.numeric, YIELD_SPEC.categorical)


# --- preparation and splits -----------------------------------------------------------------


def require_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The model's six columns in model order (fails naming any absent column)."""
    return select_required(crop_records(spark, folder), YIELD_SPEC.required)


def prepare_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row key and model columns of the rows with none of them missing (dropped rows are logged)."""
    return _prepared(spark, folder).rows.select(*PREPARED_COLUMNS)


def prepare_training_rows_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows without outliers, numbers as double."""
    prepared = prepare_training_data(crop_records(spark, folder), remove_outliers=True)
    return prepared.rows.select(*PREPARED_COLUMNS)


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test side of every prepared row, from a hash of its key."""
    return _split(spark, folder).all_rows.select("_id", "split")


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Fold of every training row, from a salted hash of its key."""
    return _split(spark, folder).train.select("_id", "fold")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, prepared, and on each side of the split, from one aggregate."""
    records = crop_records(spark, folder)
    complete = ~F.greatest(*[missing(records.schema[c]) for c in YIELD_SPEC.required])
    tagged = add_split(records.withColumn("_complete", complete))
    counts = tagged.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("_complete").alias("prepared"),
        F.count_if(F.col("_complete") & (F.col("split") == "train")).alias("train"),
        F.count_if(F.col("_complete") & (F.col("split") == "test")).alias("test"),
    )
    stages = [F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in ("loaded", "prepared", "train", "test")]
    return counts.select(F.explode(F.array(*stages)).alias("r")).select("r.*")


# --- quantiles and outliers -----------------------------------------------------------------


def _quartile_row(spark, q1, q3, extra=None) -> DataFrame:
    iqr, lower, upper = quartile_fences(q1, q3)
    values = [q1, q3, iqr, lower, upper]
    schema = "q1 double, q3 double, iqr double, lower_fence double, upper_fence double"
    if extra is not None:
        values += list(extra)
        schema += ", mean double, stddev double"
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in values)], schema)


def yield_quartile_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Yield quartiles, IQR, fences, mean and sample stddev of the prepared rows."""
    stats = quartile_stats(_prepared(spark, folder).rows, "Yield")
    return _quartile_row(spark, stats["q1"], stats["q3"], (stats["mean"], stats["stddev"]))


def approx_yield_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Yield quartiles and fences near the exact ones, from a single pass."""
    rows = _prepared(spark, folder).rows
    _, (q1, q3) = close_quantiles(rows, "Yield", TARGET_QUANTILES)
    return _quartile_row(spark, q1, q3)


def iqr_yield_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows whose Yield is inside the exact interquartile fences and positive."""
    kept, _ = filter_iqr(_prepared(spark, folder).rows, "Yield")
    return kept.select(*PREPARED_COLUMNS)


def percentile_band_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows trimmed to each feature's exact 5th-95th band in turn (and positive)."""
    kept, _ = trim_percentiles(_prepared(spark, folder).rows, list(YIELD_SPEC.numeric))
    return kept.select(*PREPARED_COLUMNS)


def _cascade(spark, folder, quantiles=exact_quantiles):
    prepared = _prepared(spark, folder)
    kept, steps = outlier_cascade(prepared.rows, YIELD_SPEC.target, YIELD_SPEC.numeric, quantiles=quantiles)
    return prepared, kept, steps


def remove_yield_outliers_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving the exact cascade: Yield fence, then Production, Area, Temperature bands."""
    _, kept, _ = _cascade(spark, folder)
    return kept.select(*PREPARED_COLUMNS)


def remove_yield_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving the outlier step of the extended training job.

    The rows removed and their share of the prepared rows are logged.
    """
    kept, _, report = remove_outliers(_prepared(spark, folder).rows, YIELD_SPEC.target, YIELD_SPEC.numeric)
    log.info("removed %d outlier rows (%s%%)", report["removed"], report["removed_percent"])
    return kept.select(*PREPARED_COLUMNS)


def feature_band_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds and row counts of each exact cascade step."""
    _, _, steps = _cascade(spark, folder)
    return steps_frame(spark, steps)


def approx_feature_band_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds and row counts of each cascade step as the training job finds them, in one pass a step."""
    _, _, steps = _cascade(spark, folder, close_quantiles)
    return steps_frame(spark, steps)


def outlier_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, prepared and left after each exact cascade step, with the share removed."""
    prepared, _, steps = _cascade(spark, folder)
    after = [s.rows_out for s in steps]
    removed = prepared.prepared - after[-1]
    share = 100.0 * removed / prepared.prepared if prepared.prepared else None
    return spark.createDataFrame(
        [(prepared.loaded, prepared.prepared, prepared.null_removed, *after, removed, share)],
        "loaded bigint, prepared bigint, null_removed bigint, after_yield bigint, after_production bigint, "
        "after_area bigint, after_temperature bigint, outliers_removed bigint, outlier_percent double",
    )


# --- features ---------------------------------------------------------------------------------


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label numbering of Country and Crop by training frequency."""
    return label_index_table(_split(spark, folder).train)


def _fitted_features(spark, folder, scale: bool):
    rows = _split(spark, folder)
    model = feature_pipeline(YIELD_SPEC, scale=scale).fit(rows.train)
    return rows, model


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each row's single Country and Crop indicator, and the indicator widths."""
    rows, model = _fitted_features(spark, folder, scale=False)
    labels = fitted_labels(model)
    k_country, k_crop = len(labels["Country"]), len(labels["Crop"])
    encoded = model.transform(rows.all_rows)

    def slot(c: str, k: int):
        idx = F.col(f"{c}_index")
        return F.when(idx < k, idx.cast("int"))

    return encoded.select(
        "_id",
        slot("Country", k_country).alias("country_slot"),
        slot("Crop", k_crop).alias("crop_slot"),
        F.lit(k_country).cast("int").alias("country_width"),
        F.lit(k_crop).cast("int").alias("crop_width"),
    )


def feature_slot_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Column and label behind every slot of the feature vector."""
    _, model = _fitted_features(spark, folder, scale=False)
    return spark.createDataFrame(slot_layout(fitted_labels(model)), "slot int, source_column string, label string")


def assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared row's unscaled feature vector (measures, then indicators)."""
    rows, model = _fitted_features(spark, folder, scale=False)
    return model.transform(rows.all_rows).select("_id", "split", as_array("features").alias("features"))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors centred and scaled with training-row statistics."""
    rows, model = _fitted_features(spark, folder, scale=True)
    return model.transform(rows.all_rows).select("_id", "split", as_array("features").alias("features"))


# --- models -----------------------------------------------------------------------------------


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting the mean training Yield, per split."""
    rows = _split(spark, folder).all_rows
    mean = rows.where(F.col("split") == "train").agg(F.avg("Yield").alias("m")).first()["m"]
    m = F.lit(mean).cast("double")
    structs, aggs = [], []
    for i, s in enumerate(SPLITS):
        on = F.col("split") == s
        aggs += [F.count_if(on).alias(f"n{i}"), F.sqrt(F.avg(F.when(on, (F.col("Yield") - m) ** 2))).alias(f"r{i}")]
        structs.append(
            F.struct(F.lit(s).alias("split"), F.col(f"n{i}").alias("rows"), m.alias("prediction"), F.col(f"r{i}").alias("rmse"))
        )
    return rows.agg(*aggs).select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def single_feature_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form elastic-net fit of Yield on Production for each first-grid setting."""
    train = _split(spark, folder).train
    grid = GRIDS["v1_linear"]
    settings = [(r, a) for r in grid["regParam"] for a in grid["elasticNetParam"]]
    return single_feature_fit(train, "Production", "Yield", settings)


def _tuned_linear(spark, folder):
    rows = _split(spark, folder)
    return rows, train_linear(rows)


def train_linear_yield_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the tuned linear model (its errors and a sample are logged)."""
    _, _, test_predictions = train_and_evaluate(_split(spark, folder))
    return test_predictions


def predict_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned linear model applied to training and test rows alike."""
    rows, tuned = _tuned_linear(spark, folder)
    return tuned.predictions(rows.all_rows).select("_id", "split", "Yield", "prediction")


def errors_by_country_and_crop(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the tuned linear model overall, per country, per crop and per pair of both."""
    rows, tuned = _tuned_linear(spark, folder)
    return errors_by_label(tuned.predictions(rows.test), "Country", "Crop", names=("country", "crop"))


def sample_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted yield of the 100 test rows with the smallest keys."""
    rows, tuned = _tuned_linear(spark, folder)
    return tuned.predictions(rows.test).select("_id", "Yield", "prediction").orderBy("_id").limit(100)


def _split_metrics(predictions: DataFrame, with_all: bool) -> DataFrame:
    e2 = (F.col("Yield") - F.col("prediction")) ** 2
    aggs, structs = [], []
    for i, s in enumerate(SPLITS):
        on = F.col("split") == s
        y = F.when(on, F.col("Yield"))
        mse = F.avg(F.when(on, e2))
        var = F.var_pop(y)
        aggs += [
            F.count_if(on).alias(f"n{i}"),
            F.sqrt(mse).alias(f"rmse{i}"),
            F.avg(F.when(on, F.abs(F.col("Yield") - F.col("prediction")))).alias(f"mae{i}"),
            F.when(var > 0, F.lit(1.0) - mse / var).alias(f"r2{i}"),
        ]
        parts = [F.lit(s).alias("split"), F.col(f"n{i}").alias("rows"), F.col(f"rmse{i}").alias("rmse")]
        if with_all:
            parts += [F.col(f"mae{i}").alias("mae"), F.col(f"r2{i}").alias("r2")]
        structs.append(F.struct(*parts))
    return predictions.agg(*aggs).select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def rmse_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and RMSE of the tuned linear model on each split."""
    rows, tuned = _tuned_linear(spark, folder)
    return _split_metrics(tuned.predictions(rows.all_rows), with_all=False)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, RMSE, MAE and R-squared of the tuned linear model on each split."""
    rows, tuned = _tuned_linear(spark, folder)
    return _split_metrics(tuned.predictions(rows.all_rows), with_all=True)


def cross_validate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold validation RMSE of each first-grid setting, winner marked."""
    _, tuned = _tuned_linear(spark, folder)
    return spark.createDataFrame(
        grid_rows(tuned.grid, tuned.avg_metrics, ["regParam", "elasticNetParam"]),
        "reg_param double, elastic_net_param double, avg_rmse double, is_best boolean",
    )


def linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients by feature slot of one linear fit (regParam 0.01, elasticNetParam 0.1), plus intercept."""
    rows = _split(spark, folder)
    model = model_pipeline(linear_regression(**V2_LINEAR_DEFAULTS)).fit(rows.train)
    lr = model.stages[-1]
    layout = slot_layout(fitted_labels(model))
    out = [(slot, column, label, float(lr.coefficients[slot])) for slot, column, label in layout]
    out.append((-1, "intercept", None, float(lr.intercept)))
    return spark.createDataFrame(out, "slot int, source_column string, label string, coefficient double")


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of the tuned model before saving and after loading it back."""
    rows, tuned = _tuned_linear(spark, folder)
    path = scratch_path(spark, "linear-model")
    save_model(tuned.model, path, overwrite=False)
    loaded = load_model(path)
    # Both models score the same rows in one pass: the first model's
    # intermediate columns are dropped before the second one runs.
    saved = tuned.model.transform(rows.test).select(*rows.test.columns, F.col("prediction").alias("prediction_saved"))
    both = loaded.transform(saved)
    return both.select("_id", "prediction_saved", F.col("prediction").alias("prediction_loaded"))


def train_yield_main(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the whole first training job (its model saved to a new path)."""
    return run_training_job(crop_records(spark, folder), scratch_path(spark, "yield-model")).summary


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the saved training-job model for every record with usable measures."""
    records = crop_records(spark, folder)
    path = scratch_path(spark, "yield-model")
    run_training_job(records, path)
    model = load_model(path)
    usable = records
    for c in YIELD_SPEC.numeric:
        usable = usable.where(~missing(records.schema[c]))
    return model.transform(usable).select("_id", "prediction")


def score_new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Yields the saved training-job model predicts for new records, with labels it has never seen flagged."""
    path = scratch_path(spark, "yield-model")
    run_training_job(crop_records(spark, folder), path)
    return score_records(read_table(spark, folder, "new_crop_records"), path)


def refresh_yield_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved yield model against one retrained with the new records; the better one is in use afterwards."""
    records, path = crop_records(spark, folder), scratch_path(spark, "yield-model")
    run_training_job(records, path)
    return refresh_model(records, with_derived_yield(read_table(spark, folder, "new_crop_records")), path)


def backtest_by_harvest_year(spark: SparkSession, folder: str) -> DataFrame:
    """Error on each harvest year of a model trained on all earlier ones, next to that of their mean."""
    return backtest_by_year(crop_records(spark, folder))


# --- extended job: scaled features, forests, model comparison ---------------------------------


def cross_validate_linear_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Mean validation RMSE of the nine extended linear settings on scaled features."""
    tuned = tune(_split_v2(spark, folder), "linear", "v2_linear", scale=True)
    return spark.createDataFrame(
        grid_rows(tuned.grid, tuned.avg_metrics, ["regParam", "elasticNetParam"]),
        "reg_param double, elastic_net_param double, avg_rmse double, is_best boolean",
    )


def cross_validate_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean validation RMSE of the nine forest settings, winner marked."""
    tuned = tune(_split_v2(spark, folder), "forest", "v2_forest", scale=True)
    return spark.createDataFrame(
        grid_rows(tuned.grid, tuned.avg_metrics, ["numTrees", "maxDepth"]),
        "num_trees int, max_depth int, avg_rmse double, is_best boolean",
    )


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of one forest (50 trees, depth 10, seed 42) on scaled features."""
    rows = _split_v2(spark, folder)
    checkpoint_root(spark)
    model = model_pipeline(random_forest(), scale=True).fit(spread(rows.train, "_id"))
    return model.transform(rows.test).select("_id", "Yield", "prediction")


def compare_yield_models(spark: SparkSession, folder: str) -> DataFrame:
    """Both tuned families' errors on both splits, overfit ratio and the better family."""
    return comparison_table(compare_models(_split_v2(spark, folder)))


def overfit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Test over training RMSE per family."""
    table = compare_yield_models(spark, folder)
    return table.select("family", "train_rmse", "test_rmse", F.col("overfit_ratio").alias("ratio"))


def select_best_family(spark: SparkSession, folder: str) -> DataFrame:
    """The family with the lower test RMSE (linear on a tie)."""
    table = compare_yield_models(spark, folder)
    return select_best_model(table).select(F.col("family").alias("best_family"), "test_rmse")


def train_yield_main_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the extended training job (best model saved, overwriting)."""
    return run_training_job_v2(crop_records(spark, folder), scratch_path(spark, "yield-model-v2")).summary


# --- reading a document collection --------------------------------------------------------------

CROP_FIELDS = ("_id", "Country", "District", "Year", "Crop", "Area", "Production", "Rainfall", "Temperature",
               "Pesticide", "Yield")


def load_crop_documents(spark: SparkSession, path: str, fmt: str = "json", options=None) -> DataFrame:
    """Scan the whole crop collection with inferred types; report how many documents were read.

    Fields of the crop layout come first in their usual order, followed by any
    other field found in the documents.
    """
    docs = read_collection(spark, path, fmt, options)
    ordered = [c for c in CROP_FIELDS if c in docs.columns] + [c for c in docs.columns if c not in CROP_FIELDS]
    table = docs.select(*ordered)
    log.info("loaded %d documents", table.count())
    return table
