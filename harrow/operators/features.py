"""Model features: keyed splits and folds, category indexes, indicators, vectors, scaling.

Everything fitted is a stock MLlib stage inside one ``Pipeline``, so a fitted
model saves and loads with its whole feature preparation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harrow.functions.hashing import hash_bucket

# The yield model's columns: numeric features, categorical features, target.
YIELD_NUMERIC = ("Production", "Area", "Temperature")
YIELD_CATEGORICAL = ("Country", "Crop")
YIELD_TARGET = "Yield"
ROW_KEY = "_id"

# Salts and sizes of the reproducible split and folds (seed 42, 80/20, three folds).
SPLIT_SALT = "42:"
FOLD_SALT = "fold42:"
TRAIN_PERCENT = 80
NUM_FOLDS = 3


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a model: numeric and categorical features, the target, a row key."""

    numeric: tuple[str, ...] = YIELD_NUMERIC
    categorical: tuple[str, ...] = YIELD_CATEGORICAL
    target: str = YIELD_TARGET
    key: str | None = ROW_KEY

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical, self.target)

    def index_col(self, c: str) -> str:
        return f"{c}_index"

    def encoded_col(self, c: str) -> str:
        return f"{c}_encoded"


YIELD_SPEC = FeatureSpec()


def keyed_split(
    df: DataFrame, key: str = ROW_KEY, salt: str = SPLIT_SALT, train_percent: int = TRAIN_PERCENT,
    column: str = "split",
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a hash of the row key.

    The side depends on the key alone (first 8 hex digits of
    ``md5(salt || key)`` modulo 100), never on partitioning or row order, so
    reruns and different cluster sizes give the same split.
    """
    bucket = hash_bucket(key, salt, 100)
    return df.withColumn(column, F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(
    df: DataFrame, key: str | None = ROW_KEY, train_percent: int = TRAIN_PERCENT, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test) sides: keyed by a hash of ``key`` when given, else Spark's seeded random split.

    The keyed split is reproducible across partitionings; the random one is not.
    """
    if key is not None:
        tagged = keyed_split(df, key, train_percent=train_percent)
        return (
            tagged.where(F.col("split") == "train").drop("split"),
            tagged.where(F.col("split") == "test").drop("split"),
        )
    train, test = df.randomSplit([train_percent / 100.0, 1 - train_percent / 100.0], seed=seed)
    return train, test


def assign_folds(
    df: DataFrame, key: str = ROW_KEY, salt: str = FOLD_SALT, folds: int = NUM_FOLDS, column: str = "fold"
) -> DataFrame:
    """Add a cross-validation fold number in ``[0, folds)`` from a salted hash of the key."""
    return df.withColumn(column, hash_bucket(key, salt, folds))


def index_categories(spec: FeatureSpec = YIELD_SPEC) -> StringIndexer:
    """One indexer for all categorical columns, into ``<c>_index``.

    Labels are indexed by descending training frequency, ties alphabetical;
    unseen and NULL labels get the extra index ``k``.
    """
    cats = list(spec.categorical)
    return StringIndexer(
        inputCols=cats,
        outputCols=[spec.index_col(c) for c in cats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def one_hot(spec: FeatureSpec = YIELD_SPEC) -> OneHotEncoder:
    """Indicator vectors ``<c>_encoded`` of ``k`` slots; the extra index ``k`` is all zeros."""
    cats = list(spec.categorical)
    return OneHotEncoder(inputCols=[spec.index_col(c) for c in cats], outputCols=[spec.encoded_col(c) for c in cats])


def assemble_features(spec: FeatureSpec = YIELD_SPEC, output: str = "features") -> VectorAssembler:
    """Numeric features then indicators in one vector; rows with a NULL or NaN numeric are skipped."""
    return VectorAssembler(
        inputCols=[*spec.numeric, *[spec.encoded_col(c) for c in spec.categorical]],
        outputCol=output,
        handleInvalid="skip",
    )


def scale_features(input_col: str = "features_raw", output: str = "features", with_mean: bool = True) -> StandardScaler:
    """Z-scores of every slot (indicators included) with the sample standard deviation."""
    return StandardScaler(inputCol=input_col, outputCol=output, withStd=True, withMean=with_mean)


def feature_stages(
    spec: FeatureSpec = YIELD_SPEC, scale: bool = False, with_mean: bool = True, output: str = "features"
) -> list:
    """Indexer, indicator encoder, assembler and (optionally) a scaler, in that order."""
    assembled = output if not scale else f"{output}_raw"
    stages = [index_categories(spec), one_hot(spec), assemble_features(spec, assembled)]
    if scale:
        stages.append(scale_features(assembled, output, with_mean))
    return stages


def feature_pipeline(spec: FeatureSpec = YIELD_SPEC, scale: bool = False, with_mean: bool = True) -> Pipeline:
    """The feature preparation as one estimator."""
    return Pipeline(stages=feature_stages(spec, scale, with_mean))


def category_index(train: DataFrame, spec: FeatureSpec = YIELD_SPEC) -> DataFrame:
    """Label numbering of each categorical column, as the indexer fits it.

    One row per (column_name, label): frequency in ``train`` and label_index
    (0 for the most frequent, ties to the label first in text order).  The
    window is partitioned by column and runs over distinct labels only.
    """
    stacked = None
    for c in spec.categorical:
        part = train.where(F.col(f"`{c}`").isNotNull()).select(
            F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("label")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int")).select(
        "column_name", "label", "label_index", "frequency"
    )


def slot_layout(labels_by_column: dict[str, list[str]], spec: FeatureSpec = YIELD_SPEC) -> list[tuple]:
    """(slot, source_column, label) for every slot of the assembled vector."""
    rows = [(i, c, None) for i, c in enumerate(spec.numeric)]
    for c in spec.categorical:
        for label in labels_by_column[c]:
            rows.append((len(rows), c, label))
    return rows


def fitted_labels(pipeline_model, spec: FeatureSpec = YIELD_SPEC) -> dict[str, list[str]]:
    """Labels of each categorical column in index order, from a fitted feature pipeline."""
    indexer = next(s for s in pipeline_model.stages if hasattr(s, "labelsArray"))
    return {c: list(labels) for c, labels in zip(spec.categorical, indexer.labelsArray)}


def as_array(column: str = "features") -> F.Column:
    """A vector column as ``array<double>`` (dense)."""
    return vector_to_array(F.col(column), "float64")
