"""Outlier removal: an interquartile fence on the target, then percentile bands on features.

The steps are sequential: each feature's band is computed on the rows left by
the previous step, in the order given, so the passes cannot be merged.  Bounds
are inclusive and a value must also be above zero (per column, configurable).
Each step's bounds come from a few small aggregates; the rows themselves
are only ever filtered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from harrow.operators.quantiles import close_quantiles, exact_quantiles

TARGET_QUANTILES = (0.25, 0.75)
FEATURE_BAND = (0.05, 0.95)
FENCE_FACTOR = 1.5


@dataclass
class CascadeStep:
    step: int
    column_name: str
    lower: float | None
    upper: float | None
    rows_in: int
    rows_out: int | None = None


STEP_SCHEMA = StructType(
    [
        StructField("step", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("lower", DoubleType(), True),
        StructField("upper", DoubleType(), True),
        StructField("rows_in", LongType(), False),
        StructField("rows_out", LongType(), False),
    ]
)


def quartile_fences(q1: float | None, q3: float | None, factor: float = FENCE_FACTOR):
    """iqr, lower fence and upper fence from the quartiles (all None when they are)."""
    if q1 is None or q3 is None:
        return None, None, None
    iqr = q3 - q1
    return iqr, q1 - factor * iqr, q3 + factor * iqr


def quartile_stats(df: DataFrame, column: str) -> dict:
    """Quartiles, IQR and fences of ``column``, with its mean and sample stddev.

    All values are None for an empty column (stddev also for one value).
    """
    n, (q1, q3) = exact_quantiles(df, column, TARGET_QUANTILES)
    iqr, lower, upper = quartile_fences(q1, q3)
    moments = df.agg(F.avg(column).alias("mean"), F.stddev_samp(column).alias("stddev")).first()
    return {
        "n": n, "q1": q1, "q3": q3, "iqr": iqr, "lower_fence": lower, "upper_fence": upper,
        "mean": moments["mean"], "stddev": moments["stddev"],
    }


def keep_between(df: DataFrame, column: str, lower, upper, positive: bool = True) -> DataFrame:
    """Rows with ``lower <= column <= upper`` (and ``column > 0`` when ``positive``).

    NULL bounds keep nothing, which is the right answer for empty input.
    """
    c = F.col(f"`{column}`")
    lo = F.lit(lower).cast("double")
    hi = F.lit(upper).cast("double")
    condition = (c >= lo) & (c <= hi)
    if positive:
        condition = condition & (c > 0)
    return df.filter(F.coalesce(condition, F.lit(False)))


def filter_iqr(df: DataFrame, column: str, positive: bool = True, quantiles=exact_quantiles):
    """Keep rows inside the interquartile fences of ``column`` (and positive). Returns (rows, step)."""
    n, (q1, q3) = quantiles(df, column, TARGET_QUANTILES)
    _, lower, upper = quartile_fences(q1, q3)
    return keep_between(df, column, lower, upper, positive), CascadeStep(1, column, lower, upper, n)


def trim_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    positive: dict[str, bool] | None = None,
    first_step: int = 1,
    quantiles=exact_quantiles,
):
    """For each column in turn, keep rows inside its 5th-95th percentile band. Returns (rows, steps)."""
    steps = []
    current = df
    for i, column in enumerate(columns):
        n, (p5, p95) = quantiles(current, column, FEATURE_BAND)
        if steps:
            steps[-1].rows_out = n
        current = keep_between(current, column, p5, p95, (positive or {}).get(column, True))
        steps.append(CascadeStep(first_step + i, column, p5, p95, n))
    return current, steps


def outlier_cascade(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    positive: dict[str, bool] | None = None,
    quantiles=exact_quantiles,
):
    """Target fence, then feature bands in order; returns (surviving rows, steps with counts).

    A feature equal to the target is skipped.  ``df`` should be saved by the
    caller: every step reads it through the filters of the steps before.
    ``quantiles`` finds them: exactly, or with ``close_quantiles`` in one pass a step.
    """
    positive = positive or {}
    kept, first = filter_iqr(df, target, positive.get(target, True), quantiles)
    kept, rest = trim_percentiles(kept, [f for f in features if f != target], positive, 2, quantiles)
    steps = [first, *rest]
    for before, after in zip(steps, steps[1:]):
        before.rows_out = after.rows_in
    steps[-1].rows_out = kept.count()
    return kept, steps


def remove_outliers(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    positive: dict[str, bool] | None = None,
    quantiles=close_quantiles,
):
    """The outlier step of the extended training job: cascade plus a removal report.

    Returns (surviving rows, steps, report) where the report holds rows in,
    rows out, rows removed and their percentage.
    """
    kept, steps = outlier_cascade(df, target, features, positive, quantiles)
    rows_in = steps[0].rows_in
    removed = rows_in - steps[-1].rows_out
    report = {
        "rows_in": rows_in,
        "rows_out": steps[-1].rows_out,
        "removed": removed,
        "removed_percent": 100.0 * removed / rows_in if rows_in else None,
    }
    return kept, steps, report


def apply_bounds(df: DataFrame, steps: Sequence[CascadeStep], positive: dict[str, bool] | None = None) -> DataFrame:
    """Filter ``df`` with bounds already computed elsewhere (for example on training rows only)."""
    kept = df
    for step in steps:
        kept = keep_between(kept, step.column_name, step.lower, step.upper, (positive or {}).get(step.column_name, True))
    return kept


def steps_frame(spark: SparkSession, steps: Sequence[CascadeStep]) -> DataFrame:
    """The cascade's bounds and row counts as a DataFrame (one row per step)."""
    rows = [
        (s.step, s.column_name, None if s.lower is None else float(s.lower),
         None if s.upper is None else float(s.upper), int(s.rows_in), int(s.rows_out or 0))
        for s in steps
    ]
    return spark.createDataFrame(rows, STEP_SCHEMA)
