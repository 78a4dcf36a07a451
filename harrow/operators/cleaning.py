"""Table cleaning: required columns, missing values, number parsing, casts and mean fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from harrow.functions.missing import clean_number, is_floating, missing
from harrow.functions.text import blank_to_null, parse_number, trim_whitespace


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job needs; names every absent column."""

    def __init__(self, absent: Sequence[str]):
        self.absent = list(absent)
        super().__init__(f"Missing required columns: {', '.join(self.absent)}")


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail naming each column of ``columns`` that ``df`` lacks (names are case-sensitive)."""
    present = set(df.columns)
    absent = [c for c in columns if c not in present]
    if absent:
        raise MissingColumnsError(absent)


def select_required(df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Check ``columns`` exist, then project ``carry`` (e.g. a row key) and ``columns`` in order."""
    require_columns(df, columns)
    return df.select(*[F.col(f"`{c}`") for c in (*[c for c in carry if c in df.columns], *columns)])


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN, in floating columns) in any of ``subset`` (default: all)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def select_numeric(df: DataFrame) -> DataFrame:
    """Project the numeric columns."""
    return df.select([F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, NumericType)])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, NumericType)]


def blanks_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Make the exactly empty string NULL in text columns; white space stays."""
    names = columns or [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({c: blank_to_null(F.col(f"`{c}`")) for c in names})


def to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text columns as doubles; text that is not a plain number becomes NULL."""
    return df.withColumns({c: parse_number(F.col(f"`{c}`")) for c in columns})


def cast_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Widen numeric columns to double."""
    return df.withColumns({c: F.col(f"`{c}`").cast("double") for c in columns})


def remove_repeated(df: DataFrame, key: str = "_id") -> DataFrame:
    """One row of each distinct content: the one with the smallest ``key``, unchanged.

    The content is every column but the key.  NULL equals NULL, NaN equals NaN
    and 0 equals -0; text compares exactly.  Copies are reduced within each task
    before they are shuffled, so one very common content does no harm.
    """
    content = [f for f in df.schema if f.name != key]
    # Grouping turns -0 into 0, so floating columns are taken from the kept row.
    floating = [f.name for f in content if is_floating(f.dataType)]
    kept = F.min(F.struct(F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(floating)]))
    firsts = df.groupBy(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(content)]).agg(kept.alias("kept"))
    values = {f.name: F.col(f"c{i}") for i, f in enumerate(content)} | {c: F.col(f"kept.v{i}") for i, c in enumerate(floating)}
    return firsts.select(*[(F.col("kept.key") if c == key else values[c]).alias(c) for c in df.columns])


def unify_labels(df: DataFrame, column: str) -> DataFrame:
    """Give labels that differ only in case and outer white space the spelling most rows use.

    Of equally frequent spellings, the first in byte order is taken.  NULL stays
    NULL.  Spellings are counted first, so what is joined back has one row per
    spelling, whatever the table's size.
    """
    label = F.col(f"`{column}`")
    counts = df.where(label.isNotNull()).groupBy(label.alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    variant = Window.partitionBy(F.lower(trim_whitespace("_label")))
    chosen = F.first("_label").over(variant.orderBy(F.desc("_rows"), "_label"))
    spelling = counts.select("_label", chosen.alias("_spelling"))
    joined = df.join(spelling, label == F.col("_label"), "left")
    return joined.select(*[(F.col("_spelling") if c == column else F.col(f"`{c}`")).alias(c) for c in df.columns])


def missing_count(df: DataFrame, column: str) -> Column:
    """Aggregate expression: rows where ``column`` is NULL (or NaN)."""
    return F.count_if(missing(df.schema[column]))


def to_integer(df: DataFrame, column: str, missing_rows: int | None = None) -> DataFrame:
    """Truncate a numeric column toward zero into a bigint; any missing value is an error.

    The check is one aggregate run before anything downstream (such as a
    write) starts, so a failure leaves outputs untouched.  A caller that has
    already counted the missing rows in its own aggregate passes
    ``missing_rows`` and saves the pass.
    """
    if missing_rows is None:
        missing_rows = df.agg(missing_count(df, column).alias("bad")).first()["bad"]
    if missing_rows:
        raise ValueError(f"cannot convert {column} to integer: {missing_rows} missing values")
    return df.withColumn(column, F.col(f"`{column}`").cast("long"))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column over values that are neither NULL nor NaN; one small aggregate row."""
    if not columns:
        return {}
    row = df.agg(*[F.avg(clean_number(df.schema[c])).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL and NaN in numeric columns with the column's own mean, as double.

    The mean skips NULL and NaN and counts repeated rows each time.  Columns are
    returned as double even when their type was integral, so a filled integer
    column is not truncated.  A column with no value at all stays as it is
    (NULL, or NaN).  Means come from one aggregate, then the fill is a plain
    projection with the means as literals.
    """
    names = list(columns) if columns is not None else numeric_columns(df)
    means = column_means(df, names)
    filled = {}
    for c in names:
        mean = means[c]
        value = clean_number(df.schema[c])
        if mean is None:
            filled[c] = F.col(f"`{c}`").cast("double")
        else:
            filled[c] = F.coalesce(value, F.lit(float(mean)))
    return df.withColumns(filled)


def removal_report(before: DataFrame, after: DataFrame) -> dict[str, int | float | None]:
    """Rows before and after a cleaning step, rows removed and their percentage."""
    n_before, n_after = before.count(), after.count()
    removed = n_before - n_after
    return {
        "before": n_before,
        "after": n_after,
        "removed": removed,
        "removed_percent": (100.0 * removed / n_before) if n_before else None,
    }
