"""Type-aware tests for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructField


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_numeric(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def missing(field: StructField, nan_is_missing: bool = True) -> Column:
    """NULL, or NaN in a floating column when ``nan_is_missing``.

    Text is never missing by content: the empty string and white space are values.
    """
    c = F.col(f"`{field.name}`")
    if nan_is_missing and is_floating(field.dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(field: StructField, nan_is_missing: bool = True) -> Column:
    """The negation of :func:`missing`."""
    return ~missing(field, nan_is_missing)


def clean_number(field: StructField) -> Column:
    """The column as double with NaN turned into NULL (NULL stays NULL)."""
    c = F.col(f"`{field.name}`").cast("double")
    if is_floating(field.dataType):
        return F.when(~F.isnan(c), c)
    return c
