"""Flat JSON documents built from rows, entirely with JVM-side expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructField

from harrow.functions.missing import is_floating


def _json_value(field: StructField) -> Column:
    """JSON text of one value; NULL when the value is NULL."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (IntegralType, BooleanType)):
        return c.cast("string")
    if is_floating(t):
        d = c.cast("double")
        # Non-finite values are written as the bare tokens that JSON readers
        # allowing non-numeric numbers read back as doubles.
        return (
            F.when(F.isnan(d), F.lit("NaN"))
            .when(d == float("inf"), F.lit("Infinity"))
            .when(d == float("-inf"), F.lit("-Infinity"))
            .otherwise(d.cast("string"))
        )
    # to_json of a one-element array escapes text (and formats dates and
    # timestamps as strings); strip the brackets to keep the bare value.
    wrapped = F.to_json(F.array(c))
    return F.when(c.isNotNull(), wrapped.substr(F.lit(2), F.length(wrapped) - 2))


def json_document(fields: list[StructField], include_nulls: bool = True) -> Column:
    """One flat JSON object per row holding ``fields`` under their own names.

    Text becomes JSON strings, numbers JSON numbers equal to the stored value,
    NaN and infinities the bare tokens ``NaN``, ``Infinity`` and ``-Infinity``.
    A NULL becomes JSON ``null`` with ``include_nulls``, otherwise the key is
    left out of the document, as a document store does.
    """
    pieces = []
    for field in fields:
        key = json.dumps(field.name) + ":"
        value = _json_value(field)
        if include_nulls:
            value = F.coalesce(value, F.lit("null"))
        pieces.append(F.concat(F.lit(key), value))
    return F.concat(F.lit("{"), F.concat_ws(",", *pieces), F.lit("}"))
