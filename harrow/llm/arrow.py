"""Running numpy code over the text of Arrow batches, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text handled at once; a single longer text is handled alone.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most about ``limit`` bytes of ``text`` (or one row)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_text_columns(
    df: DataFrame, text: str, added: str, make: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """``df`` with the columns of the schema string ``added``, computed from the column ``text``.

    ``make`` runs once per task and returns the function that maps a slice of
    the text column to the new columns.  Columns of ``df`` with the same names
    are replaced; all others pass through as they are.
    """
    fields = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in fields.names]

    def run(batches):
        compute = make()
        for part in slices(batches, text):
            new = compute(part.column(text))
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name) for f in kept] + new, names=[f.name for f in kept] + fields.names
            )

    return df.mapInArrow(run, StructType([*kept, *fields]))
