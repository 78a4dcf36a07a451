"""Document fingerprints: the shingles of a text whose hashes lie below a fixed bound.

A shingle is five consecutive words (all words of a shorter text), its hash
has 64 bits.  Which hashes are kept depends on the hash alone, so a long text
keeps more of them, and the same shingle is kept in every text or in none.  That
makes fingerprints of very different lengths comparable: common hashes estimate
both likeness and what part of a short text lies in a long one.  A text with
no hash below the bound keeps its smallest one, so it still equals its copies only.

The fingerprint of two joined texts is the union of theirs and the shingles
across the joint; a hash above the bound goes as soon as there is another.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.arrow import SLICE_BYTES, slices, with_text_columns
from harrow.llm.words import WordHashes, shingle_sets

SHINGLE = 5
KEPT = np.uint64(1 << 63)  # hashes below this, one in two, are kept


def sketches(texts: pa.Array, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the kept shingles of each text, sorted by both."""
    row, value = shingle_sets(texts, hashes, SHINGLE, lower=False)
    first = np.r_[True, row[1:] != row[:-1]][: len(row)]
    kept = (value < KEPT) | first  # the first of a row is its smallest
    return row[kept], value[kept]


def written(row: np.ndarray, value: np.ndarray, n: int) -> pa.Array:
    """The hashes of each of ``n`` rows, ascending, as hexadecimal numbers between commas."""
    digits = value.astype(">u8").tobytes().hex(",", 8) + ","
    ends = np.searchsorted(row, np.arange(n + 1)) * 17
    return pa.array([digits[a : max(a, b - 1)] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Likeness of the sketches ``a`` and ``b`` of ``n`` rows, as :func:`likeness` gives it."""
    row, value = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    common = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=n)
    total = np.bincount(row, minlength=n) - common
    return np.divide(common, total, out=np.ones(n), where=total > 0)


def fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text: its kept hashes, ascending, as hexadecimal numbers between commas.

    NULL, empty and blank texts have an empty fingerprint.  Equal texts have equal ones.
    """

    def make():
        hashes = WordHashes()
        return lambda texts: [written(*sketches(texts, hashes), len(texts))]

    return with_text_columns(docs, text, f"{to} string", make)


def compare_with(docs: DataFrame, others: Sequence[str], text: str = "text") -> DataFrame:
    """Add the fingerprints of ``text`` and of the text columns ``others``, and how like the first each other is.

    New columns: ``fingerprint``, then ``<other>_fingerprint`` and ``<other>_likeness``
    for each; columns of these names are replaced.  All are made where the texts
    are, so no fingerprint is moved to be compared.
    """
    added = ["fingerprint string", *[f"{c}_{part}" for c in others for part in ("fingerprint string", "likeness double")]]
    fields = StructType.fromDDL(", ".join(added))
    kept, names = [f for f in docs.schema if f.name not in fields.names], fields.names

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for part in slices([batch], text, SLICE_BYTES // (1 + len(others))):
                n = part.num_rows
                own = sketches(part.column(text), hashes)
                new = [written(*own, n)]
                for other in others:
                    found = sketches(part.column(other), hashes)
                    new += [written(*found, n), pa.array(alike(own, found, n))]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + new, names=[f.name for f in kept] + names)

    return docs.mapInArrow(run, StructType([*kept, *fields]))


def hash_list(fingerprint: Column) -> Column:
    """The fingerprint's hashes as an array of strings."""
    return F.array_remove(F.split(fingerprint, ","), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common shingles among all kept shingles of both texts, 0 to 1.

    Two empty fingerprints are alike (1); an empty and another are not (0).
    """
    x, y = hash_list(a), hash_list(b)
    common = F.size(F.array_intersect(x, y))
    all_ = F.size(x) + F.size(y) - common
    return F.when(all_ == 0, F.lit(1.0)).otherwise(common / all_)


def containment(part: Column, whole: Column) -> Column:
    """Share of the shingles of ``part`` that ``whole`` holds, 0 to 1 (0 for an empty part)."""
    x, y = hash_list(part), hash_list(whole)
    return F.when(F.size(x) == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(x, y)) / F.size(x))
