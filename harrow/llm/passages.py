"""Removing passages that repeat across documents.

A passage is 13 consecutive words.  A word goes when a passage covering it
also starts in a document with a smaller key, so the first document keeps it.

Comparing every passage of every document would move a hash per word.  Instead,
each passage is represented by one of its seven-word anchors, the one with the
lowest hash.  Equal passages have the same one, and neighbouring passages mostly
share theirs, so about one anchor for every four words is left.  Only documents
with an anchor that occurs again are looked at further, and there only the
passages around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.arrow import slices
from harrow.llm.steps import saved
from harrow.llm.words import WordHashes, positions, window_hashes

PASSAGE = 13
ANCHOR = 7
STARTS = PASSAGE - ANCHOR + 1  # anchors in a passage


def anchors(words: np.ndarray, counts: np.ndarray):
    """(row, anchor hash, its place) of the lowest anchor of each passage, from all word hashes."""
    row, place = positions(counts)
    value = window_hashes(words, ANCHOR)
    n = max(len(words) - PASSAGE + 1, 0)
    lowest, at = value[:n], np.arange(n)
    for start in range(1, STARTS):
        other = value[start : start + n]
        at = np.where(other < lowest, np.arange(start, start + n), at)
        lowest = np.minimum(lowest, other)
    chosen = np.zeros(len(value), bool)
    chosen[at[place[:n] + PASSAGE <= counts[row[:n]]]] = True
    at = np.flatnonzero(chosen)
    return row[at], value[at].view(np.int64), place[at]


def passages(words: np.ndarray, counts: np.ndarray):
    """(row, passage hash, its place) of all passages, from all word hashes and the number of words per text."""
    row, place = positions(counts)
    value = window_hashes(words, PASSAGE)
    at = np.flatnonzero(place[: len(value)] + PASSAGE <= counts[row[: len(value)]])
    return row[at], value[at].view(np.int64), place[at]


def listed(row: np.ndarray, value: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether ``value`` stands in its own row's list."""
    lengths = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    held = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    tag = lambda rows, values: values.view(np.uint64) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.isin(tag(row, value), tag(np.repeat(np.arange(len(lengths)), lengths), held))


def distinct_pairs(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Indexes of the first of each equal (row, value)."""
    tag = value.view(np.uint64) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(tag, return_index=True)[1]


def hashed(docs: DataFrame, name: str, find) -> DataFrame:
    """(name, key) for every distinct hash that ``find`` gives for each document."""

    def run(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            row, value = find(part, hashes)
            first = distinct_pairs(row, value)
            keys = part.column("key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(value[first]), pa.array(keys[row[first]])], names=[name, "key"])

    return docs.mapInArrow(run, f"{name} long, key long")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the passages that a document with a smaller key holds.

    ``docs`` keeps its columns; ``text`` becomes the words left, joined by one
    space, and ``n_words`` and ``n_removed`` count all and removed words.
    Passages are judged on the input, not on what is left.  A passage repeated
    inside one document only stays.  NULL texts become empty; documents without
    a key neither lose words nor take any from others, and documents with the
    same key do not affect each other.
    """
    whole = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    every = hashed(whole, "anchor", lambda part, hashes: anchors(*hashes.of(part.column("text")))[:2])
    again = every.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = every.join(again, "anchor", "left_semi").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))

    def around(part: pa.RecordBatch, hashes: WordHashes):
        """Passages that hold one of the document's shared anchors."""
        words, counts = hashes.of(part.column("text"))
        row, value, place = anchors(words, counts)
        known = listed(row, value, part.column("anchors"))
        row_p, value_p, place_p = passages(words, counts)
        first = np.cumsum(counts) - counts
        marked = np.zeros(int(counts.sum()) + STARTS + 1, np.int64)
        marked[first[row[known]] + place[known] + 1] = 1
        total = np.cumsum(marked)
        start = first[row_p] + place_p
        near = total[start + STARTS] > total[start]
        return row_p[near], value_p[near]

    # Read twice below; a written table keeps the work before it from being done again.
    candidates = saved(hashed(whole.join(shared, "key"), "passage", around), "passages")
    owners = candidates.groupBy("passage").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    taken = candidates.join(owners.where("first < last").select("passage", "first"), "passage").where("key > first")
    repeats = taken.groupBy(F.col("key").alias("_key")).agg(F.collect_list("passage").alias("_repeats"))

    joined = docs.join(repeats, F.col(key).cast("long") == F.col("_key"), "left").drop("_key")
    return _without(joined, text)


def _without(docs: DataFrame, text: str) -> DataFrame:
    """Drop the words covered by the passages listed in ``_repeats``."""
    new = StructType.fromDDL(f"`{text}` string, n_words long, n_removed long")
    kept = [f for f in docs.schema if f.name not in (*new.names, "_repeats")]

    def run(batches):
        hashes = WordHashes()
        for part in slices(batches, text):
            texts, repeats = part.column(text), part.column("_repeats")
            # Only texts that lose a passage need their words hashed.
            losing = np.flatnonzero(pc.is_valid(repeats))
            counts = np.zeros(len(texts), np.int64)
            hashed_words, counts[losing] = hashes.of(texts.take(pa.array(losing)))
            row, value, place = passages(hashed_words, counts)
            hit = listed(row, value, repeats)
            first = np.cumsum(counts) - counts
            start = first[row[hit]] + place[hit]
            edge = np.zeros(int(counts.sum()) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + PASSAGE, -1)
            gone = np.cumsum(edge)[:-1] > 0
            removed = np.bincount(np.repeat(np.arange(len(counts)), counts)[gone], minlength=len(counts))
            left, n_words = [], []
            for i, words in enumerate(texts.cast(pa.binary()).to_pylist()):
                words = words.split() if words else []
                n_words.append(len(words))
                if removed[i]:
                    words = [w for w, g in zip(words, gone[first[i] : first[i] + counts[i]].tolist()) if not g]
                left.append(b" ".join(words))
            columns = [pa.array(left, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(removed.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name) for f in kept] + columns, names=[f.name for f in kept] + new.names
            )

    return docs.mapInArrow(run, StructType([*kept, *new]))
