"""Records of large CSV files whose quoted fields may hold line breaks, read by many tasks.

A line break ends a record unless it stands inside quotes, which is known from
the number of quotes before it: escaped quotes are doubled, so the number is
odd inside a quoted field.  A first pass counts the quotes of every split; from
their running sum, each task knows how its split starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.sources.tables import BROADCAST_OFFSET_ROWS

PIECES = "file string, split long, place long, continued boolean, unfinished boolean, text string"


@dataclass
class Layout:
    """How the records of some files lie in their lines."""

    one_line_each: bool  # no record holds a line break
    splittable: bool  # records can be told apart in every split
    inside: frozenset[tuple[str, int]]  # splits that start inside quotes


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def record_layout(lines: DataFrame) -> Layout:
    """Look for line breaks inside quotes, in one pass over the text.

    Files with a carriage return inside a line, or with an odd number of quotes
    in all (a quote that quotes nothing), can't be told apart by counting, nor
    are more than a bounded number of splits that start inside quotes listed.
    """
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2
    counts = lines.groupBy("file", "split").agg(
        F.sum(odd).alias("odd"), F.count_if(F.col("value").rlike("\r[\\s\\S]")).alias("returns")
    )
    file = Window.partitionBy("file")
    before = F.coalesce(F.sum("odd").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = counts.select("file", "split", "odd", "returns", (before % 2 == 1).alias("inside"), (F.sum("odd").over(file) % 2).alias("left"))
    total = splits.agg(F.sum("odd").alias("odd"), F.sum("returns").alias("returns"), F.max("left").alias("left")).first()
    plain = not total["odd"] and not total["returns"]
    if plain or total["returns"] or total["left"]:
        return Layout(plain, plain, frozenset())
    inside = splits.where("inside").select("file", "split").limit(BROADCAST_OFFSET_ROWS + 1).collect()
    return Layout(False, len(inside) <= BROADCAST_OFFSET_ROWS, frozenset((r["file"], r["split"]) for r in inside))


def pieces_of_records(inside: frozenset[tuple[str, int]]):
    """Joins the lines of each record; one that goes on in the next batch or split comes in several pieces."""

    def run(batches):
        current, is_open, place = None, False, 0
        for batch in batches:
            files, splits = batch.column("file").to_numpy(zero_copy_only=False), batch.column("split").to_numpy()
            cuts = np.flatnonzero((splits[1:] != splits[:-1]) | (files[1:] != files[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                if (files[start], splits[start]) != current:
                    current, place = (files[start], splits[start]), 0
                    is_open = current in inside
                lines = batch.column("value").slice(start, end - start)
                quotes = pc.count_substring(lines, '"').to_numpy().astype(np.int64)
                open_after = (np.cumsum(quotes) + is_open) % 2 == 1
                ends = np.flatnonzero(~open_after) + 1
                offsets = np.unique(np.r_[0, ends, len(lines)]).astype(np.int32)
                # A slice keeps its parent's offsets, so the lines are copied before they are grouped.
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays([lines])), "\n")
                n = len(text)
                continued, unfinished = np.zeros(n, bool), np.zeros(n, bool)
                continued[0], unfinished[-1] = is_open, open_after[-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([current[0]] * n), pa.array(np.full(n, current[1])), pa.array(np.arange(place, place + n)),
                     pa.array(continued), pa.array(unfinished), text],
                    names=["file", "split", "place", "continued", "unfinished", "text"],
                )
                place, is_open = place + n, bool(open_after[-1])

    return run


def read_records(lines: DataFrame, inside: frozenset[tuple[str, int]], columns: Sequence[str], options: dict[str, str]) -> DataFrame:
    """The records after each file's header, as text ``columns``."""
    pieces = lines.mapInArrow(pieces_of_records(inside), PIECES)
    whole = pieces.where("NOT continued AND NOT unfinished").select("split", "place", "text")
    # Only records cut by the end of a batch or split are put together again.
    order = Window.partitionBy("file").orderBy("split", "place")
    numbered = pieces.where("continued OR unfinished").withColumn("record", F.sum((~F.col("continued")).cast("long")).over(order))
    parts = F.sort_array(F.collect_list(F.struct("split", "place", "text")))
    joined = numbered.groupBy("file", "record").agg(parts.alias("p")).select(
        F.col("p")[0]["split"].alias("split"), F.col("p")[0]["place"].alias("place"), F.array_join("p.text", "\n").alias("text")
    )
    records = whole.union(joined).where("NOT (split = 0 AND place = 0)").select(F.regexp_replace("text", "\r\\z", "").alias("text"))
    names = [f"c{i}" for i in range(len(columns))]
    fields = F.from_csv("text", ", ".join(f"{n} string" for n in names), options)
    return records.where("text != ''").select(fields.alias("r")).select(*[F.col(f"r.{n}").alias(c) for n, c in zip(names, columns)])
