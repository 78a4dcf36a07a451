"""Documents with nearly the same words: an exact join on the Jaccard similarity of shingle sets.

Two documents link when their sets of five-word shingles have a similarity of
at least 0.75.

* Equal sets form one class first; only classes are compared.
* At least three quarters of a linked set's shingles occur in its partner too.
  So a class with more than a quarter of its shingles to itself links with
  nothing.  Counting two fifths of the shingles is enough to see that for most
  documents; the shingles of the others are then counted in full.
* Linked sets share a number of shingles that follows from their sizes.  So
  they must meet among the first few of them in one common order, the prefix:
  shingles of one class first (nothing can share them), then rare and then
  frequent ones.  Sizes are cut into bands, and each pair of bands has an index
  and a prefix length of its own.
* Rare shingles are indexed singly.  Frequent ones fall into small cells, and
  the pairs within a cell are indexed: sharing a pair says far more than
  sharing one frequent shingle.  A cell may hide one shared shingle, so the
  prefix is longer by one for every cell.
* Classes under one index entry are not all compared with each other.  Each is
  compared with the entry's most typical class.  Only classes that this leaves
  in different components can still have a link to find.
* For those, the shingles they share with the typical class say little, so the
  ones in which they differ from it are indexed in addition.  A class that does
  not link with the typical one needs about half of its partner's differences.
  So a partner is indexed under the rarest half of them, one more included.

Every candidate is checked on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.llm.arrow import slices
from harrow.llm.components import connected_components
from harrow.llm.steps import saved
from harrow.llm.words import WordHashes, mixed, shingle_sets

SHINGLE = 5
COUNTED_BELOW = np.uint64(int(0.4 * (1 << 64)))  # hashes of the shingles counted for every document
FREQUENT = 16  # a shingle in more classes than this is frequent
CELL = 8  # shingles of a prefix per cell, about
BANDS = np.unique((1.2 ** np.arange(200)).astype(np.int64))  # smallest set size of each band


def classes(texts: pa.Array, hashes: WordHashes):
    """(row, shingle) pairs, and per text the set's size and its class."""
    row, value = shingle_sets(texts, hashes, SHINGLE, lower=True)
    size = np.bincount(row, minlength=len(texts))
    total = np.zeros(len(texts), np.uint64)
    np.add.at(total, row, mixed(value))
    return row, value, size, mixed(total + size.astype(np.uint64)).view(np.int64)


def lists(row: np.ndarray, value: np.ndarray, n: int) -> pa.Array:
    """The values of each of ``n`` rows as a list."""
    ends = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))


def class_table(docs: DataFrame) -> DataFrame:
    """key, size, class and counted shingles of every document (``docs`` has key and text)."""

    def run(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            row, value, size, name = classes(part.column("text"), hashes)
            first = value < COUNTED_BELOW
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(size), pa.array(name), lists(row[first], value[first], len(size))],
                names=["key", "size", "class", "counted"],
            )

    return docs.mapInArrow(run, "key long, size long, class long, counted array<long>")


def whole_sets(docs: DataFrame) -> DataFrame:
    """class, size and all shingles of each class (``docs`` has the wanted class and a text)."""

    def run(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            row, value, size, name = classes(part.column("text"), hashes)
            found = pa.RecordBatch.from_arrays(
                [pa.array(name), pa.array(size), lists(row, value, len(size))], names=["class", "size", "shingles"]
            )
            # Rows that repeat a key can hold another text than the wanted one.
            yield found.filter(pa.array(name == part.column("class").to_numpy(zero_copy_only=False)))

    found = docs.mapInArrow(run, "class long, size long, shingles array<long>")
    return found.dropDuplicates(["class"])


def index_entries(size: int, shingles: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The index entries of one set, given its shingles that occur in several classes."""
    shingles = shingles[np.lexsort((shingles, documents))]
    rare = int((documents <= FREQUENT).sum())
    smallest, largest = -(-3 * size // 4), 4 * size // 3  # sizes of sets it can link with
    band = lambda n: int(np.searchsorted(BANDS, n, "right")) - 1
    entries = [np.empty(0, np.uint64)]
    for other in range(band(smallest), band(largest) + 1):
        low, high = sorted((band(size), other))
        common = -(-3 * (size + max(int(BANDS[other]), smallest)) // 7)  # a linked set shares this many at least
        prefix = len(shingles) - common + 1
        if prefix <= 0:
            continue
        tag = mixed(np.array([low * len(BANDS) + high + 1], np.uint64))
        entries.append(mixed(shingles[: min(prefix, rare)] ^ tag))
        if prefix <= rare:
            continue
        fewest = -(-3 * int(BANDS[low] + BANDS[high]) // 7)
        cells = min(max(1, int(BANDS[high]) // 4 // CELL), fewest - 1)
        frequent = shingles[rare : prefix + cells]
        if not cells:
            entries.append(mixed(frequent ^ tag))
            continue
        cell = mixed(frequent) % np.uint64(cells)
        order = np.lexsort((frequent, cell))
        frequent, cell = frequent[order], cell[order]
        for apart in range(1, len(frequent)):
            same = cell[apart:] == cell[:-apart]
            if not same.any():
                break
            entries.append(mixed((mixed(frequent[:-apart][same]) + frequent[apart:][same]) ^ tag))
    return np.unique(np.concatenate(entries))


def index_classes(sets: DataFrame) -> DataFrame:
    """(entry, class, size, own): index entries; ``own`` is the share of shingles no other class has."""

    def run(batches):
        for batch in batches:
            size = batch.column("size").to_numpy(zero_copy_only=False)
            found, row, own = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], np.zeros(len(size))
            for i, held in enumerate(batch.column("held")):
                shingles = held.values.field("shingle").to_numpy(zero_copy_only=False).view(np.uint64)
                documents = held.values.field("documents").to_numpy(zero_copy_only=False)
                found.append(index_entries(int(size[i]), shingles, documents))
                row.append(np.full(len(found[-1]), i))
                own[i] = 1 - len(shingles) / size[i]
            row = np.concatenate(row)
            name = batch.column("class").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(name[row]), pa.array(size[row]), pa.array(own[row])],
                names=["entry", "class", "size", "own"],
            )

    return sets.mapInArrow(run, "entry long, class long, size long, own double")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of classes whose whole sets are similar enough."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    similar = 100 * common >= 75 * (F.size("x") + F.size("y") - common)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def sizes_fit(a: str, b: str) -> Column:
    """Whether sets of these sizes can link."""
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def ordered_pair(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def differences(compared: DataFrame, sets: DataFrame) -> DataFrame:
    """(typical, class) with the sizes of both sets and the shingles that only one of them has."""
    own = sets.select("class", "size", "shingles")
    other = sets.select(F.col("class").alias("typical"), F.col("size").alias("typical_size"), F.col("shingles").alias("base"))
    differ = F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles"))
    return compared.join(own, "class").join(other, "typical").select("typical", "class", "size", "typical_size", differ.alias("differ"))


def pairs_by_difference(compared: DataFrame, label: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that can link, among the classes compared with one typical class.

    ``compared`` comes from ``differences``; ``label`` holds the component of each linked class.

    Let x and y differ from the typical class t in the shingles X and Y.  They
    link when 7 * (|X| + |Y| - 2 * |X and Y|) <= |x| + |y|.  One of them, say
    x, is outside t's component, so 7 * |X| > |x| + |t|.  Together: they share
    at least (7 * |Y| + |t| - |y| + 1) / 14 of Y's shingles.
    """
    of = lambda name, component: label.select(F.col("class").alias(name), F.col("component").alias(component))
    placed = compared.join(of("class", "component"), "class", "left").join(of("typical", "main"), "typical", "left")
    placed = placed.withColumns({"component": F.coalesce("component", "class"), "main": F.coalesce("main", "typical")})
    placed = placed.withColumn("apart", (F.col("component") != F.col("main")).cast("int"))
    placed = placed.withColumn("shared", F.expr("(7 * size(differ) + typical_size - size + 14) div 14")).drop("main", "typical_size")
    placed = saved(placed, "placed")

    each = placed.withColumn("shingle", F.explode("differ")).drop("differ")
    outside = each.where("apart = 1").select(
        "typical", "shingle", F.col("class").alias("x"), F.col("size").alias("x_size"), F.col("component").alias("x_component")
    )
    # Shingles that no other outside class has come first in the prefix, and need no index entry.
    others = outside.groupBy("typical", "shingle").agg(F.count("*").alias("others"))
    held = each.join(others, ["typical", "shingle"]).withColumn("others", F.col("others") - F.col("apart")).where("others > 0")
    kept = held.groupBy("typical", "class").agg(
        F.first("size").alias("size"), F.first("component").alias("component"), F.first("shared").alias("shared"),
        F.array_sort(F.collect_list(F.struct("others", "shingle"))).alias("held"),
    )
    prefix = F.explode(F.slice("held", F.lit(1), F.greatest(F.size("held") - F.col("shared") + 1, F.lit(0)).cast("int")))
    indexed_ = kept.withColumn("entry", prefix).select("typical", "class", "size", "component", F.col("entry.shingle").alias("shingle"))
    met = indexed_.join(outside, ["typical", "shingle"]).where(sizes_fit("size", "x_size") & (F.col("component") != F.col("x_component")))
    return met.select(*ordered_pair("class", "x")).distinct()


def linkable_sets(known: DataFrame, sets: DataFrame) -> DataFrame:
    """Whole sets of the classes that can link, as far as the counted shingles tell.

    These are worked out from the texts here, so they need no room on disk.
    """
    each = class_table(known).select("class", F.explode("counted").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.min("class").alias("class"), F.max("class").alias("last"))
    own = holders.where(F.col("class") == F.col("last")).groupBy("class").agg(F.count("*").alias("own"))
    wanted = sets.join(own, "class", "left").where("coalesce(own, 0) <= size div 4").select("key", "class")
    return whole_sets(known.join(wanted, "key").select("class", "text"))


def indexed(sets: DataFrame) -> DataFrame:
    """Index entries of the classes that share at least three quarters of their shingles."""
    each = sets.select("class", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    held = each.join(counts, "shingle").groupBy("class").agg(F.collect_list(F.struct("shingle", "documents")).alias("held"))
    return index_classes(held.join(sets.select("class", "size"), "class").where("size(held) >= size - size div 4"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id of every document.

    Words are compared in lower case (A to Z only).  A text with fewer than
    five words is one shingle.  ``component_id`` is the smallest key reachable
    over links, the document's own included.  Texts that are NULL or have no
    words link with nothing.  Rows without a key take part in no group and get
    a NULL ``component_id``.
    """
    whole = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    table = saved(class_table(whole).drop("counted"), "classes")
    members = table.where("key IS NOT NULL AND size > 0")
    classes_ = members.groupBy("class").agg(F.min("key").alias("key"), F.first("size").alias("size"))
    sets = saved(linkable_sets(whole.where("key IS NOT NULL AND text IS NOT NULL"), classes_), "sets")
    index = saved(indexed(sets), "index")

    typical = index.groupBy("entry").agg(F.min(F.struct("own", "class")).alias("t"), F.max("class").alias("high"), F.min("class").alias("low"))
    typical = typical.where("low < high").select("entry", F.col("t.class").alias("typical"))
    compared = index.join(typical, "entry").where("class != typical").select("typical", "class").distinct()
    compared = saved(differences(compared, sets), "differences")
    links = saved(compared.where("7 * size(differ) <= size + typical_size").select(*ordered_pair("class", "typical")).distinct(), "similar")

    label = connected_components(links).withColumnRenamed("node", "class")
    rest = pairs_by_difference(compared, label)
    more = saved(linked(rest, sets), "similar")

    label = connected_components(links.union(more)).withColumnRenamed("node", "class")
    placed = members.select("key", "size", "class").join(label, "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    grouped = placed.join(names, "component").select("key", "size", "component_id")
    alone = table.where("key IS NULL OR size = 0").select("key", "size", F.col("key").alias("component_id"))
    return grouped.union(alone).select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id")
