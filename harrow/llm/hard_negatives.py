"""Hard negatives for contrastive training: other classes' vectors that score nearly as high as a positive.

All vectors get one more component that brings them to the same length.  On
that sphere, a high inner product means a small angle, and a set of vectors
within some distance of a centre has products between two bounds.  Each shard of
the table becomes a cover tree: the vectors below a node lie within its radius,
and each level covers with half the radius of the one above.  A search takes
the node with the highest bound first, leaves out nodes whose bounds miss the
wanted range of scores, and verifies the vectors of the leaves exactly.

Shards are made of vectors near one another, so whole shards are left out by the
same bounds before anything is sent to them.
"""

from __future__ import annotations

import heapq
import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.top_k import whole_numbers
from harrow.sources.scratch import scratch_path

PIVOTS = 2048  # rows drawn by hash: the first are centres of regions, all give a first bound on the scores
REGIONS = 256
SHARD_ROWS = 2048, 65_536  # least and most rows of a shard, about
LEAF = 64
BLOCK = 256  # rows compared at once
SAME = 0.5  # whole-number vectors nearer than this are equal
FOUND = "anchor_id long, target long, target_score long, id long, score long"
WANTED = "wanted array<struct<target: long, target_score: long, low: double, high: double>>"


def lifted(points: np.ndarray, length: float) -> np.ndarray:
    """``points`` with a component added that brings each to ``length``."""
    rest = np.maximum(length**2 - (points**2).sum(axis=1), 0)
    return np.hstack([points, np.sqrt(rest)[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def product_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest product of each query with any vector within ``radii`` of each centre on the sphere."""
    size = np.sqrt((queries**2).sum(axis=1))[:, None] * length
    cosine = np.divide(queries @ centres[:, : queries.shape[1]].T, size, out=np.zeros((len(queries), len(centres))), where=size > 0)
    angle = np.arccos(np.clip(cosine, -1, 1))
    reach = 2 * np.arcsin(np.minimum(radii / (2 * length), 1)) if length else np.zeros(len(radii))
    slack = 1e-6 * size + 1e-6  # rounding must not hide a node
    return size * np.cos(np.minimum(angle + reach, np.pi)) - slack, size * np.cos(np.maximum(angle - reach, 0)) + slack


class CoverNode:
    """The rows within ``radius`` of a centre: a few held here, the others below children of half the radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.centre = points[rows[0]]
        self.radius = float(distances(points[rows], self.centre[None]).max())
        self.rows, self.children = rows, []
        if len(rows) > LEAF and self.radius > SAME:
            groups = cover(points, rows, self.radius / 2)
            self.rows = np.array([g[0] for g in groups if len(g) == 1], np.int64)
            self.children = [CoverNode(points, g) for g in groups if len(g) > 1]


def cover(points: np.ndarray, rows: np.ndarray, reach: float) -> list[np.ndarray]:
    """Groups of rows, each within ``reach`` of its first row; first rows are further apart than that."""
    groups = []
    while len(rows):
        heads = rows[:BLOCK]
        near = distances(points[heads], points[heads]) <= reach
        chosen, covered = [], np.zeros(len(heads), bool)
        for i in range(len(heads)):
            if not covered[i]:
                chosen.append(i)
                covered |= near[i]
        apart = distances(points[rows], points[heads[chosen]])
        apart[chosen, np.arange(len(chosen))] = -1  # a head leads its own group
        nearest = apart.argmin(axis=1)
        inside = (apart[np.arange(len(rows)), nearest] <= reach) | (np.arange(len(rows)) < len(heads))
        order = np.lexsort((apart[np.arange(len(rows)), nearest], nearest))
        order = order[inside[order]]
        groups += np.split(rows[order], np.flatnonzero(np.diff(nearest[order])) + 1)
        rows = rows[~inside]
    return groups


class Search:
    """Anchors with the score ranges wanted of them, and the best ``k`` rows found for each range."""

    def __init__(self, anchors: dict[str, np.ndarray], owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool):
        self.anchors, self.owner, self.high, self.k, self.same = anchors, owner, high, k, same
        self.floor = low.copy()  # least score that still counts
        self.found = np.empty((3, 0))  # range, score, id

    def verify(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, ranges: np.ndarray) -> None:
        """Score rows exactly and keep the best of each range."""
        asking, at = np.unique(self.owner[ranges], return_inverse=True)
        scores = self.anchors["v"][asking] @ points.T
        fits = (self.anchors["label"][asking][:, None] == labels) == self.same
        scores[~fits | (self.anchors["id"][asking][:, None] == ids)] = np.nan
        scores = scores[at]
        hit, row = np.nonzero((scores >= self.floor[ranges][:, None]) & (scores <= self.high[ranges][:, None]))
        if not len(hit):
            return
        new = (ranges[hit], scores[hit, row], ids[row])
        found = [np.concatenate([a.astype(b.dtype), b]) for a, b in zip(self.found, new)]
        order = np.lexsort((found[2], -found[1], found[0]))
        found = [f[order] for f in found]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(len(order)) - first
        last = place == self.k - 1
        self.floor[found[0][last]] = found[1][last]
        self.found = [f[place < self.k] for f in found]

    def descend(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, length: float) -> None:
        """Best-first search of the cover tree over ``points``."""
        flat, order = lifted(points, length), count()
        root = CoverNode(flat, np.arange(len(points)))
        waiting = [(0.0, next(order), root, np.arange(len(self.owner)), np.full(len(self.owner), np.inf))]
        while waiting:
            _, _, node, ranges, upper = heapq.heappop(waiting)
            ranges = ranges[upper >= self.floor[ranges]]
            for start in range(0, len(node.rows) if len(ranges) else 0, BLOCK):
                rows = node.rows[start : start + BLOCK]
                self.verify(ids[rows], labels[rows], points[rows], ranges)
            if not node.children or not len(ranges):
                continue
            asking, at = np.unique(self.owner[ranges], return_inverse=True)
            centres, radii = np.array([c.centre for c in node.children]), np.array([c.radius for c in node.children])
            lower, upper = (b[at] for b in product_bounds(self.anchors["v"][asking], centres, radii, length))
            reached = (upper >= self.floor[ranges][:, None]) & (lower <= self.high[ranges][:, None])
            for i, child in enumerate(node.children):
                if reached[:, i].any():
                    mine = upper[reached[:, i], i]
                    heapq.heappush(waiting, (-mine.max(), next(order), child, ranges[reached[:, i]], mine))


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """List column as a table of ``width`` columns; shorter lists end with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(column), width))
    table[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table


def ranges_of(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The wanted ranges of a batch of anchors: whose they are, and their fields."""
    wanted = batch.column("wanted")
    owner = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
    flat = wanted.flatten()
    fields = [flat.type.field(i).name for i in range(flat.type.num_fields)]
    return owner, {name: flat.field(i).to_numpy(zero_copy_only=False).copy() for i, name in enumerate(fields)}


def columns(batch: pa.RecordBatch, width: int) -> dict[str, np.ndarray]:
    plain = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label")}
    return plain | {"v": vectors_of(batch.column("v"), width)}


def search_shards(width: int, length: float, k: int, same: bool):
    """Streams of shards: a shard's rows come first and make a tree, then its anchors pass by in batches."""

    def run(batches):
        shard, rows, held = None, [], None
        for batch in batches:
            shards, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if shards[start] != shard:
                    shard, rows, held = shards[start], [], None
                if not asks[start]:
                    rows.append(columns(part, width))
                    continue
                if held is None:
                    held = {c: np.concatenate([r[c] for r in rows]) for c in ("id", "label", "v")} if rows else {}
                if not held:
                    continue
                owner, wanted = ranges_of(part)
                anchors = columns(part, width)
                search = Search(anchors, owner, wanted["low"], wanted["high"], k, same)
                search.descend(held["id"], held["label"], held["v"], length)
                at, score, found = (np.asarray(f).astype(np.int64) for f in search.found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in (anchors["id"][owner[at]], wanted["target"][at], wanted["target_score"][at], found, score)],
                    names=[field.split()[0] for field in FOUND.split(", ")],
                )

    return run


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a range below the positive's score.

    Positives are the anchor's ``positives`` highest inner products among rows
    of its label; negatives have another label and score from ``low`` to ``high``
    percent of the positive.  Ties go to the smaller key.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Components are taken as ``floor(scale * x)``, so scores are whole numbers
    (they must stay below 2**53).  Rows without key or label, and vectors that
    are NULL or hold a NULL or non-finite component, take no part; shorter
    vectors end with zeros.  Labels are whole numbers.  Rows with the anchor's key
    are never its positives; a repeated key is one anchor, and several candidates.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_numbers(F.col(vector), scale).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    size = usable.agg(F.count("*").alias("n"), F.max(squares).alias("longest"), F.max(F.size("v")).alias("width")).first()
    n, width, length = size["n"], size["width"] or 0, math.sqrt(size["longest"] or 0.0)
    drawn = usable.orderBy(F.xxhash64("id", F.lit(7)), "id", "label", "v").limit(PIVOTS).select("id", "label", "v").collect()
    pivots = {"id": np.array([r["id"] for r in drawn], np.int64), "label": np.array([r["label"] for r in drawn], np.int64)}
    pivots["v"] = np.array([r["v"] + [0.0] * (width - len(r["v"])) for r in drawn]).reshape(len(drawn), width)
    shard_rows = min(max(32 * math.isqrt(n), SHARD_ROWS[0]), SHARD_ROWS[1])
    centres = lifted(pivots["v"][: min(REGIONS, -(-n // shard_rows))], length)

    def place(batches):
        for batch in batches:
            apart = distances(lifted(vectors_of(batch.column("v"), width), length), centres)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(apart.argmin(axis=1)), pa.array(apart.min(axis=1))], names=[*batch.schema.names, "region", "apart"]
            )

    path = scratch_path(spark, "vectors")
    usable.mapInArrow(place, StructType([*usable.schema, *StructType.fromDDL("region long, apart double")])).write.parquet(path)
    placed = spark.read.parquet(path)
    # One row per region, at most REGIONS: they are numbered and sent to every task.
    regions = placed.groupBy("region").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).orderBy("region").collect()
    counts = np.array([-(-r["n"] // shard_rows) for r in regions], np.int64)
    firsts = np.cumsum(counts) - counts
    numbered = [(r["region"], int(a), int(c)) for r, a, c in zip(regions, firsts, counts)]
    numbers = F.broadcast(spark.createDataFrame(numbered, "region long, first long, shards long"))
    shard = (F.col("first") + F.pmod(F.xxhash64("id", "v"), "shards")).alias("shard")
    candidates = placed.join(numbers, "region").select(shard, F.lit(False).alias("asks"), "id", "label", "v")
    radii = np.array([r["radius"] for r in regions]) + 1e-6 * (1 + length)
    middles = centres[[r["region"] for r in regions]]

    def best(anchors: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows of each wanted range of ``anchors`` (id, label, v, wanted), found in every shard they may be in."""

        def route(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                owner, wanted = ranges_of(batch)
                asking = columns(batch, width)
                # The k-th best of the drawn rows is a bound that the k-th best of all rows reaches.
                search = Search(asking, owner, wanted["low"], wanted["high"], k, same)
                search.verify(pivots["id"], pivots["label"], pivots["v"], np.arange(len(owner)))
                least, most = (b[owner] for b in product_bounds(asking["v"], middles, radii, length))
                reached = (most >= search.floor[:, None]) & (least <= search.high[:, None])
                visited = np.zeros((batch.num_rows, len(middles)), bool)
                np.logical_or.at(visited, owner, reached)
                row, region = np.nonzero(visited)
                shards = counts[region]
                row, base = np.repeat(row, shards), np.repeat(firsts[region], shards)
                number = base + np.arange(len(row)) - np.repeat(np.cumsum(shards) - shards, shards)
                lists = batch.column("wanted")
                fields = [wanted["target"], wanted["target_score"], search.floor, search.high]
                narrowed = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["target", "target_score", "low", "high"])
                ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int32)
                whole = pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), batch.column("v"), pa.ListArray.from_arrays(pa.array(ends), narrowed)],
                    names=["id", "label", "v", "wanted"],
                )
                for start in range(0, len(row), 4096):
                    part = slice(start, start + 4096)
                    sent = whole.take(pa.array(row[part]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number[part]), pa.array(np.ones(sent.num_rows, bool)), *sent.columns],
                        names=["shard", "asks", *sent.schema.names],
                    )

        visit = StructType([*candidates.schema, *StructType.fromDDL(WANTED)])
        visits = anchors.select("id", "label", "v", "wanted").mapInArrow(route, visit)
        both = candidates.withColumn("wanted", F.lit(None).cast(visit["wanted"].dataType)).union(visits)
        sorted_shards = both.repartition("shard").sortWithinPartitions("shard", "asks")
        order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
        found = sorted_shards.mapInArrow(search_shards(width, length, k, same), FOUND)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = placed.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.label", "a.v")
    anything = F.struct(F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(-float("inf")), F.lit(float("inf")))
    wanted_type = StructType.fromDDL(WANTED)["wanted"].dataType
    alike = best(anchors.withColumn("wanted", F.array(anything).cast(wanted_type)), positives, same=True)
    below = lambda percent: F.col("score") * percent / 100
    wanted = F.collect_list(F.struct("id", "score", F.ceil(below(low)).cast("double"), F.floor(below(high)).cast("double")))
    ranges = alike.groupBy("anchor_id").agg(wanted.cast(wanted_type).alias("wanted"))
    harder = best(anchors.join(ranges, F.col("id") == F.col("anchor_id")), negatives, same=False)
    return harder.select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("target_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
