"""Exact search for the vectors with the highest inner products, by ball trees.

Candidates are hashed into shards of bounded size; each shard becomes a tree
of balls (centre and radius).  No vector in a ball can score more than the
query's product with the centre plus the query's length times the radius, so
balls are visited from the highest such bound down, and those whose bound is
below a query's current k-th score are left out.

The queries first search one shard each.  The k-th score found there is a
valid lower bound everywhere, so the search of all shards starts with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192  # candidates per shard
QUERY_ROWS = 2048  # queries searched together
LEAF = 128
FOUND = "query_id long, vec_id long, score long"
LOWEST = -(1 << 62)


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component x taken as double; NULL when any is NULL or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(vector.isNotNull() & ~F.exists(vector, bad), whole)


class Ball:
    """A node of the tree over rows ``rows`` of ``points``."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        mine = points[rows]
        self.centre = mine.mean(axis=0)
        self.radius = float(np.sqrt(((mine - self.centre) ** 2).sum(axis=1).max()))
        self.rows, self.children = rows, []
        if len(rows) > LEAF and self.radius > 0:
            axis = int(np.argmax(mine.max(axis=0) - mine.min(axis=0)))
            order = np.argsort(mine[:, axis], kind="stable")
            half = len(rows) // 2
            self.children = [Ball(points, np.sort(rows[part])) for part in (order[:half], order[half:])]


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
    """Each query's ``k`` best candidates scoring at least ``floor``: (ids, scores), unused places LOWEST.

    ``ids`` ascend, so ties go to the smaller id.
    """
    best = np.full((len(queries), k), LOWEST, np.float64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    length = np.sqrt((queries**2).sum(axis=1))

    def bounds(ball: Ball, active: np.ndarray) -> np.ndarray:
        reach = queries[active] @ ball.centre + length[active] * ball.radius
        return reach + 1e-9 * (1 + np.abs(reach))  # rounding must not hide a ball

    stack = [(Ball(points, np.arange(len(points))), np.arange(len(queries)))] if len(points) else []
    while stack:
        ball, active = stack.pop()
        active = active[bounds(ball, active) >= np.maximum(best[active, -1], floor[active])]
        if not len(active):
            continue
        if ball.children:
            reach = [bounds(child, active).mean() for child in ball.children]
            stack += [(ball.children[i], active) for i in np.argsort(reach)]  # the better one is taken next
            continue
        for start in range(0, len(ball.rows), LEAF):
            rows = ball.rows[start : start + LEAF]
            scores = queries[active] @ points[rows].T
            scores[query_ids[active][:, None] == ids[rows][None, :]] = LOWEST
            better = scores.max(axis=1) >= np.maximum(best[active, -1], floor[active])
            at = active[better]
            scores = np.hstack([best[at], scores[better]])
            names = np.hstack([found[at], np.broadcast_to(ids[rows], (len(at), len(rows)))])
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[at] = np.take_along_axis(scores, order, axis=1)
            found[at] = np.take_along_axis(names, order, axis=1)
    return found, best


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest inner products among all other rows: query_id, rank, vec_id, score.

    Components are taken as ``floor(scale * x)``, so scores are exact whole
    numbers; ties go to the smaller key.  Vectors that are NULL or hold a NULL
    or non-finite component take no part, nor do rows without a key.  Missing
    components of shorter vectors count as 0.  Rows with the query's own key
    are not candidates.  Products must stay below 2**53.
    """
    usable = vectors.select(
        F.col(key).alias("id"), whole_numbers(F.col(vector), scale).alias("v"), is_query.alias("asks")
    ).where("id IS NOT NULL AND v IS NOT NULL")
    counts = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    shards, groups = -(-max(counts["all"], 1) // SHARD_ROWS), -(-max(counts["asking"], 1) // QUERY_ROWS)
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.select("id", "v", shard.alias("shard")).withColumn("group", every(groups))
    queries = usable.where("asks").select(
        F.col("id").alias("query_id"), F.col("v").alias("query"), shard.alias("home"), group.alias("group")
    )

    def compare(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        points = points.sort_values("id")
        width = max(points["v"].map(len).max(), asking["query"].map(len).max())
        table = lambda rows: np.array([np.pad(v, (0, width - len(v))) for v in rows], np.float64).reshape(len(rows), width)
        ids = asking["query_id"].to_numpy()
        floor = asking["floor"].to_numpy(np.float64)
        found, best = search(points["id"].to_numpy(), table(points["v"]), ids, table(asking["query"]), floor, k)
        real = best > LOWEST
        return pd.DataFrame({
            "query_id": np.repeat(ids, k)[real.ravel()], "vec_id": found[real], "score": best[real].astype(np.int64)
        })

    def searched(asking: DataFrame) -> DataFrame:
        """``asking`` has the shard each query goes to and the score it must reach."""
        pairs = candidates.groupBy("shard", "group").cogroup(asking.groupBy("shard", "group"))
        return pairs.applyInPandas(compare, FOUND)

    first = searched(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(LOWEST)))
    reached = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") == k)
    bounded = queries.join(reached, "query_id", "left").select(
        "query_id", "query", "group", every(shards).alias("shard"), F.coalesce("score", F.lit(LOWEST)).alias("floor")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = searched(bounded).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
