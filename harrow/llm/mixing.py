"""Mixing sources to target weights, with repeats of small sources, into shuffled shards.

Documents are hashed into blocks within their source.  Only the blocks' sizes
reach the Spark driver, at most ``BLOCKS`` per source, and sources are few by
nature: each is given a weight.  There, every source's target is turned into
block draws, and a tree of multivariate hypergeometric draws splits the
sources' draws among the output shards: each node halves its shards and draws
at random how many of every source go left, so each shard gets a random mix
whose totals are exact.  Each shard then takes its own run of a source's
permuted draws, and rows are shuffled inside the shard only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 1024  # per source
SHARD_SIZE = 1 << 22  # size of an output shard
MAX_REPEATS = 3


@dataclass
class Mixture:
    rows: DataFrame  # the documents' columns, with ``shard`` and ``repeat``
    sources: DataFrame  # source, source_size, target


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the total size by weight, with no source above ``most`` times its own size.

    What exceeds a source's limit is shared again among the others by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def block_repeats(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often each block is drawn so that the draws' total size comes near ``target``.

    Every block is drawn as often as the whole source fits into the target;
    then blocks in random order are added while they fit.
    """
    whole = int(target // sizes.sum()) if sizes.sum() else 0
    repeats, left = np.full(len(sizes), whole), target - whole * int(sizes.sum())
    for i in rng.permutation(len(sizes)):
        if 0 < sizes[i] <= left:
            repeats[i] += 1
            left -= sizes[i]
    smallest = min((i for i in range(len(sizes)) if repeats[i] == whole and sizes[i]), key=sizes.__getitem__, default=-1)
    if smallest >= 0 and sizes[smallest] < 2 * left:  # one more comes nearer
        repeats[smallest] += 1
    return repeats


def split_quotas(draws: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """A (shards, sources) table of draws whose columns sum to ``draws``."""
    if shards == 1:
        return draws[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(draws, int(draws.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(draws - taken, shards - left, rng)])


def mix_sources(
    docs: DataFrame,
    size: str,
    weights: Sequence[float] = (1, 2, 3),
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> Mixture:
    """Draw documents so that the sources' total sizes follow ``weights``.

    ``weights`` belong to the sources in code-point order, NULL last, and
    repeat when there are more sources.  Each source's target is its share of
    the size of all documents, at most ``MAX_REPEATS`` times its own size; no
    document is drawn more often than that.  Documents of size 0 or NULL follow
    their block.  The same input gives the same mix.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64(F.col(key), F.col(size), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    held = (
        docs.groupBy(F.col(source).alias("source"), block.alias("block"))
        .agg(F.coalesce(F.sum(size), F.lit(0)).alias("size"))
        .toArrow()
        .sort_by([("source", "ascending"), ("block", "ascending")])
        .to_pydict()
    )
    names = sorted(set(held["source"]), key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    owner = np.array([number[s] for s in held["source"]], np.int64)
    blocks, sizes = np.array(held["block"], np.int64), np.array(held["size"], np.int64)
    totals = [int(sizes[owner == i].sum()) for i in range(len(names))]
    targets = source_targets(totals, [weights[i % len(weights)] for i in range(len(names))])

    rng = np.random.default_rng(seed)
    draws = []  # per source: (block, repeat) in random order
    for i in range(len(names)):
        mine = owner == i
        repeats = block_repeats(sizes[mine], targets[i], rng)
        pairs = np.column_stack([np.repeat(blocks[mine], repeats), np.concatenate([np.arange(n) for n in repeats])])
        draws.append(rng.permutation(pairs))
    counts = np.array([len(d) for d in draws], np.int64)
    shards = max(1, math.ceil(sum(targets) / SHARD_SIZE))
    quotas = split_quotas(counts, shards, rng) if names else np.empty((1, 0), np.int64)
    plan = {"source": [], "block": [], "repeat": [], "shard": []}
    for i, name in enumerate(names):
        plan["source"] += [name] * len(draws[i])
        plan["block"] += draws[i][:, 0].tolist()
        plan["repeat"] += draws[i][:, 1].tolist()
        plan["shard"] += np.repeat(np.arange(shards), quotas[:, i]).tolist()
    types = {"source": pa.string(), "block": pa.int32(), "repeat": pa.int32(), "shard": pa.int32()}
    chosen = spark.createDataFrame(pa.table({f"_{k}": pa.array(v, types[k]) for k, v in plan.items()}))
    # At most BLOCKS * MAX_REPEATS small rows per source, as many as the driver has just held.
    rows = (
        docs.join(F.broadcast(chosen), F.col(source).eqNullSafe(F.col("_source")) & (block == F.col("_block")))
        .repartition(shards, "_shard")
        .sortWithinPartitions("_shard", F.xxhash64(F.col(key), F.col(size), F.col("_repeat"), F.lit(seed)))
        .withColumns({"shard": F.col("_shard"), "repeat": F.col("_repeat")})
        .drop("_source", "_block", "_repeat", "_shard")
    )
    report = {"source": pa.array(names, pa.string()), "source_size": pa.array(totals, pa.int64())}
    return Mixture(rows, spark.createDataFrame(pa.table(report | {"target": pa.array(targets, pa.float64())})))
