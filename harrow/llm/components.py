"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.sources.scratch import scratch_path


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours to its smallest one; links run from a to b < a."""
    sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = sides.join(least, "a")
    if large:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round shortens every path; the rounds end when the links no longer
    change, after a few even for long chains.  Each round is written to the
    checkpoint folder, so a lost executor does not start the job anew.
    """
    spark = links.sparkSession
    current, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), None
    while True:
        path = scratch_path(spark, "links")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _star(_star(current, large=True), large=False)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
