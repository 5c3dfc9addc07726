"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (``a``, ``b``; any direction).

    Returns ``node`` and ``component``; nodes without an edge, and nulls, do not appear. Each
    step attaches neighbours to a smaller node, so the number of steps grows with the logarithm
    of the longest path and no step collects a component in one place.
    """
    # An edge is kept as (high, low).
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct(), "edges")
    state = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "edges")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach the larger neighbours of every node to its smallest neighbour or itself."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(least, "high").where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionByName(least.select("high", F.col("m").alias("low"))).distinct()
