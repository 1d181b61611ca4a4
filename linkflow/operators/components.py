"""Connected components of an edge table by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
neighbour. Trees get flat in a number of rounds logarithmic in the node count, however long the
chains are. A node's smallest neighbour is a pre-aggregated minimum and reaches its edges through a
shuffle join, so no neighbour list is ever gathered. Every round ends in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.runtime import checkpoint


def _hang(edges: DataFrame) -> DataFrame:
    """For edges (u, v): (v, smallest of u and its neighbours), one row per edge, plus the smallest."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("_u"), F.least("u", "low").alias("low"))
    return edges.join(low, F.col("u") == F.col("_u"))


def component_roots(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root): for every node on an edge ``a``-``b``, the smallest node it can reach.

    Loops and nulls carry no link and are ignored; an empty edge table gives an empty result.
    """
    pairs = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs = checkpoint(pairs)
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = checkpoint(large.distinct())
        hung = _hang(large)
        small = hung.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*")
        pairs = checkpoint(small.where("u != v").distinct())
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    tops = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(tops)
