"""Connected components of a graph too large for one machine, by alternating stars.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does so for the smaller neighbours. Alternating
them leaves one star around the smallest node of each component, after a number
of steps that grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.llm.order import stored


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = around.groupBy(F.col("u").alias("at")).agg(F.least(F.min("v"), F.min("u")).alias("m"))
    return around.where("v > u").join(least, F.col("u") == F.col("at")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("m"))
    moved = edges.join(least, F.col("hi") == F.col("at")).where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("at", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for all nodes but those smallest ones.

    ``edges`` has two columns of integers; direction, repeats and loops don't matter.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if mark == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = mark
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "component-edges")
