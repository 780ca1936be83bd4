"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.sources.workspace import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least neighbour of u, u itself included."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links(a, b)``; component is the least id reachable.

    Alternates two rewirings of edges towards the least neighbour (large star, small star),
    which reach one star per component in about log(diameter) steps. Every step is an
    aggregate and a join that adaptive execution can split, so a hub with very many links
    never sits in one task. Self links and repeated or reversed links do no harm.
    """
    down = lambda df: df.where("u > v").distinct()
    edges = materialize(down(links.select(F.greatest("a", "b").cast("long").alias("u"),
                                          F.least("a", "b").cast("long").alias("v"))))
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = down(_with_least(both).where("v > u").select(F.col("v").alias("u"),
                                                             F.col("m").alias("v")))
        small = _with_least(large)
        edges = materialize(down(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                                 .union(small.select("u", F.col("m").alias("v")))))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
