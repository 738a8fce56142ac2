"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

EDGES_PER_PART = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for each node of the edges (a, b): root is the least id of its component.

    Large-star and small-star steps alternate until the edges form stars. Minima
    are combined before the shuffle, so one node may have any number of edges.
    """
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    # The number of edges never grows, so later steps need no more parts than these.
    parts = 1 + edges.count() // EDGES_PER_PART
    edges = edges.coalesce(parts)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct().coalesce(parts).checkpoint())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct().coalesce(parts).checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
                    .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root"))).distinct())
        before = state
