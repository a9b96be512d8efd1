"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.lake import Lake


def connected_components(links: DataFrame, lake: Lake, name: str) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is its smallest node.

    Alternates two steps until every component is a star around its smallest
    node: each node passes that smallest neighbour on first to its larger, then
    to its smaller neighbours.  A node's links are only ever reduced to their
    minimum, so a node with very many links is no single task's burden.  Every
    round is written to the lake, so that a lost executor costs one round.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("low"))

    links = lake.replace(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), f"{name}_links_0")
    state, turn = None, 0
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        turn += 1
        both = links.union(links.select("b", "a"))
        lows = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(smallest(large), "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        links = lake.replace(small.select("col.*").where("a <> b").distinct(), f"{name}_links_{turn}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
