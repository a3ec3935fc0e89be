"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps: every node hands the smallest
node it can see to its larger neighbours, then to its smaller ones, until each
component is a star around its smallest node. The number of steps grows with
the logarithm of the longest chain, not with its length. Only edges are
shuffled; a node with very many edges is pre-aggregated before its minimum is
taken, and adaptive execution splits it when the minimum is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import stored


def _downwards(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``u`` to its smaller node ``v``."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _downwards(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hooked = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downwards(hooked.union(least.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame, left: str = "u", right: str = "v", on_round=None) -> DataFrame:
    """``(node, component)`` for every node of an edge table; the component is its smallest node.

    Edges with a null end are ignored; self-loops, repeated edges and both
    directions are allowed. A node seen only in self-loops is its own component.
    Every step is written to the shared checkpoint folder, so a lost executor
    costs one step. ``on_round`` is called with each round's number.
    """
    given = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    given = stored(given.distinct(), "graph")
    stars, before, n = stored(_downwards(given), "stars"), None, 0
    while True:
        # The sum of hashes tells two edge sets of equal size apart.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, n = now, n + 1
        if on_round:
            on_round(n)
        stars = stored(_small_star(_large_star(stars)), "stars")
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(stars.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))
