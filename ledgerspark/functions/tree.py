"""Closure of a parent-pointer tree (companies)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import stored


def descendants(nodes: DataFrame) -> DataFrame:
    """All ``(ancestor_id, descendant_id)`` pairs of an ``(id, parent_id)`` table.

    Every node is its own descendant; each pair appears once. Known pairs are
    joined with each other until none is new, so the depth that is covered
    doubles each time and a cycle ends like any other tree.
    """
    ids = nodes.select("id")
    children = nodes.join(ids.withColumnRenamed("id", "parent_id"), "parent_id", "left_semi")
    pairs = stored(ids.select(F.col("id").alias("ancestor_id"), F.col("id").alias("descendant_id")).union(
        children.select("parent_id", "id")).distinct(), "tree")
    size = pairs.count()
    while True:
        longer = pairs.join(pairs.select(F.col("ancestor_id").alias("descendant_id"), F.col("descendant_id").alias("_next")),
                            "descendant_id").select("ancestor_id", F.col("_next").alias("descendant_id")).distinct()
        longer, before = stored(longer, "tree"), size
        size = longer.count()
        if size == before:
            return pairs
        pairs = longer
