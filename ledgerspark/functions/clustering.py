"""Ordering rows along a space-filling path, so that file statistics prune reads on any of several columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16


def along_path(df: DataFrame, group: str, columns: dict[str, Column], name: str) -> DataFrame:
    """Add ``name``, the place of each row on a path through the space of ``columns`` within its ``group``.

    Each column is cut at its quantiles in the group into 16 parts of about equal size. The path winds through blocks of
    four parts a column, turning back at each edge, so that it only steps to adjacent blocks; within a block it
    winds through the parts in the same way. Any stretch of it is thus narrow in most columns. Nulls come first.
    ``columns`` maps names for the quantiles, which ``df`` must not have, to expressions. The quantiles, one row per group, are
    broadcast: joined by a shuffle, all rows of a group would go to one task.
    """
    shares = [i / PARTS for i in range(1, PARTS)]
    cuts = df.groupBy(F.col(group).alias("_group")).agg(*(F.percentile_approx(c, shares).alias(n) for n, c in columns.items()))

    def part(cut: str, column: Column) -> Column:
        below = F.size(F.filter(F.col(cut), lambda quantile: quantile <= column))
        return F.greatest(F.coalesce(below, F.lit(0)), F.lit(0))

    parts = {n: f"{n}_part" for n in columns}
    placed = df.join(F.broadcast(cuts), F.col(group).eqNullSafe(F.col("_group")), "left").withColumns(
        {parts[n]: part(n, c) for n, c in columns.items()})

    def winding(steps: list[Column]) -> Column:
        place = F.lit(0)
        for step in steps:
            place = place * 4 + F.when(place % 2 == 1, 3 - step).otherwise(step)
        return place

    blocks = winding([F.shiftright(p, 2) for p in parts.values()])
    within = winding([F.col(p).bitwiseAND(3) for p in parts.values()])
    return placed.withColumn(name, blocks * 4 ** len(parts) + within).drop("_group", *columns, *parts.values())
