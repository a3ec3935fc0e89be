"""Running totals that stay parallel when one key holds most rows.

A plain ``sum().over(partitionBy(key).orderBy(...))`` puts each key in one
task. Here the order is cut into blocks: block totals are computed by a small
aggregate, each block learns the total of all earlier blocks of its key from a
window over that aggregate, and the rows are then summed within their block
only. Every block is a separate window partition, so a hot key spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], blocks: dict[str, Column],
                  order: list[Column], value: str, out: str,
                  seed: Column | None = None) -> DataFrame:
    """Add ``out`` = ``seed`` + cumulative sum of ``value`` per ``keys``.

    ``blocks`` maps new column names to expressions whose lexicographic order
    never contradicts ``order`` (for example the date and ``id div n`` when the
    order is date then id). ``order`` must be a total order within a key.
    """
    block_names = list(blocks)
    b = df
    for name, expr in blocks.items():
        b = b.withColumn(name, expr)
    totals = b.groupBy(*keys, *block_names).agg(F.sum(value).alias("_block_total"))
    before = Window.partitionBy(*keys).orderBy(*block_names).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, *block_names,
        F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_before"))
    cond = [b[k].eqNullSafe(totals[k]) for k in keys + block_names]
    joined = b.join(totals, cond, "inner").select(b["*"], totals["_before"])
    within = Window.partitionBy(*keys, *block_names).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.col("_before") + F.sum(value).over(within)
    if seed is not None:
        total = total + F.coalesce(seed, F.lit(0))
    return joined.withColumn(out, total).drop("_before", *block_names)
