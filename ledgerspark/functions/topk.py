"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str,
          salt_col: str, salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    Two rounds: rows are first ranked within ``(keys, hash(salt_col) mod
    salts)`` and only the first ``k`` of each part survive; the survivors (at
    most ``salts x k`` per group) are ranked again per group. ``order`` must be
    a total order within a group, so the result is exact.
    """
    keys = list(keys)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salts)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
