"""As-of join: the latest right-hand row on or before each left-hand date."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_date: str,
               right_date: str, values: Sequence[str], prefix: str) -> DataFrame:
    """Add ``prefix + value`` from the latest ``right`` row with ``right_date <= left_date``.

    ``right`` must hold at most one row per key and date. Its rows become
    validity intervals ``[date, next date)``; bounded intervals are expanded
    into the years they touch, so the join is an equi-join on the keys and the
    year followed by a range test (a line meets one or two candidates). The
    open last interval of each key is joined on the keys alone. Left rows with
    no earlier right row get NULL.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(right_date)
    iv = right.select(*keys, F.col(right_date).alias("_from"),
                      F.lead(right_date).over(w).alias("_to"),
                      *[F.col(v).alias(prefix + v) for v in values])
    bounded = iv.where(F.col("_to").isNotNull()).withColumn(
        "_year", F.explode(F.sequence(F.year("_from"), F.year(F.date_sub("_to", 1)))))
    last = iv.where(F.col("_to").isNull()).drop("_to")
    l = left.withColumn("_year_l", F.year(left_date))
    d = F.col(left_date)
    cond_b = [l[k] == bounded[k] for k in keys]
    cond_b += [l["_year_l"] == bounded["_year"], d >= bounded["_from"], d < bounded["_to"]]
    j = l.join(bounded, cond_b, "left").select(l["*"], *[bounded[prefix + v] for v in values])
    bl = last.select(*[F.col(k).alias("_k_" + k) for k in keys], F.col("_from").alias("_last_from"),
                     *[F.col(prefix + v).alias("_last_" + v) for v in values])
    cond_l = [j[k] == bl["_k_" + k] for k in keys] + [d >= bl["_last_from"]]
    j = j.join(bl, cond_l, "left")
    out = j
    for v in values:
        out = out.withColumn(prefix + v, F.coalesce(F.col(prefix + v), F.col("_last_" + v)))
    return out.drop("_year_l", "_last_from", *["_k_" + k for k in keys], *["_last_" + v for v in values])
