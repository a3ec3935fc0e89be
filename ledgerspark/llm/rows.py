"""Working on whole rows whose columns may have any names, and whose ids may be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_prefix(docs: DataFrame) -> str:
    """A prefix that no column of ``docs`` begins with, for columns added on the way."""
    prefix = "_"
    while any(name.startswith(prefix) for name in docs.columns):
        prefix += "_"
    return prefix


def row_key() -> Column:
    """A number for each row: even ones stand for a ``doc_id``, odd ones for the text of a row without one."""
    by_id = F.shiftleft(F.col("doc_id").cast("bigint"), 1)
    return F.coalesce(by_id, F.shiftleft(F.xxhash64("text"), 1).bitwiseOR(F.lit(1).cast("bigint")))


def rows_without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not among the ``doc_id`` of ``keys``; columns as given."""
    key = f"{free_prefix(docs)}key"
    dropped = keys.select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(dropped, key, "left_anti").select(docs.columns)
