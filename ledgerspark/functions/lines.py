"""Common journal-line predicates and the repeated-row rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


UNIQUE_ROWS = "ledgerspark.unique_rows"


def mark_unique(df: DataFrame, key: str = "id") -> DataFrame:
    """Declare that ``df`` holds no repeated rows, by metadata on its key column.

    The mark travels with the column through filters, projections, joins and
    renames, so ``dedupe`` can skip its shuffle wherever the key is still
    present. Use it for tables published without copies (the clean ledger).
    """
    return df.withMetadata(key, {**df.schema[key].metadata, UNIQUE_ROWS: True})


def dedupe(df: DataFrame) -> DataFrame:
    """Keep one row per journal line.

    Rows that share a line id are exact copies, so a ``distinct`` over the
    projected columns keeps one row per id. Call it after filtering and
    projecting: predicates then still reach the Parquet scan, only the needed
    columns are shuffled, and the hash aggregate removes copies map-side.
    When a column marked by ``mark_unique`` is still projected, the rows are
    already distinct and no shuffle is added.
    """
    if any(f.metadata.get(UNIQUE_ROWS) for f in df.schema.fields):
        return df
    return df.distinct()


def posted() -> Column:
    return F.col("parent_state") == "posted"


def in_list(col: str, values) -> Column:
    """``col IN values``; NULL never matches."""
    return F.col(col).isin(list(values))


def account_flags(accounts: DataFrame) -> DataFrame:
    """Account id with the flags reports test, renamed for joining to lines."""
    return accounts.select(
        F.col("id").alias("account_id"),
        F.col("include_initial_balance").alias("_carry"),
        F.col("internal_type").alias("_type"),
        F.col("internal_group").alias("_group"),
        F.col("code").alias("_code"),
    )
