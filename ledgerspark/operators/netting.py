"""Netting what a partner owes a company against what the company owes the same partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.lines import account_flags
from ledgerspark.functions.money import money, zero
from ledgerspark.functions.running import running_total
from ledgerspark.operators.ageing import residual_lines
from ledgerspark.operators.posting import post_entries

_PARTNER = ["company_id", "partner_id"]


def open_partner_items(lines: DataFrame, accounts: DataFrame, partials: DataFrame, as_of) -> DataFrame:
    """Open receivable and payable lines with a partner, with their ``residual``, due date, side and unit."""
    kinds = account_flags(accounts).select("account_id", F.col("_type").alias("side"))
    return residual_lines(lines, accounts, partials, as_of, ["receivable", "payable"], ["operating_unit_id"]).where("residual <> 0").join(
        kinds, "account_id").select(F.col("id").alias("line_id"), *_PARTNER, "account_id", "operating_unit_id", "side",
                                    F.coalesce("date_maturity", "date").alias("due"), "residual")


def net_partner_balances(items: DataFrame, block_size: int = 100_000) -> DataFrame:
    """The lines of ``items`` that are netted, with the amount each gives: the oldest first, up to its whole residual.

    A partner's receivables and payables are netted if both totals are open on their own side, by the smaller one.
    Running totals are computed by blocks, so that one partner may hold any share of the items.
    """
    def total(side: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("residual"))), F.lit(0))

    limits = items.groupBy(*_PARTNER).agg(F.least(total("receivable"), -total("payable")).alias("_limit")).where("_limit > 0")
    sized = items.withColumn("_size", F.when(F.col("side") == "receivable", F.col("residual")).otherwise(-F.col("residual"))).where("_size > 0")
    ends = running_total(sized.join(limits, _PARTNER), [*_PARTNER, "side"],
                         {"_day": F.col("due"), "_block": F.floor(F.col("line_id") / block_size)}, [F.col("due"), F.col("line_id")], "_size", "_end")
    given = money(F.least("_size", F.col("_limit") - F.col("_end") + F.col("_size")))
    return ends.withColumn("netted", given).where("netted > 0").select(
        *_PARTNER, "line_id", "account_id", "operating_unit_id", "side", "residual", "netted")


def netting_entries(netted: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One balanced entry per company and partner, with clearing lines between units; and the entries that can't be posted.

    An entry is named by its lowest netted line. Self-balanced companies need a clearing account for an entry of several units.
    """
    names = netted.groupBy(*_PARTNER).agg(F.min("line_id").alias("move_id"))
    owed = F.col("side") == "receivable"
    lines = netted.join(names, _PARTNER).select(
        F.col("line_id").alias("id"), "move_id", "company_id", "operating_unit_id", "account_id", F.lit("posted").alias("parent_state"),
        F.when(owed, zero()).otherwise(F.col("netted")).alias("debit"), F.when(owed, F.col("netted")).otherwise(zero()).alias("credit"))
    heads = names.select(F.col("move_id").alias("id"), F.lit(None).cast("bigint").alias("operating_unit_id"))
    return post_entries(lines, heads, companies)
