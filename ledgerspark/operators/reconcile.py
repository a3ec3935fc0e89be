"""Reconciliation graph: clusters of matched lines, and oldest-first matching.

A partial reconciliation is an edge between a debit line and a credit line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.components import connected_components
from ledgerspark.functions.running import running_total
from ledgerspark.operators.ageing import residual_lines
from ledgerspark.sources.tables import stored


def reconcile_groups(partials: DataFrame) -> DataFrame:
    """Connected components of the partial-reconciliation graph, each named by its smallest line id."""
    labels = connected_components(partials, "debit_move_id", "credit_move_id").select(
        F.col("node").alias("v"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("v").alias("line_id"), F.col("label").alias("group_id"),
                                              "group_size")


def fifo_match_open_items(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                          block_size: int = 100_000) -> DataFrame:
    """Match each partner's open receivable debits to open credits, oldest first, within a company and account."""
    open_lines = residual_lines(lines, accounts, partials, None, ["receivable"])
    return match_oldest_first(open_lines, ["company_id", "account_id", "partner_id"], block_size).select(
        "debit_move_id", "credit_move_id", "amount")


def reconcile_till_orders(pos_orders: DataFrame, pos_configs: DataFrame, lines: DataFrame, accounts: DataFrame,
                          partials: DataFrame) -> DataFrame:
    """Match the customer's open receivable lines of each till order: its payments, its entry and its invoice.

    ``pos_orders`` holds ``id``, ``config_id`` (the till), ``partner_id`` (the customer) and ``move_ids`` (all entries of
    the order). An entry of several orders counts for the one with the lowest id. Lines of other partners and other
    orders are never matched. Each new match carries the till's branch, which may be null.
    """
    owners = pos_orders.select(F.explode("move_ids").alias("move_id"), F.struct(
        F.col("id").alias("order_id"), F.col("partner_id").alias("customer")).alias("_order")).groupBy("move_id").agg(
        F.min("_order").alias("_order")).select("move_id", "_order.*")
    own = lines.join(owners, "move_id").where(F.col("partner_id") == F.col("customer"))
    open_lines = residual_lines(own, accounts, partials, None, ["receivable"], ["order_id"])
    matches = match_oldest_first(open_lines, ["order_id", "company_id", "account_id"])
    branches = pos_orders.select(F.col("id").alias("order_id"), "config_id").join(
        pos_configs.select(F.col("id").alias("config_id"), "branch_id"), "config_id", "left").drop("config_id")
    return matches.join(branches, "order_id").select("order_id", "branch_id", "debit_move_id", "credit_move_id", "amount")


def match_oldest_first(open_lines: DataFrame, keys: list[str], block_size: int = 100_000) -> DataFrame:
    """New partials between the debits and credits of ``open_lines`` that agree in ``keys``, oldest first.

    Within each key, debit items (positive ``residual``) and credit items (negative, by size) are laid end to end in
    (date, id) order; every debit and credit whose intervals overlap yields a new partial of the overlap.

    The ends of both sides cut the group's axis into pieces. A piece belongs to
    the next debit and the next credit that end at or after it, so there are no
    more pieces than items, whatever their sizes. Pieces are range-partitioned,
    and each task learns from a small table what ends next in later ones.
    """
    items = open_lines.where(F.col("residual") != 0).select(
        "id", *keys, "date", F.when(F.col("residual") > 0, "d").otherwise("c").alias("side"),
        F.abs("residual").alias("size"))
    pos = running_total(items, keys + ["side"],
                        {"_bd": F.col("date"), "_bi": F.floor(F.col("id") / block_size)},
                        [F.col("date"), F.col("id")], "size", "end")
    sides = {"debit": F.when(F.col("side") == "d", F.col("id")), "credit": F.when(F.col("side") == "c", F.col("id"))}
    cuts = pos.groupBy(*keys, "end").agg(*(F.max(own).alias(side) for side, own in sides.items()))
    # Sorting samples its input first, so the cuts are written before and after.
    cuts = stored(stored(cuts, "cuts").repartitionByRange(*keys, "end").withColumn("_block", F.spark_partition_id()), "blocks")

    blocks = cuts.groupBy(*keys, "_block").agg(F.max("end").alias("_last"), *(
        F.min(F.when(F.col(side).isNotNull(), F.struct("end", side)))[side].alias(f"_{side}") for side in sides))
    in_order = Window.partitionBy(*keys).orderBy("_block")
    earlier, later = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select(*keys, "_block", F.max("_last").over(earlier).alias("_before"), *(
        F.first(f"_{side}", True).over(later).alias(f"_later_{side}") for side in sides))

    within = Window.partitionBy(*keys, "_block").orderBy("end")
    onwards = within.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    start = F.coalesce(F.lag("end").over(within), F.col("_before"), F.lit(0))
    pieces = cuts.join(blocks, [*keys, "_block"]).select(
        *keys, *(F.coalesce(F.first(side, True).over(onwards), f"_later_{side}").alias(f"{side}_move_id") for side in sides),
        (F.col("end") - start).cast("decimal(18,2)").alias("amount"))
    return pieces.where("debit_move_id IS NOT NULL AND credit_move_id IS NOT NULL")
