"""Point of sale: tills stamp their branch on sessions, orders, pickings, stock moves, entries and journal lines.

Inputs: ``pos_configs`` (id, branch_id), ``pos_orders`` (id, config_id,
session_id, move_ids: the entries of the order, picking_id), ``stock_moves``
(id, picking_id) and the ledger's journal lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.lines import dedupe


def pos_branch(pos_orders: DataFrame, pos_configs: DataFrame, lines: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """(document, document_id, branch_id) for every session, order, picking, stock move, entry and line of a till.

    The till's branch, NULL included, overwrites whatever the documents carried.
    """
    tills = pos_configs.select(F.col("id").alias("config_id"), "branch_id")
    orders = pos_orders.join(tills, "config_id", "left")
    sessions = orders.select("session_id", "branch_id").distinct()
    entries = orders.select(F.explode("move_ids").alias("move_id"), "branch_id")
    ln = dedupe(lines.select("id", "move_id")).join(entries, "move_id")
    picked = stock_moves.select("id", "picking_id").join(orders.select("picking_id", "branch_id").distinct(), "picking_id")
    parts = [
        sessions.select(F.lit("session").alias("document"), F.col("session_id").alias("document_id"), "branch_id"),
        orders.select(F.lit("order").alias("document"), F.col("id").alias("document_id"), "branch_id"),
        orders.where(F.col("picking_id").isNotNull()).select(F.lit("picking").alias("document"),
                                                            F.col("picking_id").alias("document_id"), "branch_id"),
        picked.select(F.lit("stock_move").alias("document"), F.col("id").alias("document_id"), "branch_id"),
        entries.select(F.lit("entry").alias("document"), F.col("move_id").alias("document_id"), "branch_id"),
        ln.select(F.lit("line").alias("document"), F.col("id").alias("document_id"), "branch_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
