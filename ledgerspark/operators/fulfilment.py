"""Order fulfilment with branches: open quantities, procurement, routing, branch propagation.

Inputs (DataFrames):

* ``orders``: id, kind ('sale' or 'purchase'), state, company_id, branch_id,
  user_id, partner_id, shipping_partner_id, picking_policy, group_id
* ``order_lines``: id, order_id, product_id, product_type ('product', 'consu',
  'service'), quantity, uom_id (the line's unit), product_uom_id (the
  product's unit), propagate_uom
* ``stock_moves``: id, order_line_id, origin_move_id, picking_id, branch_id,
  state, dest_usage ('customer', 'supplier', 'internal'), is_return, quantity, uom_id
* ``uoms``: id, factor (units of this measure per reference unit), rounding
* ``warehouses``: id, branch_id; ``picking_types``: id, code, warehouse_id
* ``branches`` and ``app_users`` as in the ledger; ``partners``: id, supplier_location_id

Quantities are converted between units of measure as ``quantity / from.factor
x to.factor`` and rounded half-up to the target unit's rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import stored


STOCKABLE = ("product", "consu")

def convert_quantity(qty: Column, from_factor: Column, to_factor: Column, rounding: Column) -> Column:
    """Convert a quantity between units and round it half-up to a multiple of ``rounding``."""
    raw = qty.cast("decimal(18,4)") * to_factor.cast("decimal(18,8)") / from_factor.cast("decimal(18,8)")
    steps = F.round(raw / rounding.cast("decimal(18,4)"), 0)
    return (steps * rounding.cast("decimal(18,4)")).cast("decimal(18,4)")


def _moves_in_line_uom(orders: DataFrame, order_lines: DataFrame, stock_moves: DataFrame, uoms: DataFrame) -> DataFrame:
    """Each move for a line of ``orders`` with its quantity converted to the line's unit."""
    order_lines = order_lines.join(orders, "order_id", "left_semi")
    mu = uoms.select(F.col("id").alias("uom_id"), F.col("factor").alias("_mf"))
    lu = uoms.select(F.col("id").alias("_line_uom"), F.col("factor").alias("_lf"), F.col("rounding").alias("_lr"))
    lines = order_lines.select(F.col("id").alias("order_line_id"), F.col("uom_id").alias("_line_uom"))
    m = stock_moves.join(mu, "uom_id", "left").join(lines, "order_line_id").join(lu, "_line_uom", "left")
    return m.withColumn("line_qty", convert_quantity(F.col("quantity"), F.col("_mf"), F.col("_lf"), F.col("_lr")))


def purchase_open_quantity(orders: DataFrame, order_lines: DataFrame, stock_moves: DataFrame,
                           uoms: DataFrame) -> DataFrame:
    """Per confirmed purchase line of a stockable product: ordered minus moved, and the draft move to create.

    Cancelled moves and moves back to the supplier do not count. A positive
    remainder becomes a draft move with the order's branch, in the product's
    unit unless the line asks to keep its own unit.
    """
    po = orders.where((F.col("kind") == "purchase") & F.col("state").isin("purchase", "done")).select(
        F.col("id").alias("order_id"), "branch_id")
    ol = order_lines.where(F.col("product_type").isin(*STOCKABLE)).join(po, "order_id")
    m = _moves_in_line_uom(po, order_lines, stock_moves, uoms).where(
        (F.col("state") != "cancel") & (F.col("dest_usage") != "supplier"))
    moved = m.groupBy("order_line_id").agg(F.sum("line_qty").alias("moved"))
    j = ol.join(moved.withColumnRenamed("order_line_id", "id"), "id", "left")
    remaining = (F.col("quantity") - F.coalesce("moved", F.lit(0))).cast("decimal(18,4)")
    j = j.withColumn("remaining", remaining).where(F.col("remaining") > 0)
    lu = uoms.select(F.col("id").alias("uom_id"), F.col("factor").alias("_lf"))
    pu = uoms.select(F.col("id").alias("product_uom_id"), F.col("factor").alias("_pf"),
                     F.col("rounding").alias("_pr"))
    j = j.join(lu, "uom_id", "left").join(pu, "product_uom_id", "left")
    keep = F.coalesce(F.col("propagate_uom"), F.lit(False))
    move_uom = F.when(keep, F.col("uom_id")).otherwise(F.col("product_uom_id"))
    move_qty = F.when(keep, F.col("remaining")).otherwise(
        convert_quantity(F.col("remaining"), F.col("_lf"), F.col("_pf"), F.col("_pr")))
    return j.select(F.col("id").alias("order_line_id"), "order_id", "product_id", "branch_id",
                    F.col("quantity").alias("ordered"),
                    F.coalesce("moved", F.lit(0)).cast("decimal(18,4)").alias("moved"), "remaining",
                    move_qty.alias("move_quantity"), move_uom.alias("move_uom_id"), F.lit("draft").alias("move_state"))


def sale_procurement_shortfall(orders: DataFrame, order_lines: DataFrame, stock_moves: DataFrame,
                               uoms: DataFrame) -> DataFrame:
    """Per confirmed sale line of a stockable product: ordered minus procured, when positive.

    Procured = non-cancelled moves out to the customer less returns, in the
    line's unit. The shortfall carries the order's branch.
    """
    so = orders.where((F.col("kind") == "sale") & (F.col("state") == "sale")).select(
        F.col("id").alias("order_id"), "branch_id")
    ol = order_lines.where(F.col("product_type").isin(*STOCKABLE)).join(so, "order_id")
    m = _moves_in_line_uom(so, order_lines, stock_moves, uoms).where(F.col("state") != "cancel")
    signed = (F.when(F.col("dest_usage") == "customer", F.col("line_qty"))
              .when(F.coalesce("is_return", F.lit(False)), -F.col("line_qty")))
    procured = m.groupBy("order_line_id").agg(F.sum(signed).alias("procured"))
    j = ol.join(procured.withColumnRenamed("order_line_id", "id"), "id", "left")
    short = (F.col("quantity") - F.coalesce("procured", F.lit(0))).cast("decimal(18,4)")
    return j.withColumn("shortfall", short).where(F.col("shortfall") > 0).select(
        F.col("id").alias("order_line_id"), "order_id", "product_id", "branch_id", F.col("quantity").alias("ordered"),
        F.coalesce("procured", F.lit(0)).cast("decimal(18,4)").alias("procured"), "shortfall")


def route_sale_orders(orders: DataFrame, users: DataFrame, branches: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Sale orders with a branch (default: the user's current one), its first warehouse, terms and tax number."""
    u = users.select(F.col("id").alias("user_id"), F.col("branch_id").alias("_user_branch"))
    first_wh = warehouses.groupBy("branch_id").agg(F.min("id").alias("warehouse_id"))
    b = branches.select(F.col("id").alias("branch_id"), "sale_terms", "gst_no")
    so = orders.where(F.col("kind") == "sale").join(u, "user_id", "left").withColumn(
        "branch_id", F.coalesce("branch_id", "_user_branch"))
    out = so.join(first_wh, "branch_id", "left").join(b, "branch_id", "left")
    return out.select(F.col("id").alias("order_id"), "branch_id", "warehouse_id",
                      F.col("sale_terms").alias("note"), F.col("gst_no").alias("tax_number"))


def route_purchase_orders(orders: DataFrame, branches: DataFrame, warehouses: DataFrame,
                          picking_types: DataFrame, partners: DataFrame):
    """Purchase orders with the branch's first incoming picking type and purchase terms; ``(routed, rejected)``.

    An order whose branch has no incoming picking type, or whose vendor has
    no supplier location, is rejected with the reason.
    """
    incoming = picking_types.where(F.col("code") == "incoming").join(
        warehouses.select(F.col("id").alias("warehouse_id"), "branch_id"), "warehouse_id")
    first = incoming.groupBy("branch_id").agg(F.min("id").alias("picking_type_id"))
    b = branches.select(F.col("id").alias("branch_id"), "purchase_terms")
    vendor = partners.select(F.col("id").alias("partner_id"), "supplier_location_id")
    po = orders.where(F.col("kind") == "purchase").join(first, "branch_id", "left").join(b, "branch_id", "left")
    po = po.join(vendor, "partner_id", "left")
    reason = (F.when(F.col("picking_type_id").isNull(), "no_incoming_picking_type")
              .when(F.col("supplier_location_id").isNull(), "no_vendor_location"))
    po = po.withColumn("reason", reason)
    routed = po.where(F.col("reason").isNull()).select(
        F.col("id").alias("order_id"), "branch_id", "picking_type_id", F.col("purchase_terms").alias("notes"),
        F.col("supplier_location_id").alias("source_location_id"))
    rejected = po.where(F.col("reason").isNotNull()).select(F.col("id").alias("order_id"), "reason")
    return routed, rejected


def procurement_groups(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One procurement group per confirmed sale order with stockable lines.

    Orders without a group get a new one (keyed by the order id); existing
    groups take the order's current shipping partner and picking policy.
    """
    needs = order_lines.where(F.col("product_type").isin(*STOCKABLE)).select("order_id").distinct()
    so = orders.where((F.col("kind") == "sale") & (F.col("state") == "sale")).join(
        needs.withColumnRenamed("order_id", "id"), "id", "left_semi")
    return so.select(F.coalesce("group_id", F.col("id")).alias("group_id"), F.col("id").alias("order_id"),
                     F.coalesce("shipping_partner_id", "partner_id").alias("partner_id"),
                     F.coalesce("picking_policy", F.lit("direct")).alias("move_type"),
                     F.col("group_id").isNull().alias("created"))


def propagate_document_branch(orders: DataFrame, order_lines: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """The branch of every document that follows from a sale order.

    The order's branch goes to its invoice and procurement group, to the
    moves of its lines, then along chained moves (a move pushed from another
    takes its origin's branch) and to their pickings. Every open move looks
    twice as far back in each round, so a chain of any length takes a
    logarithmic number of rounds, each written to the shared checkpoint
    folder. Moves that lead to no order, as in a cycle, get no branch.
    Returns (document, document_id, branch_id).
    """
    so = orders.where(F.col("kind") == "sale").select(F.col("id").alias("order_id"), "branch_id")
    lines = order_lines.select(F.col("id").alias("order_line_id"), "order_id").join(so, "order_id")
    first = stock_moves.select(F.col("id").alias("move_id"), "order_line_id").join(
        lines.select("order_line_id", "branch_id"), "order_line_id").select("move_id", "branch_id")
    chain = stock_moves.where(F.col("origin_move_id").isNotNull()).select(
        F.col("id").alias("move_id"), F.col("origin_move_id").alias("origin"))
    known = stored(first, "branch-moves", compression="zstd")
    waiting = stored(chain.join(known, "move_id", "left_anti"), "waiting-moves", compression="zstd")
    # Looking back along a chain only ever meets moves that some waiting move names as its origin.
    origins = waiting.select(F.col("origin").alias("move_id"))
    sources = stored(known.join(origins, "move_id", "left_semi"), "origin-branches", compression="zstd")
    while True:
        reached = waiting.join(sources.withColumnRenamed("move_id", "origin"), "origin").select("move_id", "branch_id")
        reached = stored(reached, "branch-moves", compression="zstd")
        if reached.isEmpty():
            break
        known, sources = known.unionByName(reached), sources.unionByName(reached)
        further = waiting.select(F.col("move_id").alias("origin"), F.col("origin").alias("_next"))
        waiting = waiting.join(reached, "move_id", "left_anti").join(further, "origin").select(
            "move_id", F.col("_next").alias("origin"))
        waiting = stored(waiting, "waiting-moves", compression="zstd")
    moves = known
    picks = stock_moves.where(F.col("picking_id").isNotNull()).select(F.col("id").alias("move_id"), "picking_id").join(
        moves, "move_id").groupBy("picking_id").agg(F.min("branch_id").alias("branch_id"))
    docs = [
        so.select(F.lit("invoice").alias("document"), F.col("order_id").alias("document_id"), "branch_id"),
        so.select(F.lit("procurement_group").alias("document"), F.col("order_id").alias("document_id"), "branch_id"),
        moves.select(F.lit("stock_move").alias("document"), F.col("move_id").alias("document_id"), "branch_id"),
        picks.select(F.lit("picking").alias("document"), F.col("picking_id").alias("document_id"), "branch_id"),
    ]
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out
