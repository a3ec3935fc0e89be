"""Order-fulfilment operators on small orders built here."""

import pathlib
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.operators import fulfilment
from tests.builders import table

ORDER = "id bigint, kind string, state string, company_id bigint, branch_id bigint, user_id bigint, " \
        "partner_id bigint, shipping_partner_id bigint, picking_policy string, group_id bigint"
LINE = "id bigint, order_id bigint, product_id bigint, product_type string, quantity decimal(18,4), " \
       "uom_id bigint, product_uom_id bigint, propagate_uom boolean"
MOVE = "id bigint, order_line_id bigint, origin_move_id bigint, picking_id bigint, branch_id bigint, state string, " \
       "dest_usage string, is_return boolean, quantity decimal(18,4), uom_id bigint"
UOM = "id bigint, factor decimal(18,8), rounding decimal(18,4)"


def _uoms(spark):
    return spark.createDataFrame([(1, D("1"), D("0.01")), (2, D("0.08333333"), D("0.01"))], UOM)


def test_purchase_open_quantity_ignores_cancelled_and_returns(spark):
    orders = spark.createDataFrame([(1, "purchase", "purchase", 1, 3, 1, 9, 9, "direct", None)], ORDER)
    lines = spark.createDataFrame([(11, 1, 5, "product", D("10"), 1, 1, False),
                                   (12, 1, 6, "service", D("4"), 1, 1, False)], LINE)
    moves = spark.createDataFrame([(1, 11, None, None, None, "done", "internal", False, D("4"), 1),
                                   (2, 11, None, None, None, "cancel", "internal", False, D("3"), 1),
                                   (3, 11, None, None, None, "done", "supplier", False, D("2"), 1)], MOVE)
    out = fulfilment.purchase_open_quantity(orders, lines, moves, _uoms(spark)).collect()
    assert [(r["order_line_id"], r["remaining"], r["branch_id"], r["move_state"]) for r in out] == [
        (11, D("6.0000"), 3, "draft")]


def test_units_of_measure_convert_and_round(spark):
    orders = spark.createDataFrame([(1, "purchase", "purchase", 1, 3, 1, 9, 9, "direct", None)], ORDER)
    # 2 dozen ordered, 12 units received: 1 dozen open, i.e. 12 units to move.
    lines = spark.createDataFrame([(11, 1, 5, "product", D("2"), 2, 1, False)], LINE)
    moves = spark.createDataFrame([(1, 11, None, None, None, "done", "internal", False, D("12"), 1)], MOVE)
    out = fulfilment.purchase_open_quantity(orders, lines, moves, _uoms(spark)).collect()
    assert [(r["remaining"], r["move_quantity"], r["move_uom_id"]) for r in out] == [(D("1.0000"), D("12.0000"), 1)]


def test_sale_shortfall_counts_returns(spark):
    orders = spark.createDataFrame([(1, "sale", "sale", 1, 4, 1, 9, 9, "direct", None)], ORDER)
    lines = spark.createDataFrame([(11, 1, 5, "consu", D("10"), 1, 1, False)], LINE)
    moves = spark.createDataFrame([(1, 11, None, None, None, "done", "customer", False, D("8"), 1),
                                   (2, 11, None, None, None, "done", "internal", True, D("1"), 1)], MOVE)
    out = fulfilment.sale_procurement_shortfall(orders, lines, moves, _uoms(spark)).collect()
    assert [(r["procured"], r["shortfall"], r["branch_id"]) for r in out] == [(D("7.0000"), D("3.0000"), 4)]


def test_only_moves_of_the_wanted_orders_are_converted(spark):
    orders = spark.createDataFrame([(1, "purchase", "purchase", 1, 3, 1, 9, 9, "direct", None),
                                    (2, "sale", "sale", 1, 3, 1, 9, 9, "direct", None)], ORDER)
    lines = spark.createDataFrame([(order * 10 + 1, order, 5, "product", D("10"), 1, 1, False) for order in (1, 2)], LINE)
    moves = spark.createDataFrame([(order, order * 10 + 1, None, None, None, "done", "internal", False, D("4"), 1)
                                   for order in (1, 2)], MOVE)
    wanted = orders.where("kind = 'purchase'").select(F.col("id").alias("order_id"))
    converted = fulfilment._moves_in_line_uom(wanted, lines, moves, _uoms(spark)).collect()
    assert [(r["order_line_id"], r["line_qty"]) for r in converted] == [(11, D("4.0000"))]


def test_branch_follows_pushed_moves(spark):
    orders = spark.createDataFrame([(1, "sale", "sale", 1, 4, 1, 9, 9, "direct", None)], ORDER)
    lines = spark.createDataFrame([(11, 1, 5, "product", D("1"), 1, 1, False)], LINE)
    moves = spark.createDataFrame([(1, 11, None, 100, None, "done", "customer", False, D("1"), 1),
                                   (2, None, 1, 101, None, "done", "customer", False, D("1"), 1),
                                   (3, None, 2, 101, None, "done", "customer", False, D("1"), 1),
                                   (4, None, 99, 102, None, "done", "customer", False, D("1"), 1)], MOVE)
    out = {(r["document"], r["document_id"]): r["branch_id"]
           for r in fulfilment.propagate_document_branch(orders, lines, moves).collect()}
    assert out[("stock_move", 3)] == 4 and out[("picking", 101)] == 4
    assert ("stock_move", 4) not in out and out[("invoice", 1)] == 4


def test_branch_follows_a_long_chain_and_leaves_a_cycle(spark):
    orders = spark.createDataFrame([(1, "sale", "sale", 1, 4, 1, 9, 9, "direct", None)], ORDER)
    lines = spark.createDataFrame([(11, 1, 5, "product", D("1"), 1, 1, False)], LINE)
    links = [(1, 11, None)] + [(i, None, i - 1) for i in range(2, 42)] + [(50, None, 51), (51, None, 50), (52, None, 51)]
    moves = spark.createDataFrame([(*link, None, None, "done", "customer", False, D("1"), 1) for link in links], MOVE)
    out = fulfilment.propagate_document_branch(orders, lines, moves).where("document = 'stock_move'").collect()
    assert sorted((r["document_id"], r["branch_id"]) for r in out) == [(i, 4) for i in range(1, 42)]


def test_chains_are_followed_over_the_branches_of_their_origins_alone(spark):
    orders = spark.createDataFrame([(1, "sale", "sale", 1, 4, 1, 9, 9, "direct", None)], ORDER)
    lines = spark.createDataFrame([(11, 1, 5, "product", D("1"), 1, 1, False)], LINE)
    links = [(i, 11, None) for i in range(1, 21)] + [(21, None, 7), (22, None, 21)]
    moves = spark.createDataFrame([(*link, None, None, "done", "customer", False, D("1"), 1) for link in links], MOVE)
    tables = pathlib.Path(spark.conf.get("spark.checkpoint.dir")) / "tables"
    before = set(tables.glob("origin-branches-*"))
    out = fulfilment.propagate_document_branch(orders, lines, moves).where("document = 'stock_move'").collect()
    assert sorted(r["document_id"] for r in out) == list(range(1, 23))
    looked_up, = set(tables.glob("origin-branches-*")) - before
    assert [tuple(r) for r in spark.read.parquet(str(looked_up)).collect()] == [(7, 4)]


def test_routing_and_rejects(spark):
    orders = spark.createDataFrame([(1, "sale", "sale", 1, None, 1, 9, 9, "direct", None),
                                    (2, "purchase", "purchase", 1, 3, 1, 9, 9, "direct", None),
                                    (3, "purchase", "purchase", 1, 5, 1, 8, 8, "direct", None)], ORDER)
    users = table(spark, "app_users", [dict(id=1, login="u", name="u", company_id=1, branch_id=3, branch_ids=[3],
                                            operating_unit_ids=[], is_unit_manager=False, is_branch_manager=False,
                                            active=True)])
    branches = table(spark, "branches", [dict(id=3, name="B3", company_id=1, sale_terms="30 days", gst_no="TX"),
                                         dict(id=5, name="B5", company_id=1)])
    wh = spark.createDataFrame([(32, 3), (31, 3), (51, 5)], "id bigint, branch_id bigint")
    pt = spark.createDataFrame([(311, "incoming", 31), (511, "outgoing", 51)], "id bigint, code string, warehouse_id bigint")
    partners = spark.createDataFrame([(9, 5009), (8, None)], "id bigint, supplier_location_id bigint")
    so = fulfilment.route_sale_orders(orders, users, branches, wh).collect()
    assert [(r["order_id"], r["branch_id"], r["warehouse_id"], r["note"]) for r in so] == [(1, 3, 31, "30 days")]
    routed, rejected = fulfilment.route_purchase_orders(orders, branches, wh, pt, partners)
    assert [(r["order_id"], r["picking_type_id"]) for r in routed.collect()] == [(2, 311)]
    assert [(r["order_id"], r["reason"]) for r in rejected.collect()] == [(3, "no_incoming_picking_type")]
