"""Part lists worked out by hand."""

from decimal import Decimal as D

from ledgerspark.operators.manufacturing import resolved_parts, supply_orders

LISTS = "product_id bigint, part_id bigint, quantity decimal(18,4)"
DEMAND = "order_id bigint, branch_id bigint, product_id bigint, quantity decimal(18,4)"


def test_parts_are_added_up_over_all_paths(spark):
    # A table (1) takes a top (2) and four legs (3); a top takes 6 screws (9), a leg 2 screws and half a rod (8).
    lists = spark.createDataFrame([(1, 2, D(1)), (1, 3, D(4)), (2, 9, D(6)), (3, 9, D(2)), (3, 8, D("0.5")), (1, 9, D(1)),
                                   (20, 21, D(1)), (21, 22, D(1)), (22, 21, D(1))], LISTS)
    parts, cyclic = resolved_parts(lists)
    assert {(r.product_id, r.part_id): r.quantity for r in parts.collect() if r.product_id == 1} == {
        (1, 2): 1, (1, 3): 4, (1, 9): 15, (1, 8): 2}
    assert {r.product_id for r in cyclic.collect()} == {20, 21, 22}
    demand = spark.createDataFrame([(100, 7, 1, D(2)), (100, 7, 3, D(1)), (101, None, 9, D(5)), (102, 8, 21, D(1))], DEMAND)
    got = {(r.order_id, r.branch_id, r.product_id): (r.quantity, r.supply) for r in supply_orders(demand, lists).collect()}
    assert got == {(100, 7, 1): (2, "make"), (100, 7, 2): (2, "make"), (100, 7, 3): (9, "make"), (100, 7, 9): (32, "buy"),
                   (100, 7, 8): (D("4.5"), "buy"), (101, None, 9): (5, "buy"), (102, 8, 21): (1, "cyclic")}


def test_without_part_lists_everything_is_bought(spark):
    demand = spark.createDataFrame([(1, 2, 3, D(4))], DEMAND)
    assert [tuple(r) for r in supply_orders(demand, spark.createDataFrame([], LISTS)).collect()] == [(1, 2, 3, 4, "buy")]
