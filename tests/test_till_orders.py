"""Matching of till orders on made-up cases."""

from ledgerspark.operators.reconcile import reconcile_till_orders
from tests.builders import line, partial, table


def test_each_order_is_matched_by_itself(spark):
    accounts = table(spark, "accounts", [dict(id=10, company_id=1, internal_type="receivable"), dict(id=20, company_id=1, internal_type="other")])
    tills = table(spark, "tills", [dict(id=1, branch_id=4), dict(id=2)])
    orders = spark.createDataFrame([(1, 1, 7, [100, 101, 102]), (2, 2, 7, [200, 201, 102]), (3, 1, None, [300]), (4, 1, 8, [])],
                                   "id bigint, config_id bigint, partner_id bigint, move_ids array<bigint>")
    lines = table(spark, "move_lines", [
        line(1, 100, 10, debit=50, partner_id=7), line(1, 100, 10, debit=50, partner_id=7), line(2, 100, 20, credit=50, partner_id=7),
        line(3, 101, 10, credit=20, partner_id=7, date="2021-01-02"), line(4, 101, 10, credit=9, partner_id=8),
        line(5, 102, 10, credit=40, partner_id=7, date="2021-01-03"),  # of orders 1 and 2
        line(6, 200, 10, debit=30, partner_id=7), line(7, 201, 10, credit=30, partner_id=7),
        line(8, 300, 10, debit=5), line(9, 900, 10, credit=99, partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(1, 6, 9, 10, "2021-01-01")])
    got = reconcile_till_orders(orders, tills, lines, accounts, partials).collect()
    assert sorted((r.order_id, r.branch_id, r.debit_move_id, r.credit_move_id, float(r.amount)) for r in got) == [
        (1, 4, 1, 3, 20), (1, 4, 1, 5, 30), (2, None, 6, 7, 20)]
