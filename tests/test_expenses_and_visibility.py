"""Expense units, analytic-account visibility and warehouse-location checks on small tables built here."""

from ledgerspark.operators import access, checks, expenses
from tests.builders import line, table

EXP = "id bigint, sheet_id bigint, company_id bigint, employee_id bigint, operating_unit_id bigint, move_id bigint"
SHEET = "id bigint, company_id bigint, operating_unit_id bigint"


def test_sheet_units(spark):
    e = spark.createDataFrame([(1, 10, 1, 5, 1, None), (2, 10, 1, 5, 1, None),     # same unit: taken
                               (3, 20, 1, 5, 1, None), (4, 20, 1, 5, 2, None),     # mixed: rejected
                               (5, 30, 1, 5, None, None),                          # missing: rejected
                               (6, 40, 1, 5, 1, None), (7, 40, 1, 5, 2, None)], EXP)  # sheet unit wins
    s = spark.createDataFrame([(10, 1, None), (20, 1, None), (30, 1, None), (40, 1, 3)], SHEET)
    sheets, exps = expenses.expense_sheet_units(e, s)
    assert sorted((r["sheet_id"], r["operating_unit_id"], r["status"], r["reason"]) for r in sheets.collect()) == [
        (10, 1, "ok", None), (20, None, "rejected", "mixed_units"), (30, None, "rejected", "missing_unit"),
        (40, 3, "ok", None)]
    assert sorted((r["id"], r["operating_unit_id"]) for r in exps.collect()) == [
        (1, 1), (2, 1), (3, 1), (4, 2), (5, None), (6, 3), (7, 3)]


def test_every_journal_line_of_an_expense_is_stamped(spark):
    e = spark.createDataFrame([(1, 10, 1, 5, 4, 100)], EXP)
    lines = table(spark, "move_lines", [line(i, 100, 10, debit=1) for i in range(1, 5)] + [line(9, 101, 10, debit=1)])
    out = expenses.expense_journal_lines(e, lines)
    assert sorted((r["id"], r["operating_unit_id"]) for r in out.collect()) == [(1, 4), (2, 4), (3, 4), (4, 4)]


def test_visible_analytic_accounts(spark):
    acc = spark.createDataFrame([(1, 1, []), (2, 1, [2]), (3, 1, [7]), (4, 2, [])],
                                "id bigint, company_id bigint, operating_unit_ids array<bigint>")
    users = table(spark, "app_users", [dict(id=1, login="u", name="u", company_id=1, branch_ids=[],
                                            operating_unit_ids=[2, 3], is_unit_manager=False,
                                            is_branch_manager=False, active=True)])
    assert sorted(r["id"] for r in access.visible_analytic_accounts(acc, users, 1).collect()) == [1, 2]


def test_location_branch_check(spark):
    wh = spark.createDataFrame([(1, 1, 11, 12, 13), (2, 2, 21, 22, 23)],
                               "id bigint, branch_id bigint, input_location_id bigint, stock_location_id bigint, "
                               "output_location_id bigint")
    loc = spark.createDataFrame([(11, 1), (12, 1), (13, 1), (21, 2), (22, None), (23, 2)], "id bigint, branch_id bigint")
    tills = spark.createDataFrame([(7, 1, 12), (8, 2, 12)], "id bigint, branch_id bigint, stock_location_id bigint")
    out = checks.check_location_branch(wh, loc, tills)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("till_location_branch", "tills", 8), ("warehouse_location_branch", "warehouses", 2)]


def test_till_branch_reaches_every_document(spark):
    from ledgerspark.operators.pos import pos_branch
    tills = spark.createDataFrame([(1, 5), (2, None)], "id bigint, branch_id bigint")
    orders = spark.createDataFrame([(10, 1, 100, [1000], 7000), (11, 2, 200, [1001], None)],
                                   "id bigint, config_id bigint, session_id bigint, move_ids array<bigint>, picking_id bigint")
    lines = table(spark, "move_lines", [line(1, 1000, 10, debit=1, branch_id=9), line(2, 1000, 10, credit=1),
                                        line(3, 1001, 10, debit=1, branch_id=9)])
    stock_moves = spark.createDataFrame([(70, 7000), (71, 7001)], "id bigint, picking_id bigint")
    got = sorted((r["document"], r["document_id"], r["branch_id"]) for r in pos_branch(orders, tills, lines, stock_moves).collect())
    assert ("stock_move", 70, 5) in got and ("stock_move", 71, None) not in got
    assert ("line", 1, 5) in got and ("line", 2, 5) in got and ("line", 3, None) in got
    assert ("picking", 7000, 5) in got and ("session", 200, None) in got and ("entry", 1000, 5) in got
