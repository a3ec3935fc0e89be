"""Invoice cuts, statements in the caller's layout, closing and revaluation, on hand-worked cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import invoice_cube, period_end
from ledgerspark.operators.statement_layout import StatementLine, laid_out_statement
from tests.builders import line, partial, table

ACCOUNTS = [dict(id=10, code="101000", company_id=1, internal_type="receivable", internal_group="asset", include_initial_balance=True),
            dict(id=20, code="400000", company_id=1, internal_type="other", internal_group="income", include_initial_balance=False),
            dict(id=30, code="500000", company_id=1, internal_type="other", internal_group="expense", include_initial_balance=False),
            dict(id=31, code="620000", company_id=1, internal_type="other", internal_group="expense", include_initial_balance=False),
            dict(id=40, code="310000", company_id=1, internal_type="other", internal_group="equity", include_initial_balance=True),
            dict(id=50, code="470000", company_id=1, internal_type="other", internal_group="income", include_initial_balance=False)]


def rows(df, *columns):
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in (r[c] for c in columns)) for r in df.collect()}


def test_four_levels_with_a_subtracted_branch(spark):
    lines = table(spark, "move_lines", [
        line(1, 1, 20, credit=100, date="2022-03-01"), line(2, 1, 30, debit=30, date="2022-03-01"),
        line(3, 1, 31, debit=25, date="2022-04-01"), line(4, 2, 20, credit=7, date="2021-05-01"),
        line(4, 2, 20, credit=7, date="2021-05-01"), line(5, 2, 10, debit=9, date="2021-05-01")])
    layout = [StatementLine("profit"), StatementLine("margin", "profit"), StatementLine("costs", "profit", weight=-1),
              StatementLine("sales", "margin", "code = '400000'", -1, True), StatementLine("goods", "costs"),
              StatementLine("bought", "goods", "code = '500000'", 1, True),
              StatementLine("wages", "costs", F.col("code") == "620000", 1, True),
              StatementLine("note", "profit", "code = '101000'", weight=0)]
    out = laid_out_statement(lines, table(spark, "accounts", ACCOUNTS), layout, "2022-12-31", "2021-12-31")
    assert rows(out, "line", "level", "balance", "comparison_balance") == {
        ("profit", 0, 45, 7), ("margin", 1, 100, 7), ("costs", 1, 55, 0), ("sales", 2, 100, 7), ("goods", 2, 30, 0),
        ("bought", 3, 30, 0), ("wages", 2, 25, 0), ("note", 1, 9, 9)}


@pytest.mark.parametrize("layout, fault", [
    ([StatementLine("a", "b"), StatementLine("b", "a", "true")], "cycle"),
    ([StatementLine("c", "a"), StatementLine("a", "b"), StatementLine("b", "a")], "cycle"),
    ([StatementLine("a", "x", "true")], "unknown parent"), ([StatementLine("a"), StatementLine("a")], "twice")])
def test_faulty_layouts_are_refused(spark, layout, fault):
    with pytest.raises(ValueError, match=fault):
        laid_out_statement(table(spark, "move_lines", []), table(spark, "accounts", []), layout, "2022-12-31", "2021-12-31")


def test_cuts_come_from_the_cells_and_null_is_a_value(spark):
    moves = table(spark, "moves", [
        dict(id=1, move_type="out_invoice", state="posted", partner_id=5, user_id=1, invoice_date_due="2022-02-20"),
        dict(id=2, move_type="out_refund", state="draft", partner_id=6),
        dict(id=3, move_type="entry", state="posted"), dict(id=4, move_type="in_invoice", state="cancel")])
    lines = table(spark, "move_lines", [
        line(1, 1, 20, credit=10, quantity=2), line(1, 1, 20, credit=10, quantity=2), line(2, 1, 10, debit=10),
        line(3, 1, 20, credit=1, tax_line_id=9), line(4, 2, 20, debit=4), line(5, 3, 20, credit=50), line(6, 4, 20, debit=50)])
    cells = invoice_cube.invoice_cells(lines, moves, table(spark, "accounts", ACCOUNTS))
    cuts = invoice_cube.invoice_cuts(cells, [["partner_id", "user_id"], ["due_month"], [], ["user_id", "partner_id"]])
    assert rows(cuts.withColumn("due", F.col("due_month").cast("string")), "cut", "user_id", "partner_id", "due", "line_count",
                "quantity", "amount") == {
        ("user_id+partner_id", 1, 5, None, 1, 2, 10), ("user_id+partner_id", None, 6, None, 1, 0, -4),
        ("due_month", None, None, "2022-02-01", 1, 2, 10), ("due_month", None, None, None, 1, 0, -4), ("", None, None, None, 2, 2, 6)}
    assert cuts.count() == 5
    assert rows(invoice_cube.invoice_cuts(cells, [[]], states=["draft"]), "amount") == {(-4,)}
    assert invoice_cube.invoice_cuts(cells, partner_ids=[]).count() == 0
    with pytest.raises(ValueError, match="unknown dimension"):
        invoice_cube.invoice_cuts(cells, [["colour"]])


def test_a_closed_year_has_nothing_left_to_close(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    given = [line(1, 1, 20, credit=100), line(2, 1, 30, debit=60, branch_id=3), line(3, 1, 10, debit=40), line(4, 1, 31, debit=5),
             line(5, 2, 20, credit=9, date="2022-01-01"), line(6, 3, 20, credit=8, company_id=2)]
    lines = table(spark, "move_lines", given)
    closing = period_end.closing_lines(period_end.results_to_close(lines, accounts, 2021), accounts, "310000")
    assert rows(closing, "branch_id", "account_id", "is_result", "debit", "credit") == {
        (None, 20, False, 100, 0), (None, 31, False, 0, 5), (None, 40, True, 0, 95), (3, 30, False, 0, 60), (3, 40, True, 60, 0)}
    booked = [line(100 + i, 9, r.account_id, r.debit, r.credit, "2021-12-31", branch_id=r.branch_id)
              for i, r in enumerate(closing.collect())]
    again = period_end.results_to_close(table(spark, "move_lines", given + booked), accounts, 2021)
    assert rows(again, "company_id") == {(2,)}  # which has no retained-earnings account


def test_open_foreign_items_at_the_closing_rate(spark):
    foreign = dict(currency_id=2, company_currency_id=1)
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=100, amount_currency=200, **foreign), line(2, 2, 10, credit=25, amount_currency=-50, **foreign),
        line(3, 3, 10, debit=10, amount_currency=20, **foreign), line(4, 4, 10, debit=70),
        line(5, 5, 10, debit=8, amount_currency=16, **foreign)])
    partials = table(spark, "partial_reconciles", [
        partial(1, 1, 2, 25, "2021-02-01", debit_amount_currency=50, credit_amount_currency=50, debit_currency_id=2, credit_currency_id=2),
        partial(2, 3, 4, 1, "2021-02-01"),  # in another currency than line 3
        partial(3, 5, 2, 8, "2022-02-01", debit_currency_id=2, credit_currency_id=2)])  # later
    rates = table(spark, "currency_rates", [dict(id=1, name="2021-01-01", currency_id=2, company_id=1, rate=4),
                                            dict(id=2, name="2022-01-01", currency_id=2, company_id=1, rate=1)])
    accounts = table(spark, "accounts", ACCOUNTS)
    balances = period_end.foreign_balances(lines, accounts, partials, rates, "2021-12-31")
    assert rows(balances, "account_id", "open_currency", "booked", "revalued", "difference") == {(10, 166, 83, 41.5, -41.5)}
    entries = period_end.revaluation_entries(balances, accounts, "470000", "470000")
    assert rows(entries, "account_id", "debit", "credit") == {(10, 0, 41.5), (50, 41.5, 0)}
