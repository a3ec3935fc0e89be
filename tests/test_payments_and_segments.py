"""Payments across units, budgets per unit and reports per segment, worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import budget, payments
from ledgerspark.operators.partners import partner_ledger_report
from ledgerspark.operators.segment_report import reporting_lines, reporting_matches, segment_ageing, segment_trial_balance
from ledgerspark.plans import storage
from tests.builders import line, partial, table

JOURNAL = dict(code="J", name="J", type="bank", company_id=1, post_at_bank_rec=False)
ACCOUNT = dict(name="A", company_id=1, include_initial_balance=True, deprecated=False, reconcile=False)


@pytest.fixture(scope="module")
def books(spark):
    """Payments 100 to 104 from unit 1; invoices 200 (unit 2), 201 (unit 3) and 202 (unit 1)."""
    accounts = table(spark, "accounts", [dict(ACCOUNT, id=10, code="10", internal_type="receivable", internal_group="asset"),
                                         dict(ACCOUNT, id=30, code="30", internal_type="liquidity", internal_group="asset")])
    journals = table(spark, "journals", [dict(JOURNAL, id=1, operating_unit_id=1), dict(JOURNAL, id=2)])
    moves = table(spark, "moves", [
        *(dict(id=i, payment_id=i, state="posted", journal_id=2 if i == 103 else 1, company_id=1) for i in range(100, 105)),
        *(dict(id=200 + i, state="posted", journal_id=1, company_id=1, operating_unit_id=u, branch_id=b)
          for i, (u, b) in enumerate([(2, 7), (3, 8), (1, 9)]))])
    lines = [line(1000 + 10 * i, 100 + i, 30, debit=50) for i in range(5)] + [line(1001 + 10 * i, 100 + i, 10, credit=50) for i in range(5)]
    lines += [line(2000 + i, 200 + i, 10, debit=500) for i in range(3)]
    partials = table(spark, "partial_reconciles", [
        partial(1, 2000, 1001, 50, "2021-02-01"), partial(2, 2001, 1011, 20, "2021-02-01"), partial(3, 2000, 1011, 30, "2021-02-01"),
        partial(4, 2002, 1021, 50, "2021-02-01"), partial(5, 2000, 1031, 50, "2021-02-01")])
    lines = table(spark, "move_lines", lines + [lines[0]])
    return payments.tagged_payments(lines, moves, journals, partials, accounts)


def company(spark, clearing_account):
    return table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=True, inter_ou_clearing_account_id=clearing_account)])


def test_a_payment_across_units_gets_four_lines(spark, books):
    entries = payments.payment_entries(books, company(spark, 99))
    posted = payments.posted_payments(books, entries)
    rows = sorted((r.move_id, r.operating_unit_id, r.is_clearing, r.branch_id, r.account_id, r.debit - r.credit) for r in posted.collect())
    assert rows == [(100, 1, False, 7, 30, 50), (100, 1, True, 7, 99, -50), (100, 2, False, 7, 10, -50), (100, 2, True, 7, 99, 50),
                    (102, 1, False, 9, 10, -50), (102, 1, False, 9, 30, 50), (104, 1, False, None, 10, -50), (104, 1, False, None, 30, 50)]
    shares = posted.groupBy("move_id", "operating_unit_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("balance"))
    assert shares.where("balance <> 0").isEmpty()
    assert {r.move_id: r.reason for r in entries.where("reason IS NOT NULL").collect()} == {
        101: "several_invoice_units", 103: "unit_missing"}


def test_no_clearing_without_an_account_for_it(spark, books):
    entries = payments.payment_entries(books, company(spark, None))
    assert {r.move_id: r.reason for r in entries.where("reason IS NOT NULL").collect()} == {
        100: "clearing_account_missing", 101: "several_invoice_units", 103: "unit_missing"}


def test_shares_of_a_plan_are_whole_cents(spark):
    plans = [(1, "100.00", 1), (2, "-100.01", 2), (3, "0.02", 2), (4, "70.00", None), (5, "9.99", 3)]
    lines = table(spark, "budget_lines", [dict(id=i, company_id=1, planned_amount=p, analytic_account_id=a, budget_state="done")
                                          for i, p, a in plans])
    analytic = table(spark, "analytic_accounts", [dict(id=1, operating_unit_ids=[5, 4, 9, 4]), dict(id=2, operating_unit_ids=[]),
                                                  dict(id=3, operating_unit_ids=[None, 8])])
    units = table(spark, "operating_units", [dict(id=i, company_id=1, active=i != 12, code=str(i), name=str(i)) for i in (10, 11, 12, 13)])
    got = {}
    for r in budget.planned_by_unit(lines, analytic, units).collect():
        got.setdefault(r.id, {})[r.operating_unit_id] = r.planned
    assert got == {1: {4: D("33.34"), 5: D("33.33"), 9: D("33.33")}, 2: {10: D("-33.34"), 11: D("-33.34"), 13: D("-33.33")},
                   3: {10: D("0.01"), 11: D("0.01"), 13: D("0.00")}, 4: {None: D("70.00")}, 5: {8: D("9.99")}}


def test_reports_of_one_segment_agree(spark):
    branches = table(spark, "branches", [dict(id=1, name="a", company_id=1), dict(id=2, name="b", company_id=2)])
    units = table(spark, "operating_units", [dict(id=1, company_id=1, active=True, code="1", name="1")])
    accounts = table(spark, "accounts", [
        dict(ACCOUNT, id=10, code="10", internal_type="receivable", internal_group="asset"),
        dict(ACCOUNT, id=40, code="40", internal_type="other", internal_group="income", include_initial_balance=False)])
    # One unit of the company's currency is worth three of currency 2.
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=3),
                                            dict(id=2, currency_id=2, company_id=1, name="2022-06-01", rate=9)])
    here = dict(branch_id=1, operating_unit_id=1, partner_id=7)
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit="0.15", date="2021-05-01", **here), line(2, 1, 40, credit="0.15", date="2021-05-01", **here),
        line(3, 2, 10, debit=10, date="2022-02-01", **here), line(4, 2, 40, credit=10, date="2022-02-01", **here),
        line(5, 3, 10, credit=4, date="2022-02-02", **here),
        line(6, 4, 10, debit=99, date="2022-02-02", branch_id=1), line(7, 4, 10, debit=99, date="2022-02-02", branch_id=2, operating_unit_id=1)])
    partials = table(spark, "partial_reconciles", [partial(1, 3, 5, 4, "2022-02-02")])
    rows = reporting_lines(lines, branches, units, rates, "2022-03-31", [1], currency_id=2)
    balance = segment_trial_balance(rows, accounts, "2022-01-15").collect()
    assert sorted((r.account_id or 0, r.initial_balance, r.debit, r.credit, r.closing_balance) for r in balance) == [
        (0, D("-0.45"), 0, 0, D("-0.45")), (10, D("0.45"), 30, 12, D("18.45")), (40, 0, 0, 30, -30)]
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=False)])
    matches = reporting_matches(partials, companies, rates, "2022-03-31", 2)
    assert matches.first().amount == 12
    partner = partner_ledger_report(rows, accounts, matches, "2022-01-15", "2022-03-31").first()
    aged = segment_ageing(rows, accounts, partials, "2022-03-31").first()
    assert partner.ending_balance == aged.total == D("18.45") and (aged.period2, aged.period5) == (18, D("0.45"))


def test_the_segment_report_writes_all_three_tables(spark, small, tmp_path):
    storage.segment_report_run(spark, small, company_ids=[1, 3], journal_ids=[11, 12], out_dir=str(tmp_path))
    total = lambda name, column: spark.read.parquet(f"{tmp_path}/{name}").agg(F.sum(column)).first()[0]
    assert total("trial_balance", "closing_balance") == total("lines", "balance")
    assert spark.read.parquet(f"{tmp_path}/partner_ledger").count() and spark.read.parquet(f"{tmp_path}/aged_balance").count()
