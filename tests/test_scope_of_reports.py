"""Reports over part of a ledger."""

from decimal import Decimal as D

from ledgerspark.plans import reports
from ledgerspark.sources.ledger import Ledger, scoped_ledger
from tests.builders import line, table


def test_trial_balance_and_ageing_of_one_branch(spark):
    ledger = Ledger(spark, "unused")
    ledger.accounts = table(spark, "accounts", [dict(id=10, code="1", name="R", company_id=1, internal_type="receivable",
                                                     internal_group="asset", include_initial_balance=True, tag_ids=[])])
    ledger.lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=5, branch_id=1, partner_id=7), line(2, 2, 10, debit=70, branch_id=2, partner_id=7),
        line(3, 3, 10, debit=900, partner_id=7)])
    ledger.partials = table(spark, "partial_reconciles", [])
    ledger.rates = table(spark, "currency_rates", [])
    one = scoped_ledger(spark, ledger, branch_ids=[1])
    balance = reports.trial_balance(spark, one, "2021-01-01", "2021-12-31").where("account_id = 10").first()
    assert balance["debit"] == D("5.00")
    aged = reports.aged_partner_balance(spark, one, "2021-06-30").collect()
    assert [r["total"] for r in aged] == [D("5.00")]
    assert scoped_ledger(spark, ledger, unit_ids=[]).lines.isEmpty() and ledger.lines.count() == 3
