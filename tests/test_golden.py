"""Hand-worked cases: small inputs built here, expected values worked out from the definitions."""

import datetime as dt
from decimal import Decimal as D

from ledgerspark.operators import ageing, budget, cash_flow, currency, general_ledger as gl, partners, posting, scope
from ledgerspark.operators.reconcile import fifo_match_open_items
from tests.builders import line, partial, table

# Chart used by most cases: receivable 10, payable 20, revenue 40 (not carried), bank 30.
ACCOUNTS = [
    dict(id=10, code="120000", name="Receivable", company_id=1, internal_type="receivable", internal_group="asset",
         include_initial_balance=True, tag_ids=[]),
    dict(id=20, code="210000", name="Payable", company_id=1, internal_type="payable", internal_group="liability",
         include_initial_balance=True, tag_ids=[]),
    dict(id=30, code="100000", name="Bank", company_id=1, internal_type="liquidity", internal_group="asset",
         include_initial_balance=True, tag_ids=[]),
    dict(id=40, code="400000", name="Revenue", company_id=1, internal_type="other", internal_group="income",
         include_initial_balance=False, tag_ids=[]),
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_inter_unit_clearing_transfer_between_units(spark):
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=True,
                                                inter_ou_clearing_account_id=99)])
    moves = table(spark, "moves", [dict(id=1, company_id=1, journal_id=5, state="posted", move_type="entry",
                                        date="2021-03-01")])
    lines = table(spark, "move_lines", [line(1, 1, 10, credit=100, operating_unit_id=2),
                                        line(2, 1, 10, debit=100, operating_unit_id=3)])
    out = posting.inter_unit_clearing(lines, moves, companies)
    assert rows(out, "operating_unit_id", "account_id", "debit", "credit") == [
        (2, 99, D("100.00"), D("0.00")), (3, 99, D("0.00"), D("100.00"))]
    posted, rejects = posting.post_entries(lines, moves, companies)
    assert rejects.count() == 0
    per_unit = posted.groupBy("operating_unit_id").sum("balance").collect()
    assert all(r[1] == 0 for r in per_unit)
    # With the clearing lines booked, every unit balances: running again adds nothing.
    assert posting.unit_imbalance(lines.unionByName(table(spark, "move_lines", [
        line(3, 1, 99, debit=100, operating_unit_id=2), line(4, 1, 99, credit=100, operating_unit_id=3)])
    )).where("imbalance != 0").count() == 0


def test_clearing_needs_an_account(spark):
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=True)])
    moves = table(spark, "moves", [dict(id=1, company_id=1, journal_id=5, state="posted", move_type="entry",
                                        date="2021-03-01")])
    lines = table(spark, "move_lines", [line(1, 1, 10, credit=100, operating_unit_id=2),
                                        line(2, 1, 10, debit=100, operating_unit_id=3)])
    assert posting.inter_unit_clearing(lines, moves, companies).count() == 0
    posted, rejects = posting.post_entries(lines, moves, companies)
    assert posted.count() == 0 and rejects.count() == 1


def test_entries_that_do_not_balance_are_rejected(spark):
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=True, inter_ou_clearing_account_id=99)])
    moves = table(spark, "moves", [dict(id=n, company_id=1, journal_id=5, state="posted", move_type="entry", date="2021-03-01")
                                   for n in (1, 2, 3)])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, credit=100), line(2, 1, 10, debit=90),
        line(3, 2, 10, credit=100, operating_unit_id=2), line(4, 2, 10, debit=60, operating_unit_id=3), line(5, 2, 10, debit=40),
        line(6, 3, 10, credit=100), line(7, 3, 10, debit=100)])
    posted, rejects = posting.post_entries(lines, moves, companies)
    # Once units 2 and 3 are cleared, the 40 without a unit is left over.
    assert rows(rejects, "move_id", "reason") == [(1, "unbalanced"), (2, "unbalanced")]
    assert rows(posted, "line_id") == [(6,), (7,)]


def test_rates_as_of_skips_zero_rates(spark):
    rates = table(spark, "currency_rates", [
        dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=1.1),
        dict(id=2, currency_id=2, company_id=1, name="2021-02-01", rate=0),
        dict(id=3, currency_id=2, company_id=1, name="2021-04-01", rate=1.3)])
    assert rows(currency.rates_as_of(rates, "2021-03-01"), "rate") == [(D("1.10000000"),)]


def test_conversion_rounds_each_line(spark):
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=0.5)])
    lines = table(spark, "move_lines", [line(1, 1, 10, debit=0.05), line(2, 1, 10, debit=0.05)])
    out = currency.to_reporting_currency(lines, rates, 2, "2021-06-30")
    assert rows(out, "debit") == [(D("0.03"),), (D("0.03"),)]


def _sales(spark):
    lines = []
    for n, (date, amount) in enumerate([("2020-12-15", 100), ("2021-01-15", 40), ("2021-02-15", 10)]):
        lines += [line(2 * n + 1, n + 1, 10, debit=amount, date=date),
                  line(2 * n + 2, n + 1, 40, credit=amount, date=date)]
    return table(spark, "move_lines", lines), table(spark, "accounts", ACCOUNTS)


def test_general_ledger_fiscal_year_reset(spark):
    lines, accounts = _sales(spark)
    closing = {r["account_id"]: r["balance"] for r in gl.gl_account_sums(lines, accounts, "2021-02-01", "2021-02-28").collect()}
    initial = {r["account_id"]: r["balance"] for r in gl.gl_initial_balance(lines, accounts, "2021-02-01").collect()}
    earnings = gl.gl_unaffected_earnings(lines, accounts, "2021-02-01").collect()
    assert closing == {10: D("150.00"), 40: D("-50.00")}
    assert initial == {10: D("140.00"), 40: D("-40.00")}
    assert [r["balance"] for r in earnings] == [D("-100.00")]


def test_running_balance_ends_at_closing(spark):
    lines, accounts = _sales(spark)
    rb = gl.gl_running_balance(lines, accounts, "2021-01-01", "2021-02-28")
    last = {r["account_id"]: r["running_balance"] for r in rb.orderBy("date", "id").collect()}
    closing = {r["account_id"]: r["balance"] for r in gl.gl_account_sums(lines, accounts, "2021-01-01", "2021-02-28").collect()}
    assert last == closing


def test_ageing_of_partly_paid_invoice(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=1000, date="2021-01-01", date_maturity="2021-01-31", partner_id=7),
        line(2, 2, 10, credit=400, date="2021-02-10", partner_id=7),
        line(3, 3, 10, credit=600, date="2021-04-10", partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(1, 1, 2, 400, "2021-02-10"),
                                                   partial(2, 1, 3, 600, "2021-04-10")])
    items = ageing.aged_items(lines, accounts, partials, "2021-03-15", "receivable").where("id = 1")
    assert rows(items, "amount", "days", "bucket") == [(D("600.00"), 43, 2)]


def test_residual_counts_each_partial_once(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    lines = table(spark, "move_lines", [line(1, 1, 10, debit=100, partner_id=7),
                                        line(2, 2, 10, credit=30, partner_id=7),
                                        line(3, 3, 10, debit=5, partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(1, 1, 2, 10, "2021-01-02"),
                                                   partial(2, 1, 2, 20, "2021-01-02"),
                                                   partial(3, 3, 1, 5, "2021-01-02")])
    res = ageing.open_residuals(lines, accounts, partials, "2021-12-31", "receivable").where("id = 1")
    assert rows(res, "residual") == [(D("75.00"),)]


def test_foreign_residual(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=2),
                                            dict(id=2, currency_id=1, company_id=1, name="2021-01-01", rate=1)])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=100, partner_id=7, currency_id=2, amount_currency=200),
        line(2, 2, 10, credit=25, partner_id=7, currency_id=2, amount_currency=-50)])
    partials = table(spark, "partial_reconciles", [partial(1, 1, 2, 25, "2021-01-05", debit_currency_id=2,
                                                           credit_currency_id=2, debit_amount_currency=50,
                                                           credit_amount_currency=50)])
    out = ageing.foreign_residuals(lines, accounts, partials, rates, "2021-01-31", "receivable").where("id = 1")
    assert rows(out, "residual_currency", "residual") == [(D("150.00"), D("75.00"))]


def test_partnerless_match_credited_to_partner(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    lines = table(spark, "move_lines", [line(1, 1, 10, debit=30, partner_id=7),
                                        line(2, 2, 10, credit=30)])
    partials = table(spark, "partial_reconciles", [partial(1, 1, 2, 30, "2021-01-05")])
    out = partners.partnerless_matches(lines, accounts, partials, "2021-01-01", "2021-01-31")
    assert rows(out, "partner_id", "line_id", "debit", "credit", "balance") == [
        (7, 2, D("0.00"), D("30.00"), D("-30.00"))]


def test_cash_flow_half_paid_invoice(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    journals = table(spark, "journals", [dict(id=9, code="BNK", name="Bank", type="bank", company_id=1,
                                              default_account_id=30, post_at_bank_rec=False)])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=1000, date="2021-01-10", partner_id=7),   # invoice
        line(2, 1, 40, credit=1000, date="2021-01-10"),
        line(3, 2, 30, debit=500, date="2021-01-20"),                  # payment
        line(4, 2, 10, credit=500, date="2021-01-20", partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(1, 1, 4, 500, "2021-01-20")])
    args = (lines, journals, partials, "2021-01-01", "2021-01-31")
    assert rows(cash_flow.cash_flow_direct(*args), "account_id", "amount") == [(10, D("0.00"))]
    assert rows(cash_flow.cash_paid_ratio(*args), "ratio") == [(D("0.500000000000000000"),)]
    assert rows(cash_flow.cash_flow_allocated(*args), "account_id", "amount") == [(40, D("-500.00"))]


def test_cash_flow_zero_balance_entry(spark):
    journals = table(spark, "journals", [dict(id=9, code="BNK", name="Bank", type="bank", company_id=1,
                                              default_account_id=30, post_at_bank_rec=False)])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=200, date="2021-01-10", partner_id=7),
        line(2, 1, 10, credit=200, date="2021-01-10", partner_id=7),
        line(3, 2, 30, credit=100, date="2021-01-20"),
        line(4, 2, 10, debit=100, date="2021-01-20", partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(1, 4, 2, 100, "2021-01-20")])
    out = cash_flow.cash_flow_allocated(lines, journals, partials, "2021-01-01", "2021-01-31")
    assert rows(out, "account_id", "amount") == [(10, D("100.00"))]


def _budget(spark, paid=None):
    return table(spark, "budget_lines", [dict(id=1, budget_id=1, budget_name="B", budget_state="validate",
                                              company_id=1, position_id=1, position_name="P",
                                              position_account_ids=[40], analytic_account_id=5,
                                              date_from="2021-01-01", date_to="2021-01-11", paid_date=paid,
                                              planned_amount=1000)])


def test_budget_theoretical_and_achievement(spark):
    bl = _budget(spark)
    al = table(spark, "analytic_lines", [dict(id=1, name="a", date="2021-01-03", amount=300, account_id=5,
                                              general_account_id=40, company_id=1, unit_amount=1)])
    out = budget.budget_report(bl, al, dt.datetime(2021, 1, 5))
    assert rows(out, "actual", "theoretical", "percentage") == [(D("300.00"), D("400.00"), 75.0)]
    assert rows(budget.budget_theoretical(_budget(spark, "2021-01-10"), dt.datetime(2021, 1, 5)),
                "theoretical") == [(D("1000.00"),)]
    assert rows(budget.budget_theoretical(_budget(spark, "2021-01-11"), dt.datetime(2021, 1, 5)),
                "theoretical") == [(D("0.00"),)]
    assert rows(budget.budget_theoretical_window(bl, "2021-01-06", "2021-01-31"), "theoretical") == [(D("500.00"),)]
    assert rows(budget.budget_theoretical_window(bl, "2021-01-11", "2021-01-31"), "theoretical") == [(D("0.00"),)]


def test_fifo_matching(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=60, date="2021-01-01", partner_id=7),
        line(2, 2, 10, debit=40, date="2021-01-02", partner_id=7),
        line(3, 3, 10, credit=70, date="2021-01-03", partner_id=7),
        line(4, 4, 10, credit=20, date="2021-01-04", partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(99, 1, 3, 0.0, "2021-01-01")]).where("amount > 0")
    out = fifo_match_open_items(lines, accounts, partials)
    assert rows(out, "debit_move_id", "credit_move_id", "amount") == [
        (1, 3, D("60.00")), (2, 3, D("10.00")), (2, 4, D("20.00"))]


def test_untagged_lines_scope_versus_visibility(spark):
    from ledgerspark.operators.access import visible_lines_by_unit
    lines = table(spark, "move_lines", [line(1, 1, 10, debit=1, branch_id=1), line(2, 1, 10, credit=1,
                                                                                  branch_id=1, operating_unit_id=1)])
    branches = table(spark, "branches", [dict(id=1, name="B", company_id=1)])
    units = table(spark, "operating_units", [dict(id=1, code="U", name="U", active=True, company_id=1, partner_id=1)])
    users = table(spark, "app_users", [dict(id=1, login="u", name="u", company_id=1, branch_ids=[1],
                                            operating_unit_ids=[1], is_unit_manager=False,
                                            is_branch_manager=False, active=True)])
    assert rows(scope.segment_scope(lines, branches, units, [1]), "id") == [(2,)]
    assert rows(visible_lines_by_unit(lines, users, 1), "id") == [(1,), (2,)]


def test_cash_flow_statement_explains_the_cash(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    journals = table(spark, "journals", [dict(id=9, code="BNK", name="Bank", type="bank", company_id=1,
                                              default_account_id=30, post_at_bank_rec=False)])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=1000, date="2021-01-10", partner_id=7),
        line(2, 1, 40, credit=1000, date="2021-01-10"),
        line(3, 2, 30, debit=500, date="2021-01-20"),
        line(4, 2, 10, credit=500, date="2021-01-20", partner_id=7)])
    partials = table(spark, "partial_reconciles", [partial(1, 1, 4, 500, "2021-01-20")])
    out = {r["line"]: r["amount"] for r in cash_flow.cash_flow_statement(
        lines, journals, partials, accounts, "2021-01-01", "2021-01-31").collect()}
    assert out == {"opening_cash": D("0.00"), "operating": D("500.00"), "closing_cash": D("500.00"),
                   "unexplained": D("0.00")}


def test_period_filter_modes(spark):
    accounts = table(spark, "accounts", ACCOUNTS)
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=1, date="2020-12-01"),                              # carried account, before
        line(2, 1, 40, credit=1, date="2020-12-01"),                             # P&L account, before
        line(3, 2, 40, credit=1, date="2021-02-01", date_maturity="2021-04-01"),  # due after the period
        line(4, 3, 40, credit=1, date="2021-05-01")])                            # after the period
    def ids(**kw):
        return sorted(r["id"] for r in scope.period_filter(lines, accounts, **kw).collect())
    assert ids(date_from="2021-01-01", date_to="2021-03-31", mode="carry") == [1, 3]
    assert ids(date_from="2021-01-01", date_to="2021-03-31", mode="initial") == [1, 2]
    assert ids(date_from="2021-01-01", date_to="2021-03-31", mode="strict") == [3]
    assert ids(date_from="2021-01-01", date_to="2021-03-31", mode="strict", date_col="date_maturity") == []
    assert ids(date_to="2021-03-31", mode="initial") == [1, 2, 3]


def test_cash_flow_statement_reads_the_ledger_once_after_its_movements(spark, small):
    from ledgerspark.plans import reports
    plan = reports.cash_flow_statement(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    # Opening and closing cash come from the ledger itself; a union repeats its branches in the plan.
    assert sum("debit#" in s for s in scans) <= 8
