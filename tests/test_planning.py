"""Cash forecast, interest on late payment and shared costs on hand-worked cases."""

from ledgerspark.operators import planning
from tests.builders import line, partial, table


def accounts(spark):
    return table(spark, "accounts", [
        dict(id=10, company_id=1, internal_type="receivable", internal_group="asset"),
        dict(id=11, company_id=1, internal_type="payable", internal_group="liability"),
        dict(id=12, company_id=1, internal_type="liquidity", internal_group="asset"),
        dict(id=20, company_id=1, internal_type="other", internal_group="income"),
        dict(id=30, company_id=1, internal_type="other", internal_group="expense")])


def rows(df, *columns):
    return sorted(tuple(str(r[c]) for c in columns) for r in df.collect())


def test_overdue_items_fall_in_this_week_and_later_ones_in_theirs(spark):
    lines = table(spark, "move_lines", [
        line(1, 1, 12, debit=100), line(2, 2, 10, debit=50), line(2, 2, 10, debit=50), line(3, 3, 10, debit=30, date_maturity="2021-02-01"),
        line(4, 4, 11, credit=45, date_maturity="2021-02-07"), line(5, 5, 10, debit=9, date="2021-01-20"), line(6, 6, 10, credit=20)])
    journals = table(spark, "journals", [dict(id=1, company_id=1, type="bank", default_account_id=12, payment_debit_account_id=12),
                                         dict(id=2, company_id=1, type="sale", default_account_id=20)])
    companies = table(spark, "companies", [dict(id=1), dict(id=2)])
    partials = table(spark, "partial_reconciles", [partial(1, 2, 6, 20, "2021-01-05"), partial(2, 3, 6, 7, "2021-03-01")])
    out = planning.cash_forecast(lines, accounts(spark), journals, companies, partials, "2021-01-13")
    assert rows(out, "company_id", "week_start", "inflow", "outflow", "closing_cash") == [
        ("1", "2021-01-11", "30.00", "0.00", "130.00"), ("1", "2021-02-01", "30.00", "45.00", "115.00"),
        ("2", "2021-01-11", "0.00", "0.00", "0.00")]


def test_interest_follows_what_is_open(spark):
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=1000, partner_id=5, date_maturity="2021-01-10"), line(2, 2, 10, debit=1000, partner_id=5, date_maturity="2021-01-10"),
        line(3, 3, 10, debit=1000, partner_id=5, date_maturity="2021-01-31"), line(4, 4, 10, debit=1000, date_maturity="2021-01-10"),
        line(5, 5, 10, debit=1000, partner_id=6, date="2021-01-30", date_maturity="2021-01-01"), line(6, 6, 10, credit=5000, partner_id=5)])
    partials = table(spark, "partial_reconciles", [
        partial(1, 1, 6, 400, "2021-01-16"), partial(2, 1, 6, 300, "2021-01-21"), partial(3, 1, 6, 300, "2021-01-21"), partial(4, 2, 6, 1000, "2021-01-11")])
    out = planning.late_payment_interest(lines, accounts(spark), partials, "2021-01-01", "2021-01-31", 36.5)
    # Line 1: 1,000 on 5 days and 600 on 5 more, at a thousandth a day.
    assert rows(out, "line_id", "late_days", "interest") == [("1", "10", "8.00"), ("5", "2", "2.00")]


def test_shares_sum_to_the_shared_costs(spark):
    lines = table(spark, "move_lines", [
        *(line(u, u, 20, credit=10, operating_unit_id=u) for u in (1, 2, 3)), line(4, 4, 30, debit=1, operating_unit_id=4),
        line(5, 5, 30, debit=100), line(6, 6, 20, credit=8), line(7, 7, 30, debit=50, date="2021-02-01")])
    out = planning.allocate_shared_costs(lines, accounts(spark))
    assert rows(out, "month", "operating_unit_id", "shared_cost", "result") == [
        ("2021-01-01", "1", "33.33", "-23.33"), ("2021-01-01", "2", "33.34", "-23.34"), ("2021-01-01", "3", "33.33", "-23.33"),
        ("2021-01-01", "4", "0.00", "-1.00"), ("2021-01-01", "None", "-100.00", "8.00"), ("2021-02-01", "None", "0.00", "-50.00")]
