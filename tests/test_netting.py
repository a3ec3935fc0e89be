"""Netting on a hand-worked case."""

from ledgerspark.operators import netting
from tests.builders import line, partial, table


def test_oldest_items_are_netted_and_units_cleared(spark):
    accounts = table(spark, "accounts", [dict(id=10, company_id=1, internal_type="receivable"), dict(id=11, company_id=1, internal_type="payable")])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=60, partner_id=5, operating_unit_id=1, date_maturity="2021-03-01"),
        line(2, 2, 10, debit=50, partner_id=5, operating_unit_id=1), line(2, 2, 10, debit=50, partner_id=5, operating_unit_id=1),
        line(3, 3, 11, credit=90, partner_id=5, operating_unit_id=2), line(4, 4, 10, credit=5, partner_id=5),
        line(5, 5, 10, debit=8, partner_id=6), line(6, 6, 11, debit=3, partner_id=6),  # nothing is owed to partner 6
        line(7, 7, 10, debit=4, partner_id=7, company_id=2, operating_unit_id=1), line(8, 8, 11, credit=4, partner_id=7, company_id=2, operating_unit_id=2)])
    partials = table(spark, "partial_reconciles", [partial(1, 2, 9, 10, "2021-01-02")])
    netted = netting.net_partner_balances(netting.open_partner_items(lines, accounts, partials, "2021-12-31")).persist()
    assert sorted((r.line_id, float(r.residual), float(r.netted)) for r in netted.collect()) == [
        (1, 60, 50), (2, 40, 40), (3, -90, 90), (7, 4, 4), (8, -4, 4)]
    companies = table(spark, "companies", [dict(id=1, ou_is_self_balanced=True, inter_ou_clearing_account_id=99), dict(id=2, ou_is_self_balanced=True)])
    entries, rejects = netting.netting_entries(netted, companies)
    assert sorted((r.move_id, r.operating_unit_id, r.account_id, float(r.balance)) for r in entries.collect()) == [
        (1, 1, 10, -50), (1, 1, 10, -40), (1, 1, 99, 90), (1, 2, 11, 90), (1, 2, 99, -90)]
    assert [(r.move_id, r.reason) for r in rejects.collect()] == [(7, "clearing_account_missing")]
