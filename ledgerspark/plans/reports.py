"""Report jobs: general ledger, partners, ageing, cash flow, journals, tax, currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import (ageing, cash_flow, currency, general_ledger as gl, journals, partners,
                                   planning, statement_layout, tax)
from ledgerspark.plans import defaults as d
from ledgerspark.sources.ledger import open_ledger


def closing_balance_by_segment(spark: SparkSession, location: str, year: int = d.YEAR) -> DataFrame:
    """Closing balance per company, branch, unit and account at the end of a year (posted entries)."""
    L = open_ledger(spark, location)
    return gl.closing_balance_by_segment(L.lines_between(None, f"{year}-12-31"), L.accounts, year)


def gl_account_sums(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_account_sums(L.lines_between(None, date_to), L.accounts, date_from, date_to)


def gl_unaffected_earnings(spark, location, date_from=d.DATE_FROM) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_unaffected_earnings(L.lines_between(None, date_from), L.accounts, date_from)


def gl_initial_balance(spark, location, date_from=d.DATE_FROM, account_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_initial_balance(L.lines_between(None, date_from), L.accounts, date_from, account_ids)


def gl_tax_declaration(spark, location, journal_ids=(d.SALE_JOURNAL,), date_from=d.DATE_FROM,
                       date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_tax_declaration(L.lines_between(date_from, date_to), L.journals, journal_ids, date_from, date_to)


def gl_period_comparison(spark, location, periods=d.COMPARISON_PERIODS) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_period_comparison(L.lines_between(None, max(str(t) for _, t in periods)), L.accounts, periods)


def gl_detail(spark, location, account_ids=d.DETAIL_ACCOUNTS, date_from=d.DATE_FROM, date_to=d.DATE_TO,
              offset=d.DETAIL_OFFSET, limit=d.DETAIL_LIMIT) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_detail(L.lines_between(date_from, date_to), account_ids, date_from, date_to, offset, limit)


def gl_running_balance(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.gl_running_balance(L.lines_between(None, date_to), L.accounts, date_from, date_to)


def general_ledger_report(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.general_ledger_report(L.lines_between(None, date_to), L.accounts, date_from, date_to)


def trial_balance(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, display="all") -> DataFrame:
    L = open_ledger(spark, location)
    return gl.trial_balance(L.lines_between(None, date_to), L.accounts, date_from, date_to, display)


def statement_line_totals(spark, location, rules=None, year=d.YEAR) -> DataFrame:
    """Statement lines defined as predicates; the default layout is a small income statement of ``year``.

    Default lines: revenue and costs (income and expense accounts), taxed
    sales (revenue lines with taxes), cash movements (liquidity accounts) and
    unit-tagged lines, all dated in ``year``. Custom ``rules`` are Column
    predicates over journal lines.
    """
    L = open_ledger(spark, location)
    if rules is not None:
        return gl.statement_line_totals(L.lines, rules)
    kinds = L.accounts.select(F.col("id").alias("account_id"), F.col("internal_group").alias("_group"),
                              F.col("internal_type").alias("_type"))
    lines = L.lines_between(f"{year}-01-01", f"{year}-12-31").join(kinds, "account_id", "left")
    in_year = F.year("date") == year
    income, expense = F.col("_group") == "income", F.col("_group") == "expense"
    rules = {
        "revenue": income & in_year,
        "costs": expense & in_year,
        "taxed_sales": income & (F.size("tax_ids") > 0) & in_year,
        "cash_movements": (F.col("_type") == "liquidity") & in_year,
        "unit_tagged": F.col("account_id").isNotNull() & F.col("operating_unit_id").isNotNull() & in_year,
    }
    return gl.statement_line_totals(
        lines, {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()},
        columns=["date", "tax_ids", "operating_unit_id", "account_id", "_group", "_type"])


def financial_statement(spark, location, date_to=d.DATE_TO, comparison_date_to=d.COMPARISON_PERIODS[1][1],
                        segments=("company_id", "operating_unit_id")) -> DataFrame:
    L = open_ledger(spark, location)
    return gl.financial_statement(L.lines_between(None, max(str(date_to), str(comparison_date_to))), L.accounts, date_to, comparison_date_to, segments)


def statement_by_layout(spark, location, layout=d.STATEMENT, date_to=d.DATE_TO, comparison_date_to=d.COMPARISON_PERIODS[1][1],
                        segments=("company_id", "operating_unit_id")) -> DataFrame:
    L = open_ledger(spark, location)
    return statement_layout.laid_out_statement(L.lines_between(None, max(str(date_to), str(comparison_date_to))), L.accounts, layout,
                                               date_to, comparison_date_to, segments)


def partner_sums(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, partner_id=None) -> DataFrame:
    L = open_ledger(spark, location)
    return partners.partner_sums(L.lines_between(None, date_to), L.accounts, date_from, date_to, partner_id)


def partner_detail(spark, location, partner_ids=d.PARTNERS, date_from=d.DATE_FROM, date_to=d.DATE_TO,
                   offset=d.PARTNER_OFFSET, limit=d.PARTNER_LIMIT) -> DataFrame:
    L = open_ledger(spark, location)
    return partners.partner_detail(L.lines_between(date_from, date_to), L.accounts, partner_ids, date_from, date_to, offset, limit)


def partnerless_matches(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return partners.partnerless_matches(L.lines, L.accounts, L.partials, date_from, date_to)


def partnerless_sums(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return partners.partnerless_sums(L.lines, L.accounts, L.partials, date_from, date_to)


def partner_ledger_report(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return partners.partner_ledger_report(L.lines, L.accounts, L.partials, date_from, date_to)


def partner_statement(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return partners.partner_statement(L.lines, L.accounts, L.partials, date_from, date_to)


def open_residuals(spark, location, as_of=d.AS_OF, account_type="receivable") -> DataFrame:
    L = open_ledger(spark, location)
    return ageing.open_residuals(L.lines_between(None, as_of), L.accounts, L.partials, as_of, account_type)


def foreign_residuals(spark, location, as_of=d.AS_OF, account_type="receivable") -> DataFrame:
    L = open_ledger(spark, location)
    return ageing.foreign_residuals(L.lines_between(None, as_of), L.accounts, L.partials, L.rates, as_of, account_type)


def aged_items(spark, location, as_of=d.AS_OF, account_type="receivable") -> DataFrame:
    L = open_ledger(spark, location)
    return ageing.aged_items(L.lines_between(None, as_of), L.accounts, L.partials, as_of, account_type)


def aged_partner_balance(spark, location, as_of=d.AS_OF, account_type="receivable") -> DataFrame:
    L = open_ledger(spark, location)
    return ageing.aged_partner_balance(L.lines_between(None, as_of), L.accounts, L.partials, L.rates, as_of, account_type)


def monthly_ageing_snapshots(spark, location, first=d.SNAPSHOT_FIRST, last=d.SNAPSHOT_LAST) -> DataFrame:
    L = open_ledger(spark, location)
    return ageing.monthly_ageing_snapshots(L.lines, L.accounts, L.partials, first, last)


def top_debtors(spark, location, as_of=d.AS_OF, k=d.TOP_K) -> DataFrame:
    L = open_ledger(spark, location)
    return ageing.top_debtors(L.lines, L.accounts, L.partials, as_of, k)


def liquidity_accounts(spark, location, journal_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.liquidity_accounts(L.journals, journal_ids)


def liquidity_entries(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, journal_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.liquidity_entries(L.lines, L.journals, date_from, date_to, journal_ids)


def cash_flow_direct(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, journal_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.cash_flow_direct(L.lines, L.journals, L.partials, date_from, date_to, journal_ids)


def cash_paid_ratio(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, journal_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.cash_paid_ratio(L.lines, L.journals, L.partials, date_from, date_to, journal_ids)


def cash_flow_allocated(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, journal_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.cash_flow_allocated(L.lines, L.journals, L.partials, date_from, date_to, journal_ids)


def liquidity_balance(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, journal_ids=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.liquidity_balance(L.lines, L.journals, date_from, date_to, journal_ids)


def cash_flow_statement(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, sections=None) -> DataFrame:
    L = open_ledger(spark, location)
    return cash_flow.cash_flow_statement(L.lines, L.journals, L.partials, L.accounts, date_from, date_to, sections)


def consolidated_journals(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, journal_id=None,
                          account_id=None) -> DataFrame:
    L = open_ledger(spark, location)
    return journals.consolidated_journals(L.lines_between(date_from, date_to), date_from, date_to, journal_id, account_id)


def journal_rollup(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return journals.journal_rollup(L.lines_between(date_from, date_to), date_from, date_to)


def journal_audit(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, state="all") -> DataFrame:
    L = open_ledger(spark, location)
    return journals.journal_audit(L.lines_between(date_from, date_to), date_from, date_to, state)


def segment_totals(spark, location) -> DataFrame:
    return journals.segment_totals(open_ledger(spark, location).lines)


def invoice_analysis(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return journals.invoice_analysis(L.lines, L.moves, L.accounts)


def segment_profit_and_loss(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return journals.segment_profit_and_loss(L.lines, L.accounts)


def tax_report(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, taxes=None) -> DataFrame:
    return tax.tax_report(open_ledger(spark, location).lines_between(date_from, date_to), date_from, date_to, taxes)


def cash_basis_tax(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO) -> DataFrame:
    return tax.cash_basis_tax(open_ledger(spark, location).lines_between(date_from, date_to), date_from, date_to)


def rates_as_of(spark, location, as_of=d.AS_OF) -> DataFrame:
    return currency.rates_as_of(open_ledger(spark, location).rates, as_of)


def to_reporting_currency(spark, location, currency_id=d.REPORTING_CURRENCY, as_of=d.AS_OF) -> DataFrame:
    L = open_ledger(spark, location)
    return currency.to_reporting_currency(L.lines, L.rates, currency_id, as_of)


def convert_at_entry_date(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return currency.convert_at_entry_date(L.lines, L.rates)


def localized_accounts(spark, location, lang=d.LANG) -> DataFrame:
    return currency.localized_accounts(open_ledger(spark, location).accounts, lang)


def consolidated_balance_by_code(spark, location, root_company=d.ROOT_COMPANY, as_of=d.AS_OF) -> DataFrame:
    L = open_ledger(spark, location)
    return currency.consolidated_balance_by_code(L.lines, L.accounts, L.companies, L.rates, root_company, as_of)


def cash_forecast(spark, location, as_of=d.AS_OF) -> DataFrame:
    L = open_ledger(spark, location)
    return planning.cash_forecast(L.lines_between(None, as_of), L.accounts, L.journals, L.companies, L.partials, as_of)


def late_payment_interest(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, rate=8) -> DataFrame:
    L = open_ledger(spark, location)
    return planning.late_payment_interest(L.lines_between(None, date_to), L.accounts, L.partials, date_from, date_to, rate)


def allocate_shared_costs(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return planning.allocate_shared_costs(L.lines, L.accounts)
