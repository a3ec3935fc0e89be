"""Operational jobs: line selection, visibility, posting rules, checks, reconciliation, budgets, analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.operators import (access, analytics, budget, checks, posting, reconcile, scope)
from ledgerspark.plans import defaults as d
from ledgerspark.sources.ledger import open_ledger


def segment_scope(spark, location, company_ids=d.SCOPE_COMPANIES, branch_ids=(), unit_ids=()) -> DataFrame:
    L = open_ledger(spark, location)
    return scope.segment_scope(L.lines, L.branches, L.units, company_ids, branch_ids, unit_ids)


def period_filter(spark, location, date_from=d.DATE_FROM, date_to=d.DATE_TO, mode="carry",
                  date_col="date") -> DataFrame:
    L = open_ledger(spark, location)
    return scope.period_filter(L.lines, L.accounts, date_from, date_to, mode, date_col)


def ledger_filter(spark, location, branch_id=None, unit_ids=d.FILTER_UNITS, journal_ids=None, state="posted",
                  company_ids=d.FILTER_COMPANIES, account_ids=None, analytic_account_ids=None) -> DataFrame:
    return scope.ledger_filter(open_ledger(spark, location).lines, branch_id, unit_ids, journal_ids, state,
                               company_ids, account_ids, analytic_account_ids)


def tag_filter(spark, location, account_tags=d.ACCOUNT_TAGS, analytic_tags=d.ANALYTIC_TAGS) -> DataFrame:
    L = open_ledger(spark, location)
    return scope.tag_filter(L.lines, L.accounts, account_tags, analytic_tags)


def open_items_as_of(spark, location, as_of=d.AS_OF) -> DataFrame:
    L = open_ledger(spark, location)
    return scope.open_items_as_of(L.lines, L.partials, as_of)


def visible_lines_by_unit(spark, location, user_id=d.USER_ID) -> DataFrame:
    L = open_ledger(spark, location)
    return access.visible_lines_by_unit(L.lines, L.users, user_id)


def visible_analytic_accounts(spark, location, user_id=d.USER_ID) -> DataFrame:
    L = open_ledger(spark, location)
    return access.visible_analytic_accounts(L.analytic_accounts, L.users, user_id).select("id", "company_id", "operating_unit_ids")


def visible_segments(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return access.visible_segments(L.users, L.units, L.branches, L.companies)


def search_units(spark, location, terms=d.SEARCH_TERMS, limit=100) -> DataFrame:
    return access.search_units(open_ledger(spark, location).units, terms, limit)


def unit_grants(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return access.unit_grants(L.users, L.units)


def visible_by_company_tree(spark, location, user_id=d.USER_ID) -> DataFrame:
    L = open_ledger(spark, location)
    return budget.visible_by_company_tree(L.budget_lines, L.companies, L.users, user_id).select("id", "company_id")


def unit_imbalance(spark, location) -> DataFrame:
    return posting.unit_imbalance(open_ledger(spark, location).lines)


def inter_unit_clearing(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.inter_unit_clearing(L.lines, L.moves, L.companies)


def clearing_errors(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.clearing_errors(L.lines, L.companies)


def propagate_unit(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.propagate_unit(L.lines, L.moves, L.users)


def assign_journal(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.assign_journal(L.moves, L.journals)


def propagate_branch(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.propagate_branch(L.lines, L.moves, L.users)


def tag_payment_lines(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.tag_payment_lines(L.lines, L.moves, L.journals, L.partials, L.accounts)


def settle_cross_unit_payments(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.settle_cross_unit_payments(L.lines, L.moves, L.journals, L.partials).drop("invoice_units")


def rejected_payments(spark, location) -> DataFrame:
    """Payments whose invoices carry several units, with those units."""
    L = open_ledger(spark, location)
    s = posting.settle_cross_unit_payments(L.lines, L.moves, L.journals, L.partials)
    return s.where("status = 'rejected'").select("move_id", "payment_unit_id", "invoice_units")


def check_unit_company(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return checks.check_unit_company(L.lines, L.moves, L.units)


def check_parent_unit(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return checks.check_parent_unit(L.lines, L.moves, L.journals)


def check_unit_required(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return checks.check_unit_required(L.lines, L.journals, L.companies)


def check_entries_balanced(spark, location) -> DataFrame:
    return checks.check_entries_balanced(open_ledger(spark, location).lines)


def check_master_data(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return checks.check_master_data(L.units, L.companies, L.budget_lines)


def check_location_branch(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return checks.check_location_branch(L.raw("warehouses"), L.raw("stock_locations"), L.raw("tills"))


def reconcile_groups(spark, location) -> DataFrame:
    return reconcile.reconcile_groups(open_ledger(spark, location).partials)


def fifo_match_open_items(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return reconcile.fifo_match_open_items(L.lines, L.accounts, L.partials)


def budget_actuals(spark, location, w_from=None, w_to=None) -> DataFrame:
    L = open_ledger(spark, location)
    return budget.budget_actuals(L.budget_lines, L.analytic_lines, w_from, w_to)


def budget_theoretical(spark, location, now=d.NOW) -> DataFrame:
    return budget.budget_theoretical(open_ledger(spark, location).budget_lines, now)


def budget_theoretical_window(spark, location, w_from=d.WINDOW_FROM, w_to=d.WINDOW_TO) -> DataFrame:
    return budget.budget_theoretical_window(open_ledger(spark, location).budget_lines, w_from, w_to)


def budget_achievement(spark, location, w_from=d.WINDOW_FROM, w_to=d.WINDOW_TO) -> DataFrame:
    L = open_ledger(spark, location)
    return budget.budget_achievement(L.budget_lines, L.analytic_lines, w_from, w_to)


def budget_summary(spark, location, now=d.NOW) -> DataFrame:
    L = open_ledger(spark, location)
    return budget.budget_summary(L.budget_lines, L.analytic_lines, now)


def days_to_pay_quantiles(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return analytics.days_to_pay_quantiles(L.lines, L.moves, L.partials)


def approx_active_partners(spark, location) -> DataFrame:
    return analytics.approx_active_partners(open_ledger(spark, location).lines)


def late_line_restatement(spark, location, cutoff=d.RESTATEMENT_CUTOFF) -> DataFrame:
    return analytics.late_line_restatement(open_ledger(spark, location).lines, cutoff)


def expected_pay_date_forecast(spark, location, as_of=d.AS_OF) -> DataFrame:
    L = open_ledger(spark, location)
    return analytics.expected_pay_date_forecast(L.lines, L.moves, L.partials, L.accounts, as_of)


def days_sales_outstanding(spark, location, first=d.SNAPSHOT_FIRST, last=d.SNAPSHOT_LAST) -> DataFrame:
    L = open_ledger(spark, location)
    return analytics.days_sales_outstanding(L.lines, L.moves, L.accounts, L.partials, first, last)


def unit_clearing_positions(spark, location, as_of=d.AS_OF) -> DataFrame:
    L = open_ledger(spark, location)
    return posting.unit_clearing_positions(L.lines, L.moves, L.companies, as_of)


def budget_variance_by_segment(spark, location) -> DataFrame:
    L = open_ledger(spark, location)
    return budget.budget_variance_by_segment(L.budget_lines, L.analytic_accounts, L.units, L.lines)
