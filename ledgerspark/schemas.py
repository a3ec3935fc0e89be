"""Declared schemas of the ledger tables.

Every table is read with one of these, never inferred. Money is
``decimal(18,2)``, quantities ``decimal(18,4)``, rates ``decimal(18,8)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)
ID = T.LongType()
IDS = T.ArrayType(T.LongType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPANIES = _struct(
    ("id", ID), ("name", T.StringType()), ("parent_id", ID), ("currency_id", ID),
    ("ou_is_self_balanced", T.BooleanType()), ("inter_ou_clearing_account_id", ID),
)

BRANCHES = _struct(
    ("id", ID), ("name", T.StringType()), ("branch_code", T.StringType()), ("company_id", ID),
    ("address", T.StringType()), ("telephone", T.StringType()), ("gst_no", T.StringType()),
    ("sale_terms", T.StringType()), ("purchase_terms", T.StringType()),
)

OPERATING_UNITS = _struct(
    ("id", ID), ("code", T.StringType()), ("name", T.StringType()), ("active", T.BooleanType()),
    ("company_id", ID), ("partner_id", ID), ("create_uid", ID),
)

APP_USERS = _struct(
    ("id", ID), ("login", T.StringType()), ("name", T.StringType()), ("company_id", ID),
    ("branch_id", ID), ("branch_ids", IDS), ("default_operating_unit_id", ID),
    ("operating_unit_ids", IDS), ("is_unit_manager", T.BooleanType()),
    ("is_branch_manager", T.BooleanType()), ("active", T.BooleanType()),
)

ACCOUNTS = _struct(
    ("id", ID), ("code", T.StringType()), ("name", T.StringType()), ("company_id", ID),
    ("internal_type", T.StringType()), ("internal_group", T.StringType()),
    ("include_initial_balance", T.BooleanType()), ("reconcile", T.BooleanType()),
    ("deprecated", T.BooleanType()), ("tag_ids", IDS),
    ("name_translations", _struct(("fr_FR", T.StringType()), ("de_DE", T.StringType()),
                                  ("es_ES", T.StringType()))),
)

JOURNALS = _struct(
    ("id", ID), ("code", T.StringType()), ("name", T.StringType()), ("type", T.StringType()),
    ("company_id", ID), ("currency_id", ID), ("operating_unit_id", ID),
    ("default_account_id", ID), ("payment_debit_account_id", ID),
    ("payment_credit_account_id", ID), ("post_at_bank_rec", T.BooleanType()),
)

CURRENCY_RATES = _struct(
    ("id", ID), ("currency_id", ID), ("company_id", ID), ("name", T.DateType()), ("rate", RATE),
)

BUDGET_LINES = _struct(
    ("id", ID), ("budget_id", ID), ("budget_name", T.StringType()), ("budget_state", T.StringType()),
    ("company_id", ID), ("position_id", ID), ("position_name", T.StringType()),
    ("position_account_ids", IDS), ("analytic_account_id", ID), ("date_from", T.DateType()),
    ("date_to", T.DateType()), ("paid_date", T.DateType()), ("planned_amount", MONEY),
)

MOVES = _struct(
    ("id", ID), ("name", T.StringType()), ("ref", T.StringType()), ("move_type", T.StringType()),
    ("state", T.StringType()), ("date", T.DateType()), ("invoice_date_due", T.DateType()),
    ("company_id", ID), ("journal_id", ID), ("partner_id", ID), ("currency_id", ID),
    ("user_id", ID), ("branch_id", ID), ("operating_unit_id", ID), ("reversed_entry_id", ID),
    ("payment_id", ID), ("create_date", T.TimestampNTZType()),
)

MOVE_LINES = _struct(
    ("id", ID), ("move_id", ID), ("move_name", T.StringType()), ("parent_state", T.StringType()),
    ("company_id", ID), ("journal_id", ID), ("account_id", ID), ("partner_id", ID),
    ("branch_id", ID), ("operating_unit_id", ID), ("date", T.DateType()),
    ("date_maturity", T.DateType()), ("name", T.StringType()), ("debit", MONEY),
    ("credit", MONEY), ("balance", MONEY), ("amount_currency", MONEY), ("currency_id", ID),
    ("company_currency_id", ID), ("tax_line_id", ID), ("tax_ids", IDS),
    ("tax_exigible", T.BooleanType()), ("analytic_account_id", ID), ("analytic_tag_ids", IDS),
    ("product_id", ID), ("quantity", QTY), ("reconciled", T.BooleanType()),
    ("full_reconcile_id", ID), ("matching_number", T.StringType()),
    ("create_date", T.TimestampNTZType()),
)

PARTIAL_RECONCILES = _struct(
    ("id", ID), ("debit_move_id", ID), ("credit_move_id", ID), ("amount", MONEY),
    ("debit_amount_currency", MONEY), ("credit_amount_currency", MONEY),
    ("debit_currency_id", ID), ("credit_currency_id", ID), ("company_id", ID),
    ("max_date", T.DateType()), ("full_reconcile_id", ID), ("create_date", T.TimestampNTZType()),
)

ANALYTIC_LINES = _struct(
    ("id", ID), ("name", T.StringType()), ("date", T.DateType()), ("amount", MONEY),
    ("unit_amount", QTY), ("account_id", ID), ("general_account_id", ID), ("move_id", ID),
    ("company_id", ID), ("partner_id", ID), ("product_id", ID), ("operating_unit_id", ID),
)

# Table name -> declared schema, for every table the library reads.
WAREHOUSES = _struct(
    ("id", ID), ("code", T.StringType()), ("name", T.StringType()), ("company_id", ID), ("branch_id", ID),
    ("input_location_id", ID), ("stock_location_id", ID), ("output_location_id", ID),
)

STOCK_LOCATIONS = _struct(
    ("id", ID), ("name", T.StringType()), ("usage", T.StringType()), ("company_id", ID), ("branch_id", ID),
)

TILLS = _struct(
    ("id", ID), ("name", T.StringType()), ("company_id", ID), ("branch_id", ID), ("stock_location_id", ID),
    ("journal_id", ID),
)

ANALYTIC_ACCOUNTS = _struct(
    ("id", ID), ("code", T.StringType()), ("name", T.StringType()), ("active", T.BooleanType()), ("company_id", ID),
    ("operating_unit_ids", T.ArrayType(ID)),
)

TABLES = {
    "companies": COMPANIES,
    "branches": BRANCHES,
    "operating_units": OPERATING_UNITS,
    "app_users": APP_USERS,
    "accounts": ACCOUNTS,
    "journals": JOURNALS,
    "currency_rates": CURRENCY_RATES,
    "budget_lines": BUDGET_LINES,
    "moves": MOVES,
    "move_lines": MOVE_LINES,
    "partial_reconciles": PARTIAL_RECONCILES,
    "analytic_lines": ANALYTIC_LINES,
    "warehouses": WAREHOUSES,
    "stock_locations": STOCK_LOCATIONS,
    "tills": TILLS,
    "analytic_accounts": ANALYTIC_ACCOUNTS,
}

# Master tables have a fixed, small size and are safe to broadcast.
MASTER_TABLES = frozenset({
    "companies", "branches", "operating_units", "app_users", "accounts", "journals",
    "currency_rates", "budget_lines",
})
