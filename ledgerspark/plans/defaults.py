"""Default report parameters of the ready-made jobs.

A reporting half-year that does not start on the fiscal-year start, so that
opening balances, fiscal-year resets and carried balances all matter.
"""

import datetime as dt

from ledgerspark.operators.statement_layout import StatementLine

DATE_FROM = dt.date(2023, 4, 1)
DATE_TO = dt.date(2023, 9, 30)
AS_OF = dt.date(2023, 9, 30)
YEAR = 2023
NOW = dt.datetime(2023, 7, 15, 12, 0, 0)
WINDOW_FROM = dt.date(2023, 3, 1)
WINDOW_TO = dt.date(2023, 8, 31)
COMPARISON_PERIODS = (
    (dt.date(2023, 4, 1), dt.date(2023, 9, 30)),
    (dt.date(2022, 4, 1), dt.date(2022, 9, 30)),
    (dt.date(2023, 1, 1), dt.date(2023, 6, 30)),
)
USER_ID = 7
REPORTING_CURRENCY = 2
ROOT_COMPANY = 1
SALE_JOURNAL = 11
DETAIL_ACCOUNTS = (101, 119, 123)
DETAIL_OFFSET = 50
DETAIL_LIMIT = 1000
PARTNERS = (500, 1000, 1002, 7)
PARTNER_OFFSET = 10
PARTNER_LIMIT = 500
SCOPE_COMPANIES = (1,)
FILTER_UNITS = (1, 2, 3)
FILTER_COMPANIES = (1, 3)
ACCOUNT_TAGS = (1, 2)
ANALYTIC_TAGS = (3, 7, 9)
LANG = "fr_FR"
SEARCH_TERMS = ("s", "SE", "desk", "", "hq", "xyz", "Ré")
SNAPSHOT_FIRST = dt.date(2021, 1, 31)
SNAPSHOT_LAST = dt.date(2024, 12, 31)
TOP_K = 20
RESTATEMENT_CUTOFF = dt.datetime(2024, 1, 1)
UPSERT_CUTOFFS = (
    dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1),
    dt.datetime(2025, 1, 1), dt.datetime(2026, 6, 1),
)
RETAINED_EARNINGS = "310000"
EXCHANGE_GAIN, EXCHANGE_LOSS = "470000", "670000"
# name, parent, accounts, sign, movement, weight
STATEMENT = (
    StatementLine("result"),
    StatementLine("operating_result", "result"),
    StatementLine("gross_margin", "operating_result"),
    StatementLine("sales", "gross_margin", "code LIKE '40%' OR code LIKE '41%'", -1, True),
    StatementLine("cost_of_goods", "gross_margin", "code LIKE '50%'", 1, True, -1),
    StatementLine("overheads", "operating_result", None, 1, True, -1),
    StatementLine("staff", "overheads", "code IN ('620000', '630000')", 1, True),
    StatementLine("premises", "overheads", "code IN ('610000', '640000')", 1, True),
    StatementLine("other_overheads", "overheads", "code IN ('650000', '660000', '680000')", 1, True),
    StatementLine("other_income", "result", "code LIKE '45%'", -1, True),
    StatementLine("exchange_differences", "result", "code IN ('470000', '670000')", -1, True),
    StatementLine("net_assets"),
    StatementLine("assets", "net_assets", "internal_group = 'asset'"),
    StatementLine("liabilities", "net_assets", "internal_group = 'liability'", -1, False, -1),
)
