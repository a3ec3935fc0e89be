"""Reports for chosen companies, branches, units and journals in one currency.

The lines in scope are selected and converted once. Trial balance, partner
ledger and ageing all start from that table, so they agree with each other.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import convert, money, msum0, unit_rate
from ledgerspark.operators.ageing import bucket_of, residual_lines
from ledgerspark.operators.currency import rates_as_of


def _with_rates(rows: DataFrame, rates: DataFrame, currency_id: int | None, as_of) -> DataFrame:
    """Add ``to_rate`` and ``from_rate``, which turn an amount in the row's company currency into the reporting currency."""
    if currency_id is None:
        return rows.withColumns({"to_rate": unit_rate(), "from_rate": unit_rate()})
    known = rates_as_of(rates, as_of)
    to = known.where(F.col("currency_id") == currency_id).select("company_id", F.col("rate").alias("_to"))
    own = known.select("company_id", F.col("currency_id").alias("company_currency_id"), F.col("rate").alias("_from"))
    return rows.join(to, "company_id", "left").join(own, ["company_id", "company_currency_id"], "left").withColumns(
        {"to_rate": F.coalesce("_to", unit_rate()), "from_rate": F.coalesce("_from", unit_rate())}).drop("_to", "_from")


def reporting_lines(lines: DataFrame, branches: DataFrame, units: DataFrame, rates: DataFrame, date_to,
                    company_ids: Sequence[int] = (), branch_ids: Sequence[int] = (), unit_ids: Sequence[int] = (),
                    journal_ids: Sequence[int] = (), currency_id: int | None = None) -> DataFrame:
    """Posted lines up to ``date_to`` in scope, each amount converted and rounded by itself.

    No companies or journals means all. No branches or units means every one of the chosen companies; a
    line without a branch or unit is never in scope. Without ``currency_id`` nothing is converted.
    ``company_balance`` keeps the balance in company currency.
    """
    chosen = posted() & (F.col("date") <= F.lit(as_date(date_to)))
    for column, ids in (("company_id", company_ids), ("branch_id", branch_ids), ("operating_unit_id", unit_ids),
                        ("journal_id", journal_ids)):
        if ids:
            chosen = chosen & F.col(column).isin(list(ids))
    rows = lines.where(chosen)
    for column, ids, owners in (("branch_id", branch_ids, branches), ("operating_unit_id", unit_ids, units)):
        if not ids:
            owners = owners.where(F.col("company_id").isin(list(company_ids))) if company_ids else owners
            rows = rows.join(owners.select(F.col("id").alias(column)), column, "left_semi")
    rows = dedupe(rows.select("id", "company_id", "branch_id", "operating_unit_id", "journal_id", "account_id", "partner_id", "date",
                              "date_maturity", "parent_state", "company_currency_id", "debit", "credit", "balance"))
    converted = _with_rates(rows, rates, currency_id, date_to).withColumn("company_balance", F.col("balance"))
    for side in ("debit", "credit"):
        converted = converted.withColumn(side, convert(F.col(side), F.col("to_rate"), F.col("from_rate")))
    return converted.withColumn("balance", money(F.col("debit") - F.col("credit")))


def reporting_matches(partials: DataFrame, companies: DataFrame, rates: DataFrame, date_to, currency_id: int | None = None) -> DataFrame:
    """Partial reconciliations with their amount in the reporting currency."""
    own = companies.select(F.col("id").alias("company_id"), F.col("currency_id").alias("company_currency_id"))
    return _with_rates(partials.join(own, "company_id", "left"), rates, currency_id, date_to).withColumn(
        "amount", convert(F.col("amount"), F.col("to_rate"), F.col("from_rate"))).select(partials.columns)


def segment_trial_balance(rows: DataFrame, accounts: DataFrame, date_from) -> DataFrame:
    """Opening balance, movement and closing balance per company, branch, unit and account.

    Income and expense of earlier fiscal years stand together in a row without an account.
    """
    start = as_date(date_from)
    flags = account_flags(accounts).select("account_id", "_carry")
    earlier_result = ~F.coalesce("_carry", F.lit(True)) & (F.col("date") < F.lit(start.replace(month=1, day=1)))
    rows = rows.join(flags, "account_id", "left").withColumn("account_id", F.when(~earlier_result, F.col("account_id")))
    before = F.col("date") < F.lit(start)
    sums = rows.groupBy("company_id", "branch_id", "operating_unit_id", "account_id").agg(
        msum0(F.when(before, F.col("balance"))).alias("initial_balance"),
        msum0(F.when(~before, F.col("debit"))).alias("debit"), msum0(F.when(~before, F.col("credit"))).alias("credit"))
    return sums.withColumn("closing_balance", money(F.col("initial_balance") + F.col("debit") - F.col("credit")))


def segment_ageing(rows: DataFrame, accounts: DataFrame, partials: DataFrame, as_of) -> DataFrame:
    """What each partner owes and is owed per company, branch and unit, by how long it is overdue.

    The open amount is found in company currency and then converted, so that a settled line leaves no odd cents.
    """
    keys = ["branch_id", "operating_unit_id"]
    types = account_flags(accounts).select("account_id", F.col("_type").alias("account_type"))
    own = rows.withColumn("balance", F.col("company_balance"))
    items = residual_lines(own, accounts, partials, as_of, ["receivable", "payable"], [*keys, "to_rate", "from_rate"]).where(
        "residual <> 0").join(types, "account_id")
    sign = F.when(F.col("account_type") == "receivable", F.col("residual")).otherwise(-F.col("residual"))
    days = F.datediff(F.lit(as_date(as_of)), F.coalesce("date_maturity", "date"))
    items = items.withColumns({"amount": convert(sign, F.col("to_rate"), F.col("from_rate")), "bucket": bucket_of(days)})
    return items.groupBy("company_id", *keys, "account_type", "partner_id").agg(
        *(msum0(F.when(F.col("bucket") == n, F.col("amount"))).alias(f"period{n}") for n in range(6)), msum0("amount").alias("total"))
