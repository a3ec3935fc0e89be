"""Entries booked at the end of a period: the fiscal year's closing and the revaluation of foreign balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import convert, money, zero
from ledgerspark.operators.currency import rate_of, rates_as_of
from ledgerspark.operators.scope import match_edges

OWN = ["company_id", "branch_id", "operating_unit_id"]


def _sides(balance: Column) -> tuple[Column, Column]:
    """Debit and credit of a signed balance."""
    return money(F.greatest(balance, zero())).alias("debit"), money(F.greatest(-balance, zero())).alias("credit")


def account_with_code(accounts: DataFrame, code: str, name: str = "account_id") -> DataFrame:
    """Per company the account with ``code``, the lowest id if there are several."""
    return accounts.where(F.col("code") == code).groupBy("company_id").agg(F.min("id").alias(name))


def results_to_close(lines: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """What income and expense accounts hold at the end of ``year``, per company, branch and unit.

    Rows with ``is_result`` sum up a segment's accounts and have no account. Balances of 0 are left out.
    """
    flows = account_flags(accounts).where(~F.col("_carry")).select("account_id")
    ln = lines.where(posted() & (F.col("date") <= F.lit(dt.date(year, 12, 31)))).join(flows, "account_id", "left_semi")
    held = dedupe(ln.select("id", *OWN, "account_id", "balance")).groupBy(*OWN, "account_id").agg(F.sum("balance").alias("balance"))
    return held.groupingSets([[*OWN, "account_id"], OWN], *OWN, "account_id").agg(
        F.sum("balance").alias("balance"), (F.grouping("account_id") == 1).alias("is_result")).where("balance <> 0")


def closing_lines(results: DataFrame, accounts: DataFrame, code: str) -> DataFrame:
    """The lines that bring ``results`` to 0 and their sum to the retained-earnings account, which has ``code``.

    A company without such an account gets no lines. The lines of each company, branch and unit balance.
    """
    retained = account_with_code(accounts, code, "_retained")
    balance = F.when(F.col("is_result"), F.col("balance")).otherwise(-F.col("balance"))
    return results.join(retained, "company_id").select(
        *OWN, F.when(F.col("is_result"), F.col("_retained")).otherwise(F.col("account_id")).alias("account_id"),
        "is_result", *_sides(balance))


def foreign_balances(lines: DataFrame, accounts: DataFrame, partials: DataFrame, rates: DataFrame, as_of) -> DataFrame:
    """Open foreign-currency receivables, payables and bank balances, as booked and at the rate of ``as_of``.

    One row per company, account and currency. Settled lines are left out, and so are lines with a match in another
    currency than theirs, as their open amount in currency is unknown. The total is converted and rounded once.
    """
    day = F.lit(as_date(as_of))
    money_accounts = account_flags(accounts).where(F.col("_type").isin("receivable", "payable", "liquidity")).select("account_id")
    ln = lines.where(posted() & (F.col("date") <= day) & F.col("amount_currency").isNotNull()
                     & (F.col("currency_id") != F.col("company_currency_id"))).join(money_accounts, "account_id", "left_semi")
    ln = dedupe(ln.select("id", "company_id", "account_id", "currency_id", "company_currency_id", "balance", "amount_currency"))
    sides = match_edges(partials.where(F.col("max_date") <= day), ("amount", "debit_amount_currency", "debit_currency_id",
                                                                 "credit_amount_currency", "credit_currency_id"))
    debit = F.col("side") == "debit"
    sign = F.when(debit, -1).otherwise(1)
    currency = F.when(debit, F.col("debit_currency_id")).otherwise(F.col("credit_currency_id"))
    # A line's matches are summed before they meet it; their currency is one only if the least is the greatest.
    matched = sides.groupBy(F.col("line_id").alias("id")).agg(
        F.sum(F.col("amount") * sign).alias("_matched"),
        F.sum(F.when(debit, F.col("debit_amount_currency")).otherwise(F.col("credit_amount_currency")) * sign).alias("_in_currency"),
        F.min(currency).alias("_least"), F.max(currency).alias("_greatest"))
    same = F.coalesce((F.col("_least") == F.col("currency_id")) & (F.col("_greatest") == F.col("currency_id")), F.lit(True))
    open_lines = ln.join(matched, "id", "left").where(same).withColumn(
        "booked", F.col("balance") + F.coalesce("_matched", F.lit(0))).where("booked <> 0")
    totals = open_lines.groupBy("company_id", "account_id", "currency_id", "company_currency_id").agg(
        money(F.sum(F.col("amount_currency") + F.coalesce("_in_currency", F.lit(0)))).alias("open_currency"),
        money(F.sum("booked")).alias("booked"))
    table = rates_as_of(rates, as_of)
    totals = rate_of(rate_of(totals, table, "company_currency_id", "_company_rate"), table, "currency_id", "_rate")
    return totals.withColumn("revalued", convert(F.col("open_currency"), F.col("_company_rate"), F.col("_rate"))).select(
        "company_id", "account_id", "currency_id", "open_currency", "booked", "revalued",
        money(F.col("revalued") - F.col("booked")).alias("difference"))


def revaluation_entries(balances: DataFrame, accounts: DataFrame, gain_code: str, loss_code: str) -> DataFrame:
    """Two lines per difference: one on the revalued account, one on the company's exchange gain or loss account.

    ``account_id`` is null where the company has no such account; the entry can't be booked before it has.
    """
    gain, loss = account_with_code(accounts, gain_code, "_gain"), account_with_code(accounts, loss_code, "_loss")
    by_company = balances.where("difference <> 0").join(gain, "company_id", "left").join(loss, "company_id", "left")
    other = F.when(F.col("difference") > 0, F.col("_gain")).otherwise(F.col("_loss"))
    both = by_company.select("company_id", F.col("account_id").alias("revalued_account_id"), "currency_id", F.inline(F.array(
        F.struct("account_id", F.col("difference").alias("balance")),
        F.struct(other.alias("account_id"), money(-F.col("difference")).alias("balance")))))
    return both.select("company_id", "revalued_account_id", "currency_id", "account_id", *_sides(F.col("balance")))
