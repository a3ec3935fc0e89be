"""Currency rates, conversion and translated account names.

A rate is expressed in units of the currency per unit of the company
currency. Only positive rates are usable; a missing rate reads as 1.
Conversions multiply before dividing and round each line to cents, half away
from zero, before anything is summed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.asof import as_of_join
from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import dedupe, posted
from ledgerspark.functions.money import convert, msum0, unit_rate
from ledgerspark.functions.tree import descendants



def usable_rates(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("rate") > 0)


def rates_as_of(rates: DataFrame, as_of) -> DataFrame:
    """Latest positive rate on or before ``as_of`` per currency and company."""
    d = as_date(as_of)
    return usable_rates(rates).where(F.col("name") <= F.lit(d)).groupBy("currency_id", "company_id").agg(
        F.max_by("rate", "name").alias("rate"), F.max("name").alias("rate_date"))


def rate_of(df: DataFrame, table: DataFrame, currency_col: str, name: str) -> DataFrame:
    """Join the as-of rate of ``currency_col`` for the row's company as ``name`` (1 if none)."""
    r = table.select(F.col("currency_id").alias("_cur_" + name), F.col("company_id").alias("_co_" + name),
                     F.col("rate").alias("_r_" + name))
    j = df.join(r, (df[currency_col] == r["_cur_" + name]) & (df["company_id"] == r["_co_" + name]), "left")
    return j.withColumn(name, F.coalesce(F.col("_r_" + name), unit_rate())).drop(
        "_cur_" + name, "_co_" + name, "_r_" + name)


def to_reporting_currency(lines: DataFrame, rates: DataFrame, currency_id: int, as_of) -> DataFrame:
    """Each line's debit, credit and balance in currency ``currency_id`` at ``as_of``.

    Factor = rate(reporting currency) / rate(company currency), both the
    company's rates as of the date; every amount is rounded separately.
    """
    table = rates_as_of(rates, as_of)
    ln = dedupe(lines.select("id", "company_id", "company_currency_id", "debit", "credit", "balance"))
    ln = ln.withColumn("_target", F.lit(int(currency_id)).cast("bigint"))
    ln = rate_of(ln, table, "_target", "_num")
    ln = rate_of(ln, table, "company_currency_id", "_den")
    return ln.select("id", *[convert(F.col(c), F.col("_num"), F.col("_den")).alias(c)
                             for c in ("debit", "credit", "balance")])


def convert_lines(lines: DataFrame, rates: DataFrame, currency_id: int, as_of,
                  amounts: Sequence[str] = ("debit", "credit", "balance")) -> DataFrame:
    """The same conversion applied in place to a line DataFrame (other columns kept)."""
    table = rates_as_of(rates, as_of)
    ln = lines.withColumn("_target", F.lit(int(currency_id)).cast("bigint"))
    ln = rate_of(ln, table, "_target", "_num")
    ln = rate_of(ln, table, "company_currency_id", "_den")
    for c in amounts:
        ln = ln.withColumn(c, convert(F.col(c), F.col("_num"), F.col("_den")))
    return ln.drop("_target", "_num", "_den")


def convert_at_entry_date(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Company-currency amounts of foreign-currency lines recomputed at the line date.

    ``converted = round(amount_currency x rate(company currency) / rate(line
    currency), 2)`` with the company's rates as of the line date; positive
    becomes debit, negative credit; ``difference`` is against the stored
    balance. The rates are found with an as-of join (see ``as_of_join``).
    """
    ln = dedupe(lines.where(
        (F.col("currency_id") != F.col("company_currency_id")) & F.col("amount_currency").isNotNull()
    ).select("id", "company_id", "date", "currency_id", "company_currency_id", "amount_currency",
             "balance"))
    good = usable_rates(rates).select("currency_id", "company_id", "name", "rate")
    ln = as_of_join(ln, good, ["currency_id", "company_id"], "date", "name", ["rate"], "line_")
    comp = good.withColumnRenamed("currency_id", "company_currency_id")
    ln = as_of_join(ln, comp, ["company_currency_id", "company_id"], "date", "name", ["rate"], "company_")
    conv = convert(F.col("amount_currency"), F.coalesce("company_rate", unit_rate()), F.coalesce("line_rate", unit_rate()))
    ln = ln.withColumn("converted", conv)
    zero = F.lit(0).cast("decimal(18,2)")
    return ln.select(
        "id", "converted",
        F.when(F.col("converted") > 0, F.col("converted")).otherwise(zero).alias("debit"),
        F.when(F.col("converted") < 0, -F.col("converted")).otherwise(zero).cast("decimal(18,2)").alias("credit"),
        (F.col("converted") - F.col("balance")).cast("decimal(18,2)").alias("difference"))


def localized_accounts(accounts: DataFrame, lang: str) -> DataFrame:
    """Account names in ``lang``, falling back to the base name when missing or empty."""
    if lang not in ("fr_FR", "de_DE", "es_ES"):
        raise ValueError(f"unsupported language {lang!r}")
    t = F.col("name_translations").getField(lang)
    return accounts.select("id", "code", F.when(t.isNotNull() & (t != ""), t).otherwise(F.col("name"))
                           .alias("display_name"))


def consolidated_balance_by_code(lines: DataFrame, accounts: DataFrame, companies: DataFrame,
                                 rates: DataFrame, root_company: int, as_of) -> DataFrame:
    """Closing balance per account code of a company and all companies below it.

    Each line's balance is converted to the root company's currency with the
    line company's rates as of ``as_of``, rounded per line, then summed.
    ``companies`` counts the group companies contributing to the code.
    """
    d = as_date(as_of)
    root_currency = companies.select(F.col("id").alias("ancestor_id"), F.col("currency_id").alias("_target"))
    group = descendants(companies).where(F.col("ancestor_id") == root_company).join(
        root_currency, "ancestor_id").select(F.col("descendant_id").alias("company_id"), "_target")
    ln = dedupe(lines.where(posted() & (F.col("date") <= F.lit(d)))
                .select("id", "company_id", "account_id", "company_currency_id", "balance"))
    ln = ln.join(group, "company_id")
    table = rates_as_of(rates, d)
    ln = rate_of(ln, table, "_target", "_num")
    ln = rate_of(ln, table, "company_currency_id", "_den")
    ln = ln.withColumn("balance", convert(F.col("balance"), F.col("_num"), F.col("_den")))
    codes = accounts.select(F.col("id").alias("account_id"), "code")
    return ln.join(codes, "account_id").groupBy("code").agg(
        msum0("balance").alias("balance"), F.count_distinct("company_id").alias("companies"))
