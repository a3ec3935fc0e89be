"""Tax report and cash-basis taxes.

A line is the *base* of every distinct tax in its ``tax_ids`` and the *tax*
line of its ``tax_line_id``. Taxes due on payment count only lines whose tax
has become exigible (``tax_exigible``).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import dedupe, posted
from ledgerspark.functions.money import msum0

# Taxes due on payment in the sample chart: tax ids are company x 10 + slot,
# and slot 3 is the on-payment tax of each of the four companies.
ON_PAYMENT_TAXES = (13, 23, 33, 43)


def tax_roles(ln: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (line, tax, role): role 0 = base, 1 = tax line. NULL taxes never appear."""
    roles = F.concat(
        F.transform(F.array_distinct("tax_ids"), lambda t: F.struct(t.alias("tax_id"), F.lit(0).alias("role"))),
        F.array(F.struct(F.col("tax_line_id").alias("tax_id"), F.lit(1).alias("role"))))
    return ln.select(*keys, "balance", "tax_exigible", F.explode(roles).alias("x")).select(
        *keys, "balance", "tax_exigible", "x.tax_id", "x.role").where(F.col("tax_id").isNotNull())


def _sums() -> list[Column]:
    role_col = F.col("role")
    return [msum0(F.when(role_col == 0, F.col("balance"))).alias("net"),
            msum0(F.when(role_col == 1, F.col("balance"))).alias("tax")]


def tax_report(lines: DataFrame, date_from, date_to, taxes: Sequence[int] | None = None,
               on_payment: Sequence[int] = ON_PAYMENT_TAXES) -> DataFrame:
    """Net base and tax amount per tax for posted lines in the period.

    Regular taxes count every line; on-payment taxes only exigible lines.
    ``taxes`` restricts the listed taxes (default: every tax that occurs). A
    tax is listed when any posted line of the period refers to it, even if
    nothing of it is exigible yet (its sums are then zero).
    """
    ln = dedupe(lines.where(posted() & (F.col("date") >= F.lit(as_date(date_from)))
                            & (F.col("date") <= F.lit(as_date(date_to))))
                .select("id", "balance", "tax_exigible", "tax_ids", "tax_line_id"))
    r = tax_roles(ln)
    cash_basis = F.col("tax_id").isin(list(on_payment)) if on_payment else F.lit(False)
    counted = ~cash_basis | F.col("tax_exigible")
    if taxes is not None:
        r = r.where(F.col("tax_id").isin(list(taxes)))
    return r.groupBy("tax_id").agg(
        msum0(F.when(counted & (F.col("role") == 0), F.col("balance"))).alias("net"),
        msum0(F.when(counted & (F.col("role") == 1), F.col("balance"))).alias("tax"))


def cash_basis_tax(lines: DataFrame, date_from, date_to,
                   on_payment: Sequence[int] = ON_PAYMENT_TAXES) -> DataFrame:
    """Base and tax of on-payment taxes from exigible posted lines, per tax and account."""
    ln = dedupe(lines.where(posted() & F.col("tax_exigible") & (F.col("date") >= F.lit(as_date(date_from)))
                            & (F.col("date") <= F.lit(as_date(date_to))))
                .select("id", "account_id", "balance", "tax_exigible", "tax_ids", "tax_line_id"))
    r = tax_roles(ln, ["account_id"]).where(F.col("tax_id").isin(list(on_payment)))
    return r.groupBy("tax_id", "account_id").agg(*_sums())
