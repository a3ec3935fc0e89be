"""Payments carried through to posted lines, across operating units.

The bank side of a payment belongs to the unit that pays, the customer or
supplier side to the unit whose invoices are paid. Where these differ, clearing
lines settle the amount between the units, so that a payment over two units
has four lines and each unit's share sums to zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.lines import account_flags, dedupe
from ledgerspark.functions.money import money, zero
from ledgerspark.operators.posting import _invoice_units


def tagged_payments(lines: DataFrame, moves: DataFrame, journals: DataFrame, partials: DataFrame,
                    accounts: DataFrame) -> DataFrame:
    """The lines of all posted payments with the unit and branch they belong to.

    A line takes its journal's unit; on a receivable or payable account it takes the paid invoices'
    unit instead, if exactly one is set. All lines take the branch of the first invoice.
    ``invoice_units`` lists the invoices' units.
    """
    pay = moves.where("payment_id IS NOT NULL AND state = 'posted'")
    paid = _invoice_units(lines, moves, partials, pay).select(
        F.col("pay_move_id").alias("move_id"), F.col("_units").alias("invoice_units"), F.col("_branch").alias("branch_id"))
    unit_of = journals.select(F.col("id").alias("journal_id"), F.col("operating_unit_id").alias("_payer"))
    head = pay.select(F.col("id").alias("move_id"), "journal_id", "company_id").join(unit_of, "journal_id", "left").join(
        paid, "move_id", "left")
    partner_side = account_flags(accounts).select("account_id", F.col("_type").isin("receivable", "payable").alias("_partner_side"))
    own = dedupe(lines.select("id", "move_id", "account_id", "debit", "credit"))
    unit = F.when(F.col("_partner_side") & (F.size("invoice_units") == 1), F.col("invoice_units")[0]).otherwise(F.col("_payer"))
    return own.join(head, "move_id").join(partner_side, "account_id", "left").select(
        "move_id", F.col("id").alias("line_id"), "company_id", unit.alias("operating_unit_id"), "branch_id", "account_id",
        "debit", "credit", "invoice_units")


def payment_entries(tagged: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per payment: what each unit is out of balance (``units``) and why the payment can't be posted (``reason``).

    * ``several_invoice_units``: the invoices belong to several units, so no one unit can be paid;
    * ``unit_missing``: a line of a self-balanced company has no unit;
    * ``clearing_account_missing``: clearing is needed, but the company has no account for it.
    """
    shares = tagged.groupBy("move_id", "operating_unit_id").agg(
        F.sum(F.col("debit") - F.col("credit")).cast("decimal(18,2)").alias("balance"), F.first("company_id").alias("company_id"),
        F.first("branch_id").alias("branch_id"), F.first("invoice_units").alias("invoice_units"))
    # An entry has no more shares than there are units.
    entries = shares.groupBy("move_id").agg(
        F.collect_list(F.struct("operating_unit_id", "balance")).alias("units"),
        *(F.first(c).alias(c) for c in ("company_id", "branch_id", "invoice_units")))
    balanced = companies.select(F.col("id").alias("company_id"), F.col("ou_is_self_balanced").alias("_balanced"),
                                F.col("inter_ou_clearing_account_id").alias("clearing_account_id"))
    known = F.filter("units", lambda u: u["operating_unit_id"].isNotNull())
    open_units = F.filter(known, lambda u: u["balance"] != 0)
    clearing = F.when(F.col("_balanced") & (F.size(known) > 1), open_units)
    reason = (F.when(F.size("invoice_units") > 1, "several_invoice_units")
              .when(F.col("_balanced") & (F.size(known) < F.size("units")), "unit_missing")
              .when((F.size("to_clear") > 0) & F.col("clearing_account_id").isNull(), "clearing_account_missing"))
    return entries.join(balanced, "company_id", "left").withColumn("to_clear", clearing).select(
        "move_id", "company_id", "branch_id", "invoice_units", "units", "to_clear", "clearing_account_id", reason.alias("reason"))


def posted_payments(tagged: DataFrame, entries: DataFrame) -> DataFrame:
    """The lines of all payments that can be posted, with the clearing lines between their units."""
    sound = entries.where("reason IS NULL")
    own = tagged.join(sound.select("move_id"), "move_id", "left_semi").withColumn("is_clearing", F.lit(False))
    between = sound.select("move_id", "branch_id", "clearing_account_id", F.explode("to_clear").alias("unit"))
    balance = F.col("unit.balance")
    clearing = between.select(
        "move_id", F.lit(None).cast("bigint").alias("line_id"), "unit.operating_unit_id", F.lit(True).alias("is_clearing"), "branch_id",
        F.col("clearing_account_id").alias("account_id"), money(F.greatest(-balance, zero())).alias("debit"),
        money(F.greatest(balance, zero())).alias("credit"))
    return own.select(clearing.columns).unionByName(clearing)
