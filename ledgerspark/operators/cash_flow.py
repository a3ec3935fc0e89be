"""Direct-method cash flow.

Liquidity accounts are the accounts configured on cash and bank journals.
Cash entries are entries with a posted line on a liquidity account in the
period. Their other lines explain where the cash went; entries they settle
(invoices paid by them) are spread over their own accounts by the share paid.
Amounts keep the ledger sign, so an inflow of cash is negative here.
Id lists stay distributed: every "entry in list" test is a semi or anti join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import dedupe, posted
from ledgerspark.functions.money import msum0, round2, zero
from ledgerspark.sources.tables import stored


def liquidity_accounts(journals: DataFrame, journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Distinct non-null default and payment accounts of the selected (or all cash and bank) journals."""
    sel = (journals.where(F.col("id").isin(list(journal_ids))) if journal_ids
           else journals.where(F.col("type").isin("bank", "cash")))
    accs = F.array("default_account_id", "payment_debit_account_id", "payment_credit_account_id")
    return sel.select(F.explode(accs).alias("account_id")).where(F.col("account_id").isNotNull()).distinct()


def _in_period(date_from, date_to):
    return (F.col("date") >= F.lit(as_date(date_from))) & (F.col("date") <= F.lit(as_date(date_to)))


def liquidity_entries(lines: DataFrame, journals: DataFrame, date_from, date_to,
                      journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Distinct entries with a posted line in the period on a liquidity account."""
    liq = liquidity_accounts(journals, journal_ids)
    ln = lines.where(posted() & _in_period(date_from, date_to)).join(liq, "account_id", "left_semi")
    return ln.select("move_id").distinct()


def _matches(partials: DataFrame, date_from, date_to) -> DataFrame:
    """The period's matches as seen from either line: ``id``, ``other_id`` and the amount ``m``, minus on the debit side."""
    sides = F.array(F.struct(F.col("credit_move_id").alias("id"), F.col("debit_move_id").alias("other_id"), F.col("amount").alias("m")),
                    F.struct(F.col("debit_move_id").alias("id"), F.col("credit_move_id").alias("other_id"), (-F.col("amount")).alias("m")))
    return partials.where(F.col("max_date").between(F.lit(as_date(date_from)), F.lit(as_date(date_to)))).select(F.inline(sides))


def cash_movements(lines: DataFrame, journals: DataFrame, partials: DataFrame, date_from, date_to,
                   journal_ids: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """What all cash-flow figures of a period start from, written once: ``(entry_lines, settled)``.

    ``entry_lines`` holds the posted lines of cash entries and of the entries they settle: ``is_cash`` tells
    them apart, ``on_liquidity`` marks liquidity accounts, and ``matched`` sums the line's matches in the
    period (plus on the credit side, minus on the debit side). ``settled`` sums the matches with
    cash entries per settled entry and account.
    """
    liquid = liquidity_accounts(journals, journal_ids).select("account_id", F.lit(True).alias("on_liquidity"))
    cash = stored(liquidity_entries(lines, journals, date_from, date_to, journal_ids), "cash-entries")
    matches = _matches(partials, date_from, date_to)
    per_line = matches.groupBy("id").agg(F.sum("m").alias("matched"))
    narrow = lines.where(posted()).select("id", "move_id", "account_id", "balance")

    ends = dedupe(narrow.join(per_line.select("id"), "id", "left_semi").drop("balance")).join(
        cash.withColumn("is_cash", F.lit(True)), "move_id", "left").join(liquid, "account_id", "left")
    ends = stored(ends, "matched-lines")
    paying = ends.where("is_cash AND on_liquidity IS NULL").select("id")
    paid = ends.where("is_cash IS NULL").select(F.col("id").alias("other_id"), "move_id", "account_id")
    settled = stored(matches.join(paying, "id", "left_semi").join(paid, "other_id").groupBy("move_id", "account_id").agg(
        F.sum("m").alias("paid")), "settled-entries")

    entries = cash.withColumn("is_cash", F.lit(True)).union(settled.select("move_id", F.lit(False)).distinct())
    entry_lines = dedupe(narrow.join(entries, "move_id")).join(liquid, "account_id", "left").join(per_line, "id", "left")
    return stored(entry_lines.withColumns({"on_liquidity": F.coalesce("on_liquidity", F.lit(False)),
                                           "matched": F.coalesce("matched", zero())}), "cash-flow-lines"), settled


def _unsettled(cash_lines: DataFrame) -> DataFrame:
    return cash_lines.groupBy("account_id").agg(msum0(F.col("balance") + F.coalesce("matched", F.lit(0))).alias("amount"))


def cash_flow_direct(lines: DataFrame, journals: DataFrame, partials: DataFrame, date_from, date_to,
                     journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Per non-liquidity account of cash entries: balance not settled by matches in the period.

    value = balance + partials (dated in the period) where the line is the
    credit side - those where it is the debit side.
    """
    cash = liquidity_entries(lines, journals, date_from, date_to, journal_ids)
    per_line = _matches(partials, date_from, date_to).groupBy("id").agg(F.sum("m").alias("matched"))
    other = lines.where(posted()).select("id", "move_id", "account_id", "balance").join(cash, "move_id", "left_semi").join(
        liquidity_accounts(journals, journal_ids), "account_id", "left_anti")
    return _unsettled(dedupe(other).join(per_line, "id", "left"))


def _settled_accounts(entry_lines: DataFrame, settled: DataFrame) -> DataFrame:
    """Balance and matches (``paid``, null if none) per settled entry and account, with the entry's sums over matched accounts."""
    balances = entry_lines.where("NOT is_cash").groupBy("move_id", "account_id").agg(
        F.sum("balance").cast("decimal(18,2)").alias("balance")).join(settled, ["move_id", "account_id"], "left")
    sums = balances.where("paid IS NOT NULL").groupBy("move_id").agg(msum0("paid").alias("sum_r"), msum0("balance").alias("sum_t"))
    return balances.join(sums, "move_id")


def cash_paid_ratio(lines: DataFrame, journals: DataFrame, partials: DataFrame, date_from, date_to,
                    journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Per entry settled in the period by cash entries: matched sum, balance sum and paid ratio."""
    sums = _settled_accounts(*cash_movements(lines, journals, partials, date_from, date_to, journal_ids))
    ratio = F.when(F.col("sum_t") != 0, (F.col("sum_r") / F.col("sum_t")).cast("decimal(38,18)"))
    return sums.select("move_id", "sum_r", "sum_t").distinct().withColumn("ratio", ratio)


def _allocated(entry_lines: DataFrame, settled: DataFrame) -> DataFrame:
    share = ((F.col("balance") * F.col("sum_r")).cast("decimal(28,4)") / F.col("sum_t")).cast("decimal(38,12)")
    part = (F.when((F.col("sum_t") != 0) & F.col("paid").isNull(), share)
            .when((F.col("sum_t") == 0) & F.col("paid").isNotNull(), -F.col("paid")))
    parts = _settled_accounts(entry_lines, settled).withColumn("part", part).where("part IS NOT NULL")
    return parts.groupBy("account_id").agg(F.sum("part").alias("_sum")).select("account_id", round2(F.col("_sum")).alias("amount"))


def cash_flow_allocated(lines: DataFrame, journals: DataFrame, partials: DataFrame, date_from, date_to,
                        journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Cash flow of settled entries spread over their other accounts by the paid ratio.

    Per account of such an entry with balance B: B x sum_r / sum_t when the
    entry has a non-zero balance on matched accounts and this account was not
    matched; minus the matches when that balance is zero and the account was matched. The
    per-account sum is rounded once.
    """
    return _allocated(*cash_movements(lines, journals, partials, date_from, date_to, journal_ids))


def liquidity_balance(lines: DataFrame, journals: DataFrame, date_from, date_to,
                      journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Opening (before the period) and closing (to its end) balance of each liquidity account."""
    liq = liquidity_accounts(journals, journal_ids)
    frm, to = as_date(date_from), as_date(date_to)
    ln = dedupe(lines.where(posted() & (F.col("date") <= F.lit(to))).join(liq, "account_id", "left_semi")
                .select("id", "account_id", "date", "balance"))
    sums = ln.groupBy("account_id").agg(
        msum0(F.when(F.col("date") < F.lit(frm), F.col("balance"))).alias("opening"),
        msum0("balance").alias("closing"))
    out = liq.join(sums, "account_id", "left")
    return out.select("account_id", F.coalesce("opening", zero()).alias("opening"),
                      F.coalesce("closing", zero()).alias("closing"))


def default_sections(accounts: DataFrame) -> DataFrame:
    """Account -> cash-flow section: operating, investing or financing.

    Receivable, payable, income and expense accounts are operating; other
    assets are investing; equity and other liabilities are financing.
    """
    t, g = F.col("internal_type"), F.col("internal_group")
    section = (F.when(t.isin("receivable", "payable") | g.isin("income", "expense"), "operating")
               .when(g == "asset", "investing").otherwise("financing"))
    return accounts.select(F.col("id").alias("account_id"), section.alias("section"))


def cash_flow_statement(lines: DataFrame, journals: DataFrame, partials: DataFrame, accounts: DataFrame,
                        date_from, date_to, sections: DataFrame | None = None,
                        journal_ids: Sequence[int] | None = None) -> DataFrame:
    """Opening cash, flows per section, closing cash and the unexplained difference, per company.

    Flows are ``-(direct + allocated)`` per account, mapped to sections by
    ``sections`` (account_id, section); unmapped accounts fall in ``other``.
    ``unexplained`` = closing - opening - flows; it is zero for a single
    currency and no segment filter, and shows cross-unit or unmatched cash.
    """
    sec = sections if sections is not None else default_sections(accounts)
    company = accounts.select(F.col("id").alias("account_id"), "company_id")
    entry_lines, settled = cash_movements(lines, journals, partials, date_from, date_to, journal_ids)
    flows = _unsettled(entry_lines.where("is_cash AND NOT on_liquidity")).unionByName(_allocated(entry_lines, settled))
    flows = flows.join(company, "account_id").join(sec, "account_id", "left").select(
        "company_id", F.coalesce("section", F.lit("other")).alias("line"), (-F.col("amount")).alias("amount"))
    cash = liquidity_balance(lines, journals, date_from, date_to, journal_ids).join(company, "account_id")
    opening = cash.select("company_id", F.lit("opening_cash").alias("line"), F.col("opening").alias("amount"))
    closing = cash.select("company_id", F.lit("closing_cash").alias("line"), F.col("closing").alias("amount"))
    lines_ = opening.unionByName(flows).unionByName(closing).groupBy("company_id", "line").agg(
        msum0("amount").alias("amount"))
    # Unexplained = closing - opening - flows, from the small per-line table.
    sign = F.when(F.col("line") == "closing_cash", 1).otherwise(-1)
    unexplained = lines_.groupBy("company_id").agg(msum0(F.col("amount") * sign).alias("amount")).select(
        "company_id", F.lit("unexplained").alias("line"), "amount")
    position = (F.when(F.col("line") == "opening_cash", 0).when(F.col("line") == "closing_cash", 2)
                .when(F.col("line") == "unexplained", 3).otherwise(1))
    return lines_.unionByName(unexplained).withColumn("position", position)
