"""Journal summaries, segment totals and invoice analysis."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, month_start
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import msum, msum0, qsum0

_AMOUNTS = ("debit", "credit", "balance")


def _period_lines(lines: DataFrame, date_from, date_to, cols: Sequence[str], state_cond=None) -> DataFrame:
    cond = posted() if state_cond is None else state_cond
    cond = cond & (F.col("date") >= F.lit(as_date(date_from))) & (F.col("date") <= F.lit(as_date(date_to)))
    return dedupe(lines.where(cond).select("id", *cols))


def consolidated_journals(lines: DataFrame, date_from, date_to, journal_id: int | None = None,
                          account_id: int | None = None) -> DataFrame:
    """Debit, credit and balance per company, journal, account, year and month; no conversion.

    ``journal_id`` and ``account_id`` optionally drill down to one journal or
    account. Display order is journal, account code, year and month.
    """
    src = lines
    if journal_id is not None:
        src = src.where(F.col("journal_id") == journal_id)
    if account_id is not None:
        src = src.where(F.col("account_id") == account_id)
    ln = _period_lines(src, date_from, date_to, ["company_id", "journal_id", "account_id", "date", *_AMOUNTS])
    return ln.groupBy("company_id", "journal_id", "account_id", F.year("date").alias("year"),
                      F.month("date").alias("month")).agg(*[msum(c).alias(c) for c in _AMOUNTS])


def journal_rollup(lines: DataFrame, date_from, date_to) -> DataFrame:
    """Consolidated-journal subtotals per company at four levels, in one aggregate.

    Levels: ``journal_account_month``, ``journal_account``, ``journal`` and
    ``month`` (across journals). Subtotals never mix companies. The monthly
    cells are aggregated first; the four levels are grouping sets over them.
    """
    ln = _period_lines(lines, date_from, date_to, ["company_id", "journal_id", "account_id", "date", *_AMOUNTS])
    cells = ln.groupBy("company_id", "journal_id", "account_id", F.year("date").alias("year"),
                       F.month("date").alias("month")).agg(*[F.sum(c).alias(c) for c in _AMOUNTS])
    rolled = cells.groupingSets(
        [["company_id", "journal_id", "account_id", "year", "month"],
         ["company_id", "journal_id", "account_id"],
         ["company_id", "journal_id"],
         ["company_id", "year", "month"]],
        "company_id", "journal_id", "account_id", "year", "month",
    ).agg(*[msum(c).alias(c) for c in _AMOUNTS],
          F.grouping_id("company_id", "journal_id", "account_id", "year", "month").alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "journal_account_month").when(F.col("_gid") == 3, "journal_account")
             .when(F.col("_gid") == 7, "journal").when(F.col("_gid") == 12, "month"))
    return rolled.select(level.alias("level"), "company_id", "journal_id", "account_id",
                         F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                         *_AMOUNTS)


def journal_audit(lines: DataFrame, date_from, date_to, state: str = "all") -> DataFrame:
    """Printable journal audit rows with entry label, truncated label and journal totals.

    ``state='posted'`` keeps posted lines; ``'all'`` keeps every line that is
    not cancelled. An entry named ``/`` (a draft) shows as ``*`` and its id.
    The label is the first 35 characters of the line name. Journal totals are
    a per-journal aggregate joined back (not a window over a whole journal).
    """
    if state not in ("all", "posted"):
        raise ValueError(f"unknown state {state!r}")
    cond = posted() if state == "posted" else (F.col("parent_state") != "cancel")
    ln = _period_lines(lines, date_from, date_to,
                       ["journal_id", "move_id", "move_name", "date", "account_id", "partner_id", "name",
                        "debit", "credit"], cond)
    totals = ln.groupBy("journal_id").agg(msum("debit").alias("journal_debit"),
                                          msum("credit").alias("journal_credit"))
    entry = F.when(F.col("move_name") == "/", F.concat(F.lit("*"), F.col("move_id").cast("string"))).otherwise(
        F.col("move_name"))
    label = F.coalesce(F.substring("name", 1, 35), F.lit(""))
    return ln.join(totals, "journal_id").select(
        "journal_id", F.col("id").alias("line_id"), "date", entry.alias("entry"), "account_id", "partner_id",
        label.alias("label"), "debit", "credit", "journal_debit", "journal_credit")


def segment_totals(lines: DataFrame) -> DataFrame:
    """Line count, debit, credit and balance per company, unit (NULL a group) and account, posted lines."""
    ln = dedupe(lines.where(posted()).select("id", "company_id", "operating_unit_id", "account_id", *_AMOUNTS))
    return ln.groupBy("company_id", "operating_unit_id", "account_id").agg(
        F.count("*").alias("line_count"), *[msum(c).alias(c) for c in _AMOUNTS])


INVOICE_TYPES = ("out_invoice", "out_refund", "in_invoice", "in_refund")


def invoice_analysis(lines: DataFrame, moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """Invoice-line count, quantity and amount by branch, unit, document type, state and month.

    Invoice lines are the product lines of draft or posted invoices and
    refunds: tax lines and receivable or payable lines are left out. Amount is
    ``-balance`` (income positive for customer documents).
    """
    docs = moves.where(F.col("move_type").isin(*INVOICE_TYPES) & F.col("state").isin("draft", "posted")).select(
        F.col("id").alias("move_id"), "move_type", "state")
    skip = account_flags(accounts).where(F.col("_type").isin("receivable", "payable")).select("account_id")
    ln = lines.where(F.col("tax_line_id").isNull()).join(skip, "account_id", "left_anti")
    ln = dedupe(ln.select("id", "move_id", "branch_id", "operating_unit_id", "date", "quantity", "balance"))
    ln = ln.join(docs, "move_id")
    return ln.groupBy("branch_id", "operating_unit_id", "move_type", "state", month_start("date").alias("month")).agg(
        F.count("*").alias("line_count"), qsum0("quantity").alias("quantity"),
        msum0(-F.col("balance")).alias("amount"))


def segment_profit_and_loss(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly income, expense and result per company, branch and unit (NULL segments are groups)."""
    pl = account_flags(accounts).where(F.col("_group").isin("income", "expense")).select("account_id", "_group")
    ln = dedupe(lines.where(posted()).select("id", "company_id", "branch_id", "operating_unit_id", "account_id",
                                             "date", "balance"))
    ln = ln.join(pl, "account_id")
    out = ln.groupBy("company_id", month_start("date").alias("month"), "branch_id", "operating_unit_id").agg(
        msum0(F.when(F.col("_group") == "income", -F.col("balance"))).alias("income"),
        msum0(F.when(F.col("_group") == "expense", F.col("balance"))).alias("expense"))
    return out.withColumn("result", (F.col("income") - F.col("expense")).cast("decimal(18,2)"))
