"""Partner ledger: sums, detail, matches of partnerless lines, statements.

Partner reports cover posted lines on receivable and payable accounts, in
company currency, with no fiscal-year reset. Payment counterpart lines
sometimes have no partner; a partial reconciliation between such a line and a
partner's line credits the matched amount to that partner.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import money, msum, msum0
from ledgerspark.functions.running import running_total
from ledgerspark.operators.general_ledger import page
from ledgerspark.operators.scope import match_edges

PARTNER_TYPES = ("receivable", "payable")


def partner_lines(lines: DataFrame, accounts: DataFrame, cols: Sequence[str], date_to=None,
                  types: Sequence[str] = PARTNER_TYPES) -> DataFrame:
    """Posted, distinct lines on receivable or payable accounts (up to ``date_to``)."""
    cond = posted()
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(date_to)))
    typed = account_flags(accounts).where(F.col("_type").isin(list(types))).select("account_id")
    ln = lines.where(cond).join(typed, "account_id", "left_semi")
    return dedupe(ln.select("id", *[c for c in cols if c != "id"]))


def partner_sums(lines: DataFrame, accounts: DataFrame, date_from, date_to,
                 partner_id: int | None = None) -> DataFrame:
    """Per partner, ``sum`` (in the period) and ``initial_balance`` (before it) rows.

    NULL partner is its own group, dropped when a partner is given.
    """
    frm = as_date(date_from)
    src = lines if partner_id is None else lines.where(F.col("partner_id") == partner_id)
    ln = partner_lines(src, accounts, ["partner_id", "date", "debit", "credit", "balance"], date_to)
    key = F.when(F.col("date") < F.lit(frm), F.lit("initial_balance")).otherwise(F.lit("sum"))
    return ln.groupBy("partner_id", key.alias("key")).agg(
        msum("debit").alias("debit"), msum("credit").alias("credit"), msum("balance").alias("balance"))


def partner_detail(lines: DataFrame, accounts: DataFrame, partner_ids: Sequence[int], date_from,
                   date_to, offset: int = 0, limit: int | None = None) -> DataFrame:
    """One page of a partner's period lines ordered by date and line id."""
    src = lines.where(F.col("partner_id").isin(list(partner_ids))
                      & (F.col("date") >= F.lit(as_date(date_from))))
    ln = partner_lines(src, accounts, ["partner_id", "date", "move_name", "account_id", "journal_id",
                                       "name", "debit", "credit", "balance", "matching_number"], date_to)
    return page(ln, offset, limit)


def partnerless_match_rows(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                           date_to, date_from=None) -> DataFrame:
    """Partials between a posted partnerless receivable/payable line and a partner's line.

    With ``a`` the amount and ``b`` the balance of the partner's line: debit =
    0 if b > 0 else a; credit = 0 if b < 0 else a; balance = -a if b > 0 else a.
    Each partial is split into its two line ends (equi-joins on the line id
    instead of an OR join), then the ends are paired again by partial id.
    """
    cond = F.col("max_date") <= F.lit(as_date(date_to))
    if date_from is not None:
        cond = cond & (F.col("max_date") >= F.lit(as_date(date_from)))
    edges = match_edges(partials.where(cond), ("max_date", "amount"))
    recpay = account_flags(accounts).where(F.col("_type").isin(*PARTNER_TYPES)).select(
        "account_id", F.lit(True).alias("_recpay"))
    ln = dedupe(lines.select("id", "partner_id", "parent_state", "account_id", "balance"))
    ln = ln.join(recpay, "account_id", "left").select(
        F.col("id").alias("line_id"), "partner_id", "balance",
        (F.col("partner_id").isNull() & (F.col("parent_state") == "posted")
         & F.coalesce(F.col("_recpay"), F.lit(False))).alias("_partnerless"))
    ends = edges.join(ln, "line_id")
    pairs = ends.groupBy("partial_id", "max_date", "amount").agg(
        F.max(F.when(F.col("side") == "debit", F.col("line_id"))).alias("d_line"),
        F.max(F.when(F.col("side") == "debit", F.col("partner_id"))).alias("d_partner"),
        F.max(F.when(F.col("side") == "debit", F.col("balance"))).alias("d_balance"),
        F.max(F.when(F.col("side") == "debit", F.col("_partnerless"))).alias("d_free"),
        F.max(F.when(F.col("side") == "credit", F.col("line_id"))).alias("c_line"),
        F.max(F.when(F.col("side") == "credit", F.col("partner_id"))).alias("c_partner"),
        F.max(F.when(F.col("side") == "credit", F.col("balance"))).alias("c_balance"),
        F.max(F.when(F.col("side") == "credit", F.col("_partnerless"))).alias("c_free"),
    )
    debit_free = F.col("d_free") & F.col("c_partner").isNotNull()
    credit_free = F.col("c_free") & F.col("d_partner").isNotNull()
    rows = pairs.where(debit_free | credit_free).select(
        "partial_id", "max_date", "amount",
        F.when(debit_free, F.col("c_partner")).otherwise(F.col("d_partner")).alias("partner_id"),
        F.when(debit_free, F.col("d_line")).otherwise(F.col("c_line")).alias("line_id"),
        F.when(debit_free, F.col("c_balance")).otherwise(F.col("d_balance")).alias("_b"))
    zero = F.lit(0).cast("decimal(18,2)")
    a, b = F.col("amount"), F.col("_b")
    return rows.select(
        "partial_id", "partner_id", "line_id", F.col("max_date").alias("date"),
        F.when(b > 0, zero).otherwise(a).alias("debit"),
        F.when(b < 0, zero).otherwise(a).alias("credit"),
        F.when(b > 0, -a).otherwise(a).cast("decimal(18,2)").alias("balance"))


def partnerless_matches(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                        date_from, date_to) -> DataFrame:
    """Matches dated in the period between a partnerless line and a partner's line."""
    return partnerless_match_rows(lines, accounts, partials, date_to, date_from)


def partnerless_sums(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                     date_from, date_to) -> DataFrame:
    """Per partner, partnerless-match amounts split into ``initial_balance`` and ``sum``."""
    rows = partnerless_match_rows(lines, accounts, partials, date_to)
    key = F.when(F.col("date") < F.lit(as_date(date_from)), F.lit("initial_balance")).otherwise(F.lit("sum"))
    return rows.groupBy("partner_id", key.alias("key")).agg(
        msum("debit").alias("debit"), msum("credit").alias("credit"), msum("balance").alias("balance"))


def partner_ledger_report(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                          date_from, date_to) -> DataFrame:
    """Per partner: initial balance, period debit, credit and balance, and ending balance.

    Lines of each partner (NULL is a group) plus the amounts of partnerless
    lines matched to the partner's lines.
    """
    frm = as_date(date_from)
    ln = partner_lines(lines, accounts, ["partner_id", "date", "debit", "credit", "balance"], date_to)
    m = partnerless_match_rows(lines, accounts, partials, date_to).select(
        "partner_id", "date", "debit", "credit", "balance")
    both = ln.drop("id").unionByName(m)
    before = F.col("date") < F.lit(frm)
    out = both.groupBy("partner_id").agg(
        msum0(F.when(before, F.col("balance"))).alias("initial_balance"),
        msum0(F.when(~before, F.col("debit"))).alias("debit"),
        msum0(F.when(~before, F.col("credit"))).alias("credit"),
        msum0(F.when(~before, F.col("balance"))).alias("balance"))
    return out.withColumn("ending_balance", money(F.col("initial_balance") + F.col("balance")))


def partner_statement(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                      date_from, date_to, block_size: int = 100_000) -> DataFrame:
    """Per-partner statement rows with a progressive balance.

    Rows are the partner's period lines (``source='line'``) and the
    partnerless matches credited to it (``source='match'``), ordered by date,
    lines before matches, then id. The progressive balance starts from the
    partner's initial balance and is computed blockwise, so a partner holding
    most lines does not end up in one task.
    """
    frm = as_date(date_from)
    ln = partner_lines(lines.where(F.col("partner_id").isNotNull()), accounts,
                       ["partner_id", "date", "debit", "credit", "balance"], date_to)
    m = partnerless_match_rows(lines, accounts, partials, date_to)
    rows = ln.select("partner_id", F.lit("line").alias("source"), F.col("id").alias("ref_id"),
                     "date", "debit", "credit", "balance").unionByName(
        m.select("partner_id", F.lit("match").alias("source"), F.col("partial_id").alias("ref_id"),
                 "date", "debit", "credit", "balance"))
    before = F.col("date") < F.lit(frm)
    initial = rows.where(before).groupBy("partner_id").agg(F.sum("balance").alias("_initial"))
    period = rows.where(~before).join(initial, "partner_id", "left")
    src_rank = F.when(F.col("source") == "line", 0).otherwise(1)
    out = running_total(
        period, ["partner_id"],
        {"_b_date": F.col("date"), "_b_src": src_rank, "_b_ref": F.floor(F.col("ref_id") / block_size)},
        [F.col("date"), src_rank, F.col("ref_id")], "balance", "progressive", seed=F.col("_initial"))
    return out.select("partner_id", "source", "ref_id", "date", "debit", "credit", "balance",
                      money(F.col("progressive")).alias("progressive"))
