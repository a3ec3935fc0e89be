"""Selecting journal lines: segments, periods, ledger filters, tags, open items."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import dedupe


def segment_scope(lines: DataFrame, branches: DataFrame, units: DataFrame,
                  company_ids: Sequence[int], branch_ids: Sequence[int] = (),
                  unit_ids: Sequence[int] = ()) -> DataFrame:
    """Lines whose branch and operating unit are both selected.

    An empty branch (unit) selection means every branch (unit) of the chosen
    companies, so a line with no branch or no unit never passes. With no
    company selected, nothing is kept.
    """
    companies = list(company_ids or [])
    ln = lines.where(F.col("company_id").isin(companies)) if companies else lines.where(F.lit(False))
    if branch_ids:
        ln = ln.where(F.col("branch_id").isin(list(branch_ids)))
    else:
        members = branches.where(F.col("company_id").isin(companies)).select(F.col("id").alias("branch_id"))
        ln = ln.join(members, "branch_id", "left_semi")
    if unit_ids:
        ln = ln.where(F.col("operating_unit_id").isin(list(unit_ids)))
    else:
        members = units.where(F.col("company_id").isin(companies)).select(
            F.col("id").alias("operating_unit_id"))
        ln = ln.join(members, "operating_unit_id", "left_semi")
    return dedupe(ln.select("id", "company_id", "branch_id", "operating_unit_id"))


def period_filter(lines: DataFrame, accounts: DataFrame, date_from=None, date_to=None,
                  mode: str = "carry", date_col: str = "date") -> DataFrame:
    """Line ids for a period, with the date used for the test.

    ``mode``: ``carry`` (in the period, or on an account carried forward),
    ``initial`` (before the period) or ``strict`` (in the period). Every mode
    stops at ``date_to``. ``date_col='date_maturity'`` ages on the due date,
    falling back to the posting date. Absent bounds do not limit.
    """
    if mode not in ("carry", "initial", "strict"):
        raise ValueError(f"unknown mode {mode!r}")
    if date_col not in ("date", "date_maturity"):
        raise ValueError(f"unknown date column {date_col!r}")
    used = F.col("date") if date_col == "date" else F.coalesce("date_maturity", "date")
    frm, to = as_date(date_from), as_date(date_to)
    cond = F.lit(True)
    if to is not None:
        cond = cond & (used <= F.lit(to))
    ln = lines
    if mode == "initial" and frm is not None:
        cond = cond & (used < F.lit(frm))
    elif mode == "strict" and frm is not None:
        cond = cond & (used >= F.lit(frm))
    elif mode == "carry" and frm is not None:
        flags = accounts.select(F.col("id").alias("account_id"), F.col("include_initial_balance").alias("_carry"))
        ln = ln.join(flags, "account_id", "left")
        cond = cond & ((used >= F.lit(frm)) | F.coalesce(F.col("_carry"), F.lit(False)))
    return dedupe(ln.where(cond).select("id", used.alias("used_date")))


def ledger_filter(lines: DataFrame, branch_id: int | None = None,
                  unit_ids: Sequence[int] | None = None,
                  journal_ids: Sequence[int] | None = None, state: str = "posted",
                  company_ids: Sequence[int] | None = None,
                  account_ids: Sequence[int] | None = None,
                  analytic_account_ids: Sequence[int] | None = None) -> DataFrame:
    """Line ids passing every given filter (an absent filter does not filter).

    A present but empty ``company_ids`` matches nothing; other empty lists do
    not filter. ``state='all'`` disables the entry-state test.
    """
    cond = F.lit(True)
    if branch_id is not None:
        cond = cond & (F.col("branch_id") == branch_id)
    for col, values in (("operating_unit_id", unit_ids), ("journal_id", journal_ids),
                        ("account_id", account_ids), ("analytic_account_id", analytic_account_ids)):
        if values:
            cond = cond & F.col(col).isin(list(values))
    if company_ids is not None:
        cond = cond & (F.col("company_id").isin(list(company_ids)) if company_ids else F.lit(False))
    if state != "all":
        cond = cond & (F.col("parent_state") == state)
    return dedupe(lines.where(cond).select("id"))


def tag_filter(lines: DataFrame, accounts: DataFrame, account_tags: Sequence[int] | None = None,
               analytic_tags: Sequence[int] | None = None) -> DataFrame:
    """Line ids whose account carries a listed tag and whose line carries a listed analytic tag.

    Tags are matched with ``arrays_overlap`` on the row itself, so a line is
    never repeated however many tags match.
    """
    ln = lines
    cond = F.lit(True)
    if account_tags is not None:
        wanted = F.array(*[F.lit(int(t)).cast("bigint") for t in account_tags])
        tagged = accounts.where(F.coalesce(F.arrays_overlap("tag_ids", wanted), F.lit(False))).select(
            F.col("id").alias("account_id"))
        ln = ln.join(tagged, "account_id", "left_semi")
    if analytic_tags is not None:
        wanted = F.array(*[F.lit(int(t)).cast("bigint") for t in analytic_tags])
        cond = cond & F.coalesce(F.arrays_overlap("analytic_tag_ids", wanted), F.lit(False))
    return dedupe(ln.where(cond).select("id"))


def match_edges(partials: DataFrame, cols: Sequence[str] = ("max_date",)) -> DataFrame:
    """Each partial as two rows, one per matched line: ``line_id``, ``side`` and ``cols``.

    ``side`` is ``debit`` for the line in ``debit_move_id`` and ``credit`` for
    the line in ``credit_move_id``; the partial id is kept as ``partial_id``.
    """
    sides = F.array(
        F.struct(F.col("debit_move_id").alias("line_id"), F.lit("debit").alias("side")),
        F.struct(F.col("credit_move_id").alias("line_id"), F.lit("credit").alias("side")))
    return partials.select(F.col("id").alias("partial_id"), *cols, F.explode(sides).alias("e")).select(
        "partial_id", "e.line_id", "e.side", *cols)


def open_items_as_of(lines: DataFrame, partials: DataFrame, as_of) -> DataFrame:
    """Lines open at ``as_of``: unreconciled, or with a match taking effect later.

    ``last_match_date`` is the latest ``max_date`` of the partials on either
    side of the line (NULL without partials).
    """
    last = match_edges(partials).groupBy("line_id").agg(F.max("max_date").alias("last_match_date"))
    ln = dedupe(lines.select("id", "reconciled"))
    j = ln.join(last.withColumnRenamed("line_id", "id"), "id", "left")
    keep = ~F.col("reconciled") | (F.col("last_match_date") > F.lit(as_date(as_of)))
    return j.where(F.coalesce(keep, F.lit(False))).select("id", "last_match_date")
