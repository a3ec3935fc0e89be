"""Posting rules: unit and branch propagation, payment tagging, inter-unit clearing.

In a self-balanced company every operating unit's share of an entry must sum
to zero. When an entry spans several units, one clearing line per unbalanced
unit is booked on the company's inter-unit clearing account. Generated lines
are keyed by ``(move_id, operating_unit_id)``, so re-running never duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import msum0, zero



def unit_imbalance(lines: DataFrame) -> DataFrame:
    """Net of debit minus credit per entry and unit (NULL unit is a group), all states."""
    ln = dedupe(lines.select("id", "move_id", "operating_unit_id", "debit", "credit"))
    return ln.groupBy("move_id", "operating_unit_id").agg(
        msum0(F.col("debit") - F.col("credit")).alias("imbalance"), F.count("*").alias("line_count"))


def _entry_units(ln: DataFrame, companies: DataFrame) -> DataFrame:
    """Per entry, company and unit, S = sum(debit - credit), and whether the unit needs a clearing line.

    That is so for unbalanced units of multi-unit entries in self-balanced companies; ``account_id`` is the clearing account.
    """
    sb = companies.where(F.col("ou_is_self_balanced")).select(
        F.col("id").alias("company_id"), F.col("inter_ou_clearing_account_id").alias("account_id"), F.lit(True).alias("_self_balanced"))
    s = ln.groupBy("move_id", "company_id", "operating_unit_id").agg(
        F.sum(F.col("debit") - F.col("credit")).cast("decimal(18,2)").alias("S")).join(sb, "company_id", "left")
    units = F.count("operating_unit_id").over(Window.partitionBy("move_id"))
    return s.withColumn("_units", units).withColumn("_clears", F.coalesce(
        F.col("_self_balanced") & F.col("move_id").isNotNull() & F.col("operating_unit_id").isNotNull()
        & (F.col("_units") > 1) & (F.col("S") != 0), F.lit(False)))


def _clearing_targets(ln: DataFrame, companies: DataFrame) -> DataFrame:
    """Unbalanced units of multi-unit entries in self-balanced companies, with the clearing account."""
    return _entry_units(ln, companies).where("_clears")


def clearing_line_values(t: DataFrame) -> DataFrame:
    return t.select(
        "move_id", "operating_unit_id", "account_id",
        F.when(F.col("S") < 0, -F.col("S")).otherwise(zero()).cast("decimal(18,2)").alias("debit"),
        F.when(F.col("S") > 0, F.col("S")).otherwise(zero()).cast("decimal(18,2)").alias("credit"))


def inter_unit_clearing(lines: DataFrame, moves: DataFrame, companies: DataFrame) -> DataFrame:
    """Clearing lines that balance each unit's share of posted multi-unit entries.

    Journal, date, partner and branch come from the entry header. Entries of a
    company without a clearing account produce no lines (see
    ``clearing_errors``). Over its own output the job adds nothing more.
    """
    ln = dedupe(lines.where(posted()).select("id", "move_id", "company_id", "operating_unit_id", "debit", "credit"))
    t = _clearing_targets(ln, companies).where(F.col("account_id").isNotNull())
    head = moves.select(F.col("id").alias("move_id"), "journal_id", "date", "partner_id", "branch_id")
    return clearing_line_values(t).join(head, "move_id").select(
        "move_id", "operating_unit_id", "account_id", "journal_id", "date", "partner_id", "branch_id",
        "debit", "credit")


def clearing_errors(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Entries that need clearing lines in a self-balanced company with no clearing account."""
    ln = dedupe(lines.where(posted()).select("id", "move_id", "company_id", "operating_unit_id", "debit", "credit"))
    t = _clearing_targets(ln, companies).where(F.col("account_id").isNull())
    return t.select("move_id", "company_id").distinct().select(
        F.lit("clearing_account_missing").alias("reason"), "move_id", "company_id")


def header_unit(moves: DataFrame, users: DataFrame) -> DataFrame:
    """Entry id with its unit: its own, else for documents its user's default unit."""
    u = users.select(F.col("id").alias("user_id"), F.col("default_operating_unit_id").alias("_default"))
    m = moves.select(F.col("id").alias("move_id"), "move_type", "user_id", "operating_unit_id").join(
        u, "user_id", "left")
    h = F.coalesce(F.col("operating_unit_id"), F.when(F.col("move_type") != "entry", F.col("_default")))
    return m.select("move_id", h.alias("header_unit_id"))


def propagate_unit(lines: DataFrame, moves: DataFrame, users: DataFrame) -> DataFrame:
    """Each line with its entry's header unit and the resulting line unit (header wins when set)."""
    ln = dedupe(lines.select("id", "move_id", "operating_unit_id"))
    j = ln.join(header_unit(moves, users), "move_id", "left")
    return j.select("id", "move_id", "header_unit_id",
                    F.coalesce("header_unit_id", "operating_unit_id").alias("operating_unit_id"))


def assign_journal(moves: DataFrame, journals: DataFrame) -> DataFrame:
    """Move entries whose unit differs from their journal's to a journal of that unit.

    The new journal is the lowest-id journal of the same company and type with
    the entry's unit, else the lowest-id journal of that company and type.
    """
    cur = journals.select(F.col("id").alias("journal_id"), F.col("company_id").alias("_jc"),
                          F.col("type").alias("_jt"), F.col("operating_unit_id").alias("_ju"))
    by_unit = journals.where(F.col("operating_unit_id").isNotNull()).groupBy(
        F.col("company_id").alias("_jc"), F.col("type").alias("_jt"),
        F.col("operating_unit_id").alias("operating_unit_id")).agg(F.min("id").alias("_by_unit"))
    by_type = journals.groupBy(F.col("company_id").alias("_jc"), F.col("type").alias("_jt")).agg(
        F.min("id").alias("_by_type"))
    m = moves.select("id", "journal_id", "operating_unit_id").join(cur, "journal_id", "left")
    m = m.join(by_unit, ["_jc", "_jt", "operating_unit_id"], "left").join(by_type, ["_jc", "_jt"], "left")
    moved = F.col("operating_unit_id").isNotNull() & (
        F.col("_ju").isNull() | (F.col("_ju") != F.col("operating_unit_id")))
    new = F.when(moved, F.coalesce("_by_unit", "_by_type", "journal_id")).otherwise(F.col("journal_id"))
    return m.select("id", new.alias("new_journal"), "journal_id").select(
        "id", F.col("new_journal").alias("journal_id"), (F.col("new_journal") != F.col("journal_id")).alias("changed"))


def propagate_branch(lines: DataFrame, moves: DataFrame, users: DataFrame) -> DataFrame:
    """Each line takes its entry's branch, or the entry user's current branch; NULL included."""
    u = users.select(F.col("id").alias("user_id"), F.col("branch_id").alias("_user_branch"))
    head = moves.select(F.col("id").alias("move_id"), "branch_id", "user_id").join(u, "user_id", "left").select(
        "move_id", F.coalesce("branch_id", "_user_branch").alias("_b"))
    ln = dedupe(lines.select("id", "move_id"))
    return ln.join(head, "move_id", "left").select("id", "move_id", F.col("_b").alias("branch_id"))


def _payment_invoices(lines: DataFrame, moves: DataFrame, partials: DataFrame, payment_moves: DataFrame):
    """Per payment entry, the other entries matched to its lines (``inv_move_id``)."""
    ln = dedupe(lines.select("id", "move_id"))
    pay_lines = ln.join(payment_moves.select(F.col("id").alias("move_id")), "move_id", "left_semi")
    ends = F.array(F.struct(F.col("debit_move_id").alias("a"), F.col("credit_move_id").alias("b")),
                   F.struct(F.col("credit_move_id").alias("a"), F.col("debit_move_id").alias("b")))
    pairs = partials.select(F.explode(ends).alias("p")).select("p.a", "p.b")
    mine = pay_lines.select(F.col("id").alias("a"), F.col("move_id").alias("pay_move_id"))
    other = ln.select(F.col("id").alias("b"), F.col("move_id").alias("inv_move_id"))
    links = pairs.join(mine, "a").join(other, "b").where(F.col("inv_move_id") != F.col("pay_move_id"))
    return links.select("pay_move_id", "inv_move_id").distinct()


def _invoice_units(lines, moves, partials, payment_moves) -> DataFrame:
    inv = _payment_invoices(lines, moves, partials, payment_moves)
    head = moves.select(F.col("id").alias("inv_move_id"), F.col("operating_unit_id").alias("_inv_unit"),
                        F.col("branch_id").alias("_inv_branch"))
    j = inv.join(head, "inv_move_id")
    return j.groupBy("pay_move_id").agg(
        F.count_distinct("_inv_unit").alias("_n_units"),
        F.min("_inv_unit").alias("_unit"),
        F.sort_array(F.collect_set("_inv_unit")).alias("_units"),
        F.min_by("_inv_branch", "inv_move_id").alias("_branch"))


def tag_payment_lines(lines: DataFrame, moves: DataFrame, journals: DataFrame, partials: DataFrame,
                      accounts: DataFrame) -> DataFrame:
    """Unit and branch of every line of a payment entry.

    All lines take the payment journal's unit; the destination line (on a
    receivable or payable account) takes the paid invoices' unit when they
    share exactly one. Every line takes the branch of the lowest-id invoice.
    """
    pay = moves.where(F.col("payment_id").isNotNull())
    units = _invoice_units(lines, moves, partials, pay)
    jr = journals.select(F.col("id").alias("journal_id"), F.col("operating_unit_id").alias("_journal_unit"))
    head = pay.select(F.col("id").alias("move_id"), "journal_id").join(jr, "journal_id", "left")
    recpay = account_flags(accounts).where(F.col("_type").isin("receivable", "payable")).select(
        "account_id", F.lit(True).alias("_dest"))
    ln = dedupe(lines.select("id", "move_id", "account_id")).join(head, "move_id")
    ln = ln.join(recpay, "account_id", "left").join(units.withColumnRenamed("pay_move_id", "move_id"), "move_id", "left")
    unit = F.when(F.coalesce("_dest", F.lit(False)) & (F.col("_n_units") == 1), F.col("_unit")).otherwise(
        F.col("_journal_unit"))
    return ln.select("id", "move_id", unit.alias("operating_unit_id"), F.col("_branch").alias("branch_id"))


def settle_cross_unit_payments(lines: DataFrame, moves: DataFrame, journals: DataFrame,
                               partials: DataFrame) -> DataFrame:
    """Status of each posted payment against its invoices' unit.

    ``rejected``: the invoices carry several units; ``unmatched``: no partial
    or no unit; ``same_unit``; ``settle``: the destination line must move to
    the invoices' unit, which then needs inter-unit clearing.
    """
    pay = moves.where(F.col("payment_id").isNotNull() & (F.col("state") == "posted"))
    units = _invoice_units(lines, moves, partials, pay)
    jr = journals.select(F.col("id").alias("journal_id"), F.col("operating_unit_id").alias("payment_unit_id"))
    p = pay.select(F.col("id").alias("move_id"), "journal_id").join(jr, "journal_id", "left")
    p = p.join(units.withColumnRenamed("pay_move_id", "move_id"), "move_id", "left")
    n = F.coalesce("_n_units", F.lit(0))
    status = (F.when(n > 1, "rejected").when(n == 0, "unmatched")
              .when(F.col("_unit") == F.col("payment_unit_id"), "same_unit").otherwise("settle"))
    return p.select("move_id", "payment_unit_id",
                    F.when(n == 1, F.col("_unit")).alias("invoice_unit_id"), status.alias("status"),
                    F.when(n > 1, F.col("_units")).alias("invoice_units"))


def post_entries(lines: DataFrame, moves: DataFrame, companies: DataFrame):
    """Posting job over posted entries: returns ``(posted_lines, rejects)``.

    Lines take their header's unit when it has one. Self-balanced companies'
    multi-unit entries get one clearing line per unbalanced unit. Entries
    that need clearing in a company without a clearing account are rejected
    with all their lines, and so are entries that don't sum to zero with
    their clearing lines.
    """
    head = moves.select(F.col("id").alias("move_id"), F.col("operating_unit_id").alias("_h"))
    ln = dedupe(lines.where(posted()).select("id", "move_id", "company_id", "operating_unit_id", "account_id",
                                             "debit", "credit"))
    ln = ln.join(head, "move_id", "left").withColumn(
        "operating_unit_id", F.coalesce("_h", "operating_unit_id")).drop("_h")
    units = _entry_units(ln, companies)
    booked = F.col("_clears") & F.col("account_id").isNotNull()
    missing = F.col("_clears") & F.col("account_id").isNull()
    # A clearing line takes its unit's sum off the entry's total.
    bad = units.groupBy("move_id").agg(
        F.min("company_id").alias("company_id"), F.bool_or(missing).alias("_missing"),
        F.sum(F.when(booked, F.lit(0)).otherwise(F.col("S"))).alias("_total")).where(F.col("_missing") | (F.col("_total") != 0))
    rejects = units.where(missing).select(
        F.lit("clearing_account_missing").alias("reason"), "move_id", "company_id").distinct().unionByName(
        bad.where(~F.col("_missing")).select(F.lit("unbalanced").alias("reason"), "move_id", "company_id"))
    clearing = clearing_line_values(units.where(booked)).select(
        "move_id", F.lit(None).cast("bigint").alias("line_id"), "operating_unit_id", "account_id", "debit",
        "credit", F.lit(True).alias("is_clearing"))
    given = ln.select("move_id", F.col("id").alias("line_id"), "operating_unit_id", "account_id", "debit", "credit",
                      F.lit(False).alias("is_clearing"))
    # Each side on its own: both are dealt by entry already, which their union would forget.
    good = [rows.join(bad.select("move_id"), "move_id", "left_anti") for rows in (given, clearing)]
    out = good[0].unionByName(good[1]).select(
        "move_id", "line_id", "operating_unit_id", "account_id", "debit", "credit",
        (F.col("debit") - F.col("credit")).cast("decimal(18,2)").alias("balance"), "is_clearing")
    return out, rejects


def unit_clearing_positions(lines: DataFrame, moves: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Per company and operating unit, the balance on the inter-unit clearing account as of a date.

    ``booked`` sums the posted lines on the company's clearing account;
    ``pending`` the clearing lines the posting rule would still add for posted
    entries dated by then; ``position`` is both together. A positive position
    means the other units owe this unit.
    """
    from ledgerspark.functions.dates import as_date

    d = as_date(as_of)
    acc = companies.where(F.col("inter_ou_clearing_account_id").isNotNull()).select(
        F.col("id").alias("company_id"), F.col("inter_ou_clearing_account_id").alias("account_id"))
    dated = lines.where(posted() & (F.col("date") <= F.lit(d)))
    booked = dedupe(dated.join(acc, ["company_id", "account_id"], "left_semi").select(
        "id", "company_id", "operating_unit_id", "balance")).groupBy("company_id", "operating_unit_id").agg(
        msum0("balance").alias("booked"))
    pend = inter_unit_clearing(dated, moves, companies).join(
        moves.select(F.col("id").alias("move_id"), "company_id"), "move_id").groupBy(
        "company_id", "operating_unit_id").agg(msum0(F.col("debit") - F.col("credit")).alias("pending"))
    j = booked.join(pend, ["company_id", "operating_unit_id"], "full")
    z = zero()
    return j.select("company_id", "operating_unit_id", F.coalesce("booked", z).alias("booked"),
                    F.coalesce("pending", z).alias("pending"),
                    (F.coalesce("booked", z) + F.coalesce("pending", z)).cast("decimal(18,2)").alias("position"))
