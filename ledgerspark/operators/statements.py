"""Bank statement reconciliation as batch jobs over all statement lines at once.

Inputs:

* ``statement_lines``: id, statement_id, journal_id, company_id, branch_id, date,
  amount, amount_currency, currency_id, partner_id, account_number,
  bank_account_id, move_name (set when the line already has an entry number)
* ``items``: statement_line_id, kind ('payment', 'counterpart', 'write_off'),
  line_id (the existing journal line for payments and counterparts),
  account_id, partner_id, name, debit, credit

Matches are an input: nothing is matched automatically.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.asof import as_of_join
from ledgerspark.functions.components import connected_components
from ledgerspark.functions.lines import dedupe
from ledgerspark.functions.money import convert, money, scale, unit_rate, zero
from ledgerspark.functions.running import running_total
from ledgerspark.operators.ageing import matched_per_line
from ledgerspark.operators.posting import _payment_invoices
from ledgerspark.sources.tables import stored

EPSILON = 0.00001
_ROUNDS = 2


def new_partner_bank_accounts(statement_lines: DataFrame) -> DataFrame:
    """Distinct (account number, partner) of statement lines that have both but no bank account."""
    return statement_lines.where(F.col("account_number").isNotNull() & F.col("partner_id").isNotNull()
                                 & F.col("bank_account_id").isNull()).select("account_number", "partner_id").distinct()


def rejected_statement_lines(statement_lines: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """``(statement_line_id, reason, line_id)``: statement lines that can't be reconciled with their items.

    * ``counterpart_reconciled``: a counterpart is reconciled already;
    * ``numbered_line_without_entry``: the statement line has an entry number,
      but only payments, so that no entry would carry the number;
    * ``payment_already_linked``: an earlier statement line, by date and id,
      holds the same payment line. A rejected line holds nothing.
    """
    kinds = items.groupBy("statement_line_id").agg(F.bool_and(F.col("kind") == "payment").alias("_only_payments"))
    numbered = kinds.where("_only_payments").join(
        statement_lines.where(F.col("move_name").isNotNull()).select(F.col("id").alias("statement_line_id")),
        "statement_line_id", "left_semi").select(
        "statement_line_id", F.lit("numbered_line_without_entry").alias("reason"), F.lit(None).cast("bigint").alias("line_id"))
    settled = items.where(F.col("kind") == "counterpart").join(
        lines.where("reconciled").select(F.col("id").alias("line_id")), "line_id", "left_semi").select(
        "statement_line_id", F.lit("counterpart_reconciled").alias("reason"), "line_id")
    rejects = numbered.unionByName(settled)
    links = items.where(F.col("kind") == "payment").join(rejects, "statement_line_id", "left_anti").join(
        statement_lines.select(F.col("id").alias("statement_line_id"), "date"), "statement_line_id")
    again = _held_before(links).select("statement_line_id", F.lit("payment_already_linked").alias("reason"), "line_id")
    return stored(rejects.unionByName(again), "rejected-statement-lines")


def _claims_in_order(claims: pd.DataFrame) -> pd.DataFrame:
    """The claims on payments that an earlier statement line holds, found line after line."""
    held, lost = set(), []
    for _, own in claims.sort_values(["date", "statement_line_id"]).groupby(["date", "statement_line_id"], sort=False):
        taken = own["line_id"].isin(held)
        if taken.any():
            lost.append(own[taken])
        else:
            held.update(own["line_id"])
    return pd.concat([claims.iloc[:0], *lost])[["statement_line_id", "line_id"]]


def _held_before(claims: DataFrame) -> DataFrame:
    """The claims (statement_line_id, line_id, date) on payment lines that an earlier statement line holds.

    Whether a line holds its payments depends on all earlier rivals. A few rounds settle payments with very many
    claims: a line that comes first for all its payments holds them, and its rivals fall out. What is left are
    chains of rivals; each chain is then gone through in order.
    """
    rivals = claims.groupBy("line_id").agg(F.min("statement_line_id").alias("_low"), F.max("statement_line_id").alias("_high"))
    left = stored(claims.join(rivals.where("_low < _high").select("line_id"), "line_id", "left_semi").select(
        "statement_line_id", "line_id", "date").distinct(), "rival-claims")
    lost = left.where("false").select("statement_line_id", "line_id")
    for _ in range(_ROUNDS):
        if left.isEmpty():
            return lost
        first = left.groupBy("line_id").agg(F.min(F.struct("date", "statement_line_id")).alias("_first"))
        judged = left.join(first, "line_id").groupBy("statement_line_id").agg(
            F.bool_and(F.col("statement_line_id") == F.col("_first.statement_line_id")).alias("_holds"))
        holders = stored(judged.where("_holds").select("statement_line_id"), "holders")
        held = left.join(holders, "statement_line_id", "left_semi").select("line_id")
        fallen = stored(left.join(holders, "statement_line_id", "left_anti").join(held, "line_id", "left_semi").select(
            "statement_line_id", "line_id"), "fallen-claims")
        decided = holders.union(fallen.select("statement_line_id"))
        left = stored(left.join(decided, "statement_line_id", "left_anti"), "rival-claims")
        lost = lost.union(fallen)
    # Payments get negative numbers, apart from those of statement lines.
    chains = connected_components(left.select("statement_line_id", (-1 - F.col("line_id")).alias("payment")), "statement_line_id", "payment")
    chained = left.join(chains.withColumnRenamed("node", "statement_line_id"), "statement_line_id")
    return lost.union(chained.groupBy("component").applyInPandas(_claims_in_order, "statement_line_id bigint, line_id bigint"))


def statement_link_payments(statement_lines: DataFrame, items: DataFrame, lines: DataFrame, moves: DataFrame,
                            journals: DataFrame) -> DataFrame:
    """Every statement line with the payment lines linked to it: a row for each link, or one without.

    A linked line takes the statement line's branch. The draft entry of a
    payment in a journal that posts at bank reconciliation is posted with the
    statement date. ``remainder`` is the statement line's amount less the
    balances of its linked lines; ``open_amount`` also takes off its
    counterparts and write-offs, and is null where these are in another
    currency. A rejected statement line links and posts nothing; it has
    ``reject_reason`` and no remainder.
    """
    rejects = rejected_statement_lines(statement_lines, items, lines).groupBy("statement_line_id").agg(
        F.array_join(F.array_sort(F.collect_set("reason")), ", ").alias("reject_reason"))
    items = items.join(rejects, "statement_line_id", "left_anti")
    ln = dedupe(lines.select("id", "move_id", "balance", "parent_state", "journal_id"))
    pay = items.where(F.col("kind") == "payment").select("statement_line_id", F.col("line_id").alias("id"))
    sl = statement_lines.select(F.col("id").alias("statement_line_id"), "branch_id", "date", "amount", "currency_id")
    jr = journals.select(F.col("id").alias("journal_id"), "post_at_bank_rec")
    paid = moves.where(F.col("payment_id").isNotNull()).select(F.col("id").alias("move_id"), F.lit(True).alias("_paid")).distinct()
    linked = pay.join(ln, "id").join(sl, "statement_line_id").join(jr, "journal_id", "left").join(paid, "move_id", "left")
    post_now = (F.col("parent_state") == "draft") & F.coalesce("_paid", F.lit(False)) & F.coalesce("post_at_bank_rec", F.lit(False))
    links = linked.select(
        "statement_line_id", F.col("id").alias("line_id"), "move_id", F.col("branch_id").alias("_branch"),
        F.when(post_now, F.lit("posted")).otherwise(F.col("parent_state")).alias("state"),
        F.when(post_now, F.col("date")).alias("posted_date"), "balance")
    total = links.groupBy("statement_line_id").agg(F.sum("balance").alias("_linked"))
    adjusted = items.where(F.col("kind").isin("counterpart", "write_off")).groupBy("statement_line_id").agg(
        F.sum(F.col("debit") - F.col("credit")).alias("_adjusted"), F.lit(True).alias("_has_adjustments"))
    none = F.lit(0).cast("decimal(18,2)")
    remainder = F.when(F.col("reject_reason").isNull(), F.col("amount") - F.coalesce("_linked", none))
    same_currency = F.col("currency_id").isNull() | F.col("_has_adjustments").isNull()
    return (sl.join(total, "statement_line_id", "left").join(adjusted, "statement_line_id", "left")
            .join(rejects, "statement_line_id", "left").join(links, "statement_line_id", "left").select(
        "statement_line_id", "line_id", "move_id", F.col("_branch").alias("branch_id"), "state", "posted_date",
        money(remainder).alias("remainder"),
        money(F.when(same_currency, remainder + F.coalesce("_adjusted", none))).alias("open_amount"),
        F.coalesce("_has_adjustments", F.lit(False)).alias("has_adjustments"), "reject_reason"))


def paid_invoices(linked: DataFrame, lines: DataFrame, moves: DataFrame, partials: DataFrame) -> DataFrame:
    """``(move_id, paid_date)``: invoices that are paid because a statement line posted their payment.

    ``linked`` comes from ``statement_link_payments``. An invoice is paid once it has nothing left to
    match and none of its payments is a draft any more.
    """
    now = linked.where("posted_date IS NOT NULL").select(F.col("move_id").alias("pay_move_id"), "posted_date").distinct()
    paying = _payment_invoices(lines, moves, partials, moves.where("payment_id IS NOT NULL"))
    drafts = moves.where("state = 'draft'").select(F.col("id").alias("pay_move_id")).join(now, "pay_move_id", "left_anti")
    waiting = paying.join(drafts, "pay_move_id", "left_semi").select("inv_move_id")
    paid = paying.join(now, "pay_move_id").groupBy("inv_move_id").agg(F.max("posted_date").alias("paid_date")).join(
        waiting, "inv_move_id", "left_anti")
    invoices = moves.where("move_type <> 'entry'").select(F.col("id").alias("inv_move_id"))
    # Only matched lines have a residual to look at; an invoice's other lines are never matched.
    matched = matched_per_line(partials).withColumnRenamed("line_id", "id")
    still_open = dedupe(lines.select("id", F.col("move_id").alias("inv_move_id"), "balance")).join(matched, "id").where(
        F.col("balance") + F.col("_matched") != 0).select("inv_move_id")
    return paid.join(invoices, "inv_move_id", "left_semi").join(still_open, "inv_move_id", "left_anti").select(
        F.col("inv_move_id").alias("move_id"), "paid_date")


def statement_payments(statement_lines: DataFrame, linked: DataFrame, journals: DataFrame,
                       companies: DataFrame) -> DataFrame:
    """A payment for each statement line with counterparts or write-offs and a non-zero remainder.

    ``linked`` comes from ``statement_link_payments``. The remainder after
    linked payments decides, and is the payment's amount: the counterparts and
    write-offs are what the payment is for. What they leave open is returned
    beside it. Inbound when the remainder is positive, outbound otherwise;
    customer or supplier by the same sign when the line has a partner; in the
    journal's currency, else the company's.
    """
    jr = journals.select(F.col("id").alias("journal_id"), F.col("currency_id").alias("_jc"))
    co = companies.select(F.col("id").alias("company_id"), F.col("currency_id").alias("_cc"))
    sl = statement_lines.select(F.col("id").alias("statement_line_id"), "journal_id", "company_id", "partner_id", "date")
    r = linked.where(F.col("has_adjustments") & (F.abs("remainder") > EPSILON)).select(
        "statement_line_id", "remainder", "open_amount").distinct().join(sl, "statement_line_id")
    r = r.join(jr, "journal_id", "left").join(co, "company_id", "left")
    inbound = F.col("remainder") > 0
    return r.select(
        "statement_line_id", "journal_id", "partner_id", "date",
        F.abs("remainder").cast("decimal(18,2)").alias("amount"),
        F.when(inbound, "inbound").otherwise("outbound").alias("payment_type"),
        F.when(F.col("partner_id").isNotNull(), F.when(inbound, "customer").otherwise("supplier")).alias("partner_type"),
        F.coalesce("_jc", "_cc").alias("currency_id"), "open_amount")


def statement_entries(statement_lines: DataFrame, items: DataFrame, journals: DataFrame, lines: DataFrame,
                      companies: DataFrame, rates: DataFrame) -> DataFrame:
    """One balanced entry per statement line with counterparts or write-offs, in company currency.

    Lines: the write-offs, the counterparts (on the matched line's account,
    each reconciled to it) and a bank line of minus their sum on the journal's
    default account. All take the statement line's branch and partner; a
    counterpart keeps the matched line's partner if that has one. An entry's
    number is the place of its statement line among all lines of the
    statement, by date and id, counted blockwise so that a large statement is
    not numbered in one task. Rejected statement lines get no entry.
    """
    items = items.join(rejected_statement_lines(statement_lines, items, lines), "statement_line_id", "left_anti")
    matched = dedupe(lines.select(F.col("id").alias("line_id"), F.col("account_id").alias("_acc"),
                                  F.col("partner_id").alias("_partner")))
    numbered = running_total(
        statement_lines.select(F.col("id").alias("statement_line_id"), "statement_id", "journal_id", "branch_id", "date",
                               F.col("partner_id").alias("_line_partner"), F.lit(1).alias("_one")), ["statement_id"],
        {"_b_date": F.col("date"), "_b_id": F.floor(F.col("statement_line_id") / 100_000)},
        [F.col("date"), F.col("statement_line_id")], "_one", "entry_sequence")
    adj = _converted(statement_lines, items, journals, companies, rates).join(matched, "line_id", "left").select(
        "statement_line_id", "kind", F.coalesce("_acc", "account_id").alias("account_id"), "_partner", "amount",
        "amount_currency", "amount_currency_id", F.when(F.col("kind") == "counterpart", F.col("line_id")).alias("reconcile_line_id"))
    jr = journals.select(F.col("id").alias("journal_id"), F.col("default_account_id").alias("_bank"))
    sums = adj.groupBy("statement_line_id").agg(
        (-F.sum("amount")).alias("amount"), (-F.sum("amount_currency")).alias("amount_currency"),
        F.first("amount_currency_id", True).alias("amount_currency_id"))
    bank = sums.join(numbered.select("statement_line_id", "journal_id"), "statement_line_id").join(jr, "journal_id", "left").select(
        "statement_line_id", F.lit("bank").alias("kind"), F.col("_bank").alias("account_id"),
        F.lit(None).cast("bigint").alias("_partner"), "amount", "amount_currency", "amount_currency_id",
        F.lit(None).cast("bigint").alias("reconcile_line_id"))
    order = F.when(F.col("kind") == "write_off", 0).when(F.col("kind") == "counterpart", 1).otherwise(2)
    out = adj.unionByName(bank).join(numbered, "statement_line_id")
    return out.select("statement_id", "entry_sequence", "statement_line_id", "kind", order.alias("position"), "branch_id",
                      "account_id", F.coalesce("_partner", "_line_partner").alias("partner_id"),
                      money(F.greatest("amount", zero())).alias("debit"), money(F.greatest(-F.col("amount"), zero())).alias("credit"),
                      money(F.col("amount_currency")).alias("amount_currency"), F.col("amount_currency_id").alias("currency_id"),
                      "reconcile_line_id")


def statement_currency_amounts(statement_lines: DataFrame, items: DataFrame, journals: DataFrame,
                               companies: DataFrame, rates: DataFrame) -> DataFrame:
    """Company-currency amount and amount in currency of every counterpart and write-off.

    Item amounts (debit - credit) are in the statement line's transaction
    currency. With ``r = amount_currency / amount`` of the statement line:

    * transaction and statement in company currency: unchanged;
    * foreign transaction on a company-currency statement: divide by ``r``;
    * transaction in the statement's foreign currency: convert at the line date;
    * foreign transaction on a statement in another foreign currency: divide
      by ``r``, then convert at the line date;
    * company-currency transaction on a foreign statement: the amount stays,
      and the amount in statement currency is prorated from the line.

    Conversion uses the company's latest positive rates on or before the line
    date (an as-of join), rounded to cents per item. Where an amount of the
    statement line is missing or 0, there is no ``r``, and a foreign
    transaction is converted at the line date.
    """
    return _converted(statement_lines, items, journals, companies, rates).select(
        "statement_line_id", "kind", "line_id", "case", "amount", "amount_currency",
        F.col("amount_currency_id").alias("currency_id"))


def _converted(statement_lines: DataFrame, items: DataFrame, journals: DataFrame, companies: DataFrame,
               rates: DataFrame) -> DataFrame:
    """Counterparts and write-offs with their amounts in company currency and in ``amount_currency_id``."""
    jr = journals.select(F.col("id").alias("journal_id"), F.col("currency_id").alias("_jc"))
    co = companies.select(F.col("id").alias("company_id"), F.col("currency_id").alias("company_currency_id"))
    sl = statement_lines.join(jr, "journal_id", "left").join(co, "company_id", "left").select(
        F.col("id").alias("statement_line_id"), "company_id", "date", "amount", "amount_currency",
        "company_currency_id", F.coalesce("_jc", "company_currency_id").alias("statement_currency_id"),
        F.coalesce("currency_id", "_jc", "company_currency_id").alias("tx_currency_id"))
    good = rates.where(F.col("rate") > 0).select("currency_id", "company_id", "name", "rate")
    sl = as_of_join(sl, good.withColumnRenamed("currency_id", "statement_currency_id"),
                    ["statement_currency_id", "company_id"], "date", "name", ["rate"], "stmt_")
    sl = as_of_join(sl, good.withColumnRenamed("currency_id", "company_currency_id"),
                    ["company_currency_id", "company_id"], "date", "name", ["rate"], "comp_")
    sl = as_of_join(sl, good.withColumnRenamed("currency_id", "tx_currency_id"),
                    ["tx_currency_id", "company_id"], "date", "name", ["rate"], "tx_")
    x = (F.col("debit") - F.col("credit")).cast("decimal(18,2)")
    it = items.where(F.col("kind").isin("counterpart", "write_off")).join(sl, "statement_line_id")
    comp_is_stmt = F.col("statement_currency_id") == F.col("company_currency_id")
    tx_is_stmt = F.col("tx_currency_id") == F.col("statement_currency_id")
    tx_is_comp = F.col("tx_currency_id") == F.col("company_currency_id")
    usable = F.when((F.col("amount") != 0) & (F.col("amount_currency") != 0), F.col("amount"))
    by_line = scale(x, usable, F.col("amount_currency"))  # x / r = x * amount / amount_currency
    rate = lambda name: F.coalesce(name, unit_rate())
    from_tx = convert(x, rate("comp_rate"), rate("tx_rate"))
    at_date = F.coalesce(convert(F.when(tx_is_stmt, x).otherwise(by_line), rate("comp_rate"), rate("stmt_rate")), from_tx)
    case = (F.when(comp_is_stmt & tx_is_stmt, "company").when(comp_is_stmt, "foreign_transaction")
            .when(tx_is_stmt, "foreign_statement").when(tx_is_comp, "company_transaction_on_foreign_statement")
            .otherwise("two_foreign_currencies"))
    amount = (F.when(comp_is_stmt & tx_is_stmt, x).when(comp_is_stmt, F.coalesce(by_line, from_tx))
              .when(tx_is_comp, x).otherwise(at_date))
    amount_currency = (F.when(comp_is_stmt & tx_is_stmt, F.lit(None).cast("decimal(18,2)"))
                       .when(tx_is_comp, by_line).otherwise(x))
    return it.select("statement_line_id", "kind", "line_id", "account_id", case.alias("case"), amount.cast("decimal(18,2)").alias("amount"),
                     amount_currency.cast("decimal(18,2)").alias("amount_currency"),
                     F.when(comp_is_stmt & tx_is_stmt, F.lit(None).cast("bigint"))
                     .when(tx_is_comp, F.col("statement_currency_id")).otherwise(F.col("tx_currency_id")).alias("amount_currency_id"))
