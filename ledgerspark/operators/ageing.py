"""Open residuals and ageing of receivables and payables.

The residual of a line as of a date is its balance, less partials where it is
the debit side, plus partials where it is the credit side, counting partials
that take effect by then. Partials are summed per line *before* joining, so a
line matched on both sides never has its sums multiplied.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import convert, money, msum0, unit_rate
from ledgerspark.functions.topk import top_k
from ledgerspark.operators.currency import rates_as_of
from ledgerspark.operators.scope import match_edges



def _type_sign(account_type: str) -> int:
    if account_type not in ("receivable", "payable"):
        raise ValueError(f"account type must be receivable or payable, not {account_type!r}")
    return 1 if account_type == "receivable" else -1


def matched_per_line(partials: DataFrame, as_of=None) -> DataFrame:
    """Per line id, the signed sum of its partials: ``+amount`` credit side, ``-amount`` debit side."""
    p = partials if as_of is None else partials.where(F.col("max_date") <= F.lit(as_date(as_of)))
    e = match_edges(p, ("amount",))
    signed = F.when(F.col("side") == "credit", F.col("amount")).otherwise(-F.col("amount"))
    return e.groupBy("line_id").agg(F.sum(signed).alias("_matched"))


def residual_lines(lines: DataFrame, accounts: DataFrame, partials: DataFrame, as_of,
                   account_types: Sequence[str], cols: Sequence[str] = ()) -> DataFrame:
    """Posted lines with a partner on accounts of the given types, with their residual.

    With ``as_of``, only lines dated and partials effective by then count;
    without it, all of them.
    """
    d = as_date(as_of)
    typed = account_flags(accounts).where(F.col("_type").isin(list(account_types))).select("account_id")
    cond = posted() & F.col("partner_id").isNotNull()
    if d is not None:
        cond = cond & (F.col("date") <= F.lit(d))
    ln = lines.where(cond)
    ln = dedupe(ln.join(typed, "account_id", "left_semi").select(
        "id", "partner_id", "account_id", "company_id", "date", "date_maturity", "balance", *cols))
    m = matched_per_line(partials, d).withColumnRenamed("line_id", "id")
    ln = ln.join(m, "id", "left")
    return ln.withColumn("residual", money(F.col("balance") + F.coalesce("_matched", F.lit(0)))).drop("_matched")


def open_residuals(lines: DataFrame, accounts: DataFrame, partials: DataFrame, as_of,
                   account_type: str) -> DataFrame:
    """Open residual per receivable or payable line with a partner, zeros dropped."""
    _type_sign(account_type)
    r = residual_lines(lines, accounts, partials, as_of, [account_type])
    return r.where(F.col("residual") != 0).select(
        "id", "partner_id", "account_id", F.coalesce("date_maturity", "date").alias("due_date"), "residual")


def _foreign(lines: DataFrame, accounts: DataFrame, partials: DataFrame, as_of,
             account_type: str) -> DataFrame:
    """Foreign-currency lines whose partials by ``as_of`` are all in the line's currency.

    Adds ``residual_currency``: amount_currency less debit-side and plus
    credit-side partial amounts in that currency.
    """
    d = as_date(as_of)
    typed = account_flags(accounts).where(F.col("_type") == account_type).select("account_id")
    ln = lines.where(posted() & (F.col("date") <= F.lit(d)) & F.col("partner_id").isNotNull()
                     & (F.col("currency_id") != F.col("company_currency_id"))
                     & F.col("amount_currency").isNotNull())
    ln = dedupe(ln.join(typed, "account_id", "left_semi").select(
        "id", "partner_id", "company_id", "date", "date_maturity", "currency_id", "company_currency_id",
        "amount_currency", "balance"))
    p = partials.where(F.col("max_date") <= F.lit(d))
    sides = F.array(
        F.struct(F.col("debit_move_id").alias("line_id"), F.col("debit_currency_id").alias("cur"),
                 (-F.col("debit_amount_currency")).alias("amt")),
        F.struct(F.col("credit_move_id").alias("line_id"), F.col("credit_currency_id").alias("cur"),
                 F.col("credit_amount_currency").alias("amt")))
    e = p.select(F.explode(sides).alias("e")).select("e.*")
    j = ln.join(e.withColumnRenamed("line_id", "id"), "id", "left")
    agg = j.groupBy(*ln.columns).agg(
        F.bool_and(F.col("cur").isNull() | (F.col("cur") == F.col("currency_id"))).alias("_same"),
        F.sum(F.coalesce("amt", F.lit(0))).alias("_m"))
    return agg.where(F.col("_same")).withColumn(
        "residual_currency", money(F.col("amount_currency") + F.col("_m"))).drop("_same", "_m")


def _with_as_of_rate(df: DataFrame, rates: DataFrame, as_of, currency_col: str, name: str) -> DataFrame:
    t = rates_as_of(rates, as_of).select(F.col("currency_id").alias("_c"), F.col("company_id").alias("_co"),
                                         F.col("rate").alias(name))
    j = df.join(t, (df[currency_col] == t["_c"]) & (df["company_id"] == t["_co"]), "left").drop("_c", "_co")
    return j.withColumn(name, F.coalesce(F.col(name), unit_rate()))


def foreign_residuals(lines: DataFrame, accounts: DataFrame, partials: DataFrame, rates: DataFrame,
                      as_of, account_type: str) -> DataFrame:
    """Residuals of foreign-currency lines in their currency, converted at the as-of rate."""
    _type_sign(account_type)
    f = _foreign(lines, accounts, partials, as_of, account_type).where(F.col("residual_currency") != 0)
    f = _with_as_of_rate(f, rates, as_of, "currency_id", "_line_rate")
    f = _with_as_of_rate(f, rates, as_of, "company_currency_id", "_company_rate")
    return f.select("id", "currency_id", "residual_currency",
                    convert(F.col("residual_currency"), F.col("_company_rate"), F.col("_line_rate"))
                    .alias("residual"))


def bucket_of(days) -> F.Column:
    """Ageing bucket: 0 not yet due, 1: 1-30, 2: 31-60, 3: 61-90, 4: 91-120, 5: older."""
    return (F.when(days <= 0, 0).when(days <= 30, 1).when(days <= 60, 2).when(days <= 90, 3)
            .when(days <= 120, 4).otherwise(5))


def aged_items(lines: DataFrame, accounts: DataFrame, partials: DataFrame, as_of,
               account_type: str) -> DataFrame:
    """Each open residual with its days overdue, bucket, signed amount and trust."""
    sign = _type_sign(account_type)
    d = as_date(as_of)
    r = open_residuals(lines, accounts, partials, d, account_type)
    days = F.datediff(F.lit(d), F.col("due_date"))
    return r.select("id", "partner_id", days.cast("int").alias("days"), bucket_of(days).alias("bucket"),
                    money(F.col("residual") * sign).alias("amount"), F.lit("normal").alias("trust"))


def aged_partner_balance(lines: DataFrame, accounts: DataFrame, partials: DataFrame, rates: DataFrame,
                         as_of, account_type: str) -> DataFrame:
    """Aged receivables or payables per partner in six buckets and a total.

    A foreign-currency line whose partials are all in its own currency is
    aged on its currency residual divided by the as-of rate of that currency.
    """
    sign = _type_sign(account_type)
    d = as_date(as_of)
    base = residual_lines(lines, accounts, partials, d, [account_type])
    f = _foreign(lines, accounts, partials, d, account_type)
    f = _with_as_of_rate(f, rates, d, "currency_id", "_line_rate")
    f = f.select("id", convert(F.col("residual_currency"), unit_rate(), F.col("_line_rate")).alias("_fres"))
    items = base.join(f, "id", "left").withColumn("residual", F.coalesce("_fres", "residual"))
    items = items.where(F.col("residual") != 0)
    days = F.datediff(F.lit(d), F.coalesce("date_maturity", "date"))
    items = items.select("partner_id", bucket_of(days).alias("bucket"),
                         money(F.col("residual") * sign).alias("amount"))
    out = items.groupBy("partner_id").agg(
        *[msum0(F.when(F.col("bucket") == b, F.col("amount"))).alias(f"period{b}") for b in range(6)])
    return out.withColumn("total", money(sum(F.col(f"period{b}") for b in range(6))))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        out.append(end)
        y, m = nxt.year, nxt.month


def monthly_ageing_snapshots(lines: DataFrame, accounts: DataFrame, partials: DataFrame,
                             first_month_end, last_month_end,
                             account_type: str = "receivable") -> DataFrame:
    """Ageing per company and bucket at every month end between two dates.

    Instead of recomputing residuals once per month end, each line's residual
    is turned into changes at the month ends where it moves (its own date, and
    the dates of its partials). Changes are summed per company, due date and
    month end, accumulated over month ends on that small grid, and only then
    bucketed: the work is one pass over lines and partials whatever the number
    of snapshots.
    """
    sign = _type_sign(account_type)
    first, last = as_date(first_month_end), as_date(last_month_end)
    snaps = month_ends(first - dt.timedelta(days=first.day - 1), last)
    if not snaps:
        raise ValueError("no month end in the range")
    s0, s1 = snaps[0], snaps[-1]
    typed = account_flags(accounts).where(F.col("_type") == account_type).select("account_id")
    ln = lines.where(posted() & (F.col("date") <= F.lit(s1)) & F.col("partner_id").isNotNull())
    ln = dedupe(ln.join(typed, "account_id", "left_semi").select(
        "id", "company_id", "date", "date_maturity", "balance"))
    ln = ln.withColumn("due", F.coalesce("date_maturity", "date"))
    e = match_edges(partials.where(F.col("max_date") <= F.lit(s1)), ("max_date", "amount"))
    e = e.select(F.col("line_id").alias("id"), F.col("max_date").alias("t"),
                 F.when(F.col("side") == "credit", F.col("amount")).otherwise(-F.col("amount")).alias("delta"))
    # Changes of each line: its balance at its date, each partial at the later of both dates.
    own = ln.select("id", "company_id", "due", F.col("date").alias("t"), F.col("balance").alias("delta"))
    moves = e.join(ln.select("id", "company_id", "due", "date"), "id").select(
        "id", "company_id", "due", F.greatest("t", "date").alias("t"), "delta")
    month = F.greatest(F.last_day("t"), F.lit(s0))
    per_month = own.unionByName(moves).groupBy("id", "company_id", "due", month.alias("m")).agg(
        F.sum("delta").alias("delta"))
    # Residual after each change month, and whether the item is open then.
    w = Window.partitionBy("id").orderBy("m")
    hist = per_month.withColumn("r", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    hist = hist.withColumn("open", (F.col("r") != 0).cast("int"))
    hist = hist.withColumn("d_open", F.col("open") - F.coalesce(F.lag("open").over(w), F.lit(0)))
    grid_delta = hist.groupBy("company_id", "due", "m").agg(
        F.sum("delta").alias("d_amount"), F.sum("d_open").alias("d_count"))
    all_snaps = F.array(*[F.lit(s) for s in snaps])
    keys = grid_delta.groupBy("company_id", "due").agg(F.min("m").alias("m0"))
    grid = keys.select("company_id", "due",
                       F.explode(F.filter(all_snaps, lambda s: s >= F.col("m0"))).alias("as_of"))
    g = grid.join(grid_delta, (grid["company_id"] == grid_delta["company_id"]) & (grid["due"] == grid_delta["due"])
                  & (grid["as_of"] == grid_delta["m"]), "left").select(
        grid["company_id"], grid["due"], grid["as_of"], "d_amount", "d_count")
    wg = Window.partitionBy("company_id", "due").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    g = g.select("company_id", "due", "as_of",
                 F.sum(F.coalesce("d_amount", F.lit(0))).over(wg).alias("amount"),
                 F.sum(F.coalesce("d_count", F.lit(0))).over(wg).alias("item_count"))
    days = F.datediff("as_of", "due")
    return g.where(F.col("item_count") > 0).groupBy("company_id", "as_of", bucket_of(days).alias("bucket")).agg(
        money(F.sum("amount") * sign).alias("amount"), F.sum("item_count").cast("bigint").alias("item_count"))


def top_debtors(lines: DataFrame, accounts: DataFrame, partials: DataFrame, as_of, k: int = 20) -> DataFrame:
    """The ``k`` partners with the largest positive open receivable per company."""
    r = residual_lines(lines, accounts, partials, as_of, ["receivable"])
    per = r.groupBy("company_id", "partner_id").agg(msum0("residual").alias("open")).where(F.col("open") > 0)
    return top_k(per, ["company_id"], [F.col("open").desc(), F.col("partner_id").asc()], k, "rank",
                 salt_col="partner_id")
