"""General ledger, trial balance and financial statements.

All figures are in company currency unless a caller converts the lines first
(``operators.currency.to_reporting_currency``). Each operator reads the lines
once: period, initial and closing figures are conditional sums of one scan.

A line is *carried* into a period when its account has
``include_initial_balance`` (balance-sheet accounts) or when it is dated on or
after the start of the fiscal year containing the period start. Profit and
loss of earlier years is reported separately as *unaffected earnings*.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, fiscal_year_start
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import money, msum, msum0
from ledgerspark.functions.running import running_total

_SUMS = ("amount_currency", "debit", "credit", "balance")


def _carried_lines(lines: DataFrame, accounts: DataFrame, cols: Sequence[str],
                   date_to=None) -> DataFrame:
    """Posted, distinct lines up to ``date_to`` with the account's carry flag."""
    cond = posted()
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(date_to)))
    ln = dedupe(lines.where(cond).select("id", *cols))
    return ln.join(account_flags(accounts).select("account_id", "_carry"), "account_id", "left")


def _sums(prefix: str = "") -> list[Column]:
    return [
        F.max("date").alias(prefix + "max_date"),
        msum0(F.coalesce("amount_currency", F.lit(0))).alias(prefix + "amount_currency"),
        msum("debit").alias(prefix + "debit"),
        msum("credit").alias(prefix + "credit"),
        msum("balance").alias(prefix + "balance"),
    ]


def closing_balance_by_segment(lines: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Closing balance per company, branch, unit and account at the end of ``year``.

    Posted lines dated up to 31 December of ``year`` that are either of that
    year or on a carried account. Lines missing a branch or a unit are left
    out, as selecting every segment lists only tagged ones.
    """
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    ln = _carried_lines(
        lines.where(F.col("branch_id").isNotNull() & F.col("operating_unit_id").isNotNull()),
        accounts,
        ["company_id", "branch_id", "operating_unit_id", "account_id", "date", "debit", "credit",
         "balance"],
        date_to=end)
    ln = ln.where((F.col("date") >= F.lit(start)) | F.col("_carry"))
    return ln.groupBy("company_id", "branch_id", "operating_unit_id", "account_id").agg(
        msum("debit").alias("debit"), msum("credit").alias("credit"),
        msum("balance").alias("balance"))


def gl_account_sums(lines: DataFrame, accounts: DataFrame, date_from, date_to) -> DataFrame:
    """Closing figures per account up to ``date_to`` (initial balance included)."""
    fy = fiscal_year_start(date_from)
    ln = _carried_lines(lines, accounts, ["account_id", "date", *_SUMS], date_to)
    ln = ln.where(F.col("_carry") | (F.col("date") >= F.lit(fy)))
    return ln.groupBy("account_id").agg(*_sums())


def gl_unaffected_earnings(lines: DataFrame, accounts: DataFrame, date_from) -> DataFrame:
    """Per company, profit and loss of the years before the fiscal year of ``date_from``."""
    fy = fiscal_year_start(date_from)
    ln = _carried_lines(lines, accounts, ["company_id", "account_id", "date", *_SUMS],
                        fy - dt.timedelta(days=1))
    ln = ln.where(~F.col("_carry"))
    return ln.groupBy("company_id").agg(*_sums())


def gl_initial_balance(lines: DataFrame, accounts: DataFrame, date_from,
                       account_ids: Iterable[int] | None = None) -> DataFrame:
    """Opening figures per account before ``date_from``, for all or chosen accounts."""
    fy = fiscal_year_start(date_from)
    src = lines if account_ids is None else lines.where(F.col("account_id").isin(list(account_ids)))
    ln = _carried_lines(src, accounts, ["account_id", "date", *_SUMS],
                        as_date(date_from) - dt.timedelta(days=1))
    ln = ln.where(F.col("_carry") | (F.col("date") >= F.lit(fy)))
    return ln.groupBy("account_id").agg(*_sums())


def gl_tax_declaration(lines: DataFrame, journals: DataFrame, journal_ids: Sequence[int],
                       date_from, date_to) -> DataFrame:
    """Per tax, base and tax of one sale or purchase journal in the period.

    Empty unless exactly one journal is selected and it is a sale or purchase
    journal. A line is the base of each distinct tax in ``tax_ids``.
    """
    ids = list(dict.fromkeys(journal_ids or []))
    empty = lines.sparkSession.createDataFrame([], "tax_id bigint, base decimal(18,2), tax decimal(18,2)")
    if len(ids) != 1:
        return empty
    journal = journals.where((F.col("id") == ids[0]) & F.col("type").isin("sale", "purchase"))
    ln = dedupe(lines.where(
        posted() & (F.col("journal_id") == ids[0])
        & (F.col("date") >= F.lit(as_date(date_from))) & (F.col("date") <= F.lit(as_date(date_to)))
    ).select("id", "journal_id", "balance", "tax_line_id", "tax_ids"))
    ln = ln.join(journal.select(F.col("id").alias("journal_id")), "journal_id", "left_semi")
    return _tax_sums(ln, "base", "tax")


def _tax_sums(ln: DataFrame, base: str, tax: str, keys: Sequence[str] = ()) -> DataFrame:
    """Base (lines whose ``tax_ids`` hold the tax) and tax (``tax_line_id``) per tax.

    Both roles are turned into rows of one exploded stream and summed in a
    single aggregate, so the lines are scanned once.
    """
    roles = F.concat(
        F.transform(F.array_distinct("tax_ids"), lambda t: F.struct(t.alias("t"), F.lit(0).alias("r"))),
        F.array(F.struct(F.col("tax_line_id").alias("t"), F.lit(1).alias("r"))),
    )
    ex = ln.select(*keys, "balance", F.explode(roles).alias("x")).where(F.col("x.t").isNotNull())
    return ex.groupBy(F.col("x.t").alias("tax_id"), *keys).agg(
        msum0(F.when(F.col("x.r") == 0, F.col("balance"))).alias(base),
        msum0(F.when(F.col("x.r") == 1, F.col("balance"))).alias(tax),
    )


def gl_period_comparison(lines: DataFrame, accounts: DataFrame,
                         periods: Sequence[tuple]) -> DataFrame:
    """Closing and initial sums per account for several periods, stacked long.

    ``periods`` is a list of ``(date_from, date_to)``; period 0 is the current
    one. The last period also gets per-company unaffected earnings. One scan:
    each line is exploded into the (group, key, period) cells it belongs to.
    """
    ps = [(as_date(a), as_date(b)) for a, b in periods]
    last = len(ps) - 1
    max_to = max(b for _, b in ps)
    ln = _carried_lines(lines, accounts, ["company_id", "account_id", "date", *_SUMS], max_to)
    d, carry = F.col("date"), F.col("_carry")
    cells = []
    for n, (frm, to) in enumerate(ps):
        fy = fiscal_year_start(frm)
        in_fy = carry | (d >= F.lit(fy))
        cells.append(F.when(in_fy & (d <= F.lit(to)),
                            F.struct(F.lit("sum").alias("g"), F.col("account_id").alias("k"),
                                     F.lit(n).alias("p"))))
        cells.append(F.when(in_fy & (d < F.lit(frm)),
                            F.struct(F.lit("initial_balance").alias("g"), F.col("account_id").alias("k"),
                                     F.lit(n).alias("p"))))
        if n == last:
            cells.append(F.when(~carry & (d < F.lit(fy)),
                                F.struct(F.lit("unaffected_earnings").alias("g"),
                                         F.col("company_id").alias("k"), F.lit(n).alias("p"))))
    ex = ln.select("date", *_SUMS, F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("c"))
    return ex.groupBy(F.col("c.g").alias("groupby"), F.col("c.k").alias("key"),
                      F.col("c.p").cast("int").alias("period_number")).agg(*_sums())


def gl_detail(lines: DataFrame, account_ids: Sequence[int], date_from, date_to,
              offset: int = 0, limit: int | None = None) -> DataFrame:
    """One page of posted detail lines of chosen accounts, ordered by date and id.

    Paging is positional over a total order, so pages of consecutive offsets
    never overlap and together cover all lines.
    """
    ln = dedupe(lines.where(
        posted() & F.col("account_id").isin(list(account_ids))
        & (F.col("date") >= F.lit(as_date(date_from))) & (F.col("date") <= F.lit(as_date(date_to)))
    ).select("id", "date", "move_name", "account_id", "journal_id", "partner_id", "name", "debit",
             "credit", "balance", "amount_currency", "matching_number"))
    return page(ln, offset, limit)


def page(df: DataFrame, offset: int = 0, limit: int | None = None, block_size: int = 100_000) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in the order of date and id (all after ``offset`` without limit).

    Without a limit, rows are numbered blockwise and filtered by position, so
    that what follows the offset is never gathered in one task.
    """
    if offset and limit is None:
        df = running_total(df.withColumn("_one", F.lit(1)), [],
                           {"_b_date": F.col("date"), "_b_id": F.floor(F.col("id") / block_size)},
                           [F.col("date"), F.col("id")], "_one", "_position")
        df = df.where(F.col("_position") > offset).drop("_one", "_position")
    out = df.orderBy("date", "id")
    return out if limit is None else out.offset(offset).limit(limit)


def gl_running_balance(lines: DataFrame, accounts: DataFrame, date_from, date_to,
                       block_size: int = 100_000) -> DataFrame:
    """Period lines with a cumulative balance per account seeded with its initial balance.

    The cumulative sum runs in blocks of (date, ``id div block_size``) per
    account, so even an account holding most lines is spread over many tasks.
    """
    frm, to = as_date(date_from), as_date(date_to)
    fy = fiscal_year_start(frm)
    ln = _carried_lines(lines, accounts, ["account_id", "date", "balance"], to)
    ln = ln.where(F.col("_carry") | (F.col("date") >= F.lit(fy)))
    initial = ln.where(F.col("date") < F.lit(frm)).groupBy("account_id").agg(
        F.sum("balance").alias("_initial"))
    period = ln.where(F.col("date") >= F.lit(frm)).select("id", "account_id", "date", "balance")
    period = period.join(initial, "account_id", "left")
    out = running_total(
        period, ["account_id"],
        {"_b_date": F.col("date"), "_b_id": F.floor(F.col("id") / block_size)},
        [F.col("date"), F.col("id")], "balance", "running_balance", seed=F.col("_initial"))
    return out.select("id", "account_id", "date", "balance",
                      money(F.col("running_balance")).alias("running_balance"))


def _period_figures(lines: DataFrame, accounts: DataFrame, date_from, date_to) -> DataFrame:
    """Per company and account: initial, period and amount-currency figures, one scan."""
    frm, to = as_date(date_from), as_date(date_to)
    fy = fiscal_year_start(frm)
    ln = _carried_lines(lines, accounts, ["company_id", "account_id", "date", *_SUMS], to)
    d = F.col("date")
    in_period = d >= F.lit(frm)
    carried = F.col("_carry") | (d >= F.lit(fy))
    earnings = ~F.col("_carry") & (d < F.lit(fy))
    keyed = ln.where(carried | earnings).withColumn(
        "account_id", F.when(carried, F.col("account_id")))
    return keyed.groupBy("company_id", "account_id").agg(
        msum0(F.when(~in_period, F.col("balance"))).alias("initial_balance"),
        msum0(F.when(in_period, F.col("debit"))).alias("debit"),
        msum0(F.when(in_period, F.col("credit"))).alias("credit"),
        msum0(F.when(in_period, F.col("balance"))).alias("balance"),
        msum0(F.when(in_period, F.coalesce("amount_currency", F.lit(0)))).alias("amount_currency"),
    )


def general_ledger_report(lines: DataFrame, accounts: DataFrame, date_from, date_to) -> DataFrame:
    """Opening, movement and closing per account, plus per-company unaffected earnings.

    The unaffected-earnings row has a NULL account, the earlier years' profit
    and loss as both opening and closing balance, and zero movement.
    """
    fig = _period_figures(lines, accounts, date_from, date_to)
    return fig.select(
        "company_id", "account_id", "initial_balance", "debit", "credit", "balance",
        money(F.col("initial_balance") + F.col("balance")).alias("closing_balance"),
        "amount_currency")


def trial_balance(lines: DataFrame, accounts: DataFrame, date_from, date_to,
                  display: str = "all") -> DataFrame:
    """Initial, period debit and credit, and closing balance per account.

    ``display``: ``all`` lists every account (zeros included), ``movement``
    accounts with a period line, ``not_zero`` accounts whose closing balance is
    not zero. A row with a NULL account per company holds the unaffected
    earnings of earlier years.
    """
    if display not in ("all", "movement", "not_zero"):
        raise ValueError(f"unknown display {display!r}")
    fig = _period_figures(lines, accounts, date_from, date_to)
    acc_fig = fig.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        *[F.sum(c).alias(c) for c in ("initial_balance", "debit", "credit")])
    earnings = fig.where(F.col("account_id").isNull())
    frm, to = as_date(date_from), as_date(date_to)
    if display == "movement":
        moved = dedupe(lines.where(posted() & (F.col("date") >= F.lit(frm)) & (F.col("date") <= F.lit(to)))
                       .select("account_id"))
        acc_fig = acc_fig.join(moved, "account_id", "left_semi")
    base = accounts.select(F.col("company_id"), F.col("id").alias("account_id"))
    rows = base.join(acc_fig, "account_id", "left" if display == "all" else "inner")
    zero = F.lit(0).cast("decimal(18,2)")
    rows = rows.select(
        "company_id", "account_id",
        F.coalesce(money(F.col("initial_balance")), zero).alias("initial_balance"),
        F.coalesce(money(F.col("debit")), zero).alias("debit"),
        F.coalesce(money(F.col("credit")), zero).alias("credit"))
    rows = rows.withColumn("closing_balance",
                           money(F.col("initial_balance") + F.col("debit") - F.col("credit")))
    if display == "not_zero":
        rows = rows.where(F.col("closing_balance") != 0)
    earnings = earnings.select(
        "company_id", "account_id", "initial_balance", zero.alias("debit"), zero.alias("credit"),
        F.col("initial_balance").alias("closing_balance"))
    return rows.unionByName(earnings)


def statement_line_totals(lines: DataFrame, rules: dict[str, Column],
                          keys: Sequence[str] = ("company_id",),
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Debit, credit and balance per caller-defined statement line.

    ``rules`` maps a statement-line name to a Column predicate over journal
    lines (posted lines only). ``columns`` names the line columns the rules
    read, so that only those are carried (default: every column). One scan:
    every line is exploded into the statement lines whose predicate it meets,
    then summed per line and key.
    """
    names = list(rules)
    wanted = lines.columns if columns is None else ["id", *keys, "debit", "credit", "balance", *columns]
    ln = dedupe(lines.where(posted()).select(*dict.fromkeys(wanted)))
    tags = F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda x: x.isNotNull())
    ex = ln.select(*keys, "debit", "credit", "balance", F.explode(tags).alias("statement_line"))
    return ex.groupBy("statement_line", *keys).agg(
        msum("debit").alias("debit"), msum("credit").alias("credit"), msum("balance").alias("balance"))


def financial_statement(lines: DataFrame, accounts: DataFrame, date_to, comparison_date_to,
                        segments: Sequence[str] = ("company_id",),
                        date_from=None, comparison_date_from=None) -> DataFrame:
    """Balance sheet and profit and loss per segment, with a comparison period.

    The statement is a two-level tree. Level 1 lines are the account groups:
    ``asset``, ``liability`` and ``equity`` under ``balance_sheet``, ``income``
    and ``expense`` under ``profit_and_loss``. Balance-sheet lines are closing
    balances at the period end, and ``equity`` includes every profit-and-loss
    line up to then (retained and current earnings), so assets equal
    liabilities plus equity per company. Profit-and-loss lines are the movement
    from ``date_from`` (default: fiscal-year start of ``date_to``). Liability,
    equity and income are sign-reversed to read positive. Level 0 gives the
    statement total: total assets, and the result (income - expense).
    One scan: each line is exploded into the statement lines it feeds.
    """
    to, cto = as_date(date_to), as_date(comparison_date_to)
    frm = as_date(date_from) or fiscal_year_start(to)
    cfrm = as_date(comparison_date_from) or fiscal_year_start(cto)
    seg = list(segments)
    ln = dedupe(lines.where(posted() & (F.col("date") <= F.lit(max(to, cto))))
                .select("id", "account_id", "date", "debit", "credit", "balance", *seg))
    ln = ln.join(account_flags(accounts).select("account_id", "_group"), "account_id", "left")
    d, g = F.col("date"), F.col("_group")
    pl = g.isin("income", "expense")
    own = F.struct(g.alias("line"),
                   F.when(pl, (d >= F.lit(frm)) & (d <= F.lit(to))).otherwise(d <= F.lit(to)).alias("cur"),
                   F.when(pl, (d >= F.lit(cfrm)) & (d <= F.lit(cto))).otherwise(d <= F.lit(cto)).alias("cmp"))
    earnings = F.when(pl, F.struct(F.lit("equity").alias("line"), (d <= F.lit(to)).alias("cur"),
                                   (d <= F.lit(cto)).alias("cmp")))
    ex = ln.select(*seg, "debit", "credit", "balance",
                   F.explode(F.filter(F.array(own, earnings), lambda c: c.isNotNull())).alias("c"))
    cur, cmp_ = F.col("c.cur"), F.col("c.cmp")
    leaves = ex.groupBy(*seg, F.col("c.line").alias("line")).agg(
        msum0(F.when(cur, F.col("debit"))).alias("debit"),
        msum0(F.when(cur, F.col("credit"))).alias("credit"),
        msum0(F.when(cur, F.col("balance"))).alias("balance"),
        msum0(F.when(cmp_, F.col("balance"))).alias("comparison_balance"))
    # Statement tree: line, parent statement, sign to read positive, weight in the parent total.
    tree = leaves.sparkSession.createDataFrame(
        [("asset", "balance_sheet", 1, 1), ("liability", "balance_sheet", -1, 0),
         ("equity", "balance_sheet", -1, 0), ("income", "profit_and_loss", -1, 1),
         ("expense", "profit_and_loss", 1, -1)],
        "line string, statement string, sign int, weight int")
    signed = leaves.join(F.broadcast(tree), "line").select(
        *seg, "statement", "line", "weight", "debit", "credit",
        money(F.col("balance") * F.col("sign")).alias("balance"),
        money(F.col("comparison_balance") * F.col("sign")).alias("comparison_balance"))
    level1 = signed.select(*seg, "statement", "line", F.lit(1).alias("level"),
                           "debit", "credit", "balance", "comparison_balance")
    w = F.col("weight")
    level0 = signed.where(w != 0).groupBy(*seg, "statement").agg(
        msum0("debit").alias("debit"), msum0("credit").alias("credit"),
        msum0(F.col("balance") * w).alias("balance"),
        msum0(F.col("comparison_balance") * w).alias("comparison_balance"),
    ).select(*seg, "statement", F.col("statement").alias("line"), F.lit(0).alias("level"),
             "debit", "credit", "balance", "comparison_balance")
    return level0.unionByName(level1)
