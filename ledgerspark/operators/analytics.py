"""Receivable analytics: payment delays, active partners, restatements, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, month_start
from ledgerspark.functions.lines import dedupe, posted
from ledgerspark.functions.money import msum0
from ledgerspark.operators.ageing import residual_lines
from ledgerspark.operators.scope import match_edges


def paid_invoice_lines(lines: DataFrame, moves: DataFrame, partials: DataFrame) -> DataFrame:
    """Fully reconciled lines of posted customer invoices with the days until their last match.

    A line counts when it has a full reconciliation and at least one partial;
    ``days`` = latest ``max_date`` of its partials minus the line date.
    """
    inv = moves.where(F.col("move_type") == "out_invoice").select(F.col("id").alias("move_id"), "partner_id")
    ln = dedupe(lines.where(posted() & F.col("full_reconcile_id").isNotNull())
                .select("id", "move_id", "company_id", "date")).join(inv.select("move_id"), "move_id", "left_semi")
    last = match_edges(partials).groupBy(F.col("line_id").alias("id")).agg(F.max("max_date").alias("_paid"))
    return ln.join(last, "id").withColumn("days", F.datediff("_paid", "date"))


def days_to_pay_quantiles(lines: DataFrame, moves: DataFrame, partials: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of days to full payment, per company.

    ``percentile_approx`` keeps a mergeable sketch per partial aggregate; with
    ``accuracy`` a the rank error is at most n / a.
    """
    items = paid_invoice_lines(lines, moves, partials)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return items.groupBy("company_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "company_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_active_partners(lines: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct partners with posted lines per company and month, and the exact line count.

    ``method='exact'`` counts in two aggregation levels: lines per (company,
    month, partner), pre-aggregated map-side, then partners and lines per
    (company, month). It costs one shuffle of distinct triples, stays exact,
    and a partner holding most lines is just one pre-aggregated row.
    ``method='sketch'`` uses HyperLogLog++ (``approx_count_distinct``): less
    shuffle for very many partners, but in small groups two partners can share
    a register and be counted once.
    """
    ln = dedupe(lines.where(posted() & F.col("partner_id").isNotNull()).select("id", "company_id", "date",
                                                                                 "partner_id"))
    keys = ["company_id", month_start("date").alias("month")]
    if method == "sketch":
        return ln.groupBy(*keys).agg(F.approx_count_distinct("partner_id", rsd).cast("double").alias("partners"),
                                     F.count("*").alias("line_count"))
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    per_partner = ln.groupBy(*keys, "partner_id").agg(F.count("*").alias("_n"))
    return per_partner.groupBy("company_id", "month").agg(
        F.count("*").cast("double").alias("partners"), F.sum("_n").cast("bigint").alias("line_count"))


def late_line_restatement(lines: DataFrame, cutoff) -> DataFrame:
    """Monthly account totals that change because lines were created after ``cutoff`` but dated before it."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    ln = dedupe(lines.where(posted()).select("id", "company_id", "account_id", "date", "balance", "create_date"))
    late = (F.col("create_date") >= t) & (F.col("date") < F.to_date(t))
    g = ln.groupBy("company_id", "account_id", month_start("date").alias("month")).agg(
        msum0(F.when(F.col("create_date") < t, F.col("balance"))).alias("reported_balance"),
        msum0("balance").alias("restated_balance"),
        F.count_if(late).alias("late_lines"))
    return g.where(F.col("late_lines") > 0).select(
        "company_id", "account_id", "month", "reported_balance", "restated_balance",
        (F.col("restated_balance") - F.col("reported_balance")).cast("decimal(18,2)").alias("delta"),
        "late_lines")


def expected_pay_date_forecast(lines: DataFrame, moves: DataFrame, partials: DataFrame, accounts: DataFrame,
                               as_of, prior_invoices: int = 3, accuracy: int = 1_000) -> DataFrame:
    """Expected payment date of every open receivable item as of a date.

    The model is learned from invoices fully paid by ``as_of``: the median
    number of days from invoice date to last payment, per partner and per
    company. A partner's own median counts as many times as it has paid
    invoices, the company's ``prior_invoices`` times, so the estimate moves
    smoothly to the partner's as its history grows. An open item is expected
    to be paid that many days after its own date, and never before ``as_of``;
    items of a company with no history fall back to their due date. ``basis``
    says whether the partner had a history.
    """
    d = as_date(as_of)
    paid = paid_invoice_lines(lines, moves, partials).where(F.col("_paid") <= F.lit(d))
    inv = moves.select(F.col("id").alias("move_id"), "partner_id")
    paid = paid.join(inv, "move_id")
    q = F.percentile_approx("days", 0.5, accuracy)
    by_partner = paid.groupBy("company_id", "partner_id").agg(q.alias("_p_days"), F.count("*").alias("_p_n"))
    by_company = paid.groupBy("company_id").agg(q.alias("_c_days"))
    items = residual_lines(lines, accounts, partials, d, ["receivable"]).where(F.col("residual") > 0)
    items = items.join(by_partner, ["company_id", "partner_id"], "left").join(by_company, "company_id", "left")
    own = F.coalesce("_p_n", F.lit(0))
    days = F.round((own * F.coalesce("_p_days", F.lit(0)) + prior_invoices * F.col("_c_days")) / (own + prior_invoices))
    basis = F.when(own > 0, "partner").when(F.col("_c_days").isNotNull(), "company").otherwise("due_date")
    due = F.coalesce("date_maturity", "date")
    guess = F.when(days.isNotNull(), F.date_add("date", days.cast("int"))).otherwise(due)
    return items.select("id", "company_id", "partner_id", "date", due.alias("due_date"), "residual",
                        days.cast("int").alias("predicted_days"),
                        F.greatest(guess, F.lit(d)).alias("expected_pay_date"), basis.alias("basis"))


def days_sales_outstanding(lines: DataFrame, moves: DataFrame, accounts: DataFrame, partials: DataFrame,
                           first_month_end, last_month_end) -> DataFrame:
    """Days sales outstanding per company at every month end.

    ``open_receivables`` is the receivable residual at the month end (as in the
    monthly ageing), ``credit_sales`` the receivable debits of posted customer
    invoices dated in the month, and ``dso = open / sales x days in month``
    (NULL without sales).
    """
    from ledgerspark.operators.ageing import monthly_ageing_snapshots

    snaps = monthly_ageing_snapshots(lines, accounts, partials, first_month_end, last_month_end)
    open_ = snaps.groupBy("company_id", "as_of").agg(msum0("amount").alias("open_receivables"))
    inv = moves.where(F.col("move_type") == "out_invoice").select(F.col("id").alias("move_id"))
    rec = accounts.where(F.col("internal_type") == "receivable").select(F.col("id").alias("account_id"))
    lo, hi = as_date(first_month_end), as_date(last_month_end)
    ln = dedupe(lines.where(posted() & (F.col("debit") > 0) & (F.col("date") <= F.lit(hi)))
                .join(rec, "account_id", "left_semi").select("id", "move_id", "company_id", "date", "debit"))
    sales = ln.join(inv, "move_id", "left_semi").groupBy("company_id", F.last_day("date").alias("as_of")).agg(
        msum0("debit").alias("credit_sales"))
    j = open_.join(sales, ["company_id", "as_of"], "full").where(F.col("as_of") >= F.trunc(F.lit(lo), "month"))
    zero = F.lit(0).cast("decimal(18,2)")
    o, s = F.coalesce("open_receivables", zero), F.coalesce("credit_sales", zero)
    return j.select("company_id", "as_of", o.alias("open_receivables"), s.alias("credit_sales"),
                    F.when(s != 0, o.cast("double") / s.cast("double") * F.dayofmonth("as_of")).alias("dso"))
