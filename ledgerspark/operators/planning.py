"""Looking ahead and charging on: cash forecast, interest on late payment, shared costs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, month_start
from ledgerspark.functions.lines import account_flags, dedupe, posted
from ledgerspark.functions.money import money, msum0, round2, scale, zero
from ledgerspark.operators.ageing import matched_per_line


def cash_forecast(lines: DataFrame, accounts: DataFrame, journals: DataFrame, companies: DataFrame, partials: DataFrame,
                  as_of) -> DataFrame:
    """Per company and week (from Monday) the open receivables and payables that fall due, and the cash after them.

    Cash at hand is the balance on the accounts that the company's bank and cash journals name. Overdue items count in the week of
    ``as_of``, for which every company has a row. Items need no partner.
    """
    day = F.lit(as_date(as_of))
    dated = lines.where(posted() & (F.col("date") <= day))
    named = journals.where(F.col("type").isin("bank", "cash")).select("company_id", F.explode(F.array(
        "default_account_id", "payment_debit_account_id", "payment_credit_account_id")).alias("account_id")).distinct()
    cash = dedupe(dated.join(named, ["company_id", "account_id"], "left_semi").select("id", "company_id", "balance")).groupBy(
        "company_id").agg(F.sum("balance").alias("_cash"))

    owed = account_flags(accounts).where(F.col("_type").isin("receivable", "payable")).select("account_id")
    items = dedupe(dated.join(owed, "account_id", "left_semi").select(
        "id", "company_id", F.coalesce("date_maturity", "date").alias("due"), "balance"))
    residual = F.col("balance") + F.coalesce("_matched", F.lit(0))
    due = items.join(matched_per_line(partials, as_of).withColumnRenamed("line_id", "id"), "id", "left").select(
        "company_id", F.trunc(F.greatest("due", day), "week").alias("week_start"), residual.alias("residual")).where("residual <> 0")
    this_week = companies.select(F.col("id").alias("company_id"), F.trunc(day, "week").alias("week_start"))
    weeks = due.groupBy("company_id", "week_start").agg(
        msum0(F.greatest("residual", zero())).alias("inflow"), msum0(F.greatest(-F.col("residual"), zero())).alias("outflow"),
    ).join(this_week, ["company_id", "week_start"], "full").join(cash, "company_id", "left")
    net = F.coalesce(F.col("inflow") - F.col("outflow"), F.lit(0))
    so_far = Window.partitionBy("company_id").orderBy("week_start")
    return weeks.select("company_id", "week_start", F.coalesce("inflow", zero()).alias("inflow"), F.coalesce("outflow", zero()).alias("outflow"),
                        money(F.coalesce("_cash", F.lit(0)) + F.sum(net).over(so_far)).alias("closing_cash"))


def late_payment_interest(lines: DataFrame, accounts: DataFrame, partials: DataFrame, date_from, date_to, rate=8) -> DataFrame:
    """Interest on each overdue receivable for the days of a period, at ``rate`` percent of what was open on each day.

    An item is late after its due date, from its own date on, as long as anything is open. A match counts from its own day. A
    year has 365 days. Interest is rounded once per item; items without a late day have no row.
    """
    first, last = as_date(date_from), as_date(date_to)
    receivable = account_flags(accounts).where(F.col("_type") == "receivable").select("account_id")
    items = dedupe(lines.where(posted() & F.col("partner_id").isNotNull() & (F.col("balance") > 0)).join(
        receivable, "account_id", "left_semi").select(
        F.col("id").alias("line_id"), "company_id", "partner_id", "balance", F.greatest(
            F.lit(first), F.date_add(F.coalesce("date_maturity", "date"), 1), "date").alias("_start"))).where(F.col("_start") <= F.lit(last))
    # Matches are summed per day first, so that an item has no more steps than there are days.
    paid = partials.where(F.col("max_date") <= F.lit(last)).groupBy(
        F.col("debit_move_id").alias("line_id"), F.col("max_date").alias("day")).agg(F.sum("amount").alias("paid"))
    start = items.select("line_id", F.lit("0001-01-01").cast("date").alias("day"), F.lit(0).cast("decimal(28,2)").alias("paid"))
    steps = items.join(paid.unionByName(start), "line_id")
    in_order = Window.partitionBy("line_id").orderBy("day")
    still_open = F.col("balance") - F.sum("paid").over(in_order)
    until = F.coalesce(F.lead("day").over(in_order), F.date_add(F.lit(last), 1))
    steps = steps.select("line_id", "company_id", "partner_id", still_open.alias("open"),
                         F.datediff(until, F.greatest("day", "_start")).alias("days")).where("open > 0 AND days > 0")
    charged = F.sum(F.col("open") * F.col("days")).cast("decimal(24,2)") * F.lit(Decimal(str(rate))).cast("decimal(7,4)")
    return steps.groupBy("line_id", "company_id", "partner_id").agg(
        F.sum("days").alias("late_days"), round2(charged.cast("decimal(26,6)") / F.lit(36500)).alias("interest"))


def allocate_shared_costs(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly result per company and operating unit, bearing a share of the costs that belong to no unit.

    The costs of a company's lines without a unit are spread over its units with income, in proportion to it and in
    whole cents. What rounding leaves over goes along the units by id, so that the shares always sum to the whole.
    """
    flows = account_flags(accounts).where(F.col("_group").isin("income", "expense")).select("account_id", "_group")
    ln = dedupe(lines.where(posted()).select("id", "company_id", "account_id", "operating_unit_id", "date", "balance")).join(flows, "account_id")
    units = ln.groupBy("company_id", month_start("date").alias("month"), "operating_unit_id").agg(
        msum0(F.when(F.col("_group") == "income", -F.col("balance"))).alias("income"),
        msum0(F.when(F.col("_group") == "expense", F.col("balance"))).alias("own_cost"))
    no_unit = F.col("operating_unit_id").isNull()
    bearing = F.when(~no_unit & (F.col("income") > 0), F.col("income")).otherwise(zero())
    month = Window.partitionBy("company_id", "month")
    so_far = month.orderBy("operating_unit_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = units.withColumns({
        "_pool": F.coalesce(F.sum(F.when(no_unit, F.col("own_cost"))).over(month), F.lit(0)), "_own": bearing,
        "_all": F.sum(bearing).over(month), "_until": F.sum(bearing).over(so_far)})
    share = scale(F.col("_pool"), F.col("_until"), F.col("_all")) - scale(F.col("_pool"), F.col("_until") - F.col("_own"), F.col("_all"))
    shared_cost = money(F.when(F.col("_all") == 0, 0).when(no_unit, -F.col("_pool")).otherwise(share))
    return shared.select("company_id", "month", "operating_unit_id", "income", "own_cost", shared_cost.alias("shared_cost"),
                         money(F.col("income") - F.col("own_cost") - shared_cost).alias("result"))
