"""Budgets against actuals.

A budget line plans an amount for a position (a set of general accounts) on
an analytic account between two dates, inclusive. Its actual is the sum of
analytic lines on that analytic account and those general accounts within the
dates; its theoretical amount prorates the plan by elapsed time.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import dedupe
from ledgerspark.functions.money import msum0, prorate, zero
from ledgerspark.functions.tree import descendants



def _as_datetime(now) -> dt.datetime:
    if isinstance(now, dt.datetime):
        return now
    if isinstance(now, dt.date):
        return dt.datetime(now.year, now.month, now.day)
    return dt.datetime.fromisoformat(str(now))


def budget_actuals(budget_lines: DataFrame, analytic_lines: DataFrame, w_from=None, w_to=None) -> DataFrame:
    """Actual per budget line; a given window bound replaces the line's own bound.

    Analytic lines are first summed per analytic account, general account and
    day, so the join to the (small) budget lines meets one row per day rather
    than every analytic line; the range test then picks the days in bounds.
    """
    al = dedupe(analytic_lines.select("id", "account_id", "general_account_id", "date", "amount"))
    daily = al.groupBy("account_id", "general_account_id", "date").agg(F.sum("amount").alias("_day"))
    lo = F.lit(as_date(w_from)) if w_from is not None else F.col("date_from")
    hi = F.lit(as_date(w_to)) if w_to is not None else F.col("date_to")
    bl = budget_lines.where(F.col("analytic_account_id").isNotNull()).select(
        F.col("id").alias("_bl"), F.col("analytic_account_id").alias("_aa"), lo.alias("_lo"), hi.alias("_hi"),
        F.explode(F.array_distinct("position_account_ids")).alias("_ga"))
    hit = daily.join(bl, (daily["account_id"] == bl["_aa"]) & (daily["general_account_id"] == bl["_ga"])
                     & (daily["date"] >= bl["_lo"]) & (daily["date"] <= bl["_hi"]))
    per = hit.groupBy("_bl").agg(F.sum("_day").alias("_actual"))
    out = budget_lines.select("id").join(per.withColumnRenamed("_bl", "id"), "id", "left")
    return out.select("id", F.coalesce(F.col("_actual").cast("decimal(18,2)"), zero()).alias("actual"))


def _seconds(date_col: Column) -> Column:
    return F.unix_date(date_col).cast("bigint") * 86400


def theoretical_at(now) -> Column:
    """Theoretical amount of a budget line at ``now`` (Column over budget-line columns)."""
    n = _as_datetime(now)
    now_s = F.lit(calendar.timegm(n.timetuple())).cast("bigint")
    start, end = _seconds(F.col("date_from")), _seconds(F.col("date_to"))
    planned = F.col("planned_amount")
    prorated = prorate(planned, now_s - start, end - start)
    by_time = (F.when(now_s < start, zero())
               .when((now_s < end) & (end > start), prorated)
               .otherwise(planned))
    paid = F.when(F.col("date_to") <= F.col("paid_date"), zero()).otherwise(planned)
    return F.when(F.col("paid_date").isNotNull(), paid).otherwise(by_time).cast("decimal(18,2)")


def theoretical_in_window(w_from, w_to) -> Column:
    """Theoretical amount for a window: plan x overlap days / line days, if overlap >= 1 day."""
    s = F.greatest(F.lit(as_date(w_from)), F.col("date_from"))
    e = F.least(F.lit(as_date(w_to)), F.col("date_to"))
    overlap = F.datediff(e, s)
    length = F.datediff("date_to", "date_from")
    return F.when(overlap >= 1, prorate(F.col("planned_amount"), overlap, length)).otherwise(zero()).cast(
        "decimal(18,2)")


def achievement(actual: Column, theoretical: Column) -> Column:
    """``100 x actual / theoretical`` as a double; 0 when theoretical is 0."""
    return F.when(theoretical == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * actual.cast("double") / theoretical.cast("double"))


def budget_theoretical(budget_lines: DataFrame, now) -> DataFrame:
    """Theoretical amount of each budget line at ``now``: prorated by elapsed time, or decided by the paid date."""
    return budget_lines.select("id", theoretical_at(now).alias("theoretical"))


def budget_theoretical_window(budget_lines: DataFrame, w_from, w_to) -> DataFrame:
    """Theoretical amount of each budget line for a window, in proportion to the overlap in days."""
    return budget_lines.select("id", theoretical_in_window(w_from, w_to).alias("theoretical"))


def budget_achievement(budget_lines: DataFrame, analytic_lines: DataFrame, w_from, w_to) -> DataFrame:
    """Actual and theoretical of each budget line for one window, and their ratio in percent."""
    act = budget_actuals(budget_lines, analytic_lines, w_from, w_to)
    out = budget_lines.select("id", theoretical_in_window(w_from, w_to).alias("theoretical")).join(act, "id")
    return out.select("id", "actual", "theoretical",
                      achievement(F.col("actual"), F.col("theoretical")).alias("percentage"))


def budget_report(budget_lines: DataFrame, analytic_lines: DataFrame, now) -> DataFrame:
    """Planned, actual, theoretical at ``now`` and achievement per non-cancelled budget line."""
    live = budget_lines.where(F.col("budget_state") != "cancel")
    act = budget_actuals(live, analytic_lines)
    out = live.select("id", "budget_id", "planned_amount", theoretical_at(now).alias("theoretical")).join(act, "id")
    return out.select("id", "budget_id", "planned_amount", "actual", "theoretical",
                      achievement(F.col("actual"), F.col("theoretical")).alias("percentage"))


def budget_summary(budget_lines: DataFrame, analytic_lines: DataFrame, now) -> DataFrame:
    """Planned, actual and theoretical totals per budget, per analytic account, and per pair."""
    act = budget_actuals(budget_lines, analytic_lines)
    per = budget_lines.select("id", "budget_id", "analytic_account_id", "planned_amount",
                              theoretical_at(now).alias("theoretical")).join(act, "id")
    rolled = per.groupingSets([["budget_id"], ["analytic_account_id"], ["budget_id", "analytic_account_id"]],
                              "budget_id", "analytic_account_id").agg(
        msum0("planned_amount").alias("planned"), msum0("actual").alias("actual"),
        msum0("theoretical").alias("theoretical"),
        F.grouping_id("budget_id", "analytic_account_id").alias("_gid"))
    level = F.when(F.col("_gid") == 1, "budget").when(F.col("_gid") == 2, "analytic").otherwise("both")
    return rolled.select(level.alias("level"), "budget_id", "analytic_account_id", "planned", "actual",
                         "theoretical")


def visible_by_company_tree(rows: DataFrame, companies: DataFrame, users: DataFrame, user_id: int) -> DataFrame:
    """Rows with no company, or of the user's company or any company below it."""
    user_company = users.where(F.col("id") == user_id).select(F.col("company_id").alias("ancestor_id"))
    visible = descendants(companies).join(user_company, "ancestor_id", "left_semi").select(
        F.col("descendant_id").alias("company_id"))
    tagged = rows.where(F.col("company_id").isNotNull()).join(visible, "company_id", "left_semi")
    return rows.where(F.col("company_id").isNull()).unionByName(tagged)


def planned_by_unit(budget_lines: DataFrame, analytic_accounts: DataFrame, units: DataFrame) -> DataFrame:
    """Each budget line's plan spread over the units its analytic account allows: ``(id, operating_unit_id, planned)``.

    An account that lists no units allows all active ones of the company. Shares are whole cents;
    the cents left over go one each to the lowest unit ids, so that shares add up to the plan. A line
    without an analytic account, or without any unit, keeps its plan in one share without a unit.
    """
    active = units.where("active").groupBy("company_id").agg(F.collect_set("id").alias("_active"))
    allowed = analytic_accounts.select(F.col("id").alias("analytic_account_id"),
                                       F.array_distinct(F.array_compact("operating_unit_ids")).alias("_allowed"))
    lines = budget_lines.join(allowed, "analytic_account_id", "left").join(active, "company_id", "left")
    chosen = F.when(F.size("_allowed") > 0, F.col("_allowed")).when(F.size("_allowed") == 0, F.col("_active"))
    nobody = F.array(F.lit(None).cast("bigint"))
    lines = lines.withColumn("_units", F.when(F.size(chosen) > 0, F.array_sort(chosen)).otherwise(nobody))
    lines = lines.withColumn("_cents", (F.abs("planned_amount") * 100).cast("bigint"))
    shares = lines.select("id", F.posexplode("_units").alias("_place", "operating_unit_id"), F.signum("planned_amount").cast("int").alias(
        "_sign"), F.expr("_cents div size(_units)").alias("_each"), F.expr("_cents % size(_units)").alias("_left"))
    share = F.col("_sign") * (F.col("_each") + (F.col("_place") < F.col("_left")).cast("int"))
    return shares.select("id", "operating_unit_id", (share.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("planned"))


def budget_variance_by_segment(budget_lines: DataFrame, analytic_accounts: DataFrame, units: DataFrame, lines: DataFrame) -> DataFrame:
    """Plan against posted journal lines per budget, position and operating unit; cancelled budget lines don't count.

    A journal line counts, under its own unit, for every budget line whose analytic account, accounts
    and dates it fits. Lines are summed per day first, so that the date test meets few rows.
    """
    budget_lines = budget_lines.where("budget_state <> 'cancel'")
    planned = planned_by_unit(budget_lines, analytic_accounts, units)
    own = dedupe(lines.where("parent_state = 'posted' AND analytic_account_id IS NOT NULL").select(
        "id", "analytic_account_id", "account_id", "date", "operating_unit_id", "debit", "credit"))
    daily = own.groupBy("analytic_account_id", "account_id", "date", "operating_unit_id").agg(
        F.sum(F.col("credit") - F.col("debit")).alias("actual"))
    fits = budget_lines.select(F.col("id").alias("_line"), "analytic_account_id", "date_from", "date_to",
                               F.explode(F.array_distinct("position_account_ids")).alias("account_id"))
    actual = daily.join(fits, ["analytic_account_id", "account_id"]).where("date BETWEEN date_from AND date_to").select(
        F.col("_line").alias("id"), "operating_unit_id", "actual")
    both = planned.unionByName(actual, allowMissingColumns=True).join(budget_lines.select("id", "budget_id", "position_id"), "id")
    sums = both.groupBy("budget_id", "position_id", "operating_unit_id").agg(
        msum0("planned").alias("planned"), msum0("actual").alias("actual"))
    return sums.withColumn("variance", (F.col("actual") - F.col("planned")).cast("decimal(18,2)"))
