"""Integrity checks. Each returns every violation as ``(rule, table_name, record_id)``.

Checks never stop at the first bad record; ``raise_if_any`` turns a result
into an error when a caller wants the posting to fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.lines import dedupe


def _violations(df: DataFrame, rule: str, table: str, id_col: str = "id") -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.col(id_col).cast("bigint").alias("record_id"))


def raise_if_any(violations: DataFrame, what: str = "integrity check") -> None:
    """Raise ``ValueError`` naming a few violations when there are any."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValueError(f"{what} failed: " + ", ".join(str(tuple(r)) for r in sample))


def check_unit_company(lines: DataFrame, moves: DataFrame, units: DataFrame) -> DataFrame:
    """Lines and entries whose unit belongs to another company."""
    u = units.select(F.col("id").alias("operating_unit_id"), F.col("company_id").alias("_uc"))

    def bad(df: DataFrame, table: str) -> DataFrame:
        j = df.where(F.col("company_id").isNotNull() & F.col("operating_unit_id").isNotNull()).join(
            u, "operating_unit_id")
        return _violations(j.where(F.col("company_id") != F.col("_uc")), "unit_company", table)

    ln = dedupe(lines.select("id", "company_id", "operating_unit_id"))
    return bad(ln, "move_lines").unionByName(bad(moves.select("id", "company_id", "operating_unit_id"), "moves"))


def check_parent_unit(lines: DataFrame, moves: DataFrame, journals: DataFrame) -> DataFrame:
    """Lines whose unit differs from their entry's; entries whose unit differs from their journal's."""
    head = moves.select(F.col("id").alias("move_id"), F.col("operating_unit_id").alias("_parent"))
    ln = dedupe(lines.where(F.col("operating_unit_id").isNotNull()).select("id", "move_id", "operating_unit_id"))
    l_bad = ln.join(head, "move_id").where(F.col("operating_unit_id") != F.col("_parent"))
    jr = journals.select(F.col("id").alias("journal_id"), F.col("operating_unit_id").alias("_parent"))
    m_bad = moves.where(F.col("operating_unit_id").isNotNull()).join(jr, "journal_id").where(
        F.col("operating_unit_id") != F.col("_parent"))
    return _violations(l_bad, "line_entry_unit", "move_lines").unionByName(
        _violations(m_bad, "entry_journal_unit", "moves"))


def check_unit_required(lines: DataFrame, journals: DataFrame, companies: DataFrame) -> DataFrame:
    """In self-balanced companies: lines, and bank or cash journals, without a unit."""
    sb = companies.where(F.col("ou_is_self_balanced")).select(F.col("id").alias("company_id"))
    ln = dedupe(lines.where(F.col("operating_unit_id").isNull()).select("id", "company_id")).join(
        sb, "company_id", "left_semi")
    jr = journals.where(F.col("type").isin("bank", "cash") & F.col("operating_unit_id").isNull()).join(
        sb, "company_id", "left_semi")
    return _violations(ln, "line_unit_required", "move_lines").unionByName(
        _violations(jr, "journal_unit_required", "journals"))


def check_entries_balanced(lines: DataFrame) -> DataFrame:
    """Entries whose distinct lines do not sum to zero, with the difference."""
    ln = dedupe(lines.select("id", "move_id", "balance"))
    s = ln.groupBy("move_id").agg(F.sum("balance").cast("decimal(18,2)").alias("difference"))
    return s.where(F.col("difference") != 0).select(
        F.lit("entry_unbalanced").alias("rule"), F.col("move_id").alias("record_id"), "difference")


def check_master_data(units: DataFrame, companies: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Duplicate unit codes or names per company, missing clearing accounts, positions without accounts."""
    def dup(col: str, rule: str) -> DataFrame:
        twice = units.groupBy("company_id", col).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
        return _violations(units.join(twice.drop("_n"), ["company_id", col], "left_semi"), rule, "operating_units")

    missing = companies.where(F.col("ou_is_self_balanced") & F.col("inter_ou_clearing_account_id").isNull())
    empty = budget_lines.where(F.size("position_account_ids") == 0).select("position_id").distinct()
    return (dup("code", "unit_code_duplicate").unionByName(dup("name", "unit_name_duplicate"))
            .unionByName(_violations(missing, "clearing_account_missing", "companies"))
            .unionByName(_violations(empty, "position_without_accounts", "positions", "position_id")))


def check_location_branch(warehouses: DataFrame, locations: DataFrame, tills: DataFrame) -> DataFrame:
    """Warehouse locations in another branch than their warehouse; tills whose location is outside their branch.

    ``warehouses``: id, branch_id, input_location_id, stock_location_id,
    output_location_id. ``locations``: id, branch_id. ``tills``: id,
    branch_id, stock_location_id. A NULL branch differs from a set one.
    """
    loc = locations.select(F.col("id").alias("location_id"), F.col("branch_id").alias("_lb"))
    wl = warehouses.select("id", "branch_id", F.explode(F.array(
        "input_location_id", "stock_location_id", "output_location_id")).alias("location_id")).where(
        F.col("location_id").isNotNull())
    w_bad = wl.join(loc, "location_id").where(~F.col("branch_id").eqNullSafe(F.col("_lb"))).select("id").distinct()
    t = tills.where(F.col("branch_id").isNotNull() & F.col("stock_location_id").isNotNull()).join(
        loc, F.col("stock_location_id") == F.col("location_id"))
    t_bad = t.where(~F.col("branch_id").eqNullSafe(F.col("_lb"))).select("id")
    return _violations(w_bad, "warehouse_location_branch", "warehouses").unionByName(
        _violations(t_bad, "till_location_branch", "tills"))
