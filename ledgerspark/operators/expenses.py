"""Operating units on expense claims and their journal lines.

Inputs: ``expenses`` (id, sheet_id, company_id, employee_id, operating_unit_id,
move_id: the entry posted for the expense) and ``sheets`` (id, company_id,
operating_unit_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.lines import dedupe


def expense_sheet_units(expenses: DataFrame, sheets: DataFrame):
    """Units of expense sheets and their expenses; returns ``(sheets, expenses)``.

    A sheet with a unit keeps it and overwrites its expenses' units. A sheet
    without one takes its expenses' unit when they all carry the same one;
    mixed units (``mixed_units``) or an expense without a unit
    (``missing_unit``) reject the sheet, whose expenses keep their own units.
    """
    per = expenses.groupBy("sheet_id").agg(
        F.count_distinct("operating_unit_id").alias("_units"), F.min("operating_unit_id").alias("_unit"),
        F.count_if(F.col("operating_unit_id").isNull()).alias("_missing"))
    s = sheets.join(per.withColumnRenamed("sheet_id", "id"), "id", "left")
    reason = (F.when(F.col("operating_unit_id").isNotNull(), F.lit(None))
              .when(F.coalesce("_missing", F.lit(0)) > 0, "missing_unit")
              .when(F.coalesce("_units", F.lit(0)) > 1, "mixed_units")
              .when(F.coalesce("_units", F.lit(0)) == 0, "missing_unit"))
    unit = F.when(reason.isNull(), F.coalesce("operating_unit_id", "_unit"))
    sheet_out = s.select(F.col("id").alias("sheet_id"), "company_id", unit.alias("operating_unit_id"),
                         F.when(reason.isNull(), "ok").otherwise("rejected").alias("status"), reason.alias("reason"))
    e = expenses.join(sheet_out.select("sheet_id", F.col("operating_unit_id").alias("_sheet_unit"), "status"),
                      "sheet_id", "left")
    exp_out = e.select("id", "sheet_id", F.when(F.col("status") == "ok", F.col("_sheet_unit"))
                       .otherwise(F.col("operating_unit_id")).alias("operating_unit_id"))
    return sheet_out, exp_out


def expense_journal_lines(expenses: DataFrame, lines: DataFrame) -> DataFrame:
    """Every journal line of each expense's entry, stamped with the expense's unit."""
    ex = expenses.where(F.col("move_id").isNotNull()).select(
        F.col("id").alias("expense_id"), "move_id", F.col("operating_unit_id").alias("_unit"))
    ln = dedupe(lines.select("id", "move_id"))
    return ln.join(ex, "move_id").select("id", "move_id", "expense_id", F.col("_unit").alias("operating_unit_id"))
