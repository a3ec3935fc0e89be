"""Loading the ledger: declared schemas, repeated rows dropped, bad lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.lines import dedupe

# Validation rules of a journal line, each named in the quarantine.
RULES = ("negative_amount", "debit_and_credit", "balance_mismatch", "unknown_entry", "unknown_account",
         "account_company")


def validate_lines(lines: DataFrame, moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct lines with ``broken_rules`` (empty when good) and their entry's type and state."""
    ln = dedupe(lines)
    head = moves.select(F.col("id").alias("move_id"), "move_type", "state", F.lit(True).alias("_has_entry"))
    acc = accounts.select(F.col("id").alias("account_id"), F.col("company_id").alias("_account_company"))
    j = ln.join(head, "move_id", "left").join(acc, "account_id", "left")
    d, c = F.col("debit"), F.col("credit")
    checks = [
        ((d < 0) | (c < 0), "negative_amount"),
        ((d > 0) & (c > 0), "debit_and_credit"),
        (F.col("balance") != d - c, "balance_mismatch"),
        (F.col("_has_entry").isNull(), "unknown_entry"),
        (F.col("_account_company").isNull(), "unknown_account"),
        (F.col("_account_company") != F.col("company_id"), "account_company"),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for cond, rule in checks]),
                      lambda r: r.isNotNull())
    return j.withColumn("broken_rules", broken).drop("_has_entry", "_account_company")


CLEAN_COLUMNS = ("id", "move_id", "company_id", "journal_id", "account_id", "partner_id", "branch_id",
                 "operating_unit_id", "date", "debit", "credit", "balance", "move_type", "state")
