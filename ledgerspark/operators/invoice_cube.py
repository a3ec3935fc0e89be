"""Invoice analysis by any mix of dimensions, from aggregates that are computed once.

``invoice_cells`` sums the invoice lines per combination of all dimensions. Every coarser
cut, with any filter, is a sum over these cells, so that journal lines are read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_start
from ledgerspark.functions.lines import account_flags, dedupe
from ledgerspark.functions.money import msum0, qsum0
from ledgerspark.operators.journals import INVOICE_TYPES

DIMENSIONS = ("user_id", "partner_id", "analytic_account_id", "company_id", "branch_id", "operating_unit_id", "state",
              "date", "due_month")


def invoice_cells(lines: DataFrame, moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """Line count, quantity and amount of invoice lines per document type and combination of all dimensions.

    Invoice lines are those of draft or posted invoices and refunds, without tax lines and lines on receivable
    or payable accounts. Salesperson, partner, status and due month are the document's, the rest the line's.
    """
    documents = moves.where(F.col("move_type").isin(*INVOICE_TYPES) & F.col("state").isin("draft", "posted")).select(
        F.col("id").alias("move_id"), "move_type", "state", "user_id", "partner_id",
        month_start("invoice_date_due").alias("due_month"))
    open_items = account_flags(accounts).where(F.col("_type").isin("receivable", "payable")).select("account_id")
    ln = lines.where(F.col("tax_line_id").isNull()).join(open_items, "account_id", "left_anti")
    ln = dedupe(ln.select("id", "move_id", "company_id", "branch_id", "operating_unit_id", "analytic_account_id", "date",
                          "quantity", "balance"))
    return ln.join(documents, "move_id").groupBy("move_type", *DIMENSIONS).agg(
        F.count("*").alias("line_count"), qsum0("quantity").alias("quantity"), msum0(-F.col("balance")).alias("amount"))


def invoice_cuts(cells: DataFrame, cuts: Sequence[Sequence[str]] | None = None, move_types: Sequence[str] | None = None,
                 states: Sequence[str] | None = None, partner_ids: Sequence[int] | None = None) -> DataFrame:
    """The cells summed over each set of dimensions in ``cuts``, which ``cut`` names.

    By default each dimension stands alone, and the empty set gives the total. Dimensions outside a cut are null.
    An absent filter does not filter, and an empty one matches nothing. All cuts have equal totals.
    """
    wanted = [(), *((d,) for d in DIMENSIONS)] if cuts is None else cuts
    for unknown in {d for cut in wanted for d in cut} - set(DIMENSIONS):
        raise ValueError(f"unknown dimension {unknown!r}; known are {', '.join(DIMENSIONS)}")
    sets = list(dict.fromkeys(tuple(d for d in DIMENSIONS if d in cut) for cut in wanted))
    for column, values in (("move_type", move_types), ("state", states), ("partner_id", partner_ids)):
        if values is not None:
            cells = cells.where(F.col(column).isin(list(values)))
    # The empty set would give a row without any cell, so that rows are counted and such a one left out.
    name = F.concat_ws("+", *(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS))
    return cells.groupingSets([list(s) for s in sets], *DIMENSIONS).agg(
        name.alias("cut"), F.sum("line_count").alias("line_count"), qsum0("quantity").alias("quantity"),
        msum0("amount").alias("amount")).where("line_count > 0").select("cut", *DIMENSIONS, "line_count", "quantity", "amount")
