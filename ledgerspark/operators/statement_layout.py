"""Financial statements in the caller's own layout: a tree of lines of any depth."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, fiscal_year_start
from ledgerspark.functions.lines import dedupe, posted
from ledgerspark.functions.money import msum0


class StatementLine(NamedTuple):
    """One line of a statement.

    ``accounts`` is a condition on the accounts table, as a column or SQL text; the balances of these accounts
    belong to the line, times ``sign`` (-1 lets liabilities and income read positive). ``movement`` takes what was
    booked in the period instead of the closing balance. A line counts ``weight`` times in its parent: 1 adds
    it, -1 subtracts it, and 0 only shows it there.
    """

    name: str
    parent: str | None = None
    accounts: Column | str | None = None
    sign: int = 1
    movement: bool = False
    weight: int = 1


def rolled_up(layout: Sequence[StatementLine]) -> list[tuple[str, str, int, int]]:
    """``(line, fed line, level, factor)``: how often each line counts in itself and in every line above it.

    Refuses names given twice, unknown parents and lines that are their own ancestors.
    """
    lines = {line.name: line for line in layout}
    if len(lines) < len(layout):
        raise ValueError("a statement line's name is given twice")
    fed = []
    for line in layout:
        path = [line]
        while path[-1].parent is not None:
            if path[-1].parent not in lines:
                raise ValueError(f"statement line {path[-1].name!r} has an unknown parent {path[-1].parent!r}")
            path.append(lines[path[-1].parent])
            if path[-1] is line or len(path) > len(layout):
                raise ValueError(f"statement line {line.name!r} lies on or below a cycle")
        factor = 1
        for depth, above in enumerate(path):
            fed.append((line.name, above.name, len(path) - 1 - depth, factor))
            factor *= above.weight
    return fed


def laid_out_statement(lines: DataFrame, accounts: DataFrame, layout: Sequence[StatementLine], date_to, comparison_date_to,
                       segments: Sequence[str] = ("company_id",), date_from=None, comparison_date_from=None) -> DataFrame:
    """``balance`` and ``comparison_balance`` of every line of ``layout`` per segment, from posted journal lines.

    A period starts with the fiscal year of its end unless it is given. ``level`` is 0 for lines without a parent. Lines
    that no journal line feeds are left out. Journal lines are summed per account first; the layout only meets these sums.
    """
    to, other_to = as_date(date_to), as_date(comparison_date_to)
    since = as_date(date_from) or fiscal_year_start(to)
    other_since = as_date(comparison_date_from) or fiscal_year_start(other_to)
    feeds = rolled_up(layout)
    day = F.col("date")
    ln = dedupe(lines.where(posted() & (day <= F.lit(max(to, other_to)))).select("id", "account_id", "date", "balance", *segments))

    def total(first, last) -> Column:
        within = day <= F.lit(last) if first is None else day.between(F.lit(first), F.lit(last))
        return F.sum(F.when(within, F.col("balance")).otherwise(0))

    sums = ln.groupBy(*segments, "account_id").agg(
        total(None, to).alias("_closing"), total(None, other_to).alias("_other_closing"),
        total(since, to).alias("_moved"), total(other_since, other_to).alias("_other_moved"))

    own = [line for line in layout if line.accounts is not None]
    if not own:
        raise ValueError("no statement line names any accounts")
    taken = accounts.select(F.col("id").alias("account_id"), F.explode(F.array_compact(F.array(*(
        F.when(F.expr(line.accounts) if isinstance(line.accounts, str) else line.accounts,
               F.struct(F.lit(line.name).alias("own"), F.lit(line.sign).alias("sign"), F.lit(line.movement).alias("movement")))
        for line in own)))).alias("_taken")).select("account_id", "_taken.*")
    tree = lines.sparkSession.createDataFrame(feeds, "own string, line string, level int, factor int").where("factor <> 0")

    def part(moved: str, closing: str) -> Column:
        return F.when(F.col("movement"), F.col(moved)).otherwise(F.col(closing)) * F.col("sign") * F.col("factor")

    return sums.join(taken.join(tree, "own"), "account_id").groupBy(*segments, "line", "level").agg(
        msum0(part("_moved", "_closing")).alias("balance"),
        msum0(part("_other_moved", "_other_closing")).alias("comparison_balance"))
