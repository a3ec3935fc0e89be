"""The ledger bundle: every table read once, with its declared schema."""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.dates import as_date
from ledgerspark.functions.lines import mark_unique
from ledgerspark.sources.tables import read_by_company_year


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


class Ledger:
    """Lazy handle on the ledger tables of one folder.

    Fact tables may hold exact repeated rows (``lines``, ``analytic_lines``). Master tables are small and fixed in size. They carry
    no broadcast hint: the planner broadcasts a join side only when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (and
    adaptive execution re-checks the real size at run time), falling back to a
    sort-merge join otherwise. That is the size check for every join here.
    """

    def __init__(self, spark: SparkSession, location: str, unique_rows: bool = False,
                 lines_table: str | None = None):
        """``unique_rows=True`` declares that the fact tables hold no repeated
        rows (for example the clean ledger written by ``load_ledger``), so
        operators drop no copies and save a shuffle.

        ``lines_table`` reads journal lines from a table partitioned by
        company and year (as written by ``write_ledger_partitioned``) instead
        of ``<location>/move_lines.parquet``; ``lines_between`` then prunes
        the years a report cannot touch."""
        self.spark = spark
        self.location = location
        self.unique_rows = unique_rows
        self.lines_table = lines_table

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    # fact tables -------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Journal lines as stored; ids may repeat as exact copies.

        Operators filter and project first and then drop the copies, so that
        predicates reach the scan (see ``functions.lines.dedupe``).
        """
        if self.lines_table:
            lines = read_by_company_year(self.spark, self.lines_table, schemas.MOVE_LINES)
        else:
            lines = self.raw("move_lines")
        return mark_unique(lines) if self.unique_rows else lines

    def lines_between(self, date_from=None, date_to=None) -> DataFrame:
        """Journal lines, narrowed to the years ``[date_from, date_to]`` can touch.

        On a year-partitioned line table this adds ``year`` bounds, which Spark
        turns into partition pruning (it cannot derive them from a date
        predicate); otherwise it returns the lines unchanged. Either bound may
        be absent. Operators still apply their exact date tests.
        """
        ln = self.lines
        if "year" in ln.columns:
            if date_from is not None:
                ln = ln.where(F.col("year") >= as_date(date_from).year)
            if date_to is not None:
                ln = ln.where(F.col("year") <= as_date(date_to).year)
        return ln

    @cached_property
    def moves(self) -> DataFrame:
        return self.raw("moves")

    @cached_property
    def partials(self) -> DataFrame:
        return self.raw("partial_reconciles")

    @cached_property
    def analytic_lines(self) -> DataFrame:
        """Analytic lines as stored; ids may repeat as exact copies."""
        lines = self.raw("analytic_lines")
        return mark_unique(lines) if self.unique_rows else lines

    # master tables -----------------------------------------------------
    def _master(self, name: str) -> DataFrame:
        return self.raw(name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._master("accounts")

    @cached_property
    def journals(self) -> DataFrame:
        return self._master("journals")

    @cached_property
    def companies(self) -> DataFrame:
        return self._master("companies")

    @cached_property
    def branches(self) -> DataFrame:
        return self._master("branches")

    @cached_property
    def units(self) -> DataFrame:
        return self._master("operating_units")

    @cached_property
    def users(self) -> DataFrame:
        return self._master("app_users")

    @cached_property
    def rates(self) -> DataFrame:
        return self._master("currency_rates")

    @cached_property
    def analytic_accounts(self) -> DataFrame:
        return self._master("analytic_accounts")

    @cached_property
    def budget_lines(self) -> DataFrame:
        return self._master("budget_lines")


def open_ledger(spark: SparkSession, location) -> Ledger:
    """A ``Ledger`` for a folder, or the given ``Ledger`` itself (to pass options to a ready-made job)."""
    return location if isinstance(location, Ledger) else Ledger(spark, location)


def scoped_ledger(spark: SparkSession, location, company_ids=None, branch_ids=None, unit_ids=None,
                  journal_ids=None) -> Ledger:
    """The ledger with only the journal lines of the given companies, branches, units and journals.

    Pass it to any report in place of its folder. An absent filter does not
    filter and an empty one matches nothing; a line without the tag asked for drops out.
    """
    ledger = copy.copy(open_ledger(spark, location))
    lines = ledger.lines
    for column, ids in (("company_id", company_ids), ("branch_id", branch_ids), ("operating_unit_id", unit_ids),
                        ("journal_id", journal_ids)):
        if ids is not None:
            lines = lines.where(F.col(column).isin(list(ids)))
    ledger.lines = lines
    return ledger
