"""Jobs that write tables: ledger load, partitioned ledger, incremental merge, posting, budget report.

Each job takes ``out_dir``; without one it writes to a fresh folder under the
shared checkpoint folder and returns the table read back from storage, so the
result is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark import schemas
from ledgerspark.functions.lines import dedupe, mark_unique
from ledgerspark.functions.money import msum0
from ledgerspark.operators import (budget, checks, invoice_cube as cube, netting, partners, payments, period_end, posting,
                                   segment_report, statements)
from ledgerspark.plans import defaults as d
from ledgerspark.sources.ledger import open_ledger
from ledgerspark.sources.load import CLEAN_COLUMNS, validate_lines
from ledgerspark.sources.tables import (read_by_company_year, scratch_folder, stored, table_exists,
                                        with_partition_columns, write_by_company_year)

CLEAN_SCHEMA = T.StructType([f for f in schemas.MOVE_LINES.fields if f.name in CLEAN_COLUMNS] + [
    T.StructField("move_type", T.StringType()), T.StructField("state", T.StringType())])


def load_ledger(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Read the ledger with declared schemas, drop repeated rows, quarantine bad lines, publish clean lines.

    Writes ``clean`` (partitioned by company and year) and ``quarantine``
    (each bad line once, with every rule it breaks) under ``out_dir``, and
    returns the clean table as stored.
    """
    out = out_dir or scratch_folder(spark, "ledger")
    L = open_ledger(spark, location)
    checked = validate_lines(L.lines, L.moves, L.accounts).persist()
    good = checked.where(F.size("broken_rules") == 0).select(*CLEAN_COLUMNS)
    bad = checked.where(F.size("broken_rules") > 0)
    write_by_company_year(good, f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.unpersist()
    clean = read_by_company_year(spark, f"{out}/clean", CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
    return mark_unique(clean)


def _ledger_summary(stored: DataFrame, present: DataFrame) -> DataFrame:
    s = stored.join(present, ["company_id", "year"], "left_semi")
    return s.groupBy("company_id", "year").agg(
        F.count_distinct("id").alias("lines"), msum0("debit").alias("debit"), msum0("credit").alias("credit"),
        msum0("balance").alias("balance"))


def write_ledger_partitioned(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Persist distinct journal lines partitioned by company and year, replacing only present partitions.

    The job writes the whole ledger, then rewrites one year's partitions from
    the same input to show that a partial rewrite leaves other partitions
    untouched and never duplicates rows. Returns what is stored per company
    and year of the input.
    """
    target = out_dir or scratch_folder(spark, "ledger_partitioned")
    lines = dedupe(open_ledger(spark, location).lines)
    write_by_company_year(lines, target)
    write_by_company_year(lines.where(F.year("date") == d.YEAR), target)
    stored = read_by_company_year(spark, target, schemas.MOVE_LINES)
    present = lines.select("company_id", F.year("date").alias("year")).distinct()
    return _ledger_summary(stored, present)


ID_BLOCK = 1_000_000


def merge_by_id(spark: SparkSession, batch: DataFrame, target: str, staging: str, block_size: int = ID_BLOCK) -> None:
    """Upsert ``batch`` into the table at ``target`` by ``id``.

    The table is partitioned by ``id div block_size``, so an id always lives in
    the same partition whatever its other values. New ids are added to their
    partitions as further files. Only partitions that hold an id of the batch
    are read in full, merged (the batch wins), staged, and written back with
    dynamic partition overwrite. Partition numbers, one per ``block_size`` ids,
    are a plain filter on the partition column.
    """
    schema = with_partition_columns(batch.schema, {"id_block": T.LongType()})
    batch.withColumn("id_block", F.floor(F.col("id") / block_size).cast("bigint")).write.mode("overwrite").parquet(f"{staging}/batch")
    b = spark.read.schema(schema).parquet(f"{staging}/batch")
    block, held = F.col("id_block"), []
    if table_exists(spark, target, schema):
        current = spark.read.schema(schema).parquet(target)
        touched = [r.id_block for r in b.select("id_block").distinct().collect()]
        held = [r.id_block for r in current.where(block.isin(touched)).join(b.select("id"), "id", "left_semi").select(
            "id_block").distinct().collect()]
    if held:
        kept = current.where(block.isin(held)).join(b.select("id"), "id", "left_anti")
        kept.unionByName(b.where(block.isin(held))).write.mode("overwrite").partitionBy("id_block").parquet(f"{staging}/merged")
        (spark.read.schema(schema).parquet(f"{staging}/merged").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("id_block").parquet(target))
    b.where(~F.coalesce(block.isin(held), F.lit(False))).write.mode("append").partitionBy("id_block").parquet(target)


_STATE = T.StructType([T.StructField("last_cutoff", T.TimestampNTZType())])


def upsert_ledger_incremental(spark: SparkSession, location: str, cutoffs=d.UPSERT_CUTOFFS,
                              out_dir: str | None = None) -> DataFrame:
    """Load journal lines by creation time in runs and merge each run into the ledger by line id.

    Run ``i`` takes lines created in ``[cutoffs[i-1], cutoffs[i])`` (the first
    run everything before ``cutoffs[0]``). The last loaded cut-off is stored
    beside the table, so a restart resumes after it; repeating a run replaces
    rows by id and changes nothing.
    """
    root = out_dir or scratch_folder(spark, "ledger_incremental")
    target, state = f"{root}/table", f"{root}/state"
    raw = open_ledger(spark, location).lines
    done = None
    if table_exists(spark, state, _STATE):
        row = spark.read.schema(_STATE).parquet(state).agg(F.max("last_cutoff")).first()
        done = row[0] if row else None
    prev = None
    for i, cut in enumerate(cutoffs):
        if done is None or cut > done:
            cond = F.col("create_date") < F.lit(cut).cast("timestamp_ntz")
            if prev is not None:
                cond = cond & (F.col("create_date") >= F.lit(prev).cast("timestamp_ntz"))
            # Dealt by ranges of ids, the copies of a line meet without a further shuffle, and a partition has few files.
            merge_by_id(spark, dedupe(raw.where(cond).repartitionByRange("id")), target, f"{root}/staging/run={i}")
            spark.createDataFrame([(cut,)], _STATE).write.mode("overwrite").parquet(state)
        prev = cut
    schema = with_partition_columns(schemas.MOVE_LINES, {"id_block": T.LongType()})
    return spark.read.schema(schema).parquet(target).select(
        "id", "move_id", "account_id", "date", "balance", F.col("create_date").cast("timestamp").alias("create_date"))


def post_entries_batch(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Posting job: header units onto lines, inter-unit clearing lines, balance check, posted table.

    Writes ``posted`` (lines and clearing lines), ``rejects`` (entries that
    need clearing in a company without a clearing account or don't balance, with
    the reason) and ``unbalanced`` (a check that finds no posted entry) under
    ``out_dir``; returns the posted table as stored.
    """
    out = out_dir or scratch_folder(spark, "posted")
    L = open_ledger(spark, location)
    posted, rejects = posting.post_entries(L.lines, L.moves, L.companies)
    posted.write.mode("overwrite").parquet(f"{out}/posted")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    stored = spark.read.parquet(f"{out}/posted")
    # Clearing lines have no line id; key them by (entry, unit) so none is merged away.
    keyed = stored.select("move_id", "balance", F.coalesce(
        F.col("line_id").cast("string"), F.concat(F.lit("clearing-"), F.col("operating_unit_id").cast("string"))
    ).alias("id"))
    checks.check_entries_balanced(keyed).write.mode("overwrite").parquet(f"{out}/unbalanced")
    return stored


def budget_report(spark: SparkSession, location: str, now=d.NOW, out_dir: str | None = None) -> DataFrame:
    """Per budget line: planned, actual, theoretical at ``now`` and achievement; written as a table."""
    out = out_dir or scratch_folder(spark, "budget_report")
    L = open_ledger(spark, location)
    budget.budget_report(L.budget_lines, L.analytic_lines, now).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def post_payment_run(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Post all payments across their units; returns the posted lines as stored.

    Writes ``posted`` (lines and clearing lines) and ``rejects`` (payments that can't be posted, with
    the reason and their invoices' units) under ``out_dir``.
    """
    out = out_dir or scratch_folder(spark, "payments")
    L = open_ledger(spark, location)
    tagged = stored(payments.tagged_payments(L.lines, L.moves, L.journals, L.partials, L.accounts), "tagged-payments")
    entries = stored(payments.payment_entries(tagged, L.companies), "payment-entries")
    entries.where("reason IS NOT NULL").select("move_id", "company_id", "reason", "invoice_units").write.mode(
        "overwrite").parquet(f"{out}/rejects")
    payments.posted_payments(tagged, entries).write.mode("overwrite").parquet(f"{out}/posted")
    return spark.read.parquet(f"{out}/posted")


def segment_report_run(spark: SparkSession, location: str, company_ids=(), branch_ids=(), unit_ids=(), journal_ids=(),
                       date_from=d.DATE_FROM, date_to=d.DATE_TO, currency_id=d.REPORTING_CURRENCY,
                       out_dir: str | None = None) -> DataFrame:
    """Trial balance, partner ledger and ageing of the chosen segments in one currency.

    The journal lines are read once: ``lines`` holds those in scope, converted. Writes ``trial_balance``,
    ``partner_ledger`` and ``aged_balance`` beside it under ``out_dir`` and returns the trial balance.
    """
    out = out_dir or scratch_folder(spark, "segment_report")
    L = open_ledger(spark, location)
    segment_report.reporting_lines(
        L.lines_between(None, date_to), L.branches, L.units, L.rates, date_to, company_ids, branch_ids, unit_ids, journal_ids,
        currency_id).write.mode("overwrite").parquet(f"{out}/lines")
    lines = mark_unique(spark.read.parquet(f"{out}/lines"))
    matches = segment_report.reporting_matches(L.partials, L.companies, L.rates, date_to, currency_id)
    for name, table in (
            ("trial_balance", segment_report.segment_trial_balance(lines, L.accounts, date_from)),
            ("partner_ledger", partners.partner_ledger_report(lines, L.accounts, matches, date_from, date_to)),
            ("aged_balance", segment_report.segment_ageing(lines, L.accounts, L.partials, date_to))):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/trial_balance")


def process_bank_statements(spark: SparkSession, location: str, statement_lines: DataFrame, items: DataFrame,
                            out_dir: str | None = None) -> DataFrame:
    """Process bank statements from their lines to posted entries; returns the entries' lines as stored.

    ``statement_lines`` and ``items`` are described in ``operators.statements``. Writes ``links`` (payments
    linked, with what remains or why a line is rejected), ``payments`` (those still missing),
    ``paid_invoices`` and ``entries`` under ``out_dir``.
    """
    out = out_dir or scratch_folder(spark, "bank_statements")
    L = open_ledger(spark, location)

    def keep(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    links = keep("links", statements.statement_link_payments(statement_lines, items, L.lines, L.moves, L.journals))
    keep("payments", statements.statement_payments(statement_lines, links, L.journals, L.companies))
    keep("paid_invoices", statements.paid_invoices(links, L.lines, L.moves, L.partials))
    return keep("entries", statements.statement_entries(statement_lines, items, L.journals, L.lines, L.companies, L.rates))


def invoice_cube(spark: SparkSession, location: str, cuts=None, move_types=None, states=None, partner_ids=None,
                 out_dir: str | None = None) -> DataFrame:
    """Invoice lines counted and summed for each set of dimensions in ``cuts``; returns the cuts as stored.

    Writes ``cells``, from which ``operators.invoice_cube.invoice_cuts`` answers any further question without
    reading journal lines, and ``cuts`` under ``out_dir``.
    """
    out = out_dir or scratch_folder(spark, "invoice_cube")
    L = open_ledger(spark, location)
    cube.invoice_cells(L.lines, L.moves, L.accounts).write.mode("overwrite").parquet(f"{out}/cells")
    cube.invoice_cuts(spark.read.parquet(f"{out}/cells"), cuts, move_types, states, partner_ids).write.mode("overwrite").parquet(
        f"{out}/cuts")
    return spark.read.parquet(f"{out}/cuts")


def close_fiscal_year(spark: SparkSession, location: str, year: int = d.YEAR, code: str = d.RETAINED_EARNINGS,
                      out_dir: str | None = None) -> DataFrame:
    """Close a fiscal year: bring income and expense accounts to 0 and their result to retained earnings.

    Writes ``entries`` (the lines, dated 31 December; those of one company, branch and unit form an entry) and ``missing`` (companies
    with a result but no account with ``code``) under ``out_dir``, and returns the lines.
    """
    out = out_dir or scratch_folder(spark, "closing")
    L = open_ledger(spark, location)
    results = stored(period_end.results_to_close(L.lines_between(None, f"{year}-12-31"), L.accounts, year), "results")
    period_end.closing_lines(results, L.accounts, code).withColumn("date", F.lit(f"{year}-12-31").cast("date")).write.mode(
        "overwrite").parquet(f"{out}/entries")
    results.select("company_id").distinct().join(period_end.account_with_code(L.accounts, code), "company_id", "left_anti").write.mode(
        "overwrite").parquet(f"{out}/missing")
    return spark.read.parquet(f"{out}/entries").drop("date")


def revalue_foreign_balances(spark: SparkSession, location: str, as_of=d.AS_OF, gain_code: str = d.EXCHANGE_GAIN,
                             loss_code: str = d.EXCHANGE_LOSS, out_dir: str | None = None) -> DataFrame:
    """Open foreign-currency balances at the closing rate, with the unrealised exchange difference.

    Writes ``balances`` and ``entries``, which book the differences, under ``out_dir``; returns the balances.
    """
    out = out_dir or scratch_folder(spark, "revaluation")
    L = open_ledger(spark, location)
    period_end.foreign_balances(L.lines_between(None, as_of), L.accounts, L.partials, L.rates, as_of).write.mode("overwrite").parquet(
        f"{out}/balances")
    balances = spark.read.parquet(f"{out}/balances")
    period_end.revaluation_entries(balances, L.accounts, gain_code, loss_code).withColumn("date", F.lit(str(as_of)).cast("date")).write.mode(
        "overwrite").parquet(f"{out}/entries")
    return balances


def net_partner_balances(spark: SparkSession, location: str, as_of=d.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Offset each partner's open receivables and payables, oldest first; returns the netted lines.

    Writes ``netted``, ``entries`` (balanced, also per operating unit in self-balanced companies) and ``rejects`` (entries that
    need a missing clearing account) under ``out_dir``.
    """
    out = out_dir or scratch_folder(spark, "netting")
    L = open_ledger(spark, location)
    items = stored(netting.open_partner_items(L.lines_between(None, as_of), L.accounts, L.partials, as_of), "open-items")
    netting.net_partner_balances(items).write.mode("overwrite").parquet(f"{out}/netted")
    netted = spark.read.parquet(f"{out}/netted")
    entries, rejects = netting.netting_entries(netted, L.companies)
    entries.write.mode("overwrite").parquet(f"{out}/entries")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return netted.select("company_id", "partner_id", "line_id", "account_id", "residual", "netted")
