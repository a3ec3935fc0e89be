"""Write jobs: quarantine, partitioned round trip, merge by id re-runs and resume."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.plans import storage
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.load import validate_lines
from ledgerspark.sources.tables import read_by_company_year
from tests.builders import line, table
from tests.frames import spark_rows


def test_quarantine_names_every_broken_rule(spark):
    moves = table(spark, "moves", [dict(id=1, company_id=1, journal_id=1, state="posted", move_type="entry",
                                        date="2021-01-01")])
    accounts = table(spark, "accounts", [dict(id=10, code="1", name="A", company_id=1, internal_type="other",
                                              internal_group="asset", include_initial_balance=True, tag_ids=[]),
                                         dict(id=11, code="2", name="B", company_id=2, internal_type="other",
                                              internal_group="asset", include_initial_balance=True, tag_ids=[])])
    lines = table(spark, "move_lines", [
        line(1, 1, 10, debit=5),
        line(1, 1, 10, debit=5),                                 # exact repeat of line 1
        line(2, 1, 10, debit=-1),                                # negative amount
        dict(line(3, 1, 10, debit=2, credit=2), balance=1),      # both sides, balance mismatch
        line(4, 9, 11, debit=1),                                 # unknown entry, account of company 2
        line(5, 1, 77, debit=1)])                                # unknown account
    got = {r["id"]: sorted(r["broken_rules"]) for r in validate_lines(lines, moves, accounts).collect()}
    assert got == {1: [], 2: ["negative_amount"], 3: ["balance_mismatch", "debit_and_credit"],
                   4: ["account_company", "unknown_entry"], 5: ["unknown_account"]}


def test_load_ledger_publishes_good_lines_once(spark, odd):
    out = tempfile.mkdtemp(prefix="ledgerspark-load-")
    clean = storage.load_ledger(spark, odd, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    L = Ledger(spark, odd)
    distinct_ids = L.lines.select("id").distinct().count()
    assert clean.count() == clean.select("id").distinct().count()
    assert clean.count() + quarantine.count() == distinct_ids
    assert quarantine.where(F.size("broken_rules") == 0).count() == 0


def test_partitioned_write_round_trip_and_rewrite(spark, small):
    out = tempfile.mkdtemp(prefix="ledgerspark-part-")
    summary = storage.write_ledger_partitioned(spark, small, out_dir=out)
    stored = read_by_company_year(spark, out, schemas.MOVE_LINES).drop("year")
    distinct = Ledger(spark, small).lines.distinct()
    cols = ["id", "move_id", "company_id", "date", "balance"]
    assert spark_rows(stored.select(*cols), cols) == spark_rows(distinct.select(*cols), cols)
    assert summary.agg(F.sum("lines")).first()[0] == distinct.count()


def test_incremental_merge_is_rerunnable_and_resumes(spark, small):
    cuts = [dt.datetime(2022, 1, 1), dt.datetime(2023, 7, 1), dt.datetime(2026, 6, 1)]
    cols = ["id", "move_id", "account_id", "date", "balance", "create_date"]
    one = tempfile.mkdtemp(prefix="ledgerspark-merge-")
    all_at_once = storage.upsert_ledger_incremental(spark, small, cutoffs=cuts, out_dir=one)
    two = tempfile.mkdtemp(prefix="ledgerspark-merge-")
    storage.upsert_ledger_incremental(spark, small, cutoffs=cuts[:2], out_dir=two)   # stops early
    resumed = storage.upsert_ledger_incremental(spark, small, cutoffs=cuts, out_dir=two)
    again = storage.upsert_ledger_incremental(spark, small, cutoffs=cuts, out_dir=two)  # nothing new
    want = Ledger(spark, small).lines.where(F.col("create_date") < F.lit(cuts[-1])).distinct().select(
        "id", "move_id", "account_id", "date", "balance", F.col("create_date").cast("timestamp"))
    rows = spark_rows(want, cols)
    assert spark_rows(all_at_once, cols) == rows
    assert spark_rows(resumed, cols) == rows
    assert spark_rows(again, cols) == rows


def test_merge_rewrites_only_partitions_with_replaced_ids(spark, tmp_path):
    target, files = str(tmp_path / "table"), lambda: {str(p) for p in (tmp_path / "table").rglob("*.parquet")}
    batch = lambda ids, n: spark.createDataFrame([(i, n) for i in ids], "id bigint, n int").coalesce(1)
    storage.merge_by_id(spark, batch([1, 3, 11], 1), target, str(tmp_path / "first"), block_size=10)
    before = files()
    storage.merge_by_id(spark, batch([2, 12], 2), target, str(tmp_path / "second"), block_size=10)
    assert before < files()
    added = {f for f in files() if "id_block=0" in f}
    storage.merge_by_id(spark, batch([4, 11], 3), target, str(tmp_path / "third"), block_size=10)
    assert added < files() and not {f for f in before if "id_block=1" in f} & files()
    assert sorted((r.id, r.n) for r in spark.read.parquet(target).collect()) == [(1, 1), (2, 2), (3, 1), (4, 3), (11, 3), (12, 2)]
