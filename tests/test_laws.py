"""Invariants on the sample ledgers, and checks of approximate and iterative jobs against brute force."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerspark.operators import ageing, analytics, reconcile
from ledgerspark.plans import defaults as d, operations, reports
from ledgerspark.sources.ledger import Ledger


def test_entries_balance_and_segment_totals_sum_to_zero(spark, small):
    per_company = reports.segment_totals(spark, small).groupBy("company_id").agg(F.sum("balance").alias("b"))
    assert all(r["b"] == 0 for r in per_company.collect())
    assert operations.check_entries_balanced(spark, small).count() == 0


def test_unaffected_earnings_close_the_books(spark, small):
    # Before the fiscal year, carried balances plus unaffected earnings sum to zero per company.
    L = Ledger(spark, small)
    fy = dt.date(2023, 1, 1)
    carried = (L.lines.where((F.col("parent_state") == "posted") & (F.col("date") < F.lit(fy))).distinct()
               .join(L.accounts.select(F.col("id").alias("account_id"), "include_initial_balance"), "account_id")
               .where("include_initial_balance").groupBy("company_id").agg(F.sum("balance").alias("c")))
    ue = reports.gl_unaffected_earnings(spark, small, date_from=fy)
    j = carried.join(ue, "company_id", "full").collect()
    assert all((r["c"] or 0) + (r["balance"] or 0) == 0 for r in j)


def test_journal_rollup_levels_agree(spark, small):
    r = reports.journal_rollup(spark, small).groupBy("level", "company_id").agg(F.sum("balance").alias("b"),
                                                                                 F.sum("debit").alias("d"))
    by_company = defaultdict(set)
    for row in r.collect():
        by_company[row["company_id"]].add((row["b"], row["d"]))
    assert by_company and all(len(v) == 1 for v in by_company.values())


def test_ageing_buckets_sum_to_residuals(spark, small):
    apb = reports.aged_partner_balance(spark, small, account_type="payable").collect()
    assert all(sum(r[f"period{b}"] for b in range(6)) == r["total"] for r in apb)


def test_monthly_snapshots_match_direct_ageing(spark, small):
    L = Ledger(spark, small)
    snaps = ageing.monthly_ageing_snapshots(L.lines, L.accounts, L.partials, "2022-01-31", "2022-06-30")
    for as_of in (dt.date(2022, 1, 31), dt.date(2022, 4, 30), dt.date(2022, 6, 30)):
        direct = ageing.aged_items(L.lines, L.accounts, L.partials, as_of, "receivable")
        direct = direct.join(L.lines.select("id", "company_id").distinct(), "id").groupBy("company_id", "bucket").agg(
            F.sum("amount").alias("amount"), F.count("*").alias("n"))
        want = sorted((r["company_id"], r["bucket"], r["amount"], r["n"]) for r in direct.collect())
        got = sorted((r["company_id"], r["bucket"], r["amount"], r["item_count"])
                     for r in snaps.where(F.col("as_of") == F.lit(as_of)).collect())
        assert got == want


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_reconcile_groups_match_union_find(spark, small):
    L = Ledger(spark, small)
    edges = [(r[0], r[1]) for r in L.partials.select("debit_move_id", "credit_move_id").collect()]
    got = {r["line_id"]: (r["group_id"], r["group_size"]) for r in reconcile.reconcile_groups(L.partials).collect()}
    assert got == _components(edges)


def test_reconcile_groups_long_chain(spark):
    # A path 1-2-...-40 with repeated edges: one cluster of 40 led by 1.
    rows = [(i, i, i + 1) for i in range(1, 40)] + [(100 + i, i + 1, i) for i in range(1, 5)]
    p = spark.createDataFrame(rows, "id bigint, debit_move_id bigint, credit_move_id bigint")
    got = {r["line_id"]: (r["group_id"], r["group_size"]) for r in reconcile.reconcile_groups(p).collect()}
    assert got == {i: (1, 40) for i in range(1, 41)}


def test_days_to_pay_quantiles_within_rank_tolerance(spark, small):
    L = Ledger(spark, small)
    items = analytics.paid_invoice_lines(L.lines, L.moves, L.partials)
    days = defaultdict(list)
    for r in items.select("company_id", "days").collect():
        days[r[0]].append(r[1])
    for r in analytics.days_to_pay_quantiles(L.lines, L.moves, L.partials).collect():
        xs = sorted(days[r["company_id"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_active_partners_within_five_percent(spark, small):
    L = Ledger(spark, small)
    exact = (L.lines.where("parent_state = 'posted' AND partner_id IS NOT NULL")
             .groupBy("company_id", F.trunc("date", "month").alias("month"))
             .agg(F.count_distinct("partner_id").alias("exact")))
    got = analytics.approx_active_partners(L.lines).join(exact, ["company_id", "month"]).collect()
    assert got and all(abs(r["partners"] - r["exact"]) <= 0.05 * r["exact"] for r in got)


def test_paging_covers_all_lines_once(spark, small):
    ids = []
    for offset in range(0, 400, 100):
        ids += [r["id"] for r in reports.gl_detail(spark, small, account_ids=(119, 101), date_from="2021-01-01",
                                                   date_to="2024-12-31", offset=offset, limit=100).collect()]
    full = [r["id"] for r in reports.gl_detail(spark, small, account_ids=(119, 101), date_from="2021-01-01",
                                               date_to="2024-12-31", offset=0, limit=None).collect()]
    assert len(ids) == len(set(ids)) and ids == full[:len(ids)]


def test_forecast_beats_due_date_on_held_out_invoices(spark, small):
    # Learn from invoices paid by the cut-off; score on invoices open then and paid later.
    L = Ledger(spark, small)
    cutoff = dt.date(2023, 6, 30)
    fc = analytics.expected_pay_date_forecast(L.lines, L.moves, L.partials, L.accounts, cutoff)
    paid = analytics.paid_invoice_lines(L.lines, L.moves, L.partials).where(F.col("_paid") > F.lit(cutoff))
    j = fc.join(paid.select("id", "_paid"), "id").collect()
    assert j, "no held-out invoices"
    model = sum(abs((r["expected_pay_date"] - r["_paid"]).days) for r in j) / len(j)
    naive = sum(abs((max(r["due_date"], cutoff) - r["_paid"]).days) for r in j) / len(j)
    assert model < naive


def test_unique_rows_mark_skips_the_copy_shuffle(spark, small, tmp_path):
    # The same ledger without repeated rows, declared unique: same results, one exchange fewer.
    import contextlib
    import io

    from ledgerspark.operators import general_ledger as gl
    from tests.frames import spark_rows
    folder = str(tmp_path / "clean")
    spark.read.parquet(f"{small}/accounts.parquet").write.parquet(f"{folder}/accounts.parquet")
    Ledger(spark, small).lines.distinct().write.parquet(f"{folder}/move_lines.parquet")
    plain = Ledger(spark, folder)
    marked = Ledger(spark, folder, unique_rows=True)
    a = gl.general_ledger_report(plain.lines, plain.accounts, d.DATE_FROM, d.DATE_TO)
    b = gl.general_ledger_report(marked.lines, marked.accounts, d.DATE_FROM, d.DATE_TO)
    assert spark_rows(a, a.columns) == spark_rows(b, b.columns)

    def exchanges(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue().count("Exchange hashpartitioning")
    assert exchanges(b) < exchanges(a)
    # Without the id the mark is gone and dedupe is a plain distinct again.
    assert marked.lines.select("account_id").schema["account_id"].metadata == {}


def test_balance_sheet_balances_per_company(spark, small):
    from ledgerspark.operators import general_ledger as gl
    L = Ledger(spark, small)
    fs = gl.financial_statement(L.lines, L.accounts, d.DATE_TO, dt.date(2022, 9, 30), segments=("company_id",))
    rows = defaultdict(dict)
    for r in fs.where("level = 1 AND statement = 'balance_sheet'").collect():
        rows[r["company_id"]][r["line"]] = (r["balance"], r["comparison_balance"])
    assert rows
    for lines in rows.values():
        for i in (0, 1):
            assets = lines.get("asset", (0, 0))[i]
            assert assets == lines.get("liability", (0, 0))[i] + lines.get("equity", (0, 0))[i]


def test_clearing_is_idempotent_and_balances_units(spark, small):
    from ledgerspark.operators import posting
    L = Ledger(spark, small)
    clearing = posting.inter_unit_clearing(L.lines, L.moves, L.companies)
    assert clearing.count() > 0
    # Book the clearing lines as journal lines and run again: nothing more to clear.
    booked = clearing.select(
        (F.lit(10**12) + F.col("move_id") * 100 + F.col("operating_unit_id")).alias("id"), "move_id",
        "operating_unit_id", "account_id",
        "debit", "credit", (F.col("debit") - F.col("credit")).cast("decimal(18,2)").alias("balance"))
    base = L.lines.select("id", "move_id", "company_id", "parent_state", "operating_unit_id", "account_id", "debit",
                          "credit", "balance").distinct()
    heads = base.select("move_id", "company_id", "parent_state").distinct()
    more = booked.join(heads, "move_id").select(*base.columns)
    assert posting.inter_unit_clearing(base.unionByName(more), L.moves, L.companies).count() == 0
    # In the posting job, every unit of an entry that got clearing lines sums to zero.
    posted, _ = posting.post_entries(L.lines, L.moves, L.companies)
    cleared = posted.where("is_clearing").select("move_id").distinct()
    per_unit = posted.join(cleared, "move_id", "left_semi").where(F.col("operating_unit_id").isNotNull()).groupBy(
        "move_id", "operating_unit_id").agg(F.sum("balance").alias("b"))
    assert per_unit.where("b != 0").count() == 0


def test_statement_lines_same_with_column_list(spark, small):
    from ledgerspark.operators import general_ledger as gl
    from tests.frames import spark_rows
    L = Ledger(spark, small)
    rules = {"revenue_2023": (F.col("account_id").isin(4000, 219, 119)) | (F.year("date") == 2023),
             "tagged": F.size("tax_ids") > 0}
    a = gl.statement_line_totals(L.lines, rules)
    b = gl.statement_line_totals(L.lines, rules, columns=["account_id", "date", "tax_ids"])
    assert spark_rows(a, a.columns) == spark_rows(b, b.columns)


def test_year_partitioned_lines_prune_and_agree(spark, small, tmp_path):
    import contextlib
    import io

    from ledgerspark.plans import storage
    from tests.frames import spark_rows
    table_dir = str(tmp_path / "lines")
    storage.write_ledger_partitioned(spark, small, out_dir=table_dir)
    L = Ledger(spark, small, lines_table=table_dir, unique_rows=True)
    for job in (reports.general_ledger_report, reports.consolidated_journals, reports.aged_partner_balance):
        a, b = job(spark, small), job(spark, L)
        assert spark_rows(a, a.columns) == spark_rows(b, b.columns), job.__name__
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.consolidated_journals(spark, L).explain()
    assert "PartitionFilters: [isnotnull(year" in out.getvalue() and "year#" in out.getvalue()
