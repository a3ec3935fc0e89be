"""The skew-tolerant helpers agree with their plain forms on generated data where one key holds a third of the rows."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.functions.asof import as_of_join
from ledgerspark.functions.running import running_total
from ledgerspark.functions.topk import top_k
from ledgerspark.operators.reconcile import fifo_match_open_items
from tests.builders import line, table


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rnd.randint(2, 60)
        rows.append((i * 7 + rnd.randint(0, 6), key, dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 400)),
                     D(rnd.randint(-5000, 5000)) / 100))
    return spark.createDataFrame(rows, "id bigint, k bigint, date date, v decimal(18,2)")


def test_blockwise_running_total_matches_window(spark):
    df = _skewed(spark)
    got = running_total(df, ["k"], {"_d": F.col("date"), "_b": F.floor(F.col("id") / 50)},
                        [F.col("date"), F.col("id")], "v", "run")
    want = df.withColumn("run", F.sum("v").over(
        Window.partitionBy("k").orderBy("date", "id").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.select("id", "run").collect()) == sorted(want.select("id", "run").collect())


def test_salted_top_k_matches_row_number(spark):
    df = _skewed(spark).withColumn("score", F.col("v") * 1)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = top_k(df, ["k"], order, 5, "rank", salt_col="id", salts=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order))).where("rank <= 5")
    assert sorted(got.select("k", "id", "rank").collect()) == sorted(want.select("k", "id", "rank").collect())


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(3)
    rates = [(c, co, dt.date(2020, 12, 1) + dt.timedelta(days=7 * w), D(rnd.randint(50, 300)) / 100)
             for c in (1, 2) for co in (1, 2) for w in range(80) if rnd.random() > 0.2]
    rdf = spark.createDataFrame(rates, "currency_id bigint, company_id bigint, name date, rate decimal(18,8)")
    pts = [(i, rnd.choice((1, 2, 3)), rnd.choice((1, 2)), dt.date(2020, 11, 1) + dt.timedelta(days=rnd.randint(0, 700)))
           for i in range(400)]
    ldf = spark.createDataFrame(pts, "id bigint, currency_id bigint, company_id bigint, date date")
    got = {r["id"]: r["x_rate"] for r in as_of_join(ldf, rdf, ["currency_id", "company_id"], "date", "name",
                                                     ["rate"], "x_").collect()}
    for i, c, co, d in pts:
        cands = [(n, r) for cc, cco, n, r in rates if cc == c and cco == co and n <= d]
        want = max(cands)[1] if cands else None
        assert got[i] == (D(want).quantize(D("0.00000001")) if want is not None else None), (i, c, co, d)


def test_fifo_matches_brute_force_with_a_hot_partner(spark):
    rnd = random.Random(11)
    accounts = table(spark, "accounts", [dict(id=10, code="1", name="R", company_id=1, internal_type="receivable",
                                              internal_group="asset", include_initial_balance=True, tag_ids=[])])
    rows, items = [], []
    for i in range(1, 400):
        partner = 500 if i % 3 == 0 else rnd.randint(1, 20)
        amount = D(rnd.randint(1, 50000)) / 100
        debit = rnd.random() < 0.6
        date = (dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))).isoformat()
        rows.append(line(i, i, 10, debit=amount if debit else 0, credit=0 if debit else amount, date=date,
                         partner_id=partner))
        items.append((i, partner, date, amount if debit else -amount))
    lines = table(spark, "move_lines", rows)
    partials = table(spark, "partial_reconciles", []).where("false")
    got = sorted((r[0], r[1], r[2]) for r in fifo_match_open_items(lines, accounts, partials).collect())
    want = []
    for p in {x[1] for x in items}:
        def laid(sign):
            pos, out = D(0), []
            for i, _, date, a in sorted((x for x in items if x[1] == p and (x[3] > 0) == (sign > 0)),
                                        key=lambda x: (x[2], x[0])):
                out.append((i, pos, pos + abs(a)))
                pos += abs(a)
            return out
        for di, ds, de in laid(1):
            for ci, cs, ce in laid(-1):
                ov = min(de, ce) - max(ds, cs)
                if ov > 0:
                    want.append((di, ci, ov))
    assert got == sorted(want)


def test_fifo_with_one_huge_item_among_thousands_of_tiny_ones(spark):
    accounts = table(spark, "accounts", [dict(id=10, code="1", name="R", company_id=1, internal_type="receivable",
                                              internal_group="asset", include_initial_balance=True, tag_ids=[])])
    n, cent = 3000, D("0.01")
    tiny = [line(i, i, 10, debit=cent if i % 2 else 0, credit=0 if i % 2 else cent, date="2021-01-02", partner_id=5)
            for i in range(1, 2 * n + 1)]
    huge = line(2 * n + 1, 1, 10, debit=1_000_000, date="2021-01-03", partner_id=5)
    lines = table(spark, "move_lines", [*tiny, huge])
    partials = table(spark, "partial_reconciles", []).where("false")
    got = sorted(tuple(r) for r in fifo_match_open_items(lines, accounts, partials).collect())
    assert got == [(i, i + 1, cent) for i in range(1, 2 * n, 2)]


def test_pages_without_a_limit_are_not_gathered_in_one_task(spark):
    from ledgerspark.operators.general_ledger import gl_detail
    lines = table(spark, "move_lines", [line(i, i, 10, debit=1, date=f"2021-01-{1 + i % 5:02d}") for i in range(1, 60)])
    rest = gl_detail(lines, [10], "2021-01-01", "2021-12-31", offset=7)
    whole = gl_detail(lines, [10], "2021-01-01", "2021-12-31")
    assert [r["id"] for r in rest.collect()] == [r["id"] for r in whole.collect()][7:]
    assert "Limit" not in rest._jdf.queryExecution().toString()
