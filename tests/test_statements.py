"""Bank statement jobs on small statements built here."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.operators import statements
from tests.builders import line, table

SL = "id bigint, statement_id bigint, journal_id bigint, company_id bigint, branch_id bigint, date date, " \
     "amount decimal(18,2), amount_currency decimal(18,2), currency_id bigint, partner_id bigint, " \
     "account_number string, bank_account_id bigint, move_name string"
ITEM = "statement_line_id bigint, kind string, line_id bigint, account_id bigint, partner_id bigint, name string, " \
       "debit decimal(18,2), credit decimal(18,2)"


def _setup(spark):
    import datetime as dt
    sl = spark.createDataFrame([
        (1, 10, 9, 1, 4, dt.date(2021, 1, 5), D("500"), None, None, 7, "ACC-7", None, None),
        (2, 10, 9, 1, 4, dt.date(2021, 1, 6), D("80"), None, None, 8, "ACC-8", 9008, "BNK/2"),
        (3, 10, 9, 1, 4, dt.date(2021, 1, 7), D("-40"), None, None, None, "ACC-9", None, None)], SL)
    items = spark.createDataFrame([
        (1, "payment", 11, None, None, "pay", None, None),
        (1, "counterpart", 21, None, None, "inv", D("0"), D("300")),
        (2, "payment", 12, None, None, "pay", None, None),
        (3, "write_off", None, 60, None, "fee", D("40"), D("0"))], ITEM)
    lines = table(spark, "move_lines", [line(11, 100, 30, debit=200, journal_id=9, parent_state="draft"),
                                        line(12, 101, 30, debit=80, journal_id=9, reconciled=True),
                                        line(21, 102, 10, debit=300, partner_id=7)])
    journals = table(spark, "journals", [dict(id=9, code="BNK", name="Bank", type="bank", company_id=1,
                                              default_account_id=30, post_at_bank_rec=True)])
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=False)])
    return sl, items, lines, journals, companies


def test_link_remainder_and_payment(spark):
    sl, items, lines, journals, companies = _setup(spark)
    moves = table(spark, "moves", [dict(id=100, payment_id=1, state="draft"), dict(id=101, payment_id=2, state="posted")])
    linked = statements.statement_link_payments(sl, items, lines, moves, journals)
    got = {r["statement_line_id"]: (r["line_id"], r["branch_id"], r["state"], r["remainder"], r["open_amount"], r["reject_reason"])
           for r in linked.collect()}
    assert got == {1: (11, 4, "posted", D("300.00"), D("0.00"), None),
                   2: (None, None, None, None, None, "numbered_line_without_entry"),
                   3: (None, None, None, D("-40.00"), D("0.00"), None)}
    pays = statements.statement_payments(sl, linked, journals, companies)
    assert sorted((r["statement_line_id"], r["amount"], r["payment_type"], r["partner_type"]) for r in pays.collect()) == [
        (1, D("300.00"), "inbound", "customer"), (3, D("40.00"), "outbound", None)]


def test_rejected_statement_lines_have_no_effect(spark):
    sl, items, lines, journals, companies = _setup(spark)
    moves = table(spark, "moves", [dict(id=100, payment_id=1, state="draft"), dict(id=101, payment_id=2, state="posted")])
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=2)])
    # Line 21, a counterpart of statement line 1, is reconciled; statement line 3 links the payment of line 1 again.
    lines = lines.withColumn("reconciled", F.col("id") == 21)
    items = items.union(spark.createDataFrame([(3, "payment", 11, None, None, "pay", None, None)], ITEM))
    got = {r["statement_line_id"]: (r["line_id"], r["reject_reason"])
           for r in statements.statement_link_payments(sl, items, lines, moves, journals).collect()}
    assert got == {1: (None, "counterpart_reconciled"), 2: (None, "numbered_line_without_entry"), 3: (11, None)}
    entries = statements.statement_entries(sl, items, journals, lines, companies, rates)
    assert {(r["statement_line_id"], r["entry_sequence"]) for r in entries.collect()} == {(3, 3)}
    lines = lines.withColumn("reconciled", F.lit(False))
    again = statements.rejected_statement_lines(sl, items, lines).where("reason = 'payment_already_linked'").collect()
    assert [(r["statement_line_id"], r["line_id"]) for r in again] == [(3, 11)]


def test_statement_entries_balance(spark):
    sl, items, lines, journals, companies = _setup(spark)
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=2)])
    e = statements.statement_entries(sl, items, journals, lines, companies, rates)
    per = e.groupBy("statement_line_id", "entry_sequence").agg(F.sum(F.col("debit") - F.col("credit")).alias("b"))
    assert sorted((r[0], r[1], r[2]) for r in per.collect()) == [(1, 1, D("0.00")), (3, 3, D("0.00"))]
    assert {r["branch_id"] for r in e.collect()} == {4}
    cp = e.where("kind = 'counterpart'").collect()
    assert [(r["account_id"], r["partner_id"], r["reconcile_line_id"]) for r in cp] == [(10, 7, 21)]


def test_new_partner_bank_accounts(spark):
    sl, *_ = _setup(spark)
    assert sorted(tuple(r) for r in statements.new_partner_bank_accounts(sl).collect()) == [("ACC-7", 7)]


def test_statement_currency_cases(spark):
    import datetime as dt
    sl = spark.createDataFrame([
        (1, 10, 9, 1, None, dt.date(2021, 1, 5), D("100"), D("200"), 2, None, None, None, None),   # foreign tx
        (2, 20, 8, 1, None, dt.date(2021, 1, 5), D("100"), None, None, None, None, None, None),    # foreign stmt
        (3, 10, 9, 1, None, dt.date(2021, 1, 5), D("60"), None, None, None, None, None, None)], SL)  # company
    items = spark.createDataFrame([(1, "counterpart", 5, None, None, "x", D("50"), D("0")),
                                   (2, "counterpart", 6, None, None, "x", D("0"), D("100")),
                                   (3, "write_off", None, 60, None, "x", D("7"), D("0"))], ITEM)
    journals = table(spark, "journals", [dict(id=9, code="B1", name="B1", type="bank", company_id=1, post_at_bank_rec=False),
                                         dict(id=8, code="B2", name="B2", type="bank", company_id=1, currency_id=2,
                                              post_at_bank_rec=False)])
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=False)])
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=2),
                                            dict(id=2, currency_id=1, company_id=1, name="2021-01-01", rate=1)])
    out = statements.statement_currency_amounts(sl, items, journals, companies, rates)
    got = sorted((r["statement_line_id"], r["case"], r["amount"], r["amount_currency"]) for r in out.collect())
    assert got == [(1, "foreign_transaction", D("25.00"), D("50.00")),
                   (2, "foreign_statement", D("-50.00"), D("-100.00")),
                   (3, "company", D("7.00"), None)]


def test_statement_amounts_of_billions_and_of_zero(spark):
    import datetime as dt
    day, big = dt.date(2021, 1, 5), D("9000000000")
    sl = spark.createDataFrame([(1, 10, 9, 1, None, day, big, 2 * big, 2, None, None, None, None),
                                (2, 10, 9, 1, None, day, big, D("0"), 2, None, None, None, None)], SL)
    items = spark.createDataFrame([(n, "write_off", None, 60, None, "x", big, D("0")) for n in (1, 2)], ITEM)
    journals = table(spark, "journals", [dict(id=9, code="B1", name="B1", type="bank", company_id=1, post_at_bank_rec=False)])
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=False)])
    rates = table(spark, "currency_rates", [dict(id=1, currency_id=2, company_id=1, name="2021-01-01", rate=4)])
    out = statements.statement_currency_amounts(sl, items, journals, companies, rates)
    assert {r["statement_line_id"]: r["amount"] for r in out.collect()} == {1: big / 2, 2: big / 4}


def _claims(spark, claims):
    """Statement lines of one day, each with the payment lines it claims."""
    import datetime as dt
    sl = spark.createDataFrame([(i, 10, 9, 1, 4, dt.date(2021, 1, 5), D("1"), None, None, 7, None, None, None) for i in claims], SL)
    return sl, spark.createDataFrame([(i, "payment", p, None, None, "pay", None, None) for i, own in claims.items() for p in own], ITEM)


def test_a_rejected_line_holds_no_payment(spark):
    sl, items = _claims(spark, {1: [11], 2: [11, 12], 3: [12], 4: [13]})
    rejected = statements.rejected_statement_lines(sl, items, table(spark, "move_lines", []))
    assert [tuple(r) for r in rejected.collect()] == [(2, "payment_already_linked", 11)]


def test_long_chains_and_popular_payments_are_settled_in_order(spark):
    claims = {i: [i, i + 1] for i in range(1, 1001)}  # each line claims a payment of the one before
    claims |= {i: [5000, 6000 + i % 7] for i in range(2000, 2300)}
    held, want = set(), set()
    for i, own in claims.items():
        taken = held & set(own)
        want |= {(i, p) for p in taken}
        held |= set() if taken else set(own)
    sl, items = _claims(spark, claims)
    got = statements.rejected_statement_lines(sl, items, table(spark, "move_lines", []))
    assert {r.statement_line_id for r in got.collect()} == {i for i, _ in want}
    assert {(r.statement_line_id, r.line_id) for r in got.collect()} <= want


def test_an_invoice_is_paid_when_its_last_draft_payment_is_posted(spark):
    from tests.builders import partial
    sl, items, lines, journals, _ = _setup(spark)
    lines = lines.union(table(spark, "move_lines", [line(13, 100, 10, credit=200), line(14, 103, 10, credit=100), line(15, 104, 10, debit=50)]))
    moves = table(spark, "moves", [dict(id=100, payment_id=1, state="draft", move_type="entry"), dict(id=102, state="posted", move_type="out_invoice"),
                                   dict(id=103, payment_id=3, state="posted", move_type="entry"),
                                   dict(id=104, state="posted", move_type="out_invoice")])
    linked = statements.statement_link_payments(sl, items, lines, moves, journals)
    both = [partial(1, 21, 13, 200, "2021-01-05"), partial(2, 21, 14, 100, "2021-01-05")]
    paid = lambda rows, m=moves: [tuple(map(str, r)) for r in statements.paid_invoices(
        linked, lines, m, table(spark, "partial_reconciles", rows)).collect()]
    assert paid(both) == [("102", "2021-01-05")]
    assert paid(both[:1]) == []  # 100 still open
    assert paid(both, moves.withColumn("state", F.when(F.col("payment_id") > 0, "draft").otherwise("posted"))) == []
