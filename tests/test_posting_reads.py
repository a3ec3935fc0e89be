"""How often the posting job derives what it needs from the journal lines."""

from ledgerspark.operators.posting import post_entries
from tests.builders import line, table


def test_posting_goes_over_the_lines_a_few_times_only(spark, tmp_path):
    table(spark, "move_lines", [line(1, 1, 10, debit=5), line(2, 1, 11, credit=5)]).write.parquet(str(tmp_path / "lines"))
    moves = table(spark, "moves", [dict(id=1, company_id=1, journal_id=1, state="posted", move_type="entry")])
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=True)])
    posted, _ = post_entries(spark.read.parquet(str(tmp_path / "lines")), moves, companies)
    assert posted.count() == 2
    assert posted._jdf.queryExecution().optimizedPlan().toString().count("parquet") <= 4
