"""The stream of monthly account totals on lines that arrive in many files."""

from ledgerspark.streaming import account_totals
from tests.builders import line, table


def test_many_small_files_make_one_batch(spark, tmp_path):
    source, work = str(tmp_path / "feed"), str(tmp_path / "job")
    table(spark, "move_lines", [line(i, i, 10, debit=5) for i in range(16)]).repartition(8, "id").write.parquet(source)
    account_totals.run(spark, source, work)
    assert [(r.debit, r.line_count) for r in account_totals.latest_totals(spark, work).collect()] == [(80, 16)]
    assert spark.read.parquet(f"{work}/totals").select("batch_id").distinct().count() == 1
