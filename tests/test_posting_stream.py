"""The posting stream on lines that arrive file by file."""

from ledgerspark.streaming import posting
from tests.builders import line, table


def test_an_entry_is_posted_once_no_more_of_its_lines_come(spark, tmp_path):
    moves = table(spark, "moves", [dict(id=i, company_id=1, journal_id=1, state="posted", move_type="entry") for i in (1, 2, 3)])
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=False)])
    source, work = str(tmp_path / "feed"), str(tmp_path / "job")

    def arrive(*lines):
        table(spark, "move_lines", list(lines)).coalesce(1).write.mode("append").parquet(source)
        posting.run(spark, source, moves, companies, work)
        return {(r.move_id, r.line_id) for r in posting.current_posted(spark, work).collect()}

    # The first two lines of entry 1 balance, but two more follow.
    assert arrive(line(1, 1, 10, debit=5), line(2, 1, 11, credit=5)) == set()
    assert arrive(line(3, 1, 10, debit=7), line(4, 1, 11, credit=7), line(5, 2, 10, debit=1)) == set()
    assert arrive(line(6, 3, 10, debit=1), line(7, 3, 11, credit=1), line(6, 3, 10, debit=1)) == {(1, i) for i in (1, 2, 3, 4)}
    assert {r.move_id: r.reason for r in posting.current_rejects(spark, work).collect()} == {2: "unbalanced"}
    ended = posting.current_posted(spark, work, input_ended=True)
    assert {(r.move_id, r.line_id) for r in ended.collect()} == {(1, 1), (1, 2), (1, 3), (1, 4), (3, 6), (3, 7)}


def test_many_small_files_make_one_batch(spark, tmp_path):
    moves = table(spark, "moves", [dict(id=i, company_id=1, journal_id=1, state="posted", move_type="entry") for i in range(8)])
    companies = table(spark, "companies", [dict(id=1, currency_id=1, ou_is_self_balanced=False)])
    source, work = str(tmp_path / "feed"), str(tmp_path / "job")
    lines = [x for i in range(8) for x in (line(2 * i, i, 10, debit=5), line(2 * i + 1, i, 11, credit=5))]
    table(spark, "move_lines", lines).repartition(8, "id").write.parquet(source)
    posting.run(spark, source, moves, companies, work)
    assert posting.current_posted(spark, work, input_ended=True).count() == 16
    assert spark.read.parquet(f"{work}/versions").select("batch_id").distinct().count() == 1
