"""The stored ledger's order lets reads skip much of it."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.clustering import along_path
from ledgerspark.sources.tables import read_by_company_year, write_by_company_year
from tests.builders import table


def test_reads_for_an_account_partner_or_day_skip_many_row_groups(spark, tmp_path):
    n, path = 60_000, str(tmp_path / "lines")
    made = spark.range(n).select(
        "id", (F.xxhash64("id", F.lit(1)) % 40 + 100).alias("account_id"), (F.xxhash64("id", F.lit(2)) % 500).alias("partner_id"),
        F.date_add(F.lit("2021-01-01").cast("date"), F.pmod(F.xxhash64("id", F.lit(3)), F.lit(365)).cast("int")).alias("date"),
        F.lit(1).cast("bigint").alias("company_id"))
    empty = table(spark, "move_lines", [])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # stands for the many files of a large table
    try:
        write_by_company_year(empty.unionByName(made, allowMissingColumns=True), path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert read_by_company_year(spark, path, schemas.MOVE_LINES).select("id").distinct().count() == n

    groups = []
    for file in glob.glob(f"{path}/*/*/*.parquet"):
        meta = pq.read_metadata(file)
        for i in range(meta.num_row_groups):
            columns = [meta.row_group(i).column(c) for c in range(meta.num_columns)]
            groups.append({c.path_in_schema: c.statistics for c in columns})
    assert len(groups) <= 64
    middle = made.agg(*(F.percentile_approx(c, 0.4).alias(c) for c in ("account_id", "partner_id", "date"))).first().asDict()
    for column, value in middle.items():
        read = sum(g[column].min <= value <= g[column].max for g in groups)
        assert read <= len(groups) * 0.6, (column, read, len(groups))


def test_null_keys_and_empty_tables_are_stored(spark, tmp_path):
    lines = table(spark, "move_lines", [dict(id=1, company_id=1, date="2021-01-01"), dict(id=2, company_id=None, date="2021-01-01"),
                                        dict(id=3, company_id=1, date=None, account_id=4)])
    write_by_company_year(lines, str(tmp_path / "odd"))
    assert {r.id for r in read_by_company_year(spark, str(tmp_path / "odd"), schemas.MOVE_LINES).collect()} == {1, 2, 3}
    write_by_company_year(lines.limit(0), str(tmp_path / "odd"))
    assert read_by_company_year(spark, str(tmp_path / "odd"), schemas.MOVE_LINES).count() == 3


def test_rows_of_one_company_are_placed_by_many_tasks(spark):
    """Also where the planner takes the quantiles for too large to be broadcast."""
    lines = spark.range(4_000, numPartitions=8).select("id", F.lit(1).alias("company_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = along_path(lines, "company_id", {"_id": F.col("id")}, "place").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r["count"] for r in placed] == [500] * 8
