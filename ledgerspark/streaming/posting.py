"""Streaming posting job: post whole entries as their lines arrive.

Each micro-batch stores its (distinct) lines, with only the columns that posting
reads, in a table of received lines, then re-posts every entry the batch touched
from all lines received for it so far. A batch takes files up to a volume, so
their number doesn't matter. An entry's first lines may balance by
themselves, so an entry counts as complete only when a later batch brought no
line for it, or when the input has ended; until then it is in neither output. Every batch writes, under its batch id, the posted
rows and a version row for each touched entry; the current output keeps, per
entry, the rows of its latest version. Rewriting a batch id after a restart
replaces exactly what that batch wrote, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ledgerspark import schemas
from ledgerspark.functions.lines import dedupe
from ledgerspark.operators.posting import post_entries
from ledgerspark.sources.tables import BATCH_BYTES, arriving_lines

_COLUMNS = ("id", "move_id", "company_id", "operating_unit_id", "account_id", "debit", "credit", "parent_state")
_RECEIVED = T.StructType([schemas.MOVE_LINES[c] for c in _COLUMNS] + [T.StructField("batch_id", T.LongType())])
_POSTED = T.StructType([
    T.StructField("move_id", T.LongType()), T.StructField("line_id", T.LongType()),
    T.StructField("operating_unit_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("debit", schemas.MONEY), T.StructField("credit", schemas.MONEY),
    T.StructField("balance", schemas.MONEY), T.StructField("is_clearing", T.BooleanType()),
    T.StructField("batch_id", T.LongType())])
_REJECTS = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("move_id", T.LongType()),
    T.StructField("company_id", T.LongType()), T.StructField("batch_id", T.LongType())])
_VERSIONS = T.StructType([T.StructField("move_id", T.LongType()), T.StructField("batch_id", T.LongType())])


def _write(df: DataFrame, path: str, partition: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _batch_writer(spark: SparkSession, moves: DataFrame, companies: DataFrame, work_dir: str):
    received = f"{work_dir}/received"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        tag = F.lit(batch_id).cast("bigint")
        _write(dedupe(batch.select(*_COLUMNS)).withColumn("batch_id", tag), received, "batch_id")
        so_far = spark.read.schema(_RECEIVED).parquet(received).where(F.col("batch_id") <= batch_id)
        touched = so_far.where(F.col("batch_id") == batch_id).select("move_id").distinct()
        entry_lines = dedupe(so_far.join(touched, "move_id", "left_semi").drop("batch_id")).persist()
        posted, rejects = post_entries(entry_lines, moves, companies)
        _write(posted.withColumn("batch_id", tag), f"{work_dir}/posted", "batch_id")
        _write(rejects.withColumn("batch_id", tag), f"{work_dir}/rejects", "batch_id")
        _write(touched.withColumn("batch_id", tag), f"{work_dir}/versions", "batch_id")
        entry_lines.unpersist()
    return write


def run(spark: SparkSession, source: str, moves: DataFrame, companies: DataFrame, work_dir: str,
        batch_bytes: int = BATCH_BYTES) -> None:
    """Process every file now in ``source`` and stop; a later call resumes from the checkpoint."""
    q = (arriving_lines(spark, source, batch_bytes).writeStream.foreachBatch(_batch_writer(spark, moves, companies, work_dir))
         .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def _latest(spark: SparkSession, work_dir: str, name: str, schema: T.StructType, input_ended: bool) -> DataFrame:
    versions = spark.read.schema(_VERSIONS).parquet(f"{work_dir}/versions")
    last = versions.groupBy("move_id").agg(F.max("batch_id").alias("batch_id"))
    if not input_ended:
        last = last.where(F.col("batch_id") < F.lit(versions.agg(F.max("batch_id")).first()[0]))
    rows = spark.read.schema(schema).parquet(f"{work_dir}/{name}")
    return rows.join(last, ["move_id", "batch_id"], "left_semi").drop("batch_id")


def current_posted(spark: SparkSession, work_dir: str, input_ended: bool = False) -> DataFrame:
    """Posted lines and clearing lines of every complete entry, as of its latest version.

    ``input_ended`` says that no more lines will come, so that the last batch's entries are complete too.
    """
    return _latest(spark, work_dir, "posted", _POSTED, input_ended).select(
        "move_id", "line_id", "operating_unit_id", "account_id", "debit", "credit", "balance", "is_clearing")


def current_rejects(spark: SparkSession, work_dir: str, input_ended: bool = False) -> DataFrame:
    """Complete entries that can't be posted, with the reason."""
    return _latest(spark, work_dir, "rejects", _REJECTS, input_ended)
