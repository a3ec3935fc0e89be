"""Monthly account totals kept current while journal lines stream in.

Repeated rows of one line id are dropped across all batches, however far apart
they arrive: the ids received so far are kept as state, spread over the tasks
and on disk. There is no watermark, so no late line is lost, and a line created
months after its date still updates its own month. The aggregation state holds
one row per company, account and month, so complete output stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_start
from ledgerspark.functions.lines import posted
from ledgerspark.sources.tables import BATCH_BYTES, arriving_lines


def month_totals(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: debit, credit, balance and line count per company, account and month."""
    ln = lines.where(posted()).select("id", "company_id", "account_id", "date", "debit", "credit", "balance").dropDuplicates(["id"])
    return ln.groupBy("company_id", "account_id", month_start("date").alias("month")).agg(
        F.sum("debit").cast("decimal(18,2)").alias("debit"), F.sum("credit").cast("decimal(18,2)").alias("credit"),
        F.sum("balance").cast("decimal(18,2)").alias("balance"), F.count("*").alias("line_count"))


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete output: each batch holds the full state; rewriting a batch id is harmless.
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    return write


def run(spark: SparkSession, source: str, work_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Process every file now in ``source`` and stop; a later call resumes from the checkpoint."""
    q = (month_totals(arriving_lines(spark, source, batch_bytes)).writeStream.outputMode("complete")
         .foreachBatch(_snapshot_writer(f"{work_dir}/totals"))
         .option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals as of the last completed batch."""
    snaps = spark.read.parquet(f"{work_dir}/totals")
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(last, "batch_id", "left_semi").select(
        "company_id", "account_id", "month", "debit", "credit", "balance", "line_count")
