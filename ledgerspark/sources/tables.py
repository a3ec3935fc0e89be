"""Writing ledger tables: partitioned Parquet, dynamic partition overwrite, merge by id.

Output folders come from the caller. When a job is given none, it writes to
a fresh folder under the shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark import schemas
from ledgerspark.functions.clustering import along_path
from ledgerspark.session import checkpoint_dir


BATCH_BYTES = 1 << 30


def arriving_lines(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Journal lines as a stream of the files in ``source``, in micro-batches of up to ``batch_bytes``."""
    return spark.readStream.schema(schemas.MOVE_LINES).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's output under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    What follows starts from files that outlive any executor, and what came
    before is computed once. ``options`` are those of the Parquet writer.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_partition_columns(schema: T.StructType, extra: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra.items()
                                               if n not in schema.fieldNames()])


def write_by_company_year(df: DataFrame, path: str) -> None:
    """Write journal lines partitioned by company and year of ``date``, replacing only the partitions present.

    Rows are dealt by range, so that a partition has few files and a large one is still written by many tasks. Within it they lie along
    a path through days, accounts and partners: a read for any of these skips most files and row groups.
    """
    placed = along_path(df, "company_id", {"_day": F.dayofyear("date"), "_account": F.col("account_id"), "_partner": F.col("partner_id")},
                         "_place").withColumn("year", F.year("date"))
    order = ("company_id", "year", "_place", "account_id", "partner_id")
    (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("company_id", "year").parquet(path))


def read_by_company_year(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a company/year partitioned table back with declared types (partition columns included)."""
    full = with_partition_columns(schema, {"company_id": T.LongType(), "year": T.IntegerType()})
    return spark.read.schema(full).parquet(path)


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a Parquet table has been written at ``path`` (any file system Spark can read)."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
