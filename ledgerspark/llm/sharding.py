"""Shards of bounded size by extendible hashing.

Every document hashes to 63 bits. A shard is a prefix of these bits; a shard
that is too large is split on its next bit, and no other shard changes. The
directory says for each prefix at which depth its shard ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import free_prefix
from ledgerspark.sources.tables import stored

SHARD_BYTES = 16 << 20
BITS = 63
STEP = 6  # bits that one pass over the narrow table looks ahead


def _prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of ``key``."""
    return F.call_function("shiftright", F.col("key"), F.lit(BITS) - depth)


def _sizes(keys: DataFrame, first: int, last: int) -> DataFrame:
    """Bytes and key range of every prefix from ``first`` to ``last`` bits long."""
    finest = keys.groupBy(_prefix(last).alias("prefix")).agg(
        F.sum("bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    every = finest.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
    shorter = F.call_function("shiftright", F.col("prefix"), F.lit(last) - F.col("depth"))
    return every.groupBy("depth", shorter.alias("prefix")).agg(
        F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))


def directory(keys: DataFrame, limit: int) -> list[tuple[int, int, DataFrame]]:
    """The shards of a table of ``key`` and ``bytes``, as tables for successive ranges of depth.

    Each entry is ``(first, last, shards)``: the shards that end between these depths.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    first, open_keys, levels = max(0, min(BITS, math.floor(math.log2(max(1, total) / limit)) - 1)), keys, []
    while True:
        last = min(BITS, first + STEP)
        sizes = stored(_sizes(open_keys, first, last), "prefix-sizes")
        # One key cannot be split; a prefix holding nothing else ends there.
        fits = (F.col("bytes") <= limit) | (F.col("low") == F.col("high")) | (F.col("depth") == BITS)
        parent = sizes.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        inner = sizes.where((F.col("depth") > first) & fits).withColumn(
            "parent", F.call_function("shiftright", F.col("prefix"), F.lit(1))).join(parent, ["depth", "parent"]).drop("parent")
        shards = sizes.where((F.col("depth") == first) & fits).unionByName(inner) if not levels else inner
        levels.append((first, last, shards))
        over = sizes.where((F.col("depth") == last) & ~fits).select("prefix")
        if over.isEmpty():
            return levels
        open_keys = open_keys.withColumn("prefix", _prefix(last)).join(over, "prefix", "left_semi").drop("prefix")
        first = last


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (the bits all its keys begin with), ``shard_bytes`` and ``n_bytes`` to every row of ``docs``.

    Sizes are UTF-8 bytes of ``text``, 0 for null. No shard is larger than
    ``limit`` unless it holds a single document, or copies of one row, beyond it.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("shard", "shard_bytes", "n_bytes")
    key = F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "text"), F.lit(1))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    keys = stored(docs.select(key.alias("key"), size.alias("bytes")), "shard-keys")
    bits = lambda depth, prefix: F.when(depth > 0, F.lpad(F.bin(prefix), depth, F.lit("0"))).otherwise("")
    entries = None
    for first, last, shards in directory(keys, limit):
        # Every slot of the directory between the depths points at its shard.
        width = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(last) - F.col("depth"))
        slots = shards.withColumn("slot", F.explode(F.sequence(F.col("prefix") * width, (F.col("prefix") + 1) * width - 1)))
        level = slots.select(F.lit(last).alias("last"), "slot", bits(F.col("depth"), F.col("prefix")).alias("shard"),
                             F.col("bytes").alias("shard_bytes"))
        entries = level if entries is None else entries.unionByName(level)
    entries = stored(entries, "directory")
    depths = sorted(r["last"] for r in entries.select("last").distinct().collect())
    own = free_prefix(docs)
    placed = docs.withColumn("n_bytes", size).withColumn(f"{own}key", key)
    found = []
    for n, last in enumerate(depths):
        slots = entries.where(F.col("last") == last).select(
            F.col("slot").alias(f"{own}slot{n}"), F.col("shard").alias(f"{own}shard{n}"), F.col("shard_bytes").alias(f"{own}bytes{n}"))
        placed = placed.join(slots, F.call_function("shiftright", F.col(f"{own}key"), F.lit(BITS - last)) == F.col(f"{own}slot{n}"), "left")
        found.append(n)
    if not found:
        return placed.select(*docs.columns, F.lit("").alias("shard"), F.lit(0).cast("bigint").alias("shard_bytes"), "n_bytes")
    return placed.select(*docs.columns, F.coalesce(*(f"{own}shard{n}" for n in found)).alias("shard"),
                         F.coalesce(*(f"{own}bytes{n}" for n in found)).alias("shard_bytes"), "n_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write assigned documents to a new folder, one folder of files for each shard."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return assign_shards(docs).select("doc_id", "n_bytes", "shard", "shard_bytes")
