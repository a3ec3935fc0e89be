"""Mixing the sources of a corpus to target weights.

Words are counted per source, each source's target gives its repetition rate,
and every document is taken ``floor(rate)`` times plus once more with a
probability equal to the rest, decided by a seeded hash of its id. Of a few
seeds, each source uses the one that brings it nearest to its target, which
matters where a source has few documents or some very long ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.rows import free_prefix
from ledgerspark.sources.tables import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 32
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn, and the
    targets share the whole size by weight. A target stops at ``most`` times
    the source's size; what is over goes to the other sources by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), nth))
    # The sources that stop first are those with the least size for their weight. With the first k stopped, the others
    # get `left / open` for each unit of weight; the right k is the first at which the next source has room.
    first = Window.orderBy(F.col("source_size") / F.col("_weight"), "_weight", F.col("source").asc_nulls_last())
    before, rest = first.rowsBetween(Window.unboundedPreceding, -1), first.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    share = F.when(left / F.sum("_weight").over(rest) * F.col("_weight") <= most * F.col("source_size"),
                   left / F.sum("_weight").over(rest))
    level = weighed.withColumn("_share", share).withColumn("_share", F.first("_share", True).over(
        first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    most_of = most * F.col("source_size").cast("double")
    return level.withColumn("target", F.coalesce(F.least(F.col("_share") * F.col("_weight"), most_of), most_of)).drop(
        "_weight", "_share")


def _copies(seed: Column | int) -> Column:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    chance = F.pmod(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS,
                seeds: int = SEEDS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``docs``, replacing columns of these names.

    Reruns agree, and rows with the same id are decided alike. A null text has
    size 0, a null source is a source of its own, and a source without words is taken once.
    """
    docs = docs.drop("source_size", "target", "copies")
    own_source, own_seed = (f"{free_prefix(docs)}{name}" for name in ("source", "seed"))
    sized = stored(docs.select("doc_id", F.col("source").alias("_source"), word_count().alias("size")), "document-sizes")
    totals = sized.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, most), "source-targets")
    # One small row per source goes to the documents, so a source that holds most of them is never gathered.
    tried = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source").agg(
        F.first("target").alias("target"), *(F.sum(F.col("size") * _copies(n)).alias(f"taken{n}") for n in range(seeds)))
    off = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken{n}") - F.col("target")), F.lit(n).alias("seed"))
                                for n in range(seeds))))
    chosen = tried.select(F.col("source").alias("_source"), off["seed"].alias("_seed"))
    chosen = stored(chosen.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "source-seeds")
    chosen = chosen.withColumnsRenamed({"_source": own_source, "_seed": own_seed})
    joined = docs.join(chosen, F.col("source").eqNullSafe(F.col(own_source)))
    return joined.withColumn("copies", _copies(F.col(own_seed))).drop(own_source, own_seed)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every row of ``docs`` as many times as planned; columns as given."""
    taken = with_copies(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), **options)
    return taken.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs).withColumn("size", word_count()).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
