"""Exact top-k search by inner product over sparse integer vectors.

Candidates and queries are cut into blocks, and each pair of blocks is one
group of work. In it the candidates become postings, one list per dimension.
A query adds its weighted lists to a dense array of scores, one dimension after
another, and a partial sort picks its best. The blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.sources.tables import stored

BEST = 10
CANDIDATES = 2048
QUERIES = 1024


def _scores(block: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    ids, n = block["vec_id"].to_numpy(), len(block)
    row = np.repeat(np.arange(n), block["dims"].map(len))
    dim, weight = (np.concatenate([np.zeros(0, np.int64), *block[c]]).astype(np.int64) for c in ("dims", "weights"))
    order = np.argsort(dim, kind="stable")
    dims, first = np.unique(dim[order], return_index=True)
    lists = {d: (row[o], weight[o]) for d, o in zip(dims.tolist(), np.split(order, first[1:]))}
    found = []
    for query, query_dims, query_weights in queries[["query_id", "dims", "weights"]].itertuples(index=False):
        score = np.zeros(n, np.int64)
        for d, w in zip(query_dims.tolist(), query_weights.tolist()):
            if d in lists:
                rows, weights = lists[d]
                score[rows] += w * weights
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(score[others], len(others) - k)[len(others) - k]
            others = others[score[others] >= least]
        best = others[np.lexsort((ids[others], -score[others]))[:k]]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": score[best]}))
    return pd.concat(found)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = BEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best candidates of every query row, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id``, ``dims`` (each once in a row) and integer
    ``weights``; what is not listed is 0. Every row is a candidate, but not for
    a query with its own id. A repeated row is one query, but as many candidates. Rows with a null in one of
    these columns take no part.
    """
    vectors = stored(vectors.select("vec_id", "dims", "weights", is_query.alias("is_query")).dropna(
        subset=["vec_id", "dims", "weights"]), "vectors")
    rows, asked = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, -(-rows // CANDIDATES)), max(1, -(-asked // QUERIES))
    turn = F.monotonically_increasing_id()
    of_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = vectors.select("vec_id", "dims", "weights", F.pmod(turn, F.lit(blocks)).cast("int").alias("block")).withColumn(
        "query_block", of_all(query_blocks))
    queries = vectors.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min(F.struct("dims", "weights")).alias("own")).select("query_id", "own.*", F.pmod(
            F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block")).withColumn("block", of_all(blocks))

    def cell(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _scores(block, asked, k)

    best = candidates.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block")).applyInPandas(
        cell, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Dense float vectors as sparse integer ones; null where a component is null, infinite or not a number."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: F.coalesce((v > float("-inf")) & (v < float("inf")), F.lit(False)))
    whole = F.when(sound, F.transform(x, lambda v: F.floor(v * float(scale)).cast("bigint")))
    numbered = F.filter(F.transform(whole, lambda v, i: F.struct(i.alias("dim"), v.alias("weight"))), lambda s: s["weight"] != 0)
    return embeddings.select("vec_id", numbered.alias("_v")).select(
        "vec_id", F.col("_v.dim").alias("dims"), F.col("_v.weight").alias("weights"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = quantised(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_inner_products(vectors, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))
