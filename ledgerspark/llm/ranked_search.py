"""Ranked full-text search over bit-sliced Bloom signatures, with exact results.

Every document has a Bloom signature of its terms. A block of documents of
similar length stores the signatures bit by bit: one row per signature bit, with
one bit per document. The rows of a term, laid over each other, mark all
documents that have it and a few that don't. A term is also entered once for
each level that its number of occurrences reaches, so that the summed weights of
the marks, level by level, bound a document's score from above.

The documents with the highest bounds are scored first. Their scores give each
item a threshold, and every document whose bound reaches it is scored exactly.
Texts are read again for these documents only.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, chunks, mix
from ledgerspark.sources.tables import stored

BEST = 20
ITEM_BYTES = 8 << 20  # item text that one search holds; more items are searched one part after another
LEVELS = (1, 2, 3, 5, 9, 17, 33, 65, 129)  # numbers of occurrences
BITS, HASHES = 16, 8  # signature bits per entry, and how many of them an entry sets
_CELLS, _DOCUMENTS = 1 << 23, 4096  # signature bits and documents in a block
_TERMS = 4096
_LEVEL, _HASH = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def _terms(texts: list[bytes]) -> Words:
    return Words(texts, fold_case=True, letters_only=True)


def _entries(terms: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return mix(terms + np.asarray(level).astype(np.uint64) * _LEVEL)


def _rows_of(entries: np.ndarray, rows: int) -> np.ndarray:
    """The signature bits that each entry sets, one row of the result per hash."""
    seeds = np.arange(HASHES, dtype=np.uint64)[:, None] * _HASH
    return (mix(entries + seeds) % np.uint64(rows)).astype(np.int64)


def _block(rows: int, held: list[tuple]) -> pd.DataFrame:
    """The signatures of some documents, one row per bit."""
    ids, lengths, entries = zip(*held)
    bits = np.zeros((rows, len(held)), bool)
    bits[_rows_of(np.concatenate(entries), rows), np.repeat(np.arange(len(held)), [len(e) for e in entries])] = True
    return pd.DataFrame({"rows": [rows], "ids": [ids], "lengths": [lengths], "slices": [np.packbits(bits, axis=1).tobytes()]})


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: dict[int, list[tuple]] = {}  # documents of one signature length
    for batch in batches:
        texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
        for part in chunks(texts):
            words = _terms(texts[part])
            lengths = np.diff(words.bounds)
            text = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((words.hashes, text))
            terms = words.hashes[order]
            first = np.flatnonzero(np.diff(terms, prepend=~terms[:1]) | np.diff(text, prepend=-1).astype(np.uint64))
            levels = np.searchsorted(LEVELS, np.diff(np.append(first, len(terms))), "right")
            level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
            entries = _entries(np.repeat(terms[first], levels), level)
            bounds = np.searchsorted(np.repeat(text[first], levels), np.arange(len(lengths) + 1))
            for doc_id, length, start, end in zip(ids[part], lengths.tolist(), bounds, bounds[1:]):
                if not length:
                    continue
                rows = math.ceil(BITS * 2 ** (math.ceil(2 * math.log2(end - start)) / 2))  # 1.4 times the length before
                held = waiting.setdefault(rows, [])
                held.append((doc_id, length, entries[start:end].copy()))
                if len(held) * rows >= _CELLS or len(held) == _DOCUMENTS:
                    yield _block(rows, waiting.pop(rows))
    for rows, held in waiting.items():
        yield _block(rows, held)


class Queries:
    """The terms of some items with their weights, and the measures of the corpus that scores need."""

    def __init__(self, items: pd.DataFrame):
        self.ids = items["item_id"].to_numpy()
        own = [np.unique(_terms(texts).hashes, return_counts=True) for texts in items["texts"]]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in own)]))
        self.own = [np.searchsorted(self.terms, terms) for terms, _ in own]
        self.repeats = [count for _, count in own]
        self.groups = [0]  # items whose terms are looked up together
        for n in range(1, len(own)):
            if sum(map(len, self.own[self.groups[-1]:n + 1])) > _TERMS:
                self.groups.append(n)
        self.groups.append(len(own))

    def weigh(self, documents_with: dict[int, int], documents: int, words: int) -> None:
        self.documents, self.words = documents, words
        known = [documents_with.get(t, 0) for t in self.terms.view(np.int64).tolist()]
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in known], np.int64)
        self.weights = [weight[own] * count for own, count in zip(self.own, self.repeats)]

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """What the length of a document counts against the occurrences of a term."""
        return 12 * (75 + 25 * lengths * self.documents // self.words)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where some words are terms of an item, and which."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.searchsorted(self.terms, hashes).clip(max=len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        return hit, at[hit]

    def bounds(self, rows: int, lengths: np.ndarray, slices: bytes) -> Iterator[np.ndarray]:
        """For each item, what each document of a block scores at most."""
        bits = np.frombuffer(slices, np.uint8).reshape(rows, -1)
        damping = self.damping(lengths)
        most = [1e9 / (1000 + damping / (above - 1)) for above in (*LEVELS[1:], math.inf)]
        for first, last in zip(self.groups, self.groups[1:]):
            terms, marks = self.terms[np.concatenate(self.own[first:last])], []
            for level in range(len(LEVELS)):
                has = functools.reduce(np.bitwise_and, (bits[row] for row in _rows_of(_entries(terms, level), rows)))
                marks.append(has & marks[-1] if marks else has)
                if not marks[-1].any():
                    break
            done = 0
            for weights in self.weights[first:last]:
                total, own = np.ones(len(lengths)), slice(done, done + len(weights))
                for level, has in enumerate(marks):
                    if has[own].any():
                        gain = most[level] - most[level - 1] if level else most[0]
                        total += gain * (weights.astype(float) @ np.unpackbits(has[own], axis=1, count=len(lengths)))
                done = own.stop
                yield total


def _count_documents(queries: Queries):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                words = _terms(texts[part])
                hit, term = queries.find(words.hashes)
                text = np.searchsorted(words.bounds, hit, "right") - 1
                found = np.unique(text * np.int64(len(total)) + term) % max(1, len(total))
                total += np.bincount(found, minlength=len(total))
        yield pd.DataFrame({"term": queries.terms.view(np.int64), "n": total})

    return of_batches


def _highest_bounds(queries: Queries, k: int):
    """Per task and item, the ``k`` documents that may score most."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries.own)
        for batch in batches:
            for rows, ids, lengths, slices in batch[["rows", "ids", "lengths", "slices"]].itertuples(index=False):
                for item, bound in enumerate(queries.bounds(rows, lengths, slices)):
                    bound, doc = np.concatenate([best[item][0], bound]), np.concatenate([best[item][1], ids])
                    top = np.argpartition(-bound, k - 1)[:k] if len(bound) > k else slice(None)
                    best[item] = bound[top], doc[top]
        for item, (bound, doc) in enumerate(best):
            yield pd.DataFrame({"item": item, "doc_id": doc, "bound": bound})

    return of_batches


def _not_excluded(queries: Queries, least: np.ndarray):
    """All documents that may score ``least`` for an item."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, ids, lengths, slices in batch[["rows", "ids", "lengths", "slices"]].itertuples(index=False):
                found = [ids[bound >= least[item]] for item, bound in enumerate(queries.bounds(rows, lengths, slices))]
                yield pd.DataFrame({"item": np.repeat(np.arange(len(found)), [len(f) for f in found]),
                                    "doc_id": np.concatenate([np.zeros(0, np.int64), *found])})

    return of_batches


def _score(queries: Queries):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            texts, ids, items = batch["text"].tolist(), batch["doc_id"].tolist(), batch["items"].tolist()
            for part in chunks(texts):
                words, found = _terms(texts[part]), []
                for doc_id, asked, start, end in zip(ids[part], items[part], words.bounds, words.bounds[1:]):
                    _, term = queries.find(words.hashes[start:end])
                    np.add.at(count, term, 1)
                    damping = queries.damping(end - start)
                    for item in asked:
                        tf = count[queries.own[item]]
                        found.append((item, doc_id, int((queries.weights[item] * (10 ** 9 * tf // (1000 * tf + damping))).sum())))
                    count[term] = 0
                yield pd.DataFrame(found, columns=["item", "doc_id", "score"])

    return of_batches


def _scores(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """``(item, doc_id, score)`` of all pairs that score above 0."""
    asked = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    return docs.join(asked, "doc_id").select("doc_id", "text", "items").mapInPandas(
        _score(queries), "item int, doc_id bigint, score bigint").where("score > 0")


def _first(rows: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each item, ties to the smaller id.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of
    letters and digits, in which only the case of A to Z is ignored. A document scores for each
    term of the item, repeats included: more for rare terms and for several occurrences,
    less if it is long. Documents without any term in common are not listed.

    Null and empty texts have no terms. Rows with a null id take no part. Repeated documents are
    ranked one by one; repeated items are one, and different texts of one item are taken together.
    """
    spark = docs.sparkSession
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text")).dropna()
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).dropna().groupBy("item_id").agg(
        F.sort_array(F.collect_set("text")).alias("texts"))
    items = stored(items, "search-items")
    size = items.agg(F.sum(F.aggregate("texts", F.lit(0).cast("bigint"), lambda a, t: a + F.octet_length(t)))).first()[0]
    index = stored(docs.mapInPandas(_sign, "rows int, ids array<bigint>, lengths array<bigint>, slices binary"), "signatures")
    documents, words = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    if not size or not documents:
        return spark.createDataFrame([], schema)
    parts, ranked = -(-size // ITEM_BYTES), []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toPandas()
        if own.empty:
            continue
        queries = Queries(own)
        known = docs.select("text").mapInPandas(_count_documents(queries), "term bigint, n bigint").groupBy("term").agg(
            F.sum("n").alias("n")).toPandas()
        queries.weigh(dict(zip(known["term"], known["n"])), documents, words)
        likely = _first(index.mapInPandas(_highest_bounds(queries, k), "item int, doc_id bigint, bound double"), "bound", k)
        scored = _first(_scores(docs, likely, queries), "score", k)
        least = np.ones(len(own))
        for item, score in scored.where(F.col("rank") == k).select("item", "score").collect():
            least[item] = score
        rest = index.mapInPandas(_not_excluded(queries, least), "item int, doc_id bigint")
        ids = spark.createDataFrame(pd.DataFrame({"item": np.arange(len(own), dtype=np.int32), "item_id": own["item_id"]}))
        best = _first(_scores(docs, rest, queries), "score", k).join(ids, "item")
        ranked.append(best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    ranked = ranked if parts == 1 else [stored(r, "ranked") for r in ranked]
    return functools.reduce(DataFrame.unionAll, ranked)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
