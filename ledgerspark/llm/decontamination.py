"""Training documents that hold items of a benchmark.

The benchmark is the indexed side: a BM25 inverted index of its items, with
weights scaled so that an item found whole scores 1. Every document is a query.
Postings lie in blocks of items, and each list knows its largest weight in each
block; as in block-max WAND, lists are read only in blocks where these bounds
add up to the threshold, so nothing above it is missed. What is retrieved is
then verified by the runs of words that item and document share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import row_key, rows_without
from ledgerspark.llm.words import Words, chunks, window_hashes
from ledgerspark.sources.tables import stored

THRESHOLD = 0.7
OVERLAP = 0.8
ANSWER_OVERLAP = 0.5
SHINGLE_WORDS = 5
INDEX_BYTES = 8 << 20  # item text that one index holds; larger benchmarks are searched one part after another
BLOCK = 8
K1, B = 1.2, 0.75


def _words(text: bytes | None) -> np.ndarray:
    return Words([text or b""], fold_case=True, letters_only=True).hashes


class ItemIndex:
    """BM25 postings of some items in blocks, with each list's largest weight per block."""

    def __init__(self, items: pd.DataFrame, documents_with: dict[int, int], count: int, mean_length: float):
        self.ids = items["item_id"].to_numpy()
        self.questions = [_words(t) for t in items["question"]]
        self.answers = [_words(t) for t in items["answer"]]
        rows = []
        for n, (question, answer) in enumerate(zip(self.questions, self.answers)):
            terms, tf = np.unique(np.concatenate([question, answer]), return_counts=True)
            df = np.array([documents_with[t] for t in terms.view(np.int64).tolist()])
            norm = tf + K1 * (1 - B + B * tf.sum() / mean_length)
            weight = np.log1p((count - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / norm
            rows.append((terms, np.full(len(terms), n), weight / weight.sum()))
        terms, item, weight = (np.concatenate(x) for x in zip(*rows))
        order = np.lexsort((item, terms))
        self.item, self.weight = item[order], weight[order]
        self.terms, first = np.unique(terms[order], return_index=True)
        term = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        # A run is one term's postings in one block.
        self.run_start = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(self.item // BLOCK, prepend=-1))
        self.run_end = np.append(self.run_start[1:], len(order))
        self.run_block = self.item[self.run_start] // BLOCK
        self.run_max = np.maximum.reduceat(self.weight, self.run_start)
        self.first_run = np.searchsorted(term[self.run_start], np.arange(len(first) + 1))

    def search(self, words: Words, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, item number and score of all pairs that score at least ``threshold``."""
        texts, blocks = len(words.bounds) - 1, len(self.ids) // BLOCK + 1
        at = np.searchsorted(self.terms, words.hashes).clip(max=len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words.hashes)
        text = np.searchsorted(words.bounds, hit, "right") - 1
        query = np.unique(text * np.int64(len(self.terms)) + at[hit])
        text, term = query // len(self.terms), query % len(self.terms)
        run, text = _ranges(self.first_run[term], self.first_run[term + 1], text)
        cell = text * np.int64(blocks) + self.run_block[run]
        bound = np.bincount(cell, self.run_max[run], texts * blocks)
        read = bound[cell] >= threshold - 1e-9
        posting, text = _ranges(self.run_start[run[read]], self.run_end[run[read]], text[read])
        pair, place = np.unique(text * np.int64(len(self.ids)) + self.item[posting], return_inverse=True)
        score = np.bincount(place, self.weight[posting], len(pair))
        found = score >= threshold - 1e-9
        return pair[found] // len(self.ids), pair[found] % len(self.ids), score[found]


def _ranges(start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and whose they are."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size), np.repeat(owner, size)


def _shared(item: np.ndarray, document: np.ndarray, size: int) -> float:
    """The share of an item's runs of ``size`` words that stand in the document."""
    size = min(size, len(item))
    if not size or len(document) < size:
        return 0.0
    runs = [window_hashes(w, s := np.arange(len(w) - size + 1), s + size) for w in (item, document)]
    return float(np.isin(*runs).mean())


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_words((q or b"") + b"\n" + (a or b"")) for q, a in zip(batch["question"], batch["answer"])]
        for words in found:
            yield pd.DataFrame({"term": np.unique(words).view(np.int64)})


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
                    answer_overlap: float = ANSWER_OVERLAP, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, item_id, score, overlap, answer_overlap)`` for every document that holds a benchmark item.

    ``items`` has ``item_id``, ``question`` and ``answer`` (may be null). A pair
    counts if at least ``overlap`` of the item's runs of ``words`` words and
    ``answer_overlap`` of its answer's words stand in the document. Case and
    punctuation don't matter. Items of fewer than ``words`` words can't be told
    from ordinary text and match nothing, like null and empty texts.
    """
    spark = docs.sparkSession
    items = items.select("item_id", *(F.col(c).cast("binary").alias(c) for c in ("question", "answer")))
    size = F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0))
    length = F.size(F.array_compact(F.split(F.concat_ws(" ", F.col("question").cast("string"),
                                                        F.col("answer").cast("string")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))
    items = stored(items.withColumn("length", length).where(F.col("length") >= words), "benchmark-items")
    count, mean_length, total = items.agg(F.count("*"), F.avg("length"), F.sum(size)).first()
    schema = "doc_id bigint, item_id bigint, score double, overlap double, answer_overlap double"
    if not count:
        return spark.createDataFrame([], schema)
    with_term = items.select("question", "answer").mapInPandas(_terms, "term bigint").groupBy("term").count()
    with_term = stored(with_term, "benchmark-terms")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    parts, leaks = -(-total // INDEX_BYTES), None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part)
        frame = own.select("item_id", "question", "answer").toPandas()
        if frame.empty:
            continue
        terms = own.select("question", "answer").mapInPandas(_terms, "term bigint").distinct()
        known = with_term.join(terms, "term").toPandas()
        index = ItemIndex(frame, dict(zip(known["term"], known["count"])), count, mean_length)
        found = texts.mapInPandas(_search(index, threshold, words), schema).where(
            (F.col("overlap") >= overlap) & (F.col("answer_overlap") >= answer_overlap))
        found = found if parts == 1 else stored(found, "leaks")
        leaks = found if leaks is None else leaks.unionAll(found)
    return leaks


def _search(index: ItemIndex, threshold: float, size: int):
    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"]
            for part in chunks(texts):
                words = Words(texts[part], fold_case=True, letters_only=True)
                rows = []
                for text, item, score in zip(*index.search(words, threshold)):
                    own = words.hashes[words.bounds[text]:words.bounds[text + 1]]
                    question, answer = index.questions[item], index.answers[item]
                    rows.append((ids.iloc[part.start + text], index.ids[item], score,
                                 _shared(np.concatenate([question, answer]), own, size),
                                 _shared(answer, own, 1) if len(answer) else 1.0))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "overlap", "answer_overlap"])

    return of_batch


def split_answer(text: str = "text") -> tuple[Column, Column]:
    """An item's question and its answer, which is its last sentence if it has more than one."""
    pattern = r"(?s)^(.*[.!?])\s+(\S.*)$"
    answer = F.nullif(F.regexp_extract(text, pattern, 2), F.lit(""))
    return F.when(answer.isNull(), F.col(text)).otherwise(F.regexp_extract(text, pattern, 1)), answer


def _items(benchmark: DataFrame) -> DataFrame:
    question, answer = split_answer()
    return benchmark.select("item_id", question.alias("question"), answer.alias("answer"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; columns as given."""
    return rows_without(docs, benchmark_leaks(docs.select(row_key().alias("doc_id"), "text"), _items(benchmark), **options))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                           _items(spark.read.parquet(f"{folder}/benchmark.parquet")))
