"""Passages that several documents share, by a sparse suffix array.

A suffix of a document is its text from some place on. Only suffixes at places
that content selects are kept: where the hash of the next few words is the
smallest of its surroundings, so that a shared passage keeps the same places in
every document. Sorted by their first words, suffixes that begin alike are
neighbours, and comparing neighbours shows which places another document has.

Around these places matches are extended to both sides: every window of the
least length that holds the place is hashed and looked up among the windows of
all other documents, however many share its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, chunks, window_hashes
from ledgerspark.sources.tables import stored

LEAST_WORDS = 50
GAP = 20  # at least one of so many successive places is kept
_SEED_WORDS = 5


def _places(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept places that have ``length`` more words in their text: word, hash of these words, text."""
    hashes = words.hashes
    n = len(hashes) - _SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.arange(n)
    seed = window_hashes(hashes, start, start + _SEED_WORDS)
    padded = np.concatenate([np.full(GAP, np.iinfo(np.uint64).max), seed, np.full(GAP, np.iinfo(np.uint64).max)])
    least = np.lib.stride_tricks.sliding_window_view(padded, GAP).min(axis=1)
    # A place is kept if it is the smallest of one of the windows that hold it.
    kept = np.lib.stride_tricks.sliding_window_view(least, GAP).max(axis=1)[1:n + 1] == seed
    place = start[kept]
    text = np.searchsorted(words.bounds, place, "right") - 1
    inside = place + length <= words.bounds[text + 1]
    place, text = place[inside], text[inside]
    return place, window_hashes(hashes, place, place + length).view(np.int64), text


def _keys(length: int):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in chunks(texts):
                _, key, text = _places(Words(texts[part]), length)
                found = pd.DataFrame({"key": key, "doc_id": ids[part][text]})
                yield found.drop_duplicates()

    return of_batches


def _windows(length: int, least: int):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, keys = batch["text"].tolist(), batch["doc_id"].to_numpy(), batch["keys"].tolist()
            for part in chunks(texts):
                words = Words(texts[part])
                place, key, text = _places(words, length)
                shared = np.concatenate([np.isin(key[a:b], own) for own, a, b in zip(
                    keys[part], *(np.searchsorted(text, np.arange(len(keys[part])) + n) for n in (0, 1)))])
                place, text = place[shared], text[shared]
                # Every window of its text that holds the place and the words after it, each once.
                first = np.maximum(place + length - least, words.bounds[text])
                last = np.minimum(place, words.bounds[text + 1] - least)
                first, last = first[first <= last], last[first <= last]
                size = len(words.hashes) + 1
                start = np.flatnonzero(np.cumsum(np.bincount(first, minlength=size) - np.bincount(last + 1, minlength=size)))
                text = np.searchsorted(words.bounds, start, "right") - 1
                yield pd.DataFrame({"window": window_hashes(words.hashes, start, start + least).view(np.int64),
                                    "doc_id": ids[part][text], "start": start - words.bounds[text]})

    return of_batches


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes whose neighbours in the sorted list begin alike in another document.

    A run of alike suffixes may go on in the part of the list before or after this one, so the first and
    last run count as shared; the windows around them decide.
    """
    held, shared = None, True  # the last run so far, if of one document alone; the last key, if shared
    for batch in batches:
        rows = pd.concat([held, batch]).drop_duplicates()
        if rows.empty:
            continue
        key, doc = rows["key"].to_numpy(), rows["doc_id"].to_numpy()
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        several = np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)
        several[0] |= shared is True or key[0] == shared
        held = rows.iloc[:0] if several[-1] else rows.iloc[start[-1]:]
        shared = key[-1] if several[-1] else None
        yield rows[np.repeat(several, np.diff(np.r_[start, len(key)]))]
    if held is not None:
        yield held


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` has more than one ``doc_id``."""
    several = rows.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Written before the join, which can then deal the rows of a very common key to several tasks.
    return rows.join(stored(several.select(key), f"shared-{key}"), key)


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, start, end)``: the parts of each document, in words, that stand in another one too.

    A part has at least ``least`` words (more than 25); parts that overlap or
    touch are one. Words are separated by white space and compared exactly. What
    a document repeats within itself doesn't count, nor do rows with one and the
    same ``doc_id``. Null texts and null ids have no parts.
    """
    length = least - GAP + 1
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).dropna()
    suffixes = stored(texts.mapInPandas(_keys(length), "key bigint, doc_id bigint"), "suffixes")
    in_order = suffixes.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    # One row per document: its keys are no more than its words.
    shared = in_order.mapInPandas(_alike, "key bigint, doc_id bigint").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    windows = stored(texts.join(shared, "doc_id").select("doc_id", "text", "keys").mapInPandas(
        _windows(length, least), "window bigint, doc_id bigint, start bigint"), "passage-windows")
    in_order = Window.partitionBy("doc_id").orderBy("start")
    opened = _in_several(windows, "window").select("doc_id", "start", F.coalesce(
        (F.col("start") - F.lag("start").over(in_order) > least).cast("int"), F.lit(1)).alias("new"))
    return opened.withColumn("part", F.sum("new").over(in_order)).groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), (F.max("start") + least).alias("end")).drop("part")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of over 50 words that each document shares with others."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
