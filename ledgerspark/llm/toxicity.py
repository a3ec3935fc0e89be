"""Toxic documents, and the sentences that make them so.

Only documents carry labels, so the model learns from bags: every sentence has
a probability of being toxic, a document is toxic if at least one sentence is
(noisy-or), and the sentence weights are fitted so that the documents' labels
become likely. The same weights then point at the offending sentences.

Features of a sentence are its words and the first letters of its words, which
catch inflected and compound forms. The model is small: a bounded sample of
labelled documents fits it, and it is sent to the tasks as two arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import row_key, rows_without
from ledgerspark.llm.words import Words, chunks, mix, window_hashes

SAMPLE = 4000
FEATURES = 4000
PREFIXES = (3, 4, 5, 6, 7, 8)
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[np.frombuffer(b".!?\n", np.uint8)] = True
_SALT = np.uint64(0xA24BAED4963EE407)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the score of a sentence with none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> np.ndarray:
    """The number of each word's sentence; a text's first word opens a new one."""
    ends = np.cumsum(_SENTENCE_END[words.bytes])
    opens = np.zeros(len(words.starts) + 1, bool)
    opens[1:-1] = np.diff(ends[words.starts]) > 0
    opens[words.bounds] = True
    return np.cumsum(opens[:-1]) - 1


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and the word each comes from: whole words, and prefixes shorter than the word."""
    found, owner = [words.hashes], [np.arange(len(words.hashes))]
    length = words.ends - words.starts
    for n in PREFIXES:
        longer = np.flatnonzero(length > n)
        start = words.starts[longer]
        found.append(mix(window_hashes(words.letters, start, start + n) ^ _SALT))
        owner.append(longer)
    return np.concatenate(found), np.concatenate(owner)


def _found(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the sorted ``features`` stand in which sentence, each once, and the text of each sentence."""
    sentence = _sentences(words)
    opens = np.flatnonzero(np.diff(sentence, prepend=-1))
    text = np.searchsorted(words.bounds, opens, "right") - 1
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), text
    hashes, owner = _features(words)
    at = np.searchsorted(features, hashes).clip(max=len(features) - 1)
    hit = np.flatnonzero(features[at] == hashes)
    pair = np.unique(sentence[owner[hit]] * np.int64(len(features)) + at[hit])
    return pair % len(features), pair // len(features), text


def _noisy_or(sentence: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log of (1 - p) for each sentence and, summed, for each text."""
    none = -np.logaddexp(0, sentence)
    return none, np.bincount(text, none, texts)


def fit(texts: list[bytes], toxic: np.ndarray, features: int = FEATURES, steps: int = 300,
        penalty: float = 2e-4) -> ToxicityModel:
    """Fit sentence weights to document labels (0 or 1).

    Features are those whose share of documents differs most between the
    labels, for its standard error. Where all documents are toxic, the model
    says so of any text, and where none is or there are no labels, of none.
    """
    toxic = np.asarray(toxic, np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if len(toxic) and toxic.all() else -30.0)
    if not 0 < toxic.sum() < len(toxic):
        return nothing
    # First the features, from the documents that have them; then where the chosen ones stand.
    found: list[list[np.ndarray]] = [[], []]
    for part in chunks(texts):
        words = Words(texts[part], fold_case=True, letters_only=True)
        hashes, owner = _features(words)
        text = np.searchsorted(words.bounds, owner, "right") - 1
        _, once = np.unique(hashes + text.astype(np.uint64) * _SALT, return_index=True)
        for label in (0, 1):
            found[label].append(hashes[once[toxic[part][text[once]] == label]])
    counted = [np.unique(np.concatenate(x), return_counts=True) for x in found]
    known = np.union1d(counted[0][0], counted[1][0])
    if not len(known):
        return nothing
    seen = np.zeros((2, len(known)))
    for label, (hashes, count) in enumerate(counted):
        seen[label, np.searchsorted(known, hashes)] = count
    size = np.array([[len(toxic) - toxic.sum()], [toxic.sum()]])
    rate = (seen + 0.5) / (size + 1)
    apart = np.abs(rate[1] - rate[0]) / np.sqrt((rate / size).sum(axis=0))
    apart[seen.sum(axis=0) < 3] = 0
    chosen = np.sort(known[np.argsort(-apart, kind="stable")[:features]])
    columns, sentences, sentence_text, first_text = [], [], [], 0
    for part in chunks(texts):
        words = Words(texts[part], fold_case=True, letters_only=True)
        column, sentence, text = _found(words, chosen)
        columns.append(column)
        sentences.append(sentence + sum(map(len, sentence_text)))
        sentence_text.append(text + first_text)
        first_text += len(words.bounds) - 1
    column, sentence, text_of = (np.concatenate(x) for x in (columns, sentences, sentence_text))

    # Adam on the likelihood of the documents' labels.
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = np.log(share / (1 - share)) - np.log(max(1, len(text_of) / len(texts)))
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(sentence, weights[column], len(text_of)) + weights[-1]
        _, none = _noisy_or(score, text_of, len(texts))
        p = -np.expm1(np.minimum(none, -1e-9))
        slope = (1 - toxic / p)[text_of] / (1 + np.exp(-score)) / len(texts)
        gradient = np.append(np.bincount(column, slope[sentence], len(chosen)), slope.sum())
        gradient[:-1] += penalty * weights[:-1]
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient ** 2
        weights -= 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def _score_part(texts: list[bytes], model: ToxicityModel) -> tuple[np.ndarray, list[str | None]]:
    """Each text's probability and its most toxic sentence."""
    words, n = Words(texts, fold_case=True, letters_only=True), len(texts)
    column, sentence, text = _found(words, model.features)
    score = np.bincount(sentence, model.weights[column], len(text)) + model.bias
    _, none = _noisy_or(score, text, n)
    none[np.diff(words.bounds) == 0] = -np.logaddexp(0, model.bias)
    order = np.lexsort((-score, text))
    worst = order[np.unique(text[order], return_index=True)[1]]
    spans: list[str | None] = [None] * n
    opens = np.flatnonzero(np.diff(_sentences(words), prepend=-1))
    last = np.append(opens[1:], len(words.starts)) - 1
    for k in worst:
        spans[text[k]] = words.bytes[words.starts[opens[k]]:words.ends[last[k]]].tobytes().decode("utf-8", "replace")
    return -np.expm1(none), spans


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, worst_sentence)`` for every row; a null text scores like an empty one."""
    features, weights, bias = model.features, model.weights, model.bias

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(features, weights, bias)
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            for part in chunks(texts):
                score, worst = _score_part(texts[part], own)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].astype("Int64"), "score": score,
                                    "worst_sentence": worst})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        of_batch, "doc_id bigint, score double, worst_sentence string")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model to at most ``sample`` labelled documents that are not held out, the first by a hash of their ids.

    Only whole texts and labels are read. A document with several labels is toxic if one of them says so.
    """
    marked = labels.select("doc_id", "toxic").where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out())
    chosen = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").join(
        chosen, "doc_id").select("text", "toxic").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``; columns as given."""
    model = learn(docs, labels, sample)
    return rows_without(docs, score_documents(docs.select(row_key().alias("doc_id"), "text"), model).where(F.col("score") >= threshold))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_sentence")
