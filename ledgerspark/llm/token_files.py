"""Documents as token ids, in Parquet files that can be read in part.

One row per document, in the order of the ids: a list column with the tokens,
and small columns with the number of tokens and where they start. Documents and
starts rise, so they are delta encoded; tokens have a dictionary. Small pages with
an index let a reader of few documents skip most of a row group, and a reader of
lengths never touches the tokens.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm.words import chunks
from ledgerspark.sources.tables import scratch_folder

END_ID = 1
SCHEMA = "doc_id bigint, part int, offset bigint, n_tokens bigint, tokens array<int>"
ROW_GROUP_BYTES, PAGE_BYTES = 64 << 20, 128 << 10
_CACHED_WORDS = 1 << 19


class Encoder:
    """Token ids of whole texts.

    A tokenizer that never joins what white space separates (``word_wise``) gives a word the same ids
    everywhere, so each distinct word is encoded once.
    """

    def __init__(self, definition: str, word_wise: bool = False):
        self.tokenizer, self.word_wise = Tokenizer.from_str(definition), word_wise
        self.words: dict[bytes, bytes] = {}  # packed ids

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [f.ids for f in found]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self.word_wise:
            return [np.array(ids, np.int32) for ids in self._encode(texts)]
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        split = [text.split() for text in texts]  # at ASCII white space
        new = list({word for words in split for word in words if word not in self.words})
        self.words.update((word, array("i", ids).tobytes()) for word, ids in zip(new, self._encode(new)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, word_wise: bool) -> Encoder:
    return Encoder(definition, word_wise)  # once per Python process, whatever the number of tasks


def _encoded(definition: str, word_wise: bool, end_id: int):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, done = _encoder(definition, word_wise), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for chunk in chunks(texts):
                tokens = [np.append(t, np.int32(end_id)) for t in encoder.encode(texts[chunk])]
                sizes = np.array([len(t) for t in tokens])
                yield pd.DataFrame({"doc_id": ids[chunk], "part": part, "offset": done + np.cumsum(sizes) - sizes,
                                    "n_tokens": sizes, "tokens": tokens})
                done += int(sizes.sum())

    return of_batches


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, word_wise: bool = False) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer`` is a file of the tokenizers library that the calling program can read. A null text is
    empty. Rows with a null ``doc_id`` are left out; rows with the same one follow each other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    order = [F.col("doc_id"), F.xxhash64("text")]
    in_order = texts.repartitionByRange(*order).sortWithinPartitions("doc_id", "text")
    tokens = in_order.mapInPandas(_encoded(definition, word_wise, end_id), SCHEMA)
    settings = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP_BYTES,
                "parquet.page.size": PAGE_BYTES, "parquet.enable.dictionary": "false",
                "parquet.enable.dictionary#tokens.list.element": "true"}
    tokens.write.options(**settings).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, tokens)`` of written documents; ``start`` counts the ids of all documents before.

    Only the columns that are used are read, and filters on ``doc_id`` skip row groups and pages.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row per written file.
    parts = files.groupBy("part").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["ids_crc32"] = [zlib.crc32(t.astype("<u4").tobytes()) for t in batch.pop("tokens")]
        yield batch


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by a checksum of their ids as 32-bit little-endian numbers."""
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInPandas(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token ids and read them back: where each starts, its length and a checksum.

    ``tokenizers`` is the folder that holds the vocabulary; the environment names it by default.
    """
    path = scratch_folder(spark, "tokens")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # This vocabulary drops white space and has no tokens across it.
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, path, word_wise=True)
    return with_checksums(read_tokens(spark, path))
