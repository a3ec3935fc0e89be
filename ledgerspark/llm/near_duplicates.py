"""Near-duplicate documents by weighted MinHash signatures made of darts.

Each element of a document (a run of five words) owns a region of the plane as
wide as its weight. Darts fall on the plane at places fixed by hashing, in
order of rank. A document sees the darts within its own regions; the earliest
dart for each coordinate is its signature there. Two documents agree on a
coordinate with a probability equal to their weighted Jaccard similarity.
Throwing the few hundred earliest darts costs about the same for any length of
text. Signatures are cut into bands, and documents that share a band are
compared exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.components import connected_components
from ledgerspark.llm.rows import free_prefix
from ledgerspark.llm.words import Words, chunks, mix, shingle_windows, shingles, window_hashes
from ledgerspark.sources.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
_SKETCH, _PLANES = 256, 4  # coordinates that give some bits each to a sketch
ROWS = 8  # 32 bands of 8 find a pair of similarity 0.8 with probability 0.997, one of 0.4 with 0.02

_CELL, _SLAB, _DART, _PLACE = (np.uint64(x) for x in (
    0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0x8EBC6AF09C88C6E3, 0xE7037ED1A0B428DB))
_DARTS_IN_CELL = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)])  # Poisson with mean 1


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item its number repeated ``count`` times, and 0, 1, 2 ... within it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for each of ``texts`` sets of weighted elements.

    ``text`` says which set a hashed element is in. Weights are above 0, and a
    set lists an element once. A set without elements gets zeros.
    """
    # The weight axis is cut into slabs [0, 1), [1, 3), [3, 7) ... so that heavy elements cost little more.
    element, slab = _spread(np.ceil(np.log2(weights + 1)).clip(1).astype(np.int64))
    start, width = 2.0 ** slab - 1, 2.0 ** slab
    seed = mix(elements[element] + slab.astype(np.uint64) * _SLAB)
    totals = np.bincount(text, weights, texts)
    limit = size * (np.log(size) + 4) / np.maximum(totals, 1e-300)  # leaves a coordinate empty once in 50 sets
    best = np.full((texts, size), np.iinfo(np.uint64).max)
    best[totals == 0] = 0
    todo = totals > 0
    while todo.any():
        # Cells of area 1 hold a Poisson number of darts at hashed places.
        use = np.flatnonzero(todo[text[element]])
        region, cell = _spread(np.ceil(limit[text[element[use]]] * width[use]).astype(np.int64))
        region = use[region]
        inside = mix(seed[region] + cell.astype(np.uint64) * _CELL)
        hit, nth = _spread(np.searchsorted(_DARTS_IN_CELL, _uniform(inside)))
        dart = mix(inside[hit] + (nth + 1).astype(np.uint64) * _DART)
        region, rank = region[hit], (cell[hit] + _uniform(dart)) / width[region[hit]]
        owner, place = element[region], mix(dart ^ _PLACE)
        seen = (rank <= limit[text[owner]]) & (start[region] + width[region] * _uniform(place) < weights[owner])
        dart, owner = dart[seen], text[owner[seen]]
        order = rank[seen].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        slot = owner * size + (dart % np.uint64(size)).astype(np.int64)
        np.minimum.at(best.reshape(-1), slot, order | (dart >> np.uint64(32)))
        todo = (best == np.iinfo(np.uint64).max).any(axis=1)
        limit = limit * 2
    return best


def _bands(bands: int, rows: int, words: int):
    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, nodes = batch["text"].tolist(), batch["node"].to_numpy()
            for part in chunks(texts):
                found = Words(texts[part])
                start, end, text = shingle_windows(found.bounds, words)
                n, elements = len(found.bounds) - 1, window_hashes(found.hashes, start, end)
                _, once = np.unique(elements + text.astype(np.uint64) * _SLAB, return_index=True)
                signatures = dart_signatures(elements[once], np.ones(len(once)), text[once], n,
                                             bands * rows)
                planes = signatures[:, :_SKETCH, None] >> np.arange(_PLANES, dtype=np.uint64) & np.uint64(1)
                bits = np.packbits(planes.transpose(0, 2, 1).reshape(n, -1).astype(np.uint8), axis=1).view(np.int64)
                band = np.tile(np.arange(bands, dtype=np.uint64), n)
                for row in signatures.reshape(n * bands, rows).T:
                    band = mix(band * _CELL + row)
                some = np.diff(found.bounds) > 0
                if not some.any():
                    continue
                yield pd.DataFrame({"node": nodes[part][some], "bands": list(band.view(np.int64).reshape(n, bands)[some]),
                                    "bits": list(bits[some])})

    return of_batch


def _similarity(words: int):
    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept: dict[bytes, np.ndarray] = {}
            scores = []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                if b not in kept:  # pairs come sorted by their right side: one document at a time is kept
                    kept = {b: shingles(Words([b]).hashes, words)}
                x, y = shingles(Words([a]).hashes, words), kept[b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                scores.append(both / max(1, len(x) + len(y) - both))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": scores})

    return of_batch


def _links(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose shingle sets are at least so similar."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    with_texts = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return with_texts.mapInPandas(_similarity(words), "a bigint, b bigint, similarity double").where(
        F.col("similarity") >= similarity)


def _may_link(similarity: float) -> Column:
    """Whether the sketches of two texts leave it possible that they are similar.

    A pair right at the threshold is lost with a probability of 0.00003.
    """
    differ = (1 - similarity) * (1 - 0.5 ** _PLANES)
    most = _SKETCH * differ + 4 * math.sqrt(_SKETCH * differ * (1 - differ))
    words = _SKETCH // 64
    apart = F.lit(0)
    for word in range(words):
        unlike = [F.col("bits_a")[n].bitwiseXOR(F.col("bits_b")[n]) for n in range(word, words * _PLANES, words)]
        apart = apart + F.bit_count(functools.reduce(Column.bitwiseOR, unlike))
    return apart <= most


def _with_group(rows: DataFrame, groups: DataFrame, node: str) -> DataFrame:
    """Add the ``group`` of a column of ids; an id without links is a group of its own."""
    named = groups.select(F.col("node").alias(node), "component")
    return rows.join(named, node, "left").withColumn("group", F.coalesce("component", node)).drop("component")


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE_WORDS,
                     bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, group_id)`` for every row of ``docs``; documents that are chained by near copies share a group.

    ``group_id`` is the smallest ``doc_id`` of the group. Equal texts are one
    document with several ids. No link that a band offers is lost, and a large
    group of copies costs about one comparison each and not one per pair.

    A null text or one with no words has no copies and is its own group. Rows
    with a null ``doc_id`` are left out, repeated rows are returned as often
    as they come. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("doc_id IS NOT NULL")
    keyed = docs.select("doc_id", F.when(F.trim(F.col("text").cast("string"), F.lit(" \t\n\r\x0b\x0c")) != "",
                                         F.sha2("text", 256)).alias("digest"))
    members = stored(keyed, "members")
    nodes = members.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "texts")
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    signed = texts.where("text IS NOT NULL").mapInPandas(_bands(bands, rows, words), "node bigint, bands array<bigint>, "
                                                                              "bits array<bigint>")
    # Of equal texts only the smallest id goes on.
    signed = stored(signed.join(nodes, "node", "left_semi"), "signatures")
    in_bands = signed.select("node", F.explode("bands").alias("band"))
    leaders = in_bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    shared = stored(in_bands.join(leaders.select("band", "b"), "band"), "shared-bands")
    # Texts are long, so they are shuffled once, and only those that share a band are kept.
    texts = stored(texts.hint("shuffle_merge").join(shared.select("node").distinct(), "node", "left_semi"), "compared-texts")

    # First each text meets the smallest id it shares a band with, then the smallest ids of its other bands, then all that
    # a band still holds of other groups. Texts that are in one group by then need no comparison.
    pairs = stored(shared.where("node <> b").groupBy(F.col("node").alias("a")).agg(F.min("b").alias("b")), "pairs")
    links = stored(_links(pairs, texts, words, similarity), "links").select("a", "b")
    groups = stored(connected_components(links, "a", "b"), "groups")
    for among_leaders in (True, False):
        grouped = _with_group(shared, groups, "node")
        several = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        grouped = stored(grouped.join(several.select("band"), "band"), "open-bands")
        if among_leaders:
            left = grouped.select(F.col("node").alias("a"), F.col("group").alias("group_a"), "b").distinct()
            more = _with_group(left, groups, "b").withColumnRenamed("group", "group_b")
        else:
            sketched = grouped.join(signed.select("node", "bits"), "node")
            left, right = (sketched.select("band", F.col("node").alias(n), F.col("group").alias(f"group_{n}"),
                                           F.col("bits").alias(f"bits_{n}")) for n in "ab")
            more = left.join(right, "band").where("a > b AND group_a <> group_b").where(_may_link(similarity))
        more = more.where("group_a <> group_b").select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti")
        more = stored(more, "more-pairs")
        if more.isEmpty():
            continue
        links = links.union(stored(_links(more, texts, words, similarity), "more-links").select("a", "b"))
        pairs, groups = pairs.union(more), stored(connected_components(links, "a", "b"), "groups")

    final = nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group_id"))
    return members.join(final, "digest", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents that stay when each group of near copies keeps its smallest id; columns as given.

    Rows with a null ``doc_id`` stay. Of repeated rows with one id, one stays.
    """
    rows = f"{free_prefix(docs)}rows"
    chosen = duplicate_groups(docs, **options).groupBy("doc_id").agg(
        F.min("group_id").alias("group"), F.count("*").alias(rows)).where("doc_id = group").drop("group")
    kept = docs.join(chosen, "doc_id")
    once = kept.where(f"{rows} = 1").select(docs.columns)
    repeated = kept.where(f"{rows} > 1").dropDuplicates(["doc_id"]).select(docs.columns)
    return once.unionAll(repeated).unionAll(docs.where("doc_id IS NULL"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
