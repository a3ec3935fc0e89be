"""The tree of all beginnings that conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. Walking around the tree enters and
leaves every node once; these arcs form one long linked list. Ranking the list
gives running totals along the walk, and a node's subtree is what lies between
its two arcs. Neither deep nor wide trees need more rounds for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.running import running_total
from ledgerspark.sources.tables import stored

SHORT_LIST = 1 << 16  # a list of so many elements is ranked in one task
_SPACING = 8
_EMPTY = hashlib.sha256().hexdigest()


def _sums_in_memory(values: list[str]):
    def of_group(links: pd.DataFrame) -> pd.DataFrame:
        links = links.sort_values("id", ignore_index=True)
        end = len(links)  # stands for the end of the list
        ids, to = links["id"].to_numpy(), links["to"].fillna(-1).to_numpy(np.int64)
        place = np.append(np.where(to < 0, end, np.searchsorted(ids, to)), end)
        sums = np.vstack([links[values].to_numpy(np.int64), np.zeros((1, len(values)), np.int64)])
        while (place < end).any():
            sums, place = sums + sums[place], place[place]
        return pd.DataFrame({"id": ids} | dict(zip(values, sums[:-1].T)))

    return of_group


def suffix_sums(links: DataFrame, values: list[str], short: int = SHORT_LIST, level: int = 0) -> DataFrame:
    """``(id, *values)``: for each element of linked lists, the sums of ``values`` from it to its list's end.

    ``links`` has unique ids of at least 0, ``to`` (the next id, null at an end) and ``values`` (bigint).
    One in eight elements is a station. Each element sums up what lies before the next station,
    doubling its reach in every round; then the list of stations is ranked in the same way.
    """
    def station(name: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(level), name), F.lit(_SPACING)) == 0

    links = stored(links.select("id", "to", *values), "list")
    if links.count() <= short:
        schema = ", ".join(f"{c} bigint" for c in ["id", *values])
        return links.groupBy().applyInPandas(_sums_in_memory(values), schema)
    on_the_way = F.col("to").isNotNull() & ~station("to")
    while not links.where(on_the_way).isEmpty():
        ahead = links.select(F.col("id").alias("to"), F.col("to").alias("_then"), *(F.col(v).alias(f"_{v}") for v in values))
        moved = links.where(on_the_way).join(ahead, "to").select(
            "id", F.col("_then").alias("to"), *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))
        links = stored(links.where(~on_the_way | F.col("to").isNull()).unionByName(moved), "list")
    rest = suffix_sums(links.where(station("id")), values, short, level + 1)
    rest = rest.select(F.col("id").alias("to"), *(F.col(v).alias(f"_{v}") for v in values))
    return links.join(rest, "to", "left").select(
        "id", *((F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the id lists of each node, which come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(zip(batch["depth"], batch["key"]), batch["ids"]):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pd.DataFrame(done, columns=["depth", "key", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "key", "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the number of turns up to it (``depth``) and a ``key`` of their roles and texts.

    The key is a sum of 92-bit hashes of the turns and their places, so that long
    conversations are summed up in blocks and not in one task each.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    block = {"_block": F.shiftright("turn", 10)}
    turns = running_total(turns.withColumn("_one", F.lit(1)), ["conv_id"], block, order, "_one", "depth")
    half = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "depth", "role", "text"), F.lit(1 << 46)).cast("decimal(14,0)")
    own = (half(1) * F.lit(1 << 46).cast("decimal(15,0)") + half(2)).cast("decimal(28,0)")
    turns = stored(turns.select("conv_id", "turn", F.col("depth").cast("bigint").alias("depth"), own.alias("own"),
                                F.octet_length("text").cast("bigint").alias("bytes")), "turns")
    return running_total(turns, ["conv_id"], {"_block": F.shiftright("depth", 10)}, [F.col("depth")], "own", "key")


def _ends(last: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node.

    A digest needs its input in order, so each node is hashed in one task; ids come to it in
    lists of up to 4,096, and only the running digest is held.
    """
    lists = last.groupBy("depth", "key", F.shiftright("conv_id", 12).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return lists.repartition("depth", "key").sortWithinPartitions("depth", "key", "part").mapInPandas(
        _digests, "depth bigint, key decimal(38,0), ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The walk around the tree as linked arcs: node ``n`` is entered by arc 2n and left by arc 2n + 1.

    A leaf counts 1 in ``n_leaves``. Children are linked in blocks, as one node may have most of all.
    """
    block = F.shiftright("id", 16)
    children = nodes.where("parent IS NOT NULL").select("id", "parent", block.alias("block"))
    blocks = children.groupBy("parent", "block").agg(F.min("id").alias("first")).withColumn(
        "after", F.lead("first").over(Window.partitionBy("parent").orderBy("block")))
    beside = children.withColumn("next", F.lead("id").over(Window.partitionBy("parent", "block").orderBy("id"))).join(
        blocks, ["parent", "block"]).select("id", F.coalesce("next", "after").alias("beside"))
    below = children.groupBy("parent").agg(F.min("id").alias("below"))
    linked = nodes.join(beside, "id", "left").join(below.withColumnRenamed("parent", "id"), "id", "left")
    enter = F.struct((F.col("id") * 2).alias("id"), F.coalesce(F.col("below") * 2, F.col("id") * 2 + 1).alias("to"),
                     F.col("below").isNull().cast("bigint").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    leave = F.struct((F.col("id") * 2 + 1).alias("id"), F.coalesce(F.col("beside") * 2, F.col("parent") * 2 + 1).alias("to"),
                     F.lit(0).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"))
    return linked.select(F.inline(F.array(enter, leave)))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id``, the smallest conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, the same of the beginning one turn shorter (null at the root, which has no
    turns); ``n_convs`` and ``n_children``; ``n_leaves`` and ``saved_tokens`` of the subtree, where a
    node saves the bytes of its last text for every conversation but one; ``ends_sha256``, a
    digest of the ids of the conversations that end here.

    ``conversations`` lists further ids, which may have no turns. Turns are ordered by ``turn``, null
    first, then by role and text. A null role or text is empty, rows with a null ``conv_id`` are left
    out, and repeated rows are turns of their own. Without conversations there are no rows.
    """
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))).where("conv_id IS NOT NULL")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(
        conversations.select("conv_id").where("conv_id IS NOT NULL"))
    paths = stored(_prefixes(turns).select("conv_id", "depth", "key", (F.col("key") - F.col("own")).cast("decimal(38,0)").alias(
        "above"), "bytes"), "beginnings")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("depth", "key"), "depth").alias("end"))
    start = F.struct(F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("key"))
    last = stored(ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("end", start).alias("end")).select(
        "conv_id", "end.*"), "ends")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("key"),
        F.lit(None).cast("decimal(38,0)").alias("above"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("saved"))
    nodes = paths.groupBy("depth", "key").agg(
        F.min("above").alias("above"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.min("bytes")).alias("saved")).unionByName(root)
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    upper = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("id").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(upper, ["depth", "above"], "left"), "tree")

    sums = suffix_sums(_tour(nodes), ["n_leaves", "saved_tokens"], short)
    # From a node's entry to its exit: what is left to sum at the entry, less what is left at the exit.
    inside = lambda c: F.sum(F.when(F.col("id") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c)
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("id")).agg(inside("n_leaves"), inside("saved_tokens"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    return nodes.join(subtrees, "id").join(children, "id", "left").join(_ends(last), ["depth", "key"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
