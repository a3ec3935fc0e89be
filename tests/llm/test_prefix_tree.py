"""The prefix tree of conversations made up for the test, against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.prefix_tree import prefix_tree, suffix_sums

TURNS = "conv_id bigint, turn bigint, role string, text string, id bigint, depth string, key string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(conv)
    inner, children, leaves, saved = {k[:-1] for k in members if k}, defaultdict(int), defaultdict(int), defaultdict(int)
    for key, convs in members.items():
        if key:
            children[key[:-1]] += 1
        for n in range(len(key) + 1):
            leaves[key[:n]] += key not in inner
            saved[key[:n]] += (len(convs) - 1) * len(key[-1][1].encode()) if key else 0
    rows = []
    for key, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(key))
        rows.append((min(convs), len(key), min(members[key[:-1]]) if key else None, len(convs), children[key], leaves[key],
                     saved[key], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("short", [1 << 16, 2000])
def test_tree_equals_one_built_in_memory(spark, short):
    rng = random.Random(8)
    talks = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["é", "yes", ""])) for _ in range(rng.randrange(6))]
             for c in range(-20, 200)}
    talks[300] = [("user", f"t{i}") for i in range(1500)]  # one long conversation, and one that leaves it late
    talks[301] = talks[300][:1400] + [("user", "other")]
    talks |= {10_000 + 3 * i: talks[5] for i in range(3000)}  # copies
    rows = [(c, None if not n else 2 * n, role or None, text or None, 0, "x", "y")
            for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no id", 0, "x", "y"))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(3), ids, short).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(talks)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_tree(nothing).count() == 0
    only = prefix_tree(nothing, spark.createDataFrame([(4,), (3,), (4,)], "conv_id bigint")).select(COLUMNS).collect()
    assert list(map(tuple, only)) == by_hand({3: [], 4: []})


def test_sums_along_lists(spark):
    n, lists = 3000, 7
    order = random.Random(1).sample(range(n), n)
    links = [(order[i], order[i + lists] if i + lists < n else None, i % 5) for i in range(n)]
    want = {order[i]: sum(j % 5 for j in range(i, n, lists)) for i in range(n)}
    got = suffix_sums(spark.createDataFrame(links, "id bigint, to bigint, x bigint"), ["x"], short=500)
    assert {r.id: r.x for r in got.collect()} == want
    assert suffix_sums(spark.range(0).select("id", F.col("id").alias("to"), F.col("id").alias("x")), ["x"]).count() == 0
