import random

import pytest

from ledgerspark.functions.components import connected_components


def components(spark, edges):
    rounds = []
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    return {r.node: r.component for r in connected_components(df, on_round=rounds.append).collect()}, len(rounds)


@pytest.mark.parametrize("kind", ["far end", "shuffled"])
def test_long_chain_needs_few_rounds(spark, kind):
    ids = list(range(102, 0, -1)) if kind == "far end" else random.Random(5).sample(range(1, 2001), 2000)
    got, rounds = components(spark, list(zip(ids, ids[1:])))
    assert got == {i: 1 for i in ids}
    assert rounds < 20


def test_odd_edges(spark):
    got, _ = components(spark, [(1, 2), (2, 1), (1, 2), (7, 7), (5, None), (None, None), (9, 8), (8, 10)])
    assert got == {1: 1, 2: 1, 7: 7, 8: 8, 9: 8, 10: 8}
    assert components(spark, [])[0] == {}


def test_company_tree_of_any_depth_and_with_a_cycle(spark):
    from ledgerspark.functions.tree import descendants
    chain = spark.createDataFrame([(i, i - 1 if i > 1 else None) for i in range(1, 131)], "id bigint, parent_id bigint")
    assert descendants(chain).count() == 130 * 131 // 2
    cycle = spark.createDataFrame([(1, 2), (2, 1), (3, 2)] + [(i, None) for i in range(4, 121)], "id bigint, parent_id bigint")
    assert descendants(cycle).where("ancestor_id <> descendant_id").count() == 4
