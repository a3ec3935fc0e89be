import itertools
import random

import numpy as np
import pytest

from ledgerspark.llm.near_duplicates import dart_signatures, duplicate_groups, one_per_group
from ledgerspark.llm.words import mix

WORDS = [f"w{i}" for i in range(3000)]


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(3)
    elements = mix(np.arange(1, 401, dtype=np.uint64))
    for top in (1.0, 9.0):
        a, b = rng.uniform(0.1, top, 400), rng.uniform(0.1, top, 400)
        b[:250] = a[:250]
        a[350:] = 0
        used = [np.flatnonzero(w) for w in (a, b)]
        got = dart_signatures(np.concatenate([elements[u] for u in used]), np.concatenate([a[used[0]], b[used[1]]]),
                              np.repeat([0, 1], [len(u) for u in used]), 2, 4000)
        want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((got[0] == got[1]).mean() - want) < 0.03


def corpus():
    """Texts made up for the test: random ones, copies, near copies and a chain of edits."""
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.choice([4, 60, 300])))) for i in range(60)]
    base = rng.choices(WORDS, k=200)
    for i in range(100, 140):
        edited = list(base)
        edited[rng.randrange(200)] = "changed"
        rows.append((i, " ".join(edited)))
    rows += [(200 + i, rows[3][1]) for i in range(30)]
    return rows


def brute_force(rows, words=5, similarity=0.8):
    sets = {i: {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} for i, t in rows if (w := t.split())}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_match_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.group_id for r in duplicate_groups(docs).collect()} == brute_force(rows)


def test_odd_rows(spark):
    text = " ".join(WORDS[:50])
    rows = [(1, text, 5), (1, text, 5), (2, text, None), (3, None, 1), (4, "", 1), (5, " \n", 1), (6, "one", 1),
            (7, "one", 1), (None, text, 1), (8, "long " * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, group_id int")
    got = sorted((r.doc_id, r.group_id) for r in duplicate_groups(docs).collect())
    assert got == [(1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8)]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert duplicate_groups(docs).count() == len(rows)
