"""Ranked search on small rows made up for the test, against scores computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, rank int, items string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(w for _, c in counts for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1)))
    ranked = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n // words
            scores.append((-sum(weight(w) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text)), doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "x1", "no", "ST") for b in range(60)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 400]))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(500, None), (501, ""), (502, "... !"), (None, docs[7][1]), (503, "ab0 " * 30_000), docs[5], docs[5]]
    items = [(i, text(12)) for i in range(30)] + [(30, docs[7][1][:200]), (31, "unheard"), (32, ""), (33, None), (34, "ab0 AB0-ab0,É1")]
    return docs, items


@pytest.mark.parametrize("item_bytes", [ranked_search.ITEM_BYTES, 1500])
def test_the_highest_scores_of_all_documents(spark, rows, monkeypatch, item_bytes):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    docs, items = rows
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(5)
    asked = spark.createDataFrame(items + [items[3], (None, "ab0")], "item_id bigint, text string")
    got = ranked_search.rank_documents(frame, asked, 20).collect()
    assert sorted(map(tuple, got)) == by_hand(docs, items, 20)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "x"), (2, None, 1, "x")], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.rank_documents(docs.where("false"), items).count() == 0
    assert ranked_search.rank_documents(docs.where("text IS NULL"), items).count() == 0
    assert ranked_search.rank_documents(docs, items.where("false")).count() == 0
    assert [tuple(r) for r in ranked_search.rank_documents(docs, items).collect()] == by_hand([(1, "a b")], [(1, "a")], 1)
