"""Corpus operators on small rows made up for the test, against brute force, round trips or held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import chats, hosts, toxicity
from ledgerspark.llm.decontamination import benchmark_leaks, split_answer, without_leaks
from ledgerspark.llm.mixture import mix_sources, with_copies
from ledgerspark.llm.near_duplicates import one_per_group
from ledgerspark.llm.repeated_passages import repeated_passages
from ledgerspark.llm.sharding import assign_shards
from ledgerspark.llm.vector_search import quantised, top_inner_products

DOCS = "doc_id bigint, text string, source string, key int, size int"


def prose(seed, n, words=2000):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(words)], k=n))


def odd_documents():
    """Nulls, empty and long texts, repeated rows; two columns have names that the operators use themselves."""
    rows = [(i, prose(i, 20 + 7 * i), f"s{i % 4}", i, i) for i in range(40)]
    return rows + [(50, None, "s1", 1, 1), (51, "", None, 1, 1), (None, "no id", None, None, 1), (52, prose(5, 30_000), "s2", 1, 1),
                   rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_vector_search(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8)).astype("float32").tolist()
    x[7], x[9], x[11] = None, [1.0, None], [float("nan")] * 8
    x[20:60] = [x[20]] * 40
    vectors = quantised(spark.createDataFrame(list(enumerate(x)), "vec_id bigint, embedding array<float>"))
    got = {}
    for r in top_inner_products(vectors, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(1024 * float(v)) for v in row] for i, row in enumerate(x) if i not in (7, 9, 11)}
    for q in range(0, 300, 20):
        scores = [(i, sum(a * b for a, b in zip(v, whole[q]))) for i, v in whole.items() if i != q]
        assert got[q] == sorted(scores, key=lambda s: (-s[1], s[0]))[:10]
    assert top_inner_products(vectors.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "\\", "<\\s>", "<<s>\\\\<\\/s>[[INST]", "", "é\n</s"])
def test_control_strings_survive(text):
    turns = [("user", text), ("[INST]", text)]
    assert "<s>" not in chats.escape(text) and "</s>" not in chats.escape(text)
    assert chats.read_turns(chats.instruct_template(turns)) == turns


def test_chats(spark):
    turns = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (1, 2, "user", None), (1, 2, None, "c"), (2, None, "assistant", "d")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(150)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chats.format_chats(df).collect()}
    assert chats.read_turns(rows[1].formatted) == [("user", "a"), ("assistant", "b</s>"), ("", "c"), ("user", "")]
    learnt = [chats.unescape(rows[1].formatted[s.start:s.end]) for s in rows[1].loss_spans]
    assert learnt == ["b</s>"]
    assert chats.read_turns(rows[3].formatted) == [(r, t) for c, _, r, t in turns if c == 3]
    assert [rows[3].formatted[s.start:s.end] for s in rows[3].loss_spans] == [f"t{i}" for i in range(1, 150, 2)]
    forgets = chats.format_chats(df, lambda turns: "".join(t for _, t in turns[-2:])).where("conv_id = 3").first()
    assert forgets.rewrites_history and forgets.loss_spans is None
    late = chats.format_chats(df, lambda turns: "".join(t for _, t in turns[-100:])).where("conv_id = 3").first()
    assert late.rewrites_history and late.turn_spans is None and late.formatted == "".join(f"t{i}" for i in range(50, 150))
    assert chats.format_chats(df.where("false")).count() == 0


def test_repeated_passages(spark):
    shared = prose("shared", 60)
    rows = [(i, prose(i, 100 + i)) for i in range(20)]
    rows += [(100 + i, f"{prose(1000 + i, 30 + i)} {shared} {prose(2000 + i, 40)}") for i in range(30)]
    rows += [(200, "again " * 300), (201, None), (202, ""), (None, shared), (203, " ".join(shared.split()[:49]))]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in got) == [(100 + i, 30 + i, 90 + i) for i in range(30)]


def test_passages_around_a_notice_that_many_documents_hold(spark):
    notice = prose("notice", 40)
    rows = [(i, f"{prose(i, 30)} {notice} {prose(1000 + i, 30)}") for i in range(400)]
    # Some pairs of documents share ten more words before the notice.
    rows += [(i, f"{prose(i, 30)} {prose(f'pair {i // 2}', 10)} {notice} {prose(1000 + i, 30)}") for i in range(500, 540)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in got) == [(i, 30, 80) for i in range(500, 540)]


def test_benchmark_leaks(spark, docs):
    items = [(1, "What is it? " + prose("q", 30) + "."), (2, prose("other", 40)), (3, None), (4, "w1 w2"), (5, "")]
    question, answer = split_answer()
    items = spark.createDataFrame(items, "item_id bigint, text string").select(
        "item_id", question.alias("question"), answer.alias("answer"))
    planted = [(900, f"before {prose('other', 40).upper()}, after", "s", 1, 1), (901, prose("other", 20), "s", 1, 1),
               (902, f"What is it?\n{prose('q', 30)}", "s", 1, 1)]
    got = benchmark_leaks(docs.unionAll(spark.createDataFrame(planted, DOCS)), items)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(900, 2), (902, 1)]
    assert benchmark_leaks(docs, items.where("false")).count() == 0


def test_mixture(spark, docs, nothing):
    rows = with_copies(docs).collect()
    sizes = Counter()
    for d in odd_documents():
        sizes[d[2]] += len((d[1] or "").split())
    assert {r.source: r.source_size for r in rows} == dict(sizes)
    target = {r.source: r.target for r in rows}
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert all(target[s] <= 3 * n for s, n in sizes.items()) and all(r.copies <= 3 for r in rows)
    weight = dict(zip([*sorted(s for s in sizes if s), None], (5, 2, 1, 5, 2)))
    stopped, level = set(), 0
    while over := [s for s in sizes if s not in stopped and weight[s] * level >= 3 * sizes[s]] or not level:
        stopped |= set(over) if level else set()
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        level = left / sum(w for s, w in weight.items() if s not in stopped)
    assert target == pytest.approx({s: 3 * n if s in stopped else weight[s] * level for s, n in sizes.items()})
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(nothing).count() == 0


def test_shards(docs, nothing):
    rows = assign_shards(docs, 3000).collect()
    assert len(rows) == len(odd_documents())
    held, keys = Counter(), {}
    for r in rows:
        held[r.shard] += len((r.text or "").encode())
        keys.setdefault(r.shard, set()).add((r.doc_id, r.text))
    assert all(n <= 3000 or len(keys[s]) == 1 for s, n in held.items())
    assert {r.shard: r.shard_bytes for r in rows} == dict(held)
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    assert assign_shards(nothing).count() == 0


def test_toxicity_is_learnt_from_document_labels(spark):
    """``grumble`` stands in for an insult."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        sentences = [prose(f"{i}-{j}", 8, 300) for j in range(rng.randrange(1, 12))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), "you grumble" + rng.choice(["", "r", "rs"]) + " there")
        rows.append((i, ". ".join(sentences)))
    docs = spark.createDataFrame(rows + [(400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, 0), (None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.learn(docs, labels)
    unseen = {r.doc_id: r for r in toxicity.score_documents(docs, model).where(toxicity.held_out()).collect()}
    assert len(unseen) > 50 and all((r.score >= 0.5) == (i % 4 == 0 and i < 400) for i, r in unseen.items())
    assert all("grumble" in r.worst_sentence for i, r in unseen.items() if i % 4 == 0 and i < 400)
    assert toxicity.without_toxic(docs, labels.where("false")).count() == docs.count()


def test_hosts(spark):
    rows = [(i, f"http://Bad.shop.example.com/{i}", i % 10 > 0) for i in range(100)]
    rows += [(100 + i, f"https://s{i}.fine.example.net/p?q=://x", False) for i in range(60)]
    rows += [(200, None, True), (201, "no scheme", None), (202, "ftp://new.fine.example.net", None), (203, "x://org#f", None),
             (204, "x://a.example.org/en/1?x", None), (205, "x://aorg/", None), (206, "http://bad.shop.example.com/fr/1", None)]
    rules = [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/")]
    got = {r.page_id: r for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, bad boolean"), rules).collect()}
    assert len(got) == len(rows)
    assert all(got[i].verdict == "block" and got[i].host == "bad.shop.example.com" for i in range(100))
    assert all(got[i].verdict == "allow" for i in [*range(100, 160), 202])
    assert (got[100].path, got[202].path, got[203].host, got[201].host) == ("/p", "", "org", "")
    assert [got[i].rule for i in range(203, 207)] == [None, "example.org/en/1", None, "com/fr/"]
    assert (got[204].verdict, got[206].verdict) == ("block", "allow")


def test_subdomains_of_a_site_share_evidence_under_any_suffix(spark):
    sites = {"bad.co.nz": True, "good.co.nz": False, "bad.gov.ck": True, "good.gov.ck": False, "www.ck": True}
    rows = [(f"s{i}.{site}", bad) for site, bad in sites.items() for i in range(40)] + [(f"new.{site}", None) for site in sites]
    rows += [("", None), ("ck", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    share = {r.host: r.bad_share for r in hosts.host_reputation(outcomes).collect()}
    assert len(share) == len(rows) and share["new.bad.co.nz"] > 0.9 and share["new.good.co.nz"] < 0.1
    share = {r.host: r.bad_share for r in hosts.host_reputation(outcomes, ["nz", "co.nz", "*.ck", "!www.ck"]).collect()}
    assert len(share) == len(rows) and all((share[f"new.{site}"] > 0.5) == bad for site, bad in sites.items())
    parts = {r.host: (r.suffix, r.domain) for r in hosts._with_domains(outcomes.select("host"), ["*.ck", "!www.ck"]).collect()}
    assert parts["new.www.ck"] == ("ck", "www.ck") and parts["new.bad.gov.ck"] == ("gov.ck", "bad.gov.ck")


def test_passages_equal_those_found_window_by_window(spark):
    rng = random.Random(2)
    pool = [prose(f"part {i}", rng.randrange(20, 90)).split() for i in range(12)]
    texts = {i: [w for n in range(rng.randrange(1, 6)) for w in (rng.choice(pool) if n % 2 else prose(f"{i} {n}", 15).split())]
             for i in range(120)}
    texts[200] = texts[3]
    rows = [(i, " ".join(words), "s", 1, 1) for i, words in texts.items()]
    windows = {}
    for i, words in texts.items():
        for n in range(len(words) - 49):
            windows.setdefault(tuple(words[n:n + 50]), set()).add(i)
    want = {(i, n + k) for i, words in texts.items() for n in range(len(words) - 49)
            if len(windows[tuple(words[n:n + 50])]) > 1 for k in range(50)}
    frame = spark.createDataFrame([*rows, rows[5], rows[5]], DOCS)
    got = repeated_passages(frame.repartition(3)).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.start, r.end)} == want
    assert repeated_passages(frame.where("false")).count() == 0


def test_a_repeated_query_is_one_query(spark):
    vectors = quantised(spark.createDataFrame([(i, [float(i), 1.0]) for i in [0, 0, 0, *range(1, 30)]], "vec_id bigint, embedding array<float>"))
    got = top_inner_products(vectors, F.col("vec_id") == 0, 10).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(n, n) for n in range(1, 11)]


def test_stages_take_any_column_names_and_missing_ids(spark):
    """``grumble`` stands in for an insult."""
    leak, insult = prose("leak", 30), "you grumble there " * 3
    own = ["_rows", "_id", "_seed", "_key", "_source", "_slot0", "group", "__key"]
    rows = [(i, prose(i, 40), f"s{i % 2}") for i in range(30)] + [(None, leak, "s0"), (40, leak, None), (None, insult, "s1"), (None, None, None),
                                                                  (41, prose(3, 40), "s0"), (5, prose(5, 40), "s1"), (None, prose(77, 40), "s1")]
    docs = spark.createDataFrame([(*r, *[7] * len(own)) for r in rows], "doc_id bigint, text string, source string, " + ", ".join(
        f"{c} int" for c in own))
    texts = lambda df: Counter(r.text for r in df.collect())
    every = Counter(t for _, t, _ in rows)
    items = spark.createDataFrame([(1, leak)], "item_id bigint, text string")
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns and texts(clean) == every - Counter({leak: 2})
    training = spark.createDataFrame([(i, insult if i % 2 else prose(i, 9)) for i in range(1000, 1200)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000, 1200)] + [(1001, 0)], "doc_id bigint, toxic int")
    polite = toxicity.without_toxic(docs.unionByName(training, allowMissingColumns=True), labels)
    assert polite.columns == docs.columns and texts(polite)[insult] == 0 and polite.where("doc_id IS NULL").count() == 3
    once = one_per_group(docs)
    assert once.columns == docs.columns and texts(once) == every - Counter({leak: 0, prose(3, 40): 1, prose(5, 40): 1})
    sharded = assign_shards(docs, 2000)
    assert sharded.columns == [*docs.columns, "shard", "shard_bytes", "n_bytes"] and {r["_key"] for r in sharded.collect()} == {7}
    assert {r["_seed"] for r in with_copies(docs).collect()} == {7}
