"""Ranked search against scores of all pairs in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from veritab.llm import jobs, lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item in sorted({i for i, _ in items}):
        wanted = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in wanted.items()), doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0])[:k], 1)]
    return rows


def test_ranks_equal_plain_scores(spark, tiny):
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, jobs.ranked_documents(spark, tiny).collect())) == plain_ranks(docs, items)


@pytest.mark.parametrize("block_bytes, look", [(500_000, 64), (300, 2)])
def test_odd_rows(spark, monkeypatch, block_bytes, look):
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", look)
    docs = [(i, " ".join(f"w{(i * j) % 37}" for j in range(1, i % 23))) for i in range(400)]
    docs += [(1000, None), (1001, " .,"), (1002, "naïve 梦 naïve"), (1003, "W1 " * 9000), (1004, "w1"), (1005, "w1"), (1006, "w1")]
    items = [(f"q{i}", f"w{i} w{i + 1}, W{i} w{i * 2}") for i in range(40)] + [("no", None), ("none", "?"), ("new", "unheard"), ("é", "Naïve 梦"), ("q1", "w1"), ("q1", "w5"), (None, "w1")]
    found = lexical_search.ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs, [i for i in items if i[0]]))


def test_parts_of_any_size_give_the_same_best():
    random = np.random.default_rng(5)
    # Each item and document keeps to one of ten subjects.
    items = [np.unique(random.integers(0, 30, 6) * 10 + i % 10).astype(np.int32) for i in range(90)]
    weights = random.integers(0, 9000, 300)
    docs = [np.unique(random.zipf(1.3, 12) % 30 * 10 + i % 10) for i in range(3000)]

    def best(step, least=np.ones(90, np.int64)):
        search = lexical_search.Search(items, weights, (3000, 30_000), least, 3)
        for a in range(0, 3000, step):
            part = docs[a:a + step]
            sizes = np.array([len(d) for d in part])
            search.add(np.arange(a, a + len(part)), sizes, np.concatenate(part), np.ones(sizes.sum(), np.int64), sizes)
        return [list(zip(*map(np.ndarray.tolist, b))) for b in search.best], search.compared

    whole, _ = best(3000)
    assert whole == best(7)[0] == best(500)[0]
    # Once good scores are known, most pairs of an item and a document are left out.
    again, compared = best(3000, np.array([found[-1][0] for found in whole]))
    assert whole == again and compared < 0.5 * 90 * 3000
    length = [10 + 90 * len(d) * 3000 // 30_000 for d in docs]
    for item, found in zip(items, whole):
        scores = [(-sum(int(weights[t]) * (10**9 // (1000 + 8 * m)) for t in np.intersect1d(d, item)), i) for i, (d, m) in enumerate(zip(docs, length))]
        assert [(s, i) for s, i in found] == [(-s, i) for s, i in sorted(x for x in scores if x[0])[:3]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert lexical_search.ranked_documents(docs, items).count() == 0
    assert lexical_search.ranked_documents(items.selectExpr("1L AS doc_id", "text"), items.limit(0)).count() == 0
