"""Near duplicates against similarities counted in plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa

from veritab.llm import near_duplicates


def similarity(a: str, b: str) -> float:
    one, two = (Counter(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b))
    return (one & two).total() / (one | two).total()


def test_pairs_just_above_the_limit_join_and_just_below_stay_apart(spark):
    rng = np.random.default_rng(11)
    texts, want = {}, {}
    for pair in range(120):
        words = [f"p{pair}x{x}" for x in rng.integers(0, 10 ** 6, 404)]
        other = list(words)
        for k in range(9 if pair % 2 else 8):  # 0.798 and 0.818
            other[20 + 40 * k] = f"new{k}"
        a, b = " ".join(words), " ".join(other)
        texts |= {2 * pair: a, 2 * pair + 1: b}
        want |= {2 * pair: 2 * pair, 2 * pair + 1: 2 * pair + (similarity(a, b) < 0.8)}
    assert {k % 4 for k, v in want.items() if k != v} == {1}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == want


def test_members_of_a_band_far_from_its_first_find_each_other(spark):
    """A chain of texts, each near the next only, becomes one class."""
    words = [f"w{x}" for x in np.random.default_rng(4).integers(0, 10 ** 6, 404)]
    rows = []
    for step in range(12):
        rows.append((step, " ".join(words)))
        for k in range(6):
            words[(67 * k + 5 * step) % 400] = f"s{step}k{k}"
    texts = dict(rows)
    assert all(similarity(texts[i], texts[i + 1]) >= 0.8 for i in range(11)) and similarity(texts[0], texts[3]) < 0.8
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}


def test_a_table_without_rows_has_no_classes(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_many_similar_texts_are_joined_by_few_links():
    """Made-up texts, each alike to many others: links grow with the texts, not with their pairs."""
    rng = np.random.default_rng(6)
    base = [f"w{x}" for x in rng.integers(0, 10 ** 6, 300)]
    texts = []
    for i in range(60):
        words = list(base)
        for at in rng.choice(60, 2 + i % 4, replace=False) * 5:
            words[at] = f"n{i}x{at}"
        texts.append(" ".join(words))
    signature = near_duplicates._sketched(pa.array(range(60)), pa.array(texts))["signature"]
    rows = {"asks": [True] * 60 + [False] * 60, "id": [*range(60)] * 2, "component": [*range(60)] * 2,
            "signature": signature.to_pylist() * 2, "text": texts * 2}
    links = near_duplicates._joining_links(pa.table(rows)).to_pylist()
    assert all(similarity(texts[x["a"]], texts[x["b"]]) >= 0.8 for x in links)

    def classes(pairs):
        name = list(range(60))
        for a, b in pairs:
            name = [name[a] if x == name[b] else x for x in name]
        return [name.index(x) for x in name]

    want = classes((i, j) for i in range(60) for j in range(i) if similarity(texts[i], texts[j]) >= 0.8)
    assert classes((x["a"], x["b"]) for x in links) == want
    assert len(links) == 60 - len(set(want)) > 20


def test_similarity_is_estimated_once_for_each_pair(spark):
    """A second estimate, for the filter, would cost every task another Python worker."""
    same, other = bytearray(512), bytearray(b"x" * 512)
    pairs = spark.createDataFrame([(2, 1, same, same), (3, 1, same, other)], "id long, hub long, signature binary, hub_signature binary")
    likely = near_duplicates._likely(pairs)
    assert likely._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in likely.collect()] == [(2, 1, 1.0)]
