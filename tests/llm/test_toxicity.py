"""The toxicity model on labelled texts made up for the test."""

import numpy as np

from veritab.llm import toxicity


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(2)
    common = [f"c{i}" for i in range(200)]

    def text(toxic: bool) -> str:
        words = [str(x) for x in rng.choice(common, 60)]
        for at in rng.integers(0, 60, 6 if toxic else 0):
            words[at] = f"slur{at % 5}"
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 900] + [(None, 1), (7000, 1), (1, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert np.mean([(scored[i] >= 0.3) == y for i, _, y in rows if i >= 900]) > 0.98
    assert all(0 <= scored[i] < 0.5 for i in (5000, 5001))


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(docs, model).first().toxicity < 0.01
