"""Stages of the corpus pipeline on a few rows made up for the test."""

import corpus_pipeline


def test_repeated_rows_leave_one(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, ""), (4, "other words"), (4, "other words"), (5, None)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_benchmark_passages_go_and_secrets_are_hidden(spark, tmp_path):
    passage = " ".join(f"b{i}" for i in range(12))
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    secret = "password=abcdef123456ABC"  # made up for this test
    docs = spark.createDataFrame([(1, f"so {passage} x", 1), (2, f"see {secret} now", 1), (3, None, None)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    clean = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, kept, "").collect()}
    assert set(clean) == {2, 3} and clean[2].n_chars == len(clean[2].text)
    assert "abcdef" not in clean[2].text and clean[2].text.endswith(" now")
