"""Recall of the neighbour search against brute force."""

import os

import numpy as np

from veritab.llm import neighbours


def test_recall_across_groups(spark):
    x = np.random.default_rng(6).standard_normal((8000, 24))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, lambda i: i % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(len(near)), np.arange(0, len(x), 50)] = -2
    best = np.argsort(-near, axis=1)[:, :5]
    assert np.mean([len(found[50 * i] & set(row.tolist())) / 5 for i, row in enumerate(best)]) >= 0.9


def test_shorter_vectors_count_as_filled_with_zeros(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0]), (2, [1.0, 1.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, lambda i: i == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2] and found[0].score == 1


def _bytes_below(folders):
    return sum(os.path.getsize(os.path.join(at, name)) for folder in folders for at, _, names in os.walk(folder) for name in names)


def test_disk_stays_near_the_size_of_the_vectors(spark):
    x = np.random.default_rng(7).standard_normal((6000, 64)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    # What shuffles and checkpoints write.
    folders = [spark.conf.get("spark.checkpoint.dir"), *[d.getPath() for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]]
    before = _bytes_below(folders)
    assert neighbours.nearest_neighbours(rows, lambda i: i % 50 == 0).count() == 600
    assert _bytes_below(folders) - before < 6 * x.nbytes


def test_near_copies_are_found_in_other_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1000)
    rng = np.random.default_rng(8)
    x = rng.standard_normal((4000, 16))
    x[::10] = x[0] + rng.standard_normal((400, 16)) * 0.01  # a crowd of its own, spread over all shards
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, lambda i: i % 25 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[::25] @ unit.T
    near[np.arange(len(near)), np.arange(0, len(x), 25)] = -2
    best = np.argsort(-near, axis=1)[:, :5]
    assert np.mean([len(found[25 * i] & set(row.tolist())) / 5 for i, row in enumerate(best)]) >= 0.9
