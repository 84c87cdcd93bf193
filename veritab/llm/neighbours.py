"""Approximate nearest neighbours by cosine: NN-descent builds graphs, greedy search walks them.

The vectors are dealt at random into shards of bounded size, so a vector
crosses the network once, whatever the number of its links.  In each shard a
graph starts from groups of vectors on the same side of random planes; then the
neighbours of each vector, which often are neighbours of one another, meet, and
each keeps its best links.  Every query walks every shard's graph: it starts in
the groups that it falls into itself, visits the neighbours of its nearest
vectors so far, and stops when no nearer one turns up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors of a shard, about; each shard has a graph of its own.
SHARD = 25_000
#: Links a vector keeps, and links from others that it also meets.
LINKS, BACK_LINKS = 20, 20
#: Vectors of a starting group, how many groupings there are, and rounds of meetings after them.
GROUP, GROUPINGS, ROUNDS = 500, 4, 2
#: How many of the nearest vectors of a shard a search remembers, its rounds at most, and queries that walk together.
POOL, STEPS, TOGETHER = 400, 12, 64
#: Places of each group where a walk starts.
STARTS = 5


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0)] + [c.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                                           for c in getattr(vectors, "chunks", [vectors])]).reshape(len(vectors), -1)


def _digests(vectors: pa.Array) -> pa.Array:
    """128 bits that equal vectors share; minus zero equals zero."""
    return pa.array([blake2b(v.tobytes(), digest_size=16).digest() for v in _matrix(vectors) + 0.0], pa.binary())


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _best_links(pairs: list[tuple], size: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` nearest distinct ``v`` of every ``u`` in ``(u, v, near)``, and how near; -1 and -9 fill short rows."""
    u, v, near = (np.concatenate(c) for c in zip(*pairs))
    first = np.unique(u * size + v, return_index=True)[1]
    u, v, near = u[first], v[first], near[first]
    order = np.lexsort((-near, u))
    u, v, near = u[order], v[order], near[order]
    place = np.arange(len(u)) - np.searchsorted(u, u)
    kept = place < keep
    links, nearness = np.full((size, keep), -1), np.full((size, keep), -9, np.float32)
    links[u[kept], place[kept]], nearness[u[kept], place[kept]] = v[kept], near[kept]
    return links, nearness


def _pairs(links: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    u, at = np.nonzero(links >= 0)
    return u, links[u, at], near[u, at]


def _meet(x: np.ndarray, members: np.ndarray, worst: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """New links between the members of each row (-1: nobody), where they beat the weakest link of one."""
    for at in range(0, len(members), 1000):
        some = members[at:at + 1000]
        y = x[some]
        near = y @ y.transpose(0, 2, 1)
        row, i, j = np.nonzero(near > worst[some][:, :, None])
        u, v = some[row, i], some[row, j]
        real = (u >= 0) & (v >= 0) & (u != v)
        u, v, near = u[real], v[real], near[row[real], i[real], j[real]]
        first = np.unique(u * len(x) + v, return_index=True)[1]
        yield u[first], v[first], near[first]


def _groups(x: np.ndarray, asked: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors on the same side of random planes, at most GROUP in a group, and the queries that fall among them."""
    rng, groups = np.random.default_rng(seed), [(np.arange(len(x)), np.arange(len(asked)))]
    while groups:
        group, queries = groups.pop()
        if len(group) <= GROUP:
            yield group, queries
            continue
        plane, middle = rng.standard_normal(x.shape[1]).astype(np.float32), len(group) // 2
        side = x[group] @ plane
        order = np.argpartition(side, middle)
        above = asked[queries] @ plane >= side[order[middle]]
        groups += [(group[order[:middle]], queries[~above]), (group[order[middle:]], queries[above])]


def _nearest(near: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` largest numbers of each row, in no order."""
    return np.argpartition(-near, keep - 1, axis=1)[:, :keep]


def neighbour_graph(x: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to go from each unit vector, and where the walks of the queries ``asked`` start.

    From a vector roads lead to about its LINKS nearest ones and to BACK_LINKS
    that link to it; -1 fills short rows.
    """
    size, groupings = len(x), GROUPINGS if len(x) > GROUP else 1
    links, near = np.full((size, LINKS), -1), np.full((size, LINKS), -9, np.float32)
    start = np.full((len(asked), groupings * STARTS), -1)
    for seed in range(groupings):
        found = [_pairs(links, near)]
        for group, queries in _groups(x, asked, seed):
            inside = x[group] @ x[group].T
            np.fill_diagonal(inside, -9)
            keep, first = min(LINKS, len(group) - 1), min(STARTS, len(group))
            if keep:
                top = _nearest(inside, keep)
                found.append((np.repeat(group, keep), group[top].ravel(), np.take_along_axis(inside, top, 1).ravel()))
            start[queries, seed * STARTS:seed * STARTS + first] = group[_nearest(asked[queries] @ x[group].T, first)]
        links, near = _best_links(found, size, LINKS)
    for _ in range(ROUNDS if size > GROUP else 0):
        links, near = _best_links([_pairs(links, near), *_meet(x, _roads(links, near), near[:, -1])], size, LINKS)
    return _roads(links, near), start


def _roads(links: np.ndarray, near: np.ndarray) -> np.ndarray:
    u, v, n = _pairs(links, near)
    return np.hstack([links, _best_links([(v, u, n)], len(links), BACK_LINKS)[0]])


def greedy_search(x: np.ndarray, roads: np.ndarray, asked: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest rows of ``x`` that a walk along ``roads`` finds for each row of ``asked``, and how near.

    Walks begin at the rows ``start``, a list for each query.  Each round visits
    the nearest quarter of what a query remembers.  -9 marks empty places.
    """
    size, many = len(x), len(asked)
    keep = min(POOL, size)
    ahead = max(keep // 4, 1)
    seen, reached = np.zeros((many, size + 1), bool), np.zeros((many, size + 1), bool)
    seen[:, -1] = True  # where missing links lead
    reached[np.arange(many)[:, None], start] = True
    pool, near, fresh = np.zeros((many, keep), np.int64), np.full((many, keep), -9, np.float32), np.zeros((many, keep), bool)
    for _ in range(STEPS):
        reached &= ~seen
        seen |= reached
        query, found = np.nonzero(reached)
        if not len(query):
            break
        counts = np.bincount(query, minlength=many)
        new, new_near = np.zeros((many, counts.max()), np.int64), np.full((many, counts.max()), -9, np.float32)
        for q, own in enumerate(np.split(found, np.cumsum(counts)[:-1])):
            new[q, :len(own)], new_near[q, :len(own)] = own, x[own] @ asked[q]
        pool, near, fresh = np.hstack([pool, new]), np.hstack([near, new_near]), np.hstack([fresh, new_near > -9])
        best = _nearest(near, keep)
        pool, near, fresh = (np.take_along_axis(c, best, 1) for c in (pool, near, fresh))
        next_ones = _nearest(np.where(fresh, near, -9), ahead)
        q, at = np.nonzero(np.take_along_axis(fresh, next_ones, 1))
        at = next_ones[q, at]
        fresh[q, at] = False
        reached[:] = False
        reached[q[:, None], roads[pool[q, at]]] = True
    return pool, near


def _cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))


def _walked(shard: pa.Table, k: int) -> pa.Table:
    """``query, id, score``: the ``k`` nearest vectors of a shard for each of its queries, with exact scores."""
    ids, asked, vectors = shard["id"].to_numpy(), shard["asked"].to_numpy(), _matrix(shard["vector"])
    queries, nodes = (np.flatnonzero(c)[np.unique(ids[c], return_index=True)[1]] for c in (asked, ~asked))
    out = [(ids[:0], ids[:0], np.zeros(0))]
    if len(queries) and len(nodes):
        x, wanted = _units(vectors[nodes]), _units(vectors[queries])
        roads, start = neighbour_graph(x, wanted)
        few = min(4 * k, POOL, len(x))
        for at in range(0, len(queries), TOGETHER):
            pool, near = greedy_search(x, roads, wanted[at:at + TOGETHER], start[at:at + TOGETHER])
            best = _nearest(near, few)
            q, place = np.nonzero(np.take_along_axis(near, best, 1) > -9)
            query, found = queries[at + q], nodes[pool[q, best[q, place]]]
            score = _cosines(vectors[found], vectors[query])
            order = np.lexsort((ids[found], -score, q))
            kept = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
            out.append((ids[query[kept]], ids[found[kept]], score[kept]))
    return pa.table(dict(zip(("query", "id", "score"), (np.concatenate(c) for c in zip(*out)))))


def _top(rows: DataFrame, key: str, keep: int, *order) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("place") <= keep).drop("place")


def nearest_neighbours(vectors: DataFrame, queries, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each row that ``queries`` selects.

    ``queries`` is a condition on the id.  Nearness is the cosine of the
    original vectors in double precision; ties go to the smaller id, and with
    fewer candidates than ``k`` all are returned.  Vectors that are null,
    empty, zero or hold a null or non-finite number take no part; shorter ones
    are filled up with zeros.

    Equal vectors are one node of a graph, whatever their number; a node
    passes on its ``k + 1`` smallest ids, which is all that a result can show.
    """
    number = "float" if vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType()) else "double"
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(f"array<{number}>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast(number), F.lit(longest) - F.size("vector"))))
    digests = usable.select("id", F.arrow_udf(_digests, "binary")("vector").alias("same"))
    named = digests.join(digests.groupBy("same").agg(F.min("id").alias("node")), "same").select("id", "node").distinct().checkpoint()
    asking = named.where(queries(F.col("id"))).withColumnRenamed("id", "query_id")

    nodes = usable.join(named.where("id != node").select("id"), "id", "left_anti")
    asked = usable.join(asking.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    shards = -(-named.where("id = node").count() // SHARD) or 1
    dealt = nodes.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "*", F.lit(False).alias("asked")).union(
        asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))), "*", F.lit(True)))
    # More partitions than shards, so that few tasks get two of them.
    found = dealt.repartition(4 * shards, "shard").groupBy("shard").applyInArrow(lambda x: _walked(x, k + 1), "query long, id long, score double")

    near = _top(found, "query", k + 1, F.desc("score"), "id").withColumnRenamed("id", "node")
    shown = _top(named, "node", k + 1, "id")
    rows = _top(near.join(shown, "node").select("query", F.col("id").alias("vec_id"), "score"), "query", k + 1, F.desc("score"), "vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asking.join(rows, F.col("node") == F.col("query")).where("vec_id != query_id").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
