"""Rank documents for a set of search items by BM25-like scores, exactly.

The items form a tree of groups with alike terms, and so do the documents that
a task holds.  A node keeps the largest weight that any member has for each
term, so the product of an item node and a document node is a bound on all
their pairs.  A pair of nodes is left out whole when its bound is below the
weakest k-th score of the node's items; only what remains is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritab.llm.texts import WORD_BYTES, slices, split_words
from veritab.session import fresh_path

#: Documents in the smallest group, items in the smallest group, and groups in a larger one.
DOCS, ITEMS, GROUPS = 32, 8, 8
#: A task holds about this many document weights (4 bytes each) at once.
WEIGHTS = 16_000_000
#: One document in so many is searched first, to know scores that the best ones reach.
FIRST_LOOK = 64
TERMS = "doc_id long, n long, terms array<int>, counts array<int>"
TERMS_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
HITS = "item int, doc_id long, score long"
HITS_ARROW = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _term_counter(vocabulary: Broadcast):
    """Counts all terms of each document, and each term of the vocabulary in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.string())
        for batch in batches:
            start = 0
            for texts in slices(batch.column(1)):
                words, n = split_words(texts, WORD_BYTES)
                places = pc.index_in(words, value_set=known)
                held = places.is_valid().to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(texts)), n)[held]
                pairs, counts = np.unique(owner * len(known) + places.drop_null().to_numpy(), return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
                terms = (pairs % max(1, len(known))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), pa.array(terms)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))], schema=TERMS_ARROW)
                start += len(texts)

    return count


def _axes(terms: list[np.ndarray], weights: np.ndarray, count: int = 8) -> np.ndarray:
    """Directions in which the items differ most, by repeated multiplication with the items' terms."""
    flat, sizes = np.concatenate(terms), np.array([len(t) for t in terms])
    axes = np.random.default_rng(0).standard_normal((len(weights), count))
    for _ in range(8):
        places = _projected(flat, weights[flat], sizes, axes)
        axes = np.zeros_like(axes)
        np.add.at(axes, flat, weights[flat, None] * np.repeat(places, sizes, axis=0))
        axes = np.linalg.qr(axes)[0]
    return axes


def _projected(terms: np.ndarray, values: np.ndarray, sizes: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Where items or documents lie on the axes, whatever their length."""
    places = np.zeros((len(sizes), axes.shape[1]))
    np.add.at(places, np.repeat(np.arange(len(sizes)), sizes), values[:, None] * axes[terms])
    return places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-300)


def _near_order(places: np.ndarray, size: int) -> np.ndarray:
    """An order in which each ``size`` neighbours lie close together: halved again and again along the widest axis."""
    order, open_ = np.arange(len(places)), [(0, len(places))]
    while open_:
        start, end = open_.pop()
        if end - start > size:
            some = order[start:end]
            axis = np.ptp(places[some], axis=0).argmax()
            middle = -(-(end - start) // size) // 2 * size
            order[start:end] = some[np.argpartition(places[some, axis], middle)]
            open_ += [(start, start + middle), (start + middle, end)]
    return order


class ItemNode:
    """A group of items: the terms that any of them has, its items and its smaller groups."""

    def __init__(self, items: np.ndarray, terms: list[np.ndarray]):
        self.items = items
        self.terms = np.unique(np.concatenate([terms[i] for i in items]))
        self.parts = []
        if len(items) > ITEMS:
            width = ITEMS
            while width * GROUPS < len(items):
                width *= GROUPS
            self.parts = [ItemNode(items[a:a + width], terms) for a in range(0, len(items), width)]
        else:
            self.holds = np.stack([np.isin(self.terms, terms[i]) for i in items], axis=1)


class Search:
    """The best ``k`` documents seen so far for each item, by score and then smaller id."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, average: tuple[int, int], least: np.ndarray, k: int):
        self.weights, self.average, self.k = weights, average, k
        self.least, self.compared = least.copy(), 0  # pairs of an item and a document that were scored
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in terms]
        # Beyond 2^53, sums of doubles would not be exact.
        largest = max((int(weights[t].sum()) for t in terms), default=0) * 1_000_000
        self.kind = np.float64 if largest < 1 << 53 else np.int64
        some, self.root = [i for i, t in enumerate(terms) if len(t)], None
        if some:
            held = [terms[i] for i in some]
            self.axes = _axes(held, weights)
            flat = np.concatenate(held)
            places = _projected(flat, weights[flat], np.array([len(t) for t in held]), self.axes)
            self.root = ItemNode(np.array(some)[_near_order(places, ITEMS)], terms)

    def add(self, ids: np.ndarray, n: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> None:
        """Search a group of documents; ``terms`` and ``counts`` lie one document after another."""
        if not self.root:
            return
        documents, total = self.average
        length = 10 + 90 * n * documents // total
        owner = np.repeat(np.arange(len(ids)), sizes)
        value = 1_000_000_000 * counts // (1000 * counts + 8 * length[owner])
        order = _near_order(_projected(terms, value * self.weights[terms], sizes, self.axes), DOCS)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids = ids[order]
        # A weight is at most a million, which four bytes hold exactly.
        self.values = np.zeros((-(-len(ids) // DOCS) * DOCS, len(self.weights)), np.float32)
        self.values[place[owner], terms] = value
        self.levels = [self.values.reshape(-1, DOCS, len(self.weights)).max(axis=1)]
        while len(self.levels[-1]) > GROUPS:
            starts = np.arange(0, len(self.levels[-1]), GROUPS)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts, axis=0))
        self._visit(self.root, len(self.levels) - 1, np.arange(len(self.levels[-1])))

    def _visit(self, node: ItemNode, level: int, groups: np.ndarray) -> None:
        """Descend both trees where a group of documents may hold a hit for one of the node's items."""
        if not level and not node.parts:
            self._score(node, groups)
            return
        bound = self.levels[level][np.ix_(groups, node.terms)].astype(self.kind) @ self.weights[node.terms].astype(self.kind)
        groups = groups[bound >= self.least[node.items].min()]
        if not len(groups):
            return
        if level:
            smaller = (groups[:, None] * GROUPS + np.arange(GROUPS)).ravel()
            groups, level = smaller[smaller < len(self.levels[level - 1])], level - 1
        for part in node.parts or [node]:
            self._visit(part, level, groups)

    def _score(self, node: ItemNode, groups: np.ndarray) -> None:
        """Score the groups' documents, the most promising groups first, as what they hold may rule out others."""
        weights = (node.holds * self.weights[node.terms][:, None]).astype(self.kind)
        bounds = self.levels[0][np.ix_(groups, node.terms)].astype(self.kind) @ weights
        order = np.argsort(-(bounds - self.least[node.items]).max(axis=1))
        groups, bounds, width = groups[order], bounds[order], GROUPS
        while True:
            open_ = (bounds >= self.least[node.items]).any(axis=1)
            groups, bounds = groups[open_], bounds[open_]
            if not len(groups):
                return
            rows = (groups[:width, None] * DOCS + np.arange(DOCS)).ravel()
            rows = rows[rows < len(self.ids)]
            self.compared += len(rows) * len(node.items)
            scores = (self.values[np.ix_(rows, node.terms)].astype(self.kind) @ weights).astype(np.int64)
            for item, found in zip(node.items, scores.T):
                hits = np.flatnonzero(found >= self.least[item])
                if len(hits):
                    self._keep(item, found[hits], self.ids[rows[hits]])
            groups, bounds, width = groups[width:], bounds[width:], 2 * width

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.best[item][0], scores]), np.concatenate([self.best[item][1], ids])
        top = np.lexsort((ids, -scores))[:self.k]
        self.best[item] = scores[top], ids[top]
        if len(top) == self.k:
            self.least[item] = max(self.least[item], scores[top[-1]])


def _searcher(prepared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*prepared.value)
        step = max(DOCS, WEIGHTS // max(1, len(found.weights)))
        for batch in batches:
            for start in range(0, len(batch), step):
                ids, n, terms, counts = batch.slice(start, step).columns
                found.add(ids.to_numpy(), n.to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64),
                          pc.list_value_length(terms).to_numpy())
        for item, (score, ids) in enumerate(found.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int32)), pa.array(ids), pa.array(score)], schema=HITS_ARROW)

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, items: list[tuple], k: int) -> tuple[DataFrame, list]:
    """The best documents of one block of items, by item number, and the items' ids."""
    spark = docs.sparkSession
    words, n = split_words(pa.array([text for _, text in items], pa.string()), WORD_BYTES)
    coded = words.dictionary_encode()
    per_row = np.split(coded.indices.to_numpy(), np.cumsum(n)[:-1])
    names = list(dict.fromkeys(name for name, _ in items))
    at = {name: i for i, name in enumerate(names)}
    terms = [np.empty(0, np.int32)] * len(names)
    for (name, _), held in zip(items, per_row):
        terms[at[name]] = np.union1d(terms[at[name]], held).astype(np.int32)

    path = fresh_path(spark, "terms")
    vocabulary = spark.sparkContext.broadcast(coded.dictionary.to_pylist())
    docs.mapInArrow(_term_counter(vocabulary), TERMS).where("n > 0").write.parquet(path)
    counted = spark.read.schema(TERMS).parquet(path)
    documents, total = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary.value), np.int64)
    for term, number in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def hits(part: DataFrame, least: np.ndarray) -> DataFrame:
        prepared = spark.sparkContext.broadcast((terms, weights, (documents, total or 1), least, k))
        return _best(part.mapInArrow(_searcher(prepared), HITS), k)

    # The k-th best score of some documents is one that the k best of all reach.
    least = np.ones(len(names), np.int64)
    some = hits(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), least)
    for item, score in some.where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    return hits(counted, least), names


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text_column: str = "text",
                     item_id: str = "item_id", item_text: str = "text", block_bytes: int = 500_000) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's ``k`` best documents, best first, ties by smaller ``doc_id``.

    Terms are runs of letters and digits, A-Z lower-cased.  With ``N`` documents
    that hold ``L`` terms in all, ``df`` documents holding a term, and ``tf``
    occurrences in a document of ``n`` terms, an item's score sums over its distinct terms

        floor(1000 ln((2N+2) / (2df+1))) * (10^9 tf // (1000 tf + 8 (10 + 90nN // L)))

    in whole numbers.  Documents with score 0 are no hits.  Null texts have no
    terms; items and documents without an id are left out, rows with the same
    item id are one item, and a repeated document row is ranked each time.
    ``doc_id`` must be a whole number.

    Only items travel to tasks, ``block_bytes`` of text at a time.  Every block
    reads the documents once; their counts of the block's terms are stored, as
    the weights need counts over all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id IS NOT NULL")
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropna().distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        held = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        if held:
            hits, names = _ranked(docs, held, k)
            named = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {kind}")
            result = result.unionByName(hits.join(named, "item").select("item_id", "rank", "doc_id", "score"))
    return result
