"""Group near-duplicate documents by DartMinHash signatures and banded joins.

A document is a weighted set: its runs of five words, each as often as it
occurs.  Hashed darts fall on every unit of an element's weight in order of
rank; each coordinate of the signature keeps the earliest dart that names it.
Two documents agree on a coordinate with a probability equal to their weighted
Jaccard similarity.  Bands of coordinates bring likely pairs together, and all
coordinates estimate how similar they are.  Where the estimate is too close to
the limit to decide, the texts themselves do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritab.llm.components import connected_components
from veritab.llm.texts import WORD_BYTES, ragged, slices, split_words, sums_by_run
from veritab.session import fresh_path

SHINGLE = 5
COORDINATES = 512
BANDS, ROWS = 32, 8
#: Members of a band that are compared with one another at a time, and the words that they may have.
ASKERS, MEMBERS, WORDS = 500, 5000, 500_000
#: Documents at least this similar are near duplicates.
LEAST = 0.8
#: An estimate below or from these (4.5 standard errors off the limit) settles a pair; between them the texts are compared.
UNLIKE, ALIKE = 0.72, 0.88
ODD = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(2 ** 64 - 1)
#: Ranks at which one stretch of darts ends and the next begins.
STRETCHES = np.concatenate([[0.0], 2.0 ** -7 * 1.5 ** np.arange(48)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, from running sums over the column's bytes."""
    words = pa.concat_arrays([words.cast(pa.binary())])
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[:ends[-1]].astype(np.uint64) + np.uint64(1) if len(words) else np.zeros(0, np.uint64)
    power = np.cumprod(np.append(np.uint64(1), np.full(len(raw), ODD)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(raw), np.uint64(pow(int(ODD), -1, 1 << 64)))))
    sums = np.append(np.uint64(0), np.cumsum(raw * power[:-1], dtype=np.uint64))
    return mixed((sums[ends[1:]] - sums[ends[:-1]]) * inverse[ends[:-1]])


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each unit of weight as a hash with its document, then a content hash and word count of each document."""
    words, counts = split_words(texts, WORD_BYTES)
    coded = words.dictionary_encode()
    word = word_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)
    starts = np.cumsum(counts) - counts
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    at, doc = ragged(starts, runs), np.repeat(np.arange(len(counts)), runs)
    end, element = (starts + counts)[doc], np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):  # a text of fewer words is one run
        element = mixed(element + ODD) + np.where(at + k < end, word[np.minimum(at + k, max(len(word) - 1, 0))], np.uint64(0))
    key = mixed(element ^ mixed(doc.astype(np.uint64) + ODD))
    order = np.argsort(key)
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(order)]
    place = np.arange(len(order))
    copy = place - np.maximum.accumulate(np.where(new, place, 0))  # 0 for the first of equal runs, then 1, 2, ...
    unit = mixed(element[order] + copy.astype(np.uint64) * ODD)
    position = np.arange(len(word)) - np.repeat(starts, counts)
    sums = np.append(np.uint64(0), np.cumsum(mixed(word + mixed(position.astype(np.uint64))), dtype=np.uint64))
    return unit, doc[order], sums[starts + counts] - sums[starts], counts


def _poisson(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... events."""
    n = np.arange(int(mean + 12 * np.sqrt(mean) + 12))
    return np.cumsum(np.exp(n * np.log(mean) - mean - np.append(0, np.cumsum(np.log(np.maximum(n[1:], 1))))))


def signatures(unit: np.ndarray, doc: np.ndarray, documents: int) -> np.ndarray:
    """The signature of each document (row): a 32-bit name of the earliest dart of each coordinate."""
    best = np.full(documents * COORDINATES, EMPTY, np.uint64)
    for stretch, (low, high) in enumerate(zip(STRETCHES[:-1], STRETCHES[1:])):
        # Darts fall in order of rank: once every coordinate has one, later stretches change nothing.
        if not len(unit):
            break
        seed = mixed(unit + np.uint64((stretch + 1) * int(ODD) % 2 ** 64))
        n = np.searchsorted(_poisson(high - low), (seed >> np.uint64(11)) * 2.0 ** -53)
        dart = mixed(np.repeat(seed, n) + ragged(np.ones(len(n), np.int64), n).astype(np.uint64) * ODD)
        rank = (low + (high - low) * (dart >> np.uint64(40)) * 2.0 ** -24).astype(np.float32)
        value = (rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mixed(dart) >> np.uint64(32))
        np.minimum.at(best, np.repeat(doc, n) * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64), value)
        open_ = (best.reshape(documents, COORDINATES) == EMPTY).any(axis=1)[doc]
        unit, doc = unit[open_], doc[open_]
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(documents, COORDINATES)


def _sketched(batch_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    unit, doc, content, counts = _elements(texts)
    signature = signatures(unit, doc, len(texts))
    rows = signature[:, :BANDS * ROWS].reshape(len(texts), BANDS, ROWS).astype(np.uint64)
    band = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        band = mixed(band * ODD + rows[:, :, k])
    some = counts > 0
    small = (signature & 0xFF).astype(np.uint8)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(band.view(np.int64).ravel()))
    return pa.record_batch(
        [batch_ids, pa.array(content.view(np.int64)), pa.array(counts), lists,
         pa.array([row.tobytes() for row in small], pa.binary())], ["id", "content", "n_words", "bands", "signature"],
    ).filter(pa.array(some))


def _joining_links(group: pa.Table) -> pa.Table:
    """Links of near duplicates that join the askers' components with those of other members, each two of them once.

    Two that links have joined are one component from then on, so there are
    fewer links than rows, however many pairs are alike.
    """
    ids, part, asks = group["id"].to_numpy(), group["component"].to_numpy().copy(), group["asks"].to_numpy()
    signature = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    members = np.flatnonzero(~asks)
    quarter, links, unclear = signature[members, :128], [], []

    def join(one: int, others: np.ndarray) -> None:
        for apart, at in zip(*np.unique(part[others], return_index=True)):
            if apart != part[one]:
                links.append((ids[one], ids[others[at]]))
                part[part == apart] = part[one]

    for one in np.flatnonzero(asks):
        # A quarter of the coordinates rules out all but the similar ones.
        near = members[(np.count_nonzero(quarter == signature[one, :128], axis=1) >= 77) & (part[members] != part[one])]
        alike = _similarity(np.count_nonzero(signature[near] == signature[one], axis=1))
        join(one, near[alike >= ALIKE])
        unclear.append((one, near[(alike >= UNLIKE) & (alike < ALIKE)]))
    unclear = [(one, near) for one, near in unclear if (part[near] != part[one]).any()]
    if unclear:
        similarity = _counted(group["text"].combine_chunks(), np.unique(np.concatenate([np.append(near, one) for one, near in unclear])))
        for one, near in unclear:
            near = near[part[near] != part[one]]
            join(one, near[similarity(one, near) >= LEAST])
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _counted(texts: pa.Array, rows: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that counts how similar one of these rows' texts is to some others."""
    at, units, docs = 0, [], []
    for some in slices(texts.take(pa.array(rows)), 1 << 20):
        unit, doc, _, _ = _elements(some)
        order = np.argsort(doc, kind="stable")
        units.append(unit[order])
        docs.append(rows[at + doc[order]])
        at += len(some)
    code = np.unique(np.concatenate(units), return_inverse=True)[1]
    sizes = np.bincount(np.concatenate(docs), minlength=len(texts))
    begins, own = np.cumsum(sizes) - sizes, np.zeros(len(code), bool)

    def similarity(one: int, others: np.ndarray) -> np.ndarray:
        mine = code[begins[one]:begins[one] + sizes[one]]
        own[mine] = True
        both = sums_by_run(own[code[ragged(begins[others], sizes[others])]], sizes[others])
        own[mine] = False
        return both / (sizes[one] + sizes[others] - both)
    return similarity


def _similarity(alike):
    """From equal coordinates of 8 bits, of which one in 256 is equal by chance."""
    return (alike / COORDINATES - 1 / 256) / (1 - 1 / 256)


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, class_id`` for every document that has an id and words; ids are whole numbers.

    A class is a connected group of documents at least 0.8 similar, named by its
    smallest id.  Similarity is estimated from 512 coordinates, with a standard
    error of 0.018 at 0.8, and counted on the texts where the estimate lies
    between 0.72 and 0.88; a pair at 0.8 shares a band with a probability of
    0.997.  Texts with the same words are one document to the search, so any
    number of exact copies costs one comparison.

    In each band all members are first compared with the smallest id.  Only
    where that leaves several components are members outside the largest one
    compared with the others, in blocks that bound what one task holds; what is
    joined already needs no further link.  So no component stays apart from one
    it has a link to, and copies of one text never meet in pairs.

    Null and wordless texts, and rows without an id, are in no class.
    """
    spark = docs.sparkSession

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), 2 << 20):
                yield _sketched(batch.column(0).slice(at, len(texts)), texts)
                at += len(texts)

    path = fresh_path(spark, "sketches")
    docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        sketch, "id long, content long, n_words long, bands array<long>, signature binary").write.parquet(path)
    sketches = spark.read.parquet(path)
    first = sketches.groupBy("content", "n_words").agg(F.min("id").alias("first"))
    shown = sketches.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi")

    bands = shown.select("id", "n_words", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = bands.join(shared, "band").checkpoint()
    signature = shown.select("id", "signature")
    pairs = (met.where("id != hub").select("id", "hub").distinct().join(signature, "id")
             .join(signature.select(F.col("id").alias("hub"), F.col("signature").alias("hub_signature")), "hub"))
    likely = _likely(pairs).checkpoint()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = connected_components(_links(likely, texts))

    links = _links_between_components(met.where("n > 2").drop("hub", "n"), found, signature, texts).checkpoint()
    if not links.isEmpty():
        found = connected_components(found.union(links))
    first = first.join(found, F.col("first") == F.col("node"), "left").select(
        "content", "n_words", F.coalesce("component", "first").alias("class_id"))
    return sketches.join(first, ["content", "n_words"]).select("id", "class_id")


def _likely(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b, alike) whose signatures don't rule them out.

    The estimate is marked nondeterministic so that Spark keeps one copy of it.
    Otherwise the filter gets its own, and each task a second Python worker.
    """
    alike = F.arrow_udf(_pair_similarity, "double").asNondeterministic()("signature", "hub_signature")
    return pairs.select(F.col("id").alias("a"), F.col("hub").alias("b"), alike.alias("alike")).where(F.col("alike") >= UNLIKE)


def _pair_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    first, second = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, COORDINATES) for x in (a, b))
    return pa.array(_similarity((first == second).sum(axis=1)))


def _shared_runs(a: pa.Array, b: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts, counted on their runs of words."""
    unit, doc, _, _ = _elements(pa.concat_arrays([a, b]))
    pair = doc % len(a)
    order = np.lexsort((unit, pair))
    unit, pair = unit[order], pair[order]
    twice = pair[1:][(unit[1:] == unit[:-1]) & (pair[1:] == pair[:-1])]
    both = np.bincount(twice, minlength=len(a))
    return both / np.maximum(np.bincount(pair, minlength=len(a)) - both, 1)


def _text_similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        at, found = 0, [np.zeros(0)]
        for part in slices(a, 1 << 20):
            found.append(_shared_runs(part, b.slice(at, len(part))))
            at += len(part)
        yield pa.array(np.concatenate(found))


def _links(likely: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of ``likely`` (a, b, alike) that are near duplicates; the texts of unclear ones are compared."""
    unclear = likely.where(F.col("alike") < ALIKE).select("a", "b")
    ids = unclear.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.join(ids, "id", "left_semi").distinct()
    compared = (unclear.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .where(F.arrow_udf(_text_similarity, "double")("text_a", "text_b") >= LEAST))
    return likely.where(F.col("alike") >= ALIKE).select("a", "b").union(compared.select("a", "b"))


def _links_between_components(met: DataFrame, found: DataFrame, signature: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (see ``_joining_links``) in bands whose members are still in several components."""
    members = met.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = members.groupBy("band", "component").agg(F.count("*").alias("size"), F.sum("n_words").alias("words"))
    largest = F.max(F.struct("size", "component", "words"))
    mixed_bands = (parts.groupBy("band").agg(largest.alias("top"), F.sum("size").alias("size"), F.sum("words").alias("words"))
                   .where("top.size < size")
                   .select("band", F.col("top.component").alias("largest"),
                           _blocks(F.col("size") - F.col("top.size"), ASKERS, F.col("words") - F.col("top.words")).alias("ask_blocks"),
                           _blocks(F.col("size"), MEMBERS, F.col("words")).alias("blocks")))

    own_ask, own = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("ask_blocks", "blocks"))

    def place(asks: bool, ask_block: Column, block: Column) -> Column:
        return F.struct(F.lit(asks).alias("asks"), ask_block.alias("ask_block"), block.alias("block"))

    answers = F.transform(F.sequence(F.lit(0), F.col("ask_blocks") - 1), lambda x: place(False, x, own))
    asks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: place(True, own_ask, x))
    held = members.join(mixed_bands, "band").select(
        "id", "band", "component", F.explode(F.when(F.col("component") == F.col("largest"), answers).otherwise(F.concat(answers, asks))).alias("at")).checkpoint()
    ids = held.select("id").distinct()
    needed = signature.join(ids, "id", "left_semi").join(texts.join(ids, "id", "left_semi").distinct(), "id")
    return held.join(needed, "id").select("band", "at.*", "id", "component", "signature", "text").groupBy(
        "band", "ask_block", "block").applyInArrow(_joining_links, "a long, b long")


def _blocks(rows: Column, most: int, words: Column) -> Column:
    """How many blocks hold so many rows with so many words."""
    return F.ceil(F.greatest(rows / most, words / WORDS)).cast("int")
