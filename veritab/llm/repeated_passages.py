"""Find byte strings that occur earlier in the corpus, with suffix arrays.

Equal strings of 100 bytes hold the same landmark: their 32-byte piece with the
smallest hash.  Windows with the same landmark meet in one group wherever they
are.  Equal surroundings collapse to the earliest first; the distinct rest goes
into suffix arrays, where strings that share 100 bytes stand side by side.

A suffix array is built in two stages: only suffixes smaller than their
successor are sorted directly, and scans over the buckets of first bytes put
the others in place.  Common prefixes of neighbours then tell the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritab.llm.near_duplicates import ODD, mixed
from veritab.llm.texts import ragged, slices

LENGTH = 100
LANDMARK = 32
#: A window is [start, start + LENGTH); windows of one landmark start next to each other.
LONGEST = 2 * LENGTH - LANDMARK
#: Bytes of text in one suffix array.
BLOCK = 400_000
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last ends."""
    texts = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and len(data) else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def landmark_runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of windows with one landmark: text index, first start, number of windows, landmark and content hash."""
    raw, ends = _bytes(texts)
    if len(raw) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int64, np.int64))
    power = np.cumprod(np.append(np.uint64(1), np.full(len(raw), ODD)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(raw), INVERSE)))
    sums = np.append(np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:-1], dtype=np.uint64))
    pieces = mixed((sums[LANDMARK:] - sums[:-LANDMARK]) * inverse[:len(raw) - LANDMARK + 1])
    place = np.arange(len(pieces), dtype=np.uint64)
    least = (pieces & ~np.uint64(0xFFFFFF)) | (place & np.uint64(0xFFFFFF))  # ties go to the leftmost
    width, span = 1, LENGTH - LANDMARK + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(pieces) - span + 1], least[span - width:len(pieces) - width + 1])
    start = place[:len(least)]  # 24 bits hold the place also in longer texts, as it lies just behind the start
    landmark = (start + ((least - start) & np.uint64(0xFFFFFF))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))[:len(landmark)]
    inside = np.arange(len(landmark)) + LENGTH <= ends[text + 1]
    new = inside & np.append(True, (landmark[1:] != landmark[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    count = np.add.reduceat(inside.astype(np.int32), first) if len(first) else np.zeros(0, np.int32)
    stop = first + count + LENGTH - 1
    content = mixed((sums[stop] - sums[first]) * inverse[first]) ^ mixed((landmark[first] - first).astype(np.uint64) * ODD + count.astype(np.uint64))
    return (text[first], (first - ends[text[first]]).astype(np.int32), count.astype(np.int32),
            pieces[landmark[first]].view(np.int64), content.view(np.int64))


def suffix_array(text: np.ndarray, longest: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``longest`` bytes; ``text`` ends with its only smallest byte run."""
    size = len(text)
    differ = np.flatnonzero(text[:-1] != text[1:])
    rises = np.zeros(size, bool)  # smaller than the successor
    following = differ[np.minimum(np.searchsorted(differ, np.arange(size)), len(differ) - 1)] if len(differ) else np.zeros(size, np.int64)
    if len(differ):
        rises = (text[following] < text[np.minimum(following + 1, size - 1)]) & (np.arange(size) <= differ[-1])
    rises[-1] = True
    direct = np.flatnonzero(rises)
    padded = np.append(text, np.zeros(longest, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, longest)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{longest}").ravel(), kind="stable")]
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        front = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(front):  # a run of one byte puts its own predecessors into the same bucket
            bucket.append(front)
            before = front[front > 0] - 1
            front = before[(text[before] == byte) & ~rises[before]]
        done = np.concatenate([*bucket, direct[byte]])
        order.append(done)
        before = done[done > 0] - 1
        before = before[(text[before] > byte) & ~rises[before]]
        before = before[np.argsort(text[before], kind="stable")]
        values, cuts = np.unique(text[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, cuts[1:]) if len(cuts) else []):
            waiting[value].append(part)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix shares with the one before it; 0 for the first."""
    out = np.zeros(len(starts), np.int64)
    padded = np.append(text, np.zeros(most, np.uint8))
    for at in range(1, len(starts), 50_000):
        here = starts[at:at + 50_000]
        windows = np.lib.stride_tricks.sliding_window_view(padded, most)
        differ = windows[here] != windows[starts[at - 1:at - 1 + len(here)]]
        out[at:at + 50_000] = np.where(differ.any(axis=1), differ.argmax(axis=1), most)
    return out


def _repeats(group: pa.Table) -> pa.Table:
    """Spans of windows that stand earlier in another segment, or earlier in the same one."""
    segments = group["segment"].combine_chunks()
    docs, firsts = group["id"].to_numpy(), group["start"].to_numpy()
    landmark = group["landmark"].to_numpy()
    order = np.argsort(landmark, kind="stable")
    sizes = np.cumsum(np.fromiter((len(x) for x in segments.take(pa.array(order)).to_pylist()), np.int64, len(order)))
    found = []
    at = 0
    while at < len(order):  # whole landmarks per suffix array
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK)) + 1
        while end < len(order) and landmark[order[end]] == landmark[order[end - 1]]:
            end += 1
        found.append(_repeats_in_block(segments.take(pa.array(order[at:end])), docs[order[at:end]], firsts[order[at:end]]))
        at = end
    ids, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})


def _repeats_in_block(segments: pa.Array, docs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    raw, ends = _bytes(segments)
    lengths = np.diff(ends)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    text = np.ones(len(raw) + len(lengths), np.uint8)  # 1 ends a segment; UTF-8 has no bytes above 0xF7
    text[np.arange(len(raw)) + np.repeat(np.arange(len(lengths)), lengths)] = raw + np.uint8(2)
    begin = ends[:-1] + np.arange(len(lengths))
    is_window = np.arange(len(text)) + LENGTH <= (begin + lengths)[owner]
    order = suffix_array(text, LONGEST + 1)
    order = order[is_window[order]]
    string = np.cumsum(common_prefixes(text, order, LENGTH) < LENGTH)
    doc, start = docs[owner[order]], firsts[owner[order]] + order - begin[owner[order]]
    by = np.lexsort((start, doc, string))
    later = by[np.append(False, string[by][1:] == string[by][:-1])]
    doc, start = doc[later], start[later]
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)])
    last = np.append(new[1:], len(doc))[:len(new)] - 1
    return doc[new], start[new], start[last] + LENGTH


def _segments(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes of each wanted run (start, number of windows) of each text."""
    flat, counts = wanted.flatten(), np.diff(wanted.offsets.to_numpy())
    raw, ends = _bytes(texts)
    first = flat.field("start").to_numpy() + np.repeat(ends[:-1], counts)
    lengths = flat.field("n").to_numpy().astype(np.int64) + LENGTH - 1
    data = raw[ragged(first, lengths)]
    cut = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(cut), pa.py_buffer(np.ascontiguousarray(data))])


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, start, end``: byte spans whose every byte lies in a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Spans may overlap; strings never cross documents.  Null texts and rows
    without an id have none; ids are unique whole numbers.
    """
    rows = docs.where(F.col(id_column).isNotNull() & (F.octet_length(text_column) >= LENGTH)).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], 1 << 20):
                ids = batch["id"].slice(at, len(texts)).to_numpy()
                at += len(texts)
                text, start, n, landmark, content = landmark_runs(texts)
                yield pa.record_batch([ids[text], start, n, landmark, content], ["id", "start", "n", "landmark", "content"])

    same = Window.partitionBy("landmark").orderBy("content", "id", "start")
    whole = Window.partitionBy("landmark")
    met = (rows.mapInArrow(runs, "id long, start int, n int, landmark long, content long")
           .withColumns({"copy": F.lag("content").over(same).eqNullSafe(F.col("content")),
                         "several": F.min("content").over(whole) != F.max("content").over(whole)})
           .where("copy or several").checkpoint())
    copies = met.where("copy").select("id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))

    wanted = met.where("not copy").groupBy("id").agg(F.collect_list(F.struct("start", "n", "landmark")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                part = pa.concat_arrays([batch["wanted"].slice(at, len(texts))])
                counts = np.diff(part.offsets.to_numpy())
                flat = part.flatten()
                yield pa.record_batch([np.repeat(batch["id"].slice(at, len(texts)).to_numpy(), counts), flat.field("start"),
                                       flat.field("landmark"), _segments(texts, part)], ["id", "start", "landmark", "segment"])
                at += len(texts)

    segments = rows.join(wanted, "id").select("id", "text", "wanted").mapInArrow(cut, "id long, start int, landmark long, segment binary")
    blocks = max(1, met.where("not copy").count() * LONGEST // (8 * BLOCK))
    compared = (segments.withColumn("block", F.pmod("landmark", F.lit(blocks))).groupBy("block")
                .applyInArrow(_repeats, "id long, start int, end int"))
    return copies.union(compared)


def _merged(spans: pa.Array) -> pa.Array:
    out = []
    for row in spans.to_pylist():
        joined: list[list[int]] = []
        for span in sorted((x["start"], x["end"]) for x in row or []):
            if joined and span[0] <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], span[1])
            else:
                joined.append(list(span))
        out.append([{"start": a, "end": b} for a, b in joined])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, row in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        at, parts = 0, []
        for span in row or []:
            parts.append((text or b"")[at:span["start"]])
            at = span["end"]
        out.append(b"".join([*parts, (text or b"")[at:]]))
    return pa.array(out, pa.binary())


def with_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``repeats`` (merged byte spans, end exclusive) and ``kept`` (the bytes outside them).

    Both must be new names.  A null text keeps no bytes; a text without
    repeats keeps all.  See ``repeated_spans`` for what counts as a repeat.
    """
    merged = F.arrow_udf(_merged, "array<struct<start:int,end:int>>")
    spans = (repeated_spans(docs, id_column, text_column).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
             .select(F.col("id").alias("_of"), merged("found").alias("repeats")))
    joined = docs.join(spans, F.col(id_column) == F.col("_of"), "left").drop("_of")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return joined.withColumn("repeats", F.coalesce("repeats", none)).withColumn(
        "kept", F.arrow_udf(_kept, "binary")(F.col(text_column), F.col("repeats")))
