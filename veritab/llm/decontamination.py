"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark questions and answers are normalised to words and cut into windows
of consecutive words.  All windows form one automaton, which reads each
normalised document once and reports every window at its place; word positions
lead back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritab.llm.texts import WORD_BYTES, slices, split_words

#: A word of the original text: the same runs that WORD_BYTES leaves.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
         "word_runs:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>>")
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("word_runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def normalised(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text as `` word word ... word `` with a character per UTF-8 byte, and its word count."""
    words, counts = split_words(texts, WORD_BYTES)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), words.cast(pa.binary()))
    joined = pc.binary_join(lists, pa.scalar(b" ", pa.binary()))
    return [f" {x.decode('latin-1')} " for x in joined.to_pylist()], counts


def benchmark_windows(items: list[tuple[str, str]], size: int) -> dict[str, tuple[int, list[str]]]:
    """Window text -> (its words, the items that hold it).

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    held: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    lines, _ = normalised(pa.array([text for _, text in items], pa.string()))
    for (item, _), line in zip(items, lines):
        words = line.split(" ")[1:-1] if line.strip(" ") else []
        for k in range(max(1, len(words) - size + 1) if words else 0):
            window = words[k:k + size]
            key = f" {' '.join(window)} "
            held[key] = (len(window), held[key][1] | {item})
    return {key: (n, sorted(ids)) for key, (n, ids) in held.items()}


def _automaton(windows: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for key, value in windows.items():
        built.add_word(key, value)
    if windows:
        built.make_automaton()
    return built


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _found(automaton, text: str, line: str, n_words: int, before: dict | None) -> dict:
    hit, items = None, set()
    if before and before["word_runs"]:
        hit, items = np.zeros(n_words, bool), set(before["items"])
        for run in before["word_runs"]:
            hit[run["first"]:run["last"] + 1] = True
    if len(automaton):
        spaces = None
        for end, (size, ids) in automaton.iter(line):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                hit = np.zeros(n_words, bool) if hit is None else hit
            last = int(np.searchsorted(spaces, end))
            hit[last - size:last] = True
            items.update(ids)
    if hit is None:
        return {"n_words": n_words, "n_hit": 0, "items": [], "word_runs": [], "spans": []}
    runs, places = _runs(hit), [m.span() for m in WORD.finditer(text)]
    return {
        "n_words": n_words, "n_hit": int(hit.sum()), "items": sorted(items),
        "word_runs": [{"first": a, "last": b} for a, b in runs],
        "spans": [{"start": places[a][0], "end": places[b][1]} for a, b in runs],
    }


def _scanner(windows: Broadcast):
    """A function of a text and what earlier automata found in it."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _automaton(windows.value)
        for texts, before in batches:
            rows, done = [], before.to_pylist()
            for some in slices(texts):
                lines, counts = normalised(some)
                for text, line, n in zip(some, lines, counts.tolist()):
                    rows.append(_found(automaton, text.as_py() or "", line, n, done[len(rows)]))
            yield pa.array(rows, FOUND_ARROW)

    return F.arrow_udf(scan, FOUND).asNondeterministic()


def with_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       column: str = "contamination", automaton_bytes: int = 200_000) -> DataFrame:
    """``docs`` with a struct of what they share with the benchmark.

    The struct has ``n_words``, ``n_hit`` (words inside any occurring window),
    ``items`` (ids of items with an occurring window, sorted as text),
    ``word_runs`` (hit words, first and last index) and ``spans`` (the same
    runs as character offsets of the original text, end exclusive).

    Only the benchmark travels to the tasks.  ``automaton_bytes`` bounds the
    item text of one automaton; a larger benchmark is split by text hash and
    the documents pass one automaton after another, with the same result.

    Null and empty texts have no words and no hits.  Items without words, and
    items without an id, are ignored; repeated items count once.  All rows and
    columns of ``docs`` stay as they are, and ``column`` must be a new name.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("words")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = max(1, -(-size // automaton_bytes))
    result = docs.withColumn(column, F.lit(None).cast(FOUND))
    for part in range(parts):
        held = items.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows([tuple(r) for r in held], window))
        result = result.withColumn(column, _scanner(windows)(F.col(text_column), F.col(column)))
    return result
