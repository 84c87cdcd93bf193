"""Which openings conversations share: a prefix trie of whole turns.

Every prefix of every conversation gets a 128-bit digest, chained turn by turn;
equal digests are one node.  Spark counts the members of each node.  Sums over
subtrees are then built from shards of whole conversations: a shard numbers its
distinct digests by a minimal perfect hash, scatters the nodes' own values into
flat arrays and adds them up through parent slots, deepest first.  As each
node's value is given to one conversation only, the sums of all shards simply
add up, so an opening that most conversations share is spread over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritab.session import work_root

#: A word of a turn: anything between spaces, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
PREFIXES = "conv_id long, depth long, node binary, parent binary, words long, continued boolean"
PREFIXES_ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()),
                            ("parent", pa.binary()), ("words", pa.int64()), ("continued", pa.bool_())])
SUMS = "node binary, n_children long, n_leaves long, saved_tokens long"
SUMS_ARROW = pa.schema([("node", pa.binary()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                        ("saved_tokens", pa.int64())])


class SlotTable:
    """A minimal perfect hash: each of ``n`` distinct 16-byte digests has its own slot from 0 to n-1.

    Digests that fall on a place of their own take it; the others try again on
    the next, smaller level.  A slot keeps its digest, so a lookup proves that
    it found the right one.
    """

    def __init__(self, digests: np.ndarray):
        """``digests``: rows of two unsigned 64-bit halves, in any order, repeats allowed."""
        digests = digests[np.lexsort((digests[:, 1], digests[:, 0]))]
        fresh = np.ones(len(digests), bool)
        fresh[1:] = (digests[1:] != digests[:-1]).any(axis=1)
        left = digests[fresh]
        self.keys, self.levels, taken = np.empty_like(left), [], 0
        while len(left):
            places = self._places(left, len(self.levels), size := 2 * len(left) + 1)
            alone = np.bincount(places, minlength=size) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            self.levels.append(slots)
            found = slots[places]
            self.keys[found[found >= 0]] = left[found >= 0]
            taken, left = taken + int(alone.sum()), left[found < 0]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return ((digests[:, 0] + np.uint64(level) * digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of every digest, -1 for one that isn't in the table."""
        result = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            found = slots[self._places(digests[open_], level, len(slots))]
            result[open_[found >= 0]] = found[found >= 0]
            open_ = open_[found < 0]
        known = np.flatnonzero(result >= 0)
        result[known[(self.keys[result[known]] != digests[known]).any(axis=1)]] = -1
        return result


def _halves(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turns of each conversation; rows arrive by conversation and position."""
    held, rows = None, []
    for batch in batches:
        for conv, turn, words in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "turn_digest", "words")]):
            same = held is not None and held[0] == conv
            if held is not None:
                rows.append((*held, same))
            if turn is None:  # each conversation starts with such a row
                held = (conv, 0, ROOT, None, 0)
            else:
                held = (conv, held[1] + 1, blake2b(held[2] + turn, digest_size=16).digest(), held[2], words)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), PREFIXES_ARROW.types)], schema=PREFIXES_ARROW)
            rows = []
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*held, False), PREFIXES_ARROW.types)], schema=PREFIXES_ARROW)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Sums over the subtrees that a shard's conversations form.

    ``saved`` and ``leaf`` are set on the one row that brings in a node's value, else null.
    """
    nodes = _halves(shard["node"])
    table = SlotTable(nodes)
    at = table.slots(nodes)
    inner = shard["parent"].is_valid().to_numpy()
    up = np.full(len(table), -1)
    up[at[inner]] = table.slots(_halves(shard["parent"].drop_null()))
    depth = np.zeros(len(table), np.int64)
    depth[at] = shard["depth"].to_numpy()

    owned = shard["saved"].is_valid().to_numpy()
    children, leaves, saved = np.zeros((3, len(table)), np.int64)
    np.add.at(saved, at, shard["saved"].fill_null(0).to_numpy())
    np.add.at(leaves, at, shard["leaf"].fill_null(0).to_numpy())
    np.add.at(children, up[at[owned & inner]], 1)
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[up[level] >= 0]
        np.add.at(saved, up[level], saved[level])
        np.add.at(leaves, up[level], leaves[level])
    some = np.flatnonzero(children | leaves | saved)
    digests = pa.array([x.tobytes() for x in table.keys[some]], pa.binary())
    return pa.Table.from_arrays([digests, *map(pa.array, (children[some], leaves[some], saved[some]))], schema=SUMS_ARROW)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in ascending parts."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def turn_digest(role: Column, text: Column) -> Column:
    """A digest under which only equal pairs of role and text are equal."""
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 250_000) -> DataFrame:
    """One row per distinct prefix of whole turns, the empty one (root) included.

    ``turns`` has ``conv_id``, ``pos`` (any ascending numbers), ``role`` and
    ``text``; ``conversations`` may name further ``conv_id`` without turns.
    Null roles and texts count as empty, rows without ``conv_id`` are left out,
    repeated rows are turns of their own, and turns of equal position are put
    in a fixed order.  Without any conversation the result is empty.
    Further columns are ignored.

    A node is named by its smallest member ``conv_id`` and its ``depth``;
    ``parent_conv_id`` is null for the root.  ``n_convs`` conversations start
    with the prefix; ``n_children`` and ``n_leaves`` (childless nodes below it,
    or itself) give its branching.  ``saved_tokens`` are the words that need no
    second reading if each shared prefix in the subtree is kept once.
    ``ends_sha256`` is the digest of the ids of the conversations that end
    there, ascending and joined by commas.

    ``shard_rows`` is about how many prefixes one task holds in arrays; a
    conversation is never split, and its digests must fit in a task.
    """
    work_root(turns.sparkSession)  # a local session may have no folder for checkpoints yet
    role, text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    starts = ids.dropna().distinct().select(
        "conv_id", F.lit(None).cast("long").alias("pos"), F.lit(None).cast("binary").alias("turn_digest"), F.lit(0).cast("long").alias("words"))
    spoken = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.col("pos").cast("long"), F.lit(-(1 << 63))).alias("pos"), turn_digest(role, text).alias("turn_digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    prefixes = (starts.unionByName(spoken).repartition("conv_id")
                .sortWithinPartitions("conv_id", F.asc_nulls_first("pos"), "turn_digest")
                .mapInArrow(_prefixes, PREFIXES).checkpoint())

    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("continued").alias("inner")).checkpoint()
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (~F.col("inner")).cast("long").alias("leaf"))
    shards = max(1, -(-prefixes.count() // shard_rows))
    sums = (prefixes.select("conv_id", "depth", "node", "parent").join(own, ["conv_id", "depth"], "left")
            .groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards))).applyInArrow(_subtree_sums, SUMS)
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))

    # At most 1,024 ids are joined at once; a task streams the parts of a node in order.
    ends = (prefixes.where("NOT continued").groupBy("node", F.shiftright("conv_id", 10).alias("part"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "part").mapInArrow(_end_digests, "node binary, ends_sha256 string"))
    above = nodes.where("inner").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
