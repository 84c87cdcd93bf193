"""The trie of shared openings against a plain Python version."""

import hashlib
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from veritab.llm import conversation_trie, jobs

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(x) == len(node) + 1 for x in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def rebuilt(rows) -> dict[int, list[tuple[str, str]]]:
    own = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(conv, []).append((role or "", text or ""))
    result = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 4
        result[conv] = own.get(conv - conv % 20, [])[:h] + turns[h:]
    return result


def made_up_turns():
    """Invented chat turns: shared openings, copies, odd values and one long conversation."""
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {t} of kind {c % (2 + t)}") for c in range(60) if c != 20 for t in range(c % 7)]
    rows += [(100, t, "user", "again and  again\n") for t in range(300)]
    rows += [(101, None, None, None), (101, 1, "user", ""), (101, 1, "user", ""), (101, 1, "system", None), (102, 5, "user:", "x"), (103, 5, "user", ":x")]
    return rows


def test_trie_equals_plain_version(spark):
    rows = made_up_turns()
    turns, ids = jobs.with_shared_openings(spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(1)))
    want = plain_trie(rebuilt(rows))
    for shard_rows in (250_000, 40):
        assert sorted(map(tuple, conversation_trie.prefix_trie(turns, ids, shard_rows).collect())) == want


def test_trie_of_given_conversations(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, jobs.shared_prefixes(spark, tiny).collect())) == plain_trie(rebuilt(rows))


def test_trie_without_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, pos long, role string, text string")).count() == 0


def test_slots_are_minimal_and_proven():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = conversation_trie.SlotTable(np.concatenate([digests, digests[:99]]))
    assert sorted(table.slots(digests)) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
    assert len(conversation_trie.SlotTable(digests[:0])) == 0
