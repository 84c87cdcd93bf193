"""Repeated passages against a plain search over every 100-byte string."""

import random

import numpy as np

from veritab.llm.repeated_passages import common_prefixes, suffix_array, with_repeats


def _by_hand(docs: dict[int, str | None]) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc in sorted(docs):
        data = (docs[doc] or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                covered[at:at + 100] = b"\x01" * 100
            seen.add(string)
        runs = sum(1 for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1]))
        out[doc] = (sum(covered), runs, bytes(b for b, c in zip(data, covered) if not c))
    return out


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(4)
    for alphabet in (b"ab", b"abcdef", b"a"):
        text = np.frombuffer(bytes(rng.choice(alphabet) for _ in range(300)) + b"\x01", np.uint8)
        order = suffix_array(text, 310)
        data = text.tobytes()
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = common_prefixes(text, order, 50)
        for a, b, n in zip(order[:-1], order[1:], shared[1:]):
            assert data[a:a + n] == data[b:b + n] and (n == 50 or data[a + n:a + n + 1] != data[b + n:b + n + 1])


def test_repeats_equal_plain_search(spark):
    rng = random.Random(7)

    def prose(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passage, long = prose(150), prose(400)
    docs = {1: prose(300), 2: prose(50) + passage + prose(80), 3: passage, 4: None, 5: "", 6: "x" * 350,
            7: "x" * 120, 8: long, 9: long, 10: long[:200] + "!" + long[200:], 11: passage + passage + "end",
            12: long[5:104], 13: long[5:105], 14: "\x00" * 130, 15: prose(30), 16: "ab" * 200, 17: long[100:] + long[:150]}
    docs |= {20 + i: prose(20) + passage[i % 7:] + prose(20) for i in range(60)}
    rows = list(docs.items())
    rng.shuffle(rows)
    made = spark.createDataFrame([(d, t, "kept as is") for d, t in rows], "doc_id long, text string, landmark string").repartition(5)
    got = {r.doc_id: (sum(s.end - s.start for s in r.repeats), len(r.repeats), bytes(r.kept)) for r in with_repeats(made).collect()}
    assert got == _by_hand(docs)


def test_no_rows(spark):
    assert with_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
