"""Operators against plain Python versions on small rows, odd ones included."""

import gzip
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from veritab.llm import attention_lm, decontamination, near_duplicates, neighbours, pieces, secret_scan, url_filter, web_archive

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "  two  spaces ", "naïve 梦𝒳 ▁x\n\ttab\x00", "x" * 5000]


def test_pieces_restore_every_text():
    table = pieces.PieceTable.read(MODEL)
    texts = pa.array([*ODD, "the international mat", "Ends here  "])
    assert table.decode(table.encode(texts)).to_pylist() == texts.to_pylist()


def test_pieces_have_the_highest_score():
    table = pieces.PieceTable.read(MODEL)
    score = {table.texts[i].decode(): s for i, s in zip(table.ids, table.scores)}
    for word in (" internationally", " mat", " 12ab"):
        best = [0.0] + [-math.inf] * len(word)
        for j in range(1, len(word) + 1):
            best[j] = max(best[i] + score.get(word[i:j], -math.inf) for i in range(j))
        ids = table.encode_words([word])[0]
        assert sum(score[table.texts[i].decode()] for i in ids) == pytest.approx(best[-1])


def test_secrets_equal_python_patterns(spark):
    # Made-up credentials, only for this test.
    texts = [*ODD, 'é password="abcdEFGH12345" x', "token=short secret: 0123456789abcdef01234567", "AKIA" + "Z9" * 8 + " AKIA12",
             'password=token"=abcdefghijkl1', "api_key = qwertyuiopas.API-KEY", "Zk3v9QpL7xT2mN8bR4wY6cH1", "API_KEY:'" + "q1" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.with_secrets(docs).collect():
        want = []
        for rank, (kind, (pattern, group, least)) in enumerate(secret_scan.KNOWN.items()):
            want += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least]
        assert [tuple(s) for s in row.secrets if s.rank < 3] == sorted(want)
        assert [s.kind for s in row.secrets if s.rank >= 3] == (["key"] if row.text and row.text.startswith("Zk3") else [])


def test_secrets_beside_known_forms_and_without_digits(spark):
    # Made-up credentials, only for this test.
    token, letters = "Zk3v9QpL7xT2mN8bR4wY6cH1sD5fG0jKqWeRtYuI", "qZkVwPxLTmNbRYcHsDfG"
    texts = [f"see https://host.test/api/webhooks/123456789012345678/{token} now", f"key {letters} end",
             "Plain-Words/joined_by-dashes/AND-SLASHES", "0123456789abcdef0123456789abcdef"]
    docs = secret_scan.with_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = docs.withColumn("clean", secret_scan.redacted(docs.text, docs.secrets)).orderBy("doc_id").collect()
    assert token not in rows[0].clean and rows[0].clean.endswith("[secret] now")
    assert rows[1].clean == "key [secret] end"
    assert rows[2].clean == texts[2]
    assert [s.kind for s in rows[3].secrets] == ["hex"]


def test_benchmark_windows_equal_plain_search(spark):
    item = " ".join(f"w{i}" for i in range(14))
    texts = [*ODD, f"Start {item.upper()}, end", "w3-w4 w5 w6 w7 w8 w9 w10 w11; w12!", "w3 w4 w5 w6 w7 w8 w9 w10 w11", "Short item", "short items"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    items = spark.createDataFrame([(2, item), (2, item), (10, "short ITEM"), (3, None), (None, "a"), (4, "?")], "item_id long, text string")
    for size in (200_000, 20):  # one automaton, then several in turn
        rows = decontamination.with_contamination(docs, items, automaton_bytes=size).orderBy("doc_id").collect()
        assert [r.contamination.n_hit for r in rows] == [0] * 7 + [14, 10, 0, 2, 0]
        assert rows[7].contamination["items"] == ["2"] and rows[10].contamination["items"] == ["10"]
        span = rows[8].contamination.spans[0]
        assert texts[8][span.start:span.end] == "w3-w4 w5 w6 w7 w8 w9 w10 w11; w12"


def test_near_duplicates_join_and_others_stay_apart(spark):
    rng = np.random.default_rng(3)
    base = [f"t{x}" for x in rng.integers(0, 9999, 400)]
    near = [*base[:200], "changed", *base[201:]]
    other = [f"t{x}" for x in rng.integers(0, 9999, 400)]
    texts = {5: base, 3: near, 9: base, 4: other, 7: base[:120] + other[:280]}
    rows = [(k, " ".join(v)) for k, v in texts.items()] + [(20, None), (21, ""), (None, "t1 t2"), (22, "hi"), (23, "Hi!")]
    got = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 22: 22, 23: 22}


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((60, 8)))]
    rows += [(100 + i, rows[0][1]) for i in range(9)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 50 == 0).collect()
    usable = {i: np.array(v) for i, v in rows if i < 200}
    for query in (0, 50, 100):
        near = {i: v @ usable[query] / np.linalg.norm(v) / np.linalg.norm(usable[query]) for i, v in usable.items() if i != query}
        want = sorted(near, key=lambda i: (-round(near[i], 9), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_url_rules(spark):
    rules = [url_filter.host_rule("allow", "org"), url_filter.host_rule("block", "a.org", "/x"), url_filter.pattern_rule("block", "*/ads/*")]
    urls = {"http://b.A.org/x1": "a.org/x", "http://ba.org/x": "org/", "http://a.org": None, "s://c.net/ads/1?q": "*/ads/*", None: None, "a.org/": None}
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule_id int")
    assert {r.url: r.rule for r in url_filter.with_verdict(pages, rules).collect()} == urls


def test_archive_records_refer_to_their_source():
    page = b"<p>One<br>two &amp; three</p><script>no</p></script><!-- no --><b>fo</b>ur"
    source = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" + page)
    about, text = web_archive.derive(source)
    assert about["refers_to"] == text["refers_to"] == "<urn:x>" and text["source_payload_digest"] == "sha1:ABC"
    assert text["record"].partition(b"\r\n\r\n")[2].strip() == b"One\ntwo & three\nfour"
    assert web_archive.derive(None)[0]["problem"] and web_archive.derive(b"junk")[0]["problem"]


def test_page_text_stays_whole_beside_letters_that_grow_in_lower_case():
    page = "İ" * 60 + "<STYLE>no</Style>one<script>no</SCRIPT >two<!-- no -->three<title>no</title>" + "<p>four</p>" * 9
    assert web_archive.plain_text(page) == "\n".join(["İ" * 60 + "onetwothree", *["four"] * 9])


def test_attention_gradients_and_single_scores():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in attention_lm.fresh_weights(np.ones(128)).items()}
    tokens, targets = rng.integers(0, 99, (2, 2, attention_lm.WINDOW))
    weights["node"] += rng.standard_normal(weights["node"].shape) / 5
    slope = {k: np.zeros_like(v) for k, v in weights.items()}
    for name, (rows, values) in attention_lm.gradients(weights, tokens, targets)[1].items():
        slope[name][rows] = values
    for name in weights:
        at = np.unravel_index(np.abs(slope[name]).argmax(), slope[name].shape)
        moved = {k: v.copy() for k, v in weights.items()}
        moved[name][at] += 1e-5
        change = attention_lm.gradients(moved, tokens, targets)[0] - attention_lm.gradients(weights, tokens, targets)[0]
        assert change / 1e-5 == pytest.approx(slope[name][at], rel=1e-2)
    scores = attention_lm.token_scores(weights, rng.integers(0, 99, 200), np.array([1, 0, 32, 33, 134]))
    assert (scores < 0).all()


def test_training_windows_cover_every_token():
    counts = np.array([1, 0, 32, 33, 20_000])
    classes = np.random.default_rng(2).integers(0, 99, counts.sum())
    inputs, targets = attention_lm.training_windows(classes, counts)
    assert (targets[targets >= 0] == classes).all()
    starts = np.cumsum(counts)[:-1]
    before = np.append(attention_lm.END, classes[:-1])
    before[starts] = attention_lm.END
    assert (inputs[targets >= 0] == before).all()


def test_every_piece_has_a_probability_of_its_own():
    rng = np.random.default_rng(3)
    frequencies = rng.integers(1, 99, 1000).astype(float)
    weights = attention_lm.fresh_weights(frequencies)
    weights["class"][:, :-1] = 0
    shares = frequencies / frequencies.sum()
    first = [attention_lm.token_scores(weights, np.array([rank]), np.array([1]))[0] for rank in range(1000)]
    assert np.exp(first) == pytest.approx(shares, rel=1e-3)
    weights["node"] += rng.standard_normal(weights["node"].shape).astype(np.float32)  # the shares of a class depend on the context
    one, other = (np.exp([attention_lm.token_scores(weights, np.array([before, rank]), np.array([2]))[1] for rank in range(1000)])
                  for before in (800, 900))
    assert one.sum() == pytest.approx(1, abs=1e-3) and other.sum() == pytest.approx(1, abs=1e-3)
    assert np.ptp((one / other)[511:]) > 0.1


def test_rare_pieces_follow_from_their_context(spark):
    from string import ascii_lowercase as letters
    words = [a + b for a in letters for b in letters][:300]
    text = " ".join(f"{w} {w}" for _ in range(40) for w in words)  # more kinds of pieces than one class could tell apart
    row = attention_lm.with_scores(spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string"), "doc_id > 0", MODEL).first()
    assert row.score / row.n_tokens > -1.9  # by frequency alone: -2.5


def test_one_long_text_teaches_its_pattern(spark):
    docs = spark.createDataFrame([(1, "the mat is on " * 4000)], "doc_id long, text string")
    row = attention_lm.with_scores(docs, "doc_id > 0", MODEL).first()
    assert row.score / row.n_tokens > -0.1  # each word follows from the one before


def test_long_words_are_solved_like_short_ones(monkeypatch):
    table = pieces.PieceTable.read(MODEL)
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("theainer梦想的x"), 150)) for _ in range(5)] + ["x" * 150]
    want = table.encode_words(words)[0].tolist()
    monkeypatch.setattr(pieces, "LONG_WORD", 10)
    assert table.encode_words(words)[0].tolist() == want


def test_packed_and_binary_responses():
    page = "<p>Überall</p>".encode()

    def texts(http: bytes, body: bytes) -> list[bytes]:
        rows = web_archive.derive(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\n\r\nHTTP/1.1 200 OK\r\n" + http + b"\r\n\r\n" + body)
        assert rows[0]["warc_type"] == "metadata"
        return [r["record"].partition(b"\r\n\r\n")[2].strip().decode() for r in rows[1:]]

    packed = gzip.compress(page)
    chunks = b"%x\r\n%s\r\n5;x=1\r\n%s\r\n0\r\n\r\n" % (len(packed) - 5, packed[:-5], packed[-5:])
    assert texts(b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks) == ["Überall"]
    assert texts(b"Content-Encoding: gzip", page) == texts(b"Transfer-Encoding: chunked", page) == ["Überall"]  # stored unpacked
    for body in (zlib.compress(page), zlib.compress(page)[2:-4]):
        assert texts(b"Content-Encoding: deflate", body) == ["Überall"]
    assert texts(b"Content-Type: image/png", b"\x89PNG\r\n\0") == texts(b"Content-Encoding: br", b"junk") == texts(b"X: y", b"\0\1") == []
    assert texts(b"Content-Encoding: gzip", b"") == [""]


def test_url_patterns_with_open_words_have_tokens(spark):
    rules = [url_filter.pattern_rule(*x) for x in url_filter.DEFAULT_PATTERNS]
    assert all(r.tokens for r in rules)
    urls = {"http://a.net/login-now": "*/login*", "http://a.net/LOGINS": "*/login*", "http://my.spam-site.net/": "*spam-*",
            "http://antispam-site.net": "*spam-*", "http://a.net/xlogin": None, "http://a.net/setup.exe": "*.exe"}
    pages = spark.createDataFrame([(u, 1, 2) for u in urls], "url string, judged int, best int")
    assert {r.url: r.rule for r in url_filter.with_verdict(pages, rules).collect()} == urls


def test_words_with_known_pieces_are_cut_like_others():
    words = pa.array(["the", "houses", "of", "qzxv", "the"])
    subwords = attention_lm.Subwords(open(MODEL, "rb").read(), np.arange(32_000)[::-1])
    coded, counts = words.dictionary_encode(), np.array([3, 0, 2])
    none, some = pa.array([], pa.string()), pa.array(["of", "the"])
    plain = subwords.tokens(coded, counts, np.zeros(4, int), subwords.ids(none))
    known = subwords.tokens(coded, counts, np.array([1, 2, 0, 2]), subwords.ids(some))
    assert plain[0].tolist() == known[0].tolist() and plain[1].tolist() == known[1].tolist()
    assert np.count_nonzero(plain[0] == attention_lm.END) == 3


def test_large_and_small_trees_give_the_same_probabilities(monkeypatch):
    rng = np.random.default_rng(6)
    weights = {k: v + rng.standard_normal(v.shape) * 0.1 for k, v in attention_lm.fresh_weights(np.ones(500)).items()}
    ranks, counts = rng.integers(0, 500, 300), np.array([100, 200])
    tokens, targets = attention_lm.training_windows(ranks, counts)
    scores, slopes = attention_lm.token_scores(weights, ranks, counts), attention_lm.gradients(weights, tokens, targets)[1]["node"]
    monkeypatch.setattr(attention_lm, "SMALL", 2)
    assert np.allclose(scores, attention_lm.token_scores(weights, ranks, counts), atol=1e-4)
    rows, values = attention_lm.gradients(weights, tokens, targets)[1]["node"]
    assert sorted(rows) == sorted(slopes[0])
    assert np.allclose(values[np.argsort(rows)], slopes[1][np.argsort(slopes[0])])
