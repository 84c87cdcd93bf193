"""Licence notices against plain searches of whole texts."""

import re

import regex
from pyspark.sql import functions as F

from veritab.llm import jobs, license_notices
from veritab.llm.license_notices import NAMES, NOTICES

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_names(text):
    """Counts, first and last place and labels of the exact names."""
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, n.label) for n in NAMES for i in range(len(words)) if words[i:i + len(n.text.split())] == n.text.split()]
    at = [i for i, _ in hits]
    return len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_names_equal_plain_search(spark, tiny):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = jobs.license_labels(spark, tiny).collect()
    assert len(rows) == len(docs) and any(r.n_base for r in rows)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_names(docs[r.doc_id])
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}


def test_misspelt_notices_equal_plain_search(spark):
    # Invented texts around real licence wording.
    texts = [None, "", "MIT license mit\nLICENSE, mit license", "Relaesed undr the M.I.T Licence!", "released on the other licence",
             "é Permision is hereby granted, free of charge to any persons obtaining a copy of the software. é",
             "licensed under the GNU General Public Licence " * 3, "submit license general public", "x" * 5000,
             "Redistribution & use in source and binary form, with or without modifications, are permitted"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("notices", F.lit(1))
    for row in license_notices.with_notices(docs).collect():
        line = f" {' '.join(re.findall(WORDS, (row.text or '').lower()))} ".encode().decode("latin-1")
        want = {n.text for n in NAMES + NOTICES if regex.search(f"(?: {n.text} ){{e<={n.edits}}}", line)}
        assert {x.notice for x in row.licenses.notices} == want
        for x in row.licenses.notices:
            assert x.edits or re.findall(WORDS, row.text[x.start:x.end].lower()) == x.notice.split()
    found = {r.doc_id: [x.label for x in r.licenses.notices] for r in license_notices.with_notices(docs).collect()}
    assert found[2] == ["mit"] * 3 and "gpl" in found[6] and len(found[6]) == 3 and found[9] == ["bsd"] and not found[7]


def test_no_documents(spark):
    assert license_notices.with_notices(spark.createDataFrame([], "text string")).count() == 0
