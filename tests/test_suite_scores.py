"""Scores of the whole query-pair suite against plain Python comparisons of DuckDB results."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal

import duckdb

from veritab.plans.query_pairs import graded_suite
from veritab.sources.tables import SHOP_TABLES


def _cell(v):
    return float(v) if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool) else v


def _run(con, text):
    """Column names and rows, or None for a text that is no single read-only query or fails."""
    try:
        if not re.match(r"\s*(select|with)\b", text, re.I) or len(con.extract_statements(text)) != 1:
            return None
        done = con.execute(text)
    except duckdb.Error:
        return None
    names = [d[0].strip().lower() for d in done.description]
    return names, [dict(zip(names, map(_cell, r))) for r in done.fetchall()]


def _scores(got, want):
    """Strict and graded score by the rules of ``strict_score`` and ``graded_score``."""
    if got is None:
        return 0.01, 0.01
    (g, rows), (w, expected) = got, want
    want_rows = Counter(tuple(r[c] for c in sorted(w)) for r in expected)
    surplus = set(g) - set(w)
    if set(w) - set(g):
        return 0.01, 0.01
    got_rows = Counter(tuple(r[c] for c in sorted(w)) for r in rows)
    if not surplus:
        if got_rows == want_rows:
            return 0.99, 0.99
        share = len(set(got_rows) & set(want_rows)) / len(want_rows) if rows and expected else 0
        return 0.01 if not rows and expected else 0.5, 0.4 if share >= 0.5 else 0.2 if share else 0.01
    return 0.01, round(1 - 1.3 * min(0.2, 0.1 * len(surplus)), 4) if got_rows == want_rows else 0.01


def test_every_pair_has_its_score(spark, sf):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    pairs = con.execute(f"SELECT pair_id, candidate_sql, expected_sql FROM read_parquet('{sf}/query_pairs.parquet')").fetchall()
    want = {i: _scores(_run(con, candidate), _run(con, expected)) for i, candidate, expected in pairs}
    want[13] = 0.01, 0.01  # filters by an output alias, which DuckDB allows and Spark refuses
    got = {r.pair_id: (r.strict_score, r.graded_score) for r in graded_suite(spark, sf).collect()}
    assert len(got) == 22 and got == want
    assert {s for s, _ in got.values()} >= {0.01, 0.5, 0.99}
