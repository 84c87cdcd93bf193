"""Submission parsing and grading against a plain-Python statement of the
rules (stdlib csv reader, hand-written scoring) over the same rows."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import pytest

from veritab.operators.submissions import parse_payloads, submission_rows
from veritab.plans import grading
from test_cleaning import py_clean, py_title

COLS = ("order_id", "customer_name", "country", "product", "price", "quantity", "order_date")
NULLS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_parse(payload):
    text = payload.strip() if payload is not None else ""
    if not text:
        return None, []
    recs = [r for r in csv.reader(io.StringIO(text)) if r and "".join(r).strip() != ""]
    header, lines = recs[0], [[None if f in NULLS else f for f in r] for r in recs[1:]]
    if any(len(r) > len(header) for r in lines):
        return None, []
    return header, [r + [None] * (len(header) - len(r)) for r in lines]


def col(header, lines, name):
    if header is None or name not in header:
        return None
    i = header.index(name)
    return [r[i] for r in lines]


def is_num(v):
    return NUM.fullmatch(v.strip(" ")) is not None


def py_grade(sub, raw_rows):
    header, lines = py_parse(sub["payload"])
    want = [r for r in py_clean([r for r in raw_rows if r[1] == sub["batch_id"]],
                                sub["recipe"]).elements()]
    want = [dict(zip(("order_id", "batch_id") + COLS[1:], r)) for r in want]
    got_rows, want_rows = len(lines), len(want)
    d = abs(got_rows - want_rows)
    rows_p = 0.25 if d <= 2 else (0.10 if got_rows < want_rows else 0.0)
    shared = [c for c in COLS if header is not None and c in header]
    gn = sum(v is None for c in shared for v in col(header, lines, c))
    wn = sum(r[c] is None for c in shared for r in want)
    nulls_p = 0.25 if gn == wn else (0.10 if gn <= wn + 2 else 0.0)
    price = col(header, lines, "price")
    pp = 0.5 if price is not None and all(is_num(v) for v in price if v is not None) else 0.0
    q = col(header, lines, "quantity")
    if q is None:
        qp = 0.0
    else:
        present = [v for v in q if v is not None]
        if present and all(is_num(v) and float(v.strip(" ")) == int(float(v.strip(" ")))
                           for v in present):
            qp = 0.5
        elif all(is_num(v) for v in present):
            qp = 0.3
        else:
            qp = 0.0
    types_p = 0.25 * (pp + qp)
    wc = [r["country"] for r in want if r["country"] is not None]
    gc = [v for v in (col(header, lines, "country") or []) if v is not None]
    if not wc or not gc:
        style, share, casing_p = None, None, 0.0
    else:
        style = "upper" if all(c == c.upper() for c in wc) else (
            "lower" if all(c == c.lower() for c in wc) else "title")
        f = {"upper": str.upper, "lower": str.lower, "title": py_title}[style]
        share = sum(v == f(v) for v in gc) / len(gc)
        casing_p = 0.25 if share >= 0.95 else (0.12 if share >= 0.70 else 0.0)
    total = rows_p + nulls_p + types_p + casing_p
    score = 0.01 if got_rows == 0 or want_rows == 0 else max(0.01, min(0.99, round(total, 4)))
    return dict(got_rows=got_rows, want_rows=want_rows, got_nulls=gn, want_nulls=wn,
                rows_points=rows_p, nulls_points=nulls_p, price_points=pp, quantity_points=qp,
                types_points=types_p, style=style, share=share, casing_points=casing_p,
                score=score, header=header, lines=lines)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    raw = [tuple(r) for r in spark.read.parquet(f"{d}/raw_orders.parquet").collect()]
    subs = [r.asDict() for r in spark.read.parquet(f"{d}/csv_submissions.parquet").collect()]
    return d, {s["submission_id"]: py_grade(s, raw) for s in subs}


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) < 1e-9
    return a == b


def test_scores_match_rules(spark, world):
    d, want = world
    got = {r.submission_id: r.asDict()
           for r in grading.cleaning_submission_scores_job(spark, d).collect()}
    assert set(got) == set(want)
    for sid, w in want.items():
        for k in ("rows_points", "nulls_points", "types_points", "casing_points", "score"):
            assert _close(got[sid][k], w[k]), (sid, k, got[sid][k], w[k])


def test_parts_match_rules(spark, world):
    d, want = world
    parts = {
        "row_count_score": (grading.row_count_score_job, ("got_rows", "want_rows")),
        "null_count_score": (grading.null_count_score_job, ("got_nulls", "want_nulls")),
        "type_score": (grading.type_score_job, ("price_points", "quantity_points")),
        "casing_score": (grading.casing_score_job, ("style", "share")),
    }
    for name, (job, keys) in parts.items():
        for r in job(spark, d).collect():
            w = want[r.submission_id]
            for k in keys:
                assert _close(r[k], w[k]) or (r[k] is None and w[k] is None), (name, k)


def test_parse_matches_csv_reader(spark, world):
    d, want = world
    got = Counter(tuple(r) for r in grading.submission_csv_parse_job(spark, d).collect())
    exp = Counter()
    for sid, w in want.items():
        if w["header"] is None or not w["lines"]:
            exp[(sid, None, w["header"] is not None) + (None,) * 7] += 1
            continue
        cols = [col(w["header"], w["lines"], c) for c in COLS]
        for i in range(len(w["lines"])):
            exp[(sid, i + 1, True) + tuple(c[i] if c else None for c in cols)] += 1
    assert got == exp


def test_column_types(spark, world):
    d, want = world
    got = {(r.submission_id, r.position): r for r in
           grading.submission_column_types_job(spark, d).collect()}
    n = 0
    for sid, w in want.items():
        if w["header"] is None:
            continue
        for i, name in enumerate(w["header"]):
            vals = [r[i] for r in w["lines"]]
            present = [v.strip(" ") for v in vals if v is not None]
            if present and all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63
                               for v in present):
                t = "bigint"
            elif all(NUM.fullmatch(v) for v in present):
                t = "double"
            else:
                t = "string"
            r = got[(sid, i + 1)]
            assert (r.column_name, r.inferred_type, r.nulls) == (name, t, sum(v is None for v in vals))
            n += 1
    assert n == len(got)


def test_hand_made_payloads(spark):
    from veritab.operators.submissions import parse_payloads, submission_rows
    # Made-up payloads: quoted commas and line breaks, padding, surplus fields, fences.
    rows = [
        (1, 'order_id,customer_name,price\n1,"Doe, Jane",1.5\n\n2,"x""y",\n3\n'),
        (2, "```csv\norder_id,price\n1,2\n```"),
        (3, "   "),
        (4, 'order_id,product\n1,"two\nlines"'),
        (5, "order_id,price"),
    ]
    df = spark.createDataFrame(rows, "submission_id long, payload string")
    out = {(r.submission_id, r.line_no): r for r in submission_rows(parse_payloads(df)).collect()}
    assert out[(1, 1)].customer_name == "Doe, Jane" and out[(1, 1)].price == "1.5"
    assert out[(1, 2)].customer_name == 'x"y' and out[(1, 2)].price is None
    assert out[(1, 3)].order_id == "3" and out[(1, 3)].customer_name is None
    assert not out[(2, None)].readable and not out[(3, None)].readable
    assert out[(4, 1)].product == "two\nlines"
    assert out[(5, None)].readable


def test_unknown_recipe_has_no_expected_rows(spark, sf):
    from pyspark.sql import functions as F
    from veritab.operators.submissions import grade_submissions
    subs = spark.read.parquet(f"{sf}/csv_submissions.parquet").limit(3) \
        .withColumn("recipe", F.lit("no_such_recipe"))
    raw = spark.read.parquet(f"{sf}/raw_orders.parquet")
    out = grade_submissions(subs, raw).collect()
    assert all(r.want_rows == 0 and r.score == 0.01 for r in out)


def test_stray_quotes_are_ordinary_characters(spark):
    # Made-up submission: inch marks, doubled quotes, and commas and line breaks inside quotes.
    payload = ('order_id,product,price\n1,5" pipe,3\n2,6" pipe, 7" pipe\n3,"a ""b"", c\nd",4\n'
               '4,"x"y,5\n5,"open,6\n6,"",""\n')
    subs = spark.createDataFrame([(1, payload)], "submission_id long, payload string")
    rows = submission_rows(parse_payloads(subs)).orderBy("line_no").collect()
    assert [(r.order_id, r["product"], r.price) for r in rows] == [
        ("1", '5" pipe', "3"), ("2", '6" pipe', ' 7" pipe'), ("3", 'a "b", c\nd', "4"),
        ("4", "xy", "5"), ("5", '"open', "6"), ("6", None, None)]
