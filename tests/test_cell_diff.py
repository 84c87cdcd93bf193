"""Differing cells of submitted files against a plain-Python pairing of the same rows."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import zip_longest

import pytest

from veritab.operators import cell_diff
from veritab.plans import grading
from test_cleaning import py_clean
from test_grading import COLS, NUM, NULLS, py_parse


def _same(name, got, want):
    if name in ("price", "quantity") and got is not None and want is not None:
        if NUM.fullmatch(got.strip()):
            return float(got) == float(want)
    return got == want


def py_differences(sub, expected):
    header, lines = py_parse(sub["payload"])
    got, want = defaultdict(list), defaultdict(list)
    for line in lines:
        row = {c: line[header.index(c)] if c in header else None for c in COLS}
        got[row["order_id"] and row["order_id"].strip()].append(row)
    for r in expected:
        row = dict(zip(("order_id", "batch_id") + COLS[1:], r))
        want[str(row["order_id"])].append({c: None if row[c] in NULLS else row[c] for c in COLS})
    out = set()
    for order_id in set(got) | set(want):
        ordered = sorted(want[order_id], key=lambda r: [(r[c] is not None, r[c] or 0 if c in ("price", "quantity") else r[c] or "") for c in COLS[1:]])
        for n, (g, w) in enumerate(zip_longest(got[order_id], ordered), start=1):
            if g is None or w is None:
                out.add((order_id, n, "order_id", "surplus_row" if w is None else "missing_row"))
            else:
                out |= {(order_id, n, c, "cell") for c in COLS[1:] if not _same(c, g[c], w[c])}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_differences_match_plain_pairing(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = defaultdict(list)
    for r in spark.read.parquet(f"{d}/raw_orders.parquet").collect():
        raw[r.batch_id].append(tuple(r))
    want = set()
    for sub in spark.read.parquet(f"{d}/csv_submissions.parquet").collect():
        expected = py_clean(raw[sub.batch_id], sub.recipe).elements()
        want |= {(sub.submission_id, *x) for x in py_differences(sub.asDict(), expected)}
    rows = grading.submission_cell_diff_job(spark, d).collect()
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    assert {r.kind for r in rows} == {"cell", "missing_row", "surplus_row"}
    for r in rows:
        assert (r.got_value is None) >= (r.kind == "missing_row") and (r.want_value is None) >= (r.kind == "surplus_row")


def test_repeated_and_missing_order_ids(spark):
    from veritab.operators.cell_diff import cell_differences
    # Made-up orders: id 7 twice, and a submission with a repeated, a blank and a respelt id.
    raw = spark.createDataFrame(
        [(7, 1, "Ann", "uk", "Cup", "2", "1", "d"), (7, 1, "Bo", "uk", "Cup", "3", "1", "d"), (8, 1, "Cy", "uk", "NA", "1e1", "4", None)],
        "order_id long, batch_id long, customer_name string, country string, product string, price string, quantity string, order_date string")
    payload = ("order_id,customer_name,country,product,price,quantity,order_date\n"
               " 7,Ann,Uk,Cup,2.0,1.0,d\n7,Bo,UK,Cup,x,1,d\n7,Ann,Uk,Cup,2,1,d\n,Cy,Uk,,10,4,\n8,Cy,Uk,N/A, 10 ,4,")
    subs = spark.createDataFrame([(1, 5, 1, "standard", payload), (2, 5, 1, "standard", " "), (3, 5, 1, "unheard", payload)],
                                 "submission_id long, session_id long, batch_id long, recipe string, payload string")
    rows = sorted((tuple(r) for r in cell_differences(subs, raw).collect()), key=repr)
    assert [r for r in rows if r[0] == 1] == [
        (1, "7", 2, "country", "cell", "UK", "Uk"), (1, "7", 2, "price", "cell", "x", "3.0"),
        (1, "7", 3, "order_id", "surplus_row", "7", None), (1, None, 1, "order_id", "surplus_row", None, None)]
    assert [r[4] for r in rows if r[0] == 2] == ["missing_row"] * 3
    assert [r[4] for r in rows if r[0] == 3] == ["surplus_row"] * 5


def test_rows_are_sorted_in_parts_that_follow_the_size_of_the_files(spark, tiny, monkeypatch):
    monkeypatch.setattr(cell_diff, "PART_BYTES", 1000)
    submissions, raw = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("csv_submissions", "raw_orders"))
    parts = -(-sum(len(r.payload.encode()) for r in submissions.collect()) // 1000)
    plan = cell_diff.cell_differences(submissions, raw)._jdf.queryExecution().executedPlan().toString()
    for keys in ("submission_id", "batch_id", "batch_id, recipe"):
        columns = ", ".join(rf"{k}#\d+L?" for k in keys.split(", "))
        assert parts > 8 and re.search(rf"hashpartitioning\({columns}, {parts}\)", plan)
