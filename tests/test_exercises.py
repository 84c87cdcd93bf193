"""Cleaning exercises against Python's CSV reader and the plain cleaning rules."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

import pytest

from veritab.operators.cleaning import RECIPES
from veritab.plans.exercises import cleaning_exercises, cleaning_exercises_job
from veritab.sources.tables import SCHEMAS
from test_cleaning import py_clean


def _key(row):
    return [(v is not None, v if v is not None else 0) for v in row]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exercises_match_plain_rules(spark, data_root, folder):
    raw = defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{folder}/raw_orders.parquet").collect():
        raw[r.batch_id].append(tuple(r))
    rows = cleaning_exercises_job(spark, f"{data_root}/{folder}").collect()
    assert Counter((r.batch_id, r.recipe) for r in rows) == Counter((b, recipe) for b in raw for recipe in RECIPES)
    for r in rows:
        lines = list(csv.reader(io.StringIO(r.dirty_csv, newline="")))
        dirty = sorted(((x[0], *x[2:]) for x in raw[r.batch_id]), key=_key)
        assert lines[1:] == [["" if v is None else str(v) for v in x] for x in dirty]
        want = sorted(((x[0], *x[2:]) for x in py_clean(raw[r.batch_id], r.recipe).elements()), key=_key)
        assert [tuple(x) for x in r.expected] == want


def test_quoting_and_empty_results(spark):
    # A made-up batch without any usable name.
    rows = [(2, 1, None, 'a "b"', "x,y", " 1", "", "l\nm"), (1, 1, " ", None, "p", None, "q", None)]
    found = {r.recipe: r for r in cleaning_exercises(spark.createDataFrame(rows, SCHEMAS["raw_orders"])).collect()}
    assert found["standard"].dirty_csv == ('order_id,customer_name,country,product,price,quantity,order_date\n'
                                           '1, ,,p,,q,\n2,,"a ""b""","x,y", 1,,"l\nm"')
    assert found["standard"].expected == [] and len(found["guest_upper"].expected) == 2
