"""Cleaning, grading and attempt reports."""

from __future__ import annotations

from collections import defaultdict

import pytest

from veritab.plans import reports
from veritab.plans.cleaning import CLEANING_REPORT_SQL
from conftest import duck_rows, rows_of
from test_attempts import py_progress
from test_grading import py_grade


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_report_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = rows_of(reports.cleaning_report_job(spark, d))
    assert got == duck_rows(d, CLEANING_REPORT_SQL, ["raw_orders"]) and got


def test_recipe_grade_summary(spark, sf):
    raw = [tuple(r) for r in spark.read.parquet(f"{sf}/raw_orders.parquet").collect()]
    per = defaultdict(list)
    for s in spark.read.parquet(f"{sf}/csv_submissions.parquet").collect():
        g = py_grade(s.asDict(), raw)
        per[s.recipe].append((g["score"], g["header"] is None))
    got = {r.recipe: r for r in reports.recipe_grade_summary_job(spark, sf).collect()}
    assert set(got) == set(per)
    for recipe, xs in per.items():
        r = got[recipe]
        assert r.submissions == len(xs) and r.unreadable == sum(u for _, u in xs)
        assert abs(r.mean_score - sum(s for s, _ in xs) / len(xs)) < 1e-9
        assert r.best_score == max(s for s, _ in xs)
        assert r.perfect == sum(s >= 0.99 for s, _ in xs)


def test_attempt_funnel(spark, sf):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf}/attempt_log.parquet").collect()]
    per = defaultdict(list)
    for row in py_progress(rows).values():
        per[(row[2], row[3])].append(row)
    got = {(r.task_id, r.attempt): r for r in reports.attempt_funnel_job(spark, sf).collect()}
    assert set(got) == set(per)
    for k, xs in per.items():
        assert got[k].sessions == len(xs) and got[k].ended == sum(x[7] for x in xs)
        assert abs(got[k].mean_score - sum(x[4] for x in xs) / len(xs)) < 1e-9
