"""Attempt progress and session summaries against a plain-Python replay."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows, rows_of
from veritab.operators.attempts import EPISODE_TRANSCRIPT_SQL, SUMMARY_COLUMNS, attempt_progress, session_summary, task_outcomes, with_answers
from veritab.plans.sessions import calendar_week, episode_transcript_job, merge_batch, read_sessions, session_summary_by_week_job


def py_progress(rows):
    by_session = defaultdict(dict)
    for r in rows:
        by_session[r["session_id"]][r["seq"]] = r
    out = {}
    for sid, events in by_session.items():
        best = None
        for i, seq in enumerate(sorted(events), start=1):
            e = events[seq]
            s = min(0.99, max(0.01, 0.01 if e["score"] is None else e["score"]))
            best = s if best is None else max(best, s)
            done = s >= 0.99 or i >= e["max_attempts"]
            out[(sid, seq)] = (sid, seq, e["task_id"], i, s, best,
                               max(0, e["max_attempts"] - i), done)
            if done:
                break
    return out


def py_summary(progress):
    per = defaultdict(list)
    for row in progress.values():
        per[row[0]].append(row)
    out = {}
    for sid, rows in per.items():
        rows.sort(key=lambda r: r[3])
        scores = [r[4] for r in rows]
        out[sid] = (sid, rows[0][2], len(rows), scores[-1], max(scores), scores, rows[-1][7],
                    max(scores) > 0.01)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    df = spark.read.parquet(f"{data_root}/{request.param}/attempt_log.parquet")
    return df, [r.asDict() for r in df.collect()]


def test_progress_matches_replay(log):
    df, rows = log
    got = {(r.session_id, r.seq): tuple(r) for r in attempt_progress(df).collect()}
    assert got == py_progress(rows)


def test_summary_matches_replay(log):
    df, rows = log
    got = {r.session_id: tuple(r) for r in session_summary(df).collect()}
    assert got == py_summary(py_progress(rows))


def test_task_outcomes(log):
    df, rows = log
    summ = py_summary(py_progress(rows))
    got = {r.task_id: r for r in task_outcomes(session_summary(df)).collect()}
    for task in {s[1] for s in summ.values()}:
        ss = [s for s in summ.values() if s[1] == task]
        r = got[task]
        assert r.sessions == len(ss) and r.finished == sum(s[6] for s in ss)
        assert r.successes == sum(s[7] for s in ss)
        assert abs(r.mean_best_score - sum(s[4] for s in ss) / len(ss)) < 1e-12
        assert abs(r.mean_steps - sum(s[2] for s in ss) / len(ss)) < 1e-12


def test_hand_made_session_rules(spark):
    # Made-up attempts: a repeat, a gap in seq, a perfect score mid-session,
    # a null score and attempts past the limit.
    rows = [
        (1, 5, "t", 5, 0.3), (1, 5, "t", 5, 0.3), (1, 9, "t", 5, None), (1, 7, "t", 5, 1.0),
        (1, 12, "t", 5, 0.5),
        (2, 1, "u", 2, 0.0), (2, 2, "u", 2, 0.2), (2, 3, "u", 2, 0.99),
    ]
    df = spark.createDataFrame(rows, "session_id long, seq long, task_id string, "
                                     "max_attempts long, score double")
    got = sorted(tuple(r) for r in attempt_progress(df).collect())
    assert got == [
        (1, 5, "t", 1, 0.3, 0.3, 4, False),
        (1, 7, "t", 2, 0.99, 0.99, 3, True),
        (2, 1, "u", 1, 0.01, 0.01, 1, False),
        (2, 2, "u", 2, 0.2, 0.2, 0, True),
    ]


def test_plan_limits_each_session_before_shuffle(spark, sf):
    df = spark.read.parquet(f"{sf}/attempt_log.parquet")
    plan = attempt_progress(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_merge_by_month_equals_whole_log(spark, log, tmp_path):
    df, rows = log
    table = str(tmp_path / "sessions")
    months = [df.filter(f"month(ts) = {m}") for m in range(1, 13)]
    want = py_summary(py_progress(rows))
    for batch in months:
        merge_batch(spark, batch, table, part_ids=50)
    assert {r.session_id: tuple(r) for r in read_sessions(spark, table).collect()} == want
    # merging a month once more, even after later months, changes nothing
    merge_batch(spark, months[-1], table, part_ids=50)
    merge_batch(spark, months[5], table, part_ids=50)
    assert {r.session_id: tuple(r) for r in read_sessions(spark, table).collect()} == want
    assert read_sessions(spark, table).columns == list(SUMMARY_COLUMNS)


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    # Made-up events: sessions 1-3 share a partition, session 14 has another,
    # and the last batch only continues session 14, with an earlier seq too.
    schema = "session_id long, seq long, task_id string, max_attempts long, score double"
    batches = [[(1, 1, "t", 5, 0.1), (2, 1, "t", 5, 0.2), (3, 1, "t", 5, 0.3)], [(14, 2, "t", 5, 0.4)], [(14, 3, "t", 5, 0.5), (14, 1, "t", 5, None)]]
    table = str(tmp_path / "s")
    for b in batches[:2]:
        merge_batch(spark, spark.createDataFrame(b, schema), table, 5, part_ids=10)
    before = sorted(os.listdir(f"{table}/part=0"))
    merge_batch(spark, spark.createDataFrame(batches[2], schema), table, 5, part_ids=10)
    merge_batch(spark, spark.createDataFrame([], schema), table, 5, part_ids=10)
    assert sorted(os.listdir(f"{table}/part=0")) == before
    rows = {r.session_id: r for r in read_sessions(spark, table).collect()}
    assert rows[14].scores == [0.01, 0.4, 0.5] and rows[1].steps == 1


def test_weeks_run_from_monday_across_the_year(spark):
    days = ["2025-12-28 23:59:59", "2025-12-29 00:00:00", "2026-01-01 12:00:00", "2026-01-04 23:59:59", "2026-01-05 00:00:00", "1969-12-28 10:00:00"]
    weeks = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d string").select(F.to_timestamp("d").alias("ts")).select(calendar_week()).collect()]
    assert [w - weeks[1] for w in weeks[:5]] == [-1, 0, 0, 0, 1] and weeks[5] == -1


def test_merge_by_week_equals_one_pass(spark, tiny):
    history = spark.read.parquet(f"{tiny}/attempt_history.parquet")
    want = py_summary(py_progress([r.asDict() for r in history.collect()]))
    assert {r.session_id: tuple(r) for r in session_summary_by_week_job(spark, tiny).collect()} == want


def test_transcript_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        got = rows_of(episode_transcript_job(spark, d))
        assert got == duck_rows(d, EPISODE_TRANSCRIPT_SQL, ("attempt_log", "responses"))
        assert any(r[-1] is None for r in got) and any(r[-1] for r in got)


def test_latest_response_counts(spark):
    # Made-up responses: two at the same time, an earlier one, a blank one and one without an attempt.
    progress = attempt_progress(spark.createDataFrame([(1, 1, "t", 5, 0.1), (1, 2, "t", 5, 0.2), (1, 3, "t", 5, 0.2)],
                                                      "session_id long, seq long, task_id string, max_attempts long, score double"))
    responses = spark.createDataFrame([(7, 1, 1, 50, "old"), (8, 1, 1, 60, "```sql\nx\n```"), (9, 1, 1, 60, "y"), (5, 1, 2, 60, " "), (6, 2, 1, 60, "z")],
                                      "response_id long, session_id long, seq long, created_at long, response string")
    assert sorted((r.seq, r.response_id, r.answer) for r in with_answers(progress, responses).collect() if r.answer is not None) == [(1, 9, "y"), (2, 5, "")]
