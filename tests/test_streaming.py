"""Streaming jobs end equal to their batch versions, across micro-batches,
late and repeated events, and a restart from the checkpoint."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from veritab.operators.attempts import attempt_progress, session_summary
from veritab.operators.code_blocks import response_payloads
from veritab.operators.submissions import grade_submissions
from veritab.sources.tables import SCHEMAS
from veritab.streaming.attempts import run_progress
from veritab.streaming.common import folder_stream
from veritab.streaming.jobs import run_grades, run_payloads


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in df.collect())


def _split(df, n):
    """The table cut into n pieces in a scrambled order (a stand-in for
    arrival order), each piece to be written as its own file."""
    keyed = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [keyed.filter(F.col("_piece") == i).drop("_piece") for i in range(n)]


def _feed(pieces, folder):
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def log(spark, sf):
    return spark.read.parquet(f"{sf}/attempt_log.parquet").select(
        *SCHEMAS["attempt_log"].fieldNames())


@pytest.mark.parametrize("summarise", [False, True])
def test_attempt_stream_equals_batch_after_restart(spark, log, tmp_path, summarise):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    pieces = _split(log, 5)
    # events of the first pieces are redelivered at the end
    _feed(pieces[:3], src)
    run_progress(spark, folder_stream(spark, src, SCHEMAS["attempt_log"], 1), out, cp, summarise,
                 part_ids=40)
    _feed(pieces[3:] + pieces[:1], src)
    got = run_progress(spark, folder_stream(spark, src, SCHEMAS["attempt_log"], 1), out, cp,
                       summarise, part_ids=40)
    want = session_summary(log) if summarise else attempt_progress(log)
    assert _rows(got) == _rows(want)


def test_payload_stream_equals_batch_after_restart(spark, sf, tmp_path):
    responses = spark.read.parquet(f"{sf}/responses.parquet")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    pieces = _split(responses, 4)
    _feed(pieces[:2], src)
    run_payloads(spark, folder_stream(spark, src, SCHEMAS["responses"], 1), out, cp)
    _feed(pieces[2:], src)
    got = run_payloads(spark, folder_stream(spark, src, SCHEMAS["responses"], 1), out, cp)
    assert _rows(got) == _rows(response_payloads(responses))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grade_stream_equals_batch_after_restart(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    subs = spark.read.parquet(f"{d}/csv_submissions.parquet").select(
        *SCHEMAS["csv_submissions"].fieldNames())
    raw = spark.read.parquet(f"{d}/raw_orders.parquet")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    pieces = _split(subs, 3)
    _feed(pieces[:1], src)
    run_grades(spark, folder_stream(spark, src, SCHEMAS["csv_submissions"], 1), raw, out, cp)
    _feed(pieces[1:], src)
    got = run_grades(spark, folder_stream(spark, src, SCHEMAS["csv_submissions"], 1), raw,
                     out, cp)
    want = grade_submissions(subs, raw).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_grade_stream_reads_no_raw_orders_after_the_first_run(spark, tiny, tmp_path):
    subs = spark.read.parquet(f"{tiny}/csv_submissions.parquet").select(*SCHEMAS["csv_submissions"].fieldNames())
    raw = spark.read.parquet(f"{tiny}/raw_orders.parquet")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    pieces = _split(subs, 2)
    for piece, orders in zip(pieces, (raw, raw.limit(0))):
        _feed([piece], src)
        got = run_grades(spark, folder_stream(spark, src, SCHEMAS["csv_submissions"], 1), orders, out, cp)
    assert _rows(got) == _rows(grade_submissions(subs, raw).select(*got.columns))
