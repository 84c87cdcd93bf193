"""Streaming jobs over the tables of a data folder.

Each job reads its table as a stream, processes everything available with
checkpointed progress in the shared work folder, and returns the sink
table read back.  Re-running a job against the same checkpoint and output
resumes where it stopped, without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritab.operators.code_blocks import response_payloads
from veritab.operators.submissions import every_recipe, expected_stats, grade_measured, measured, parse_payloads
from veritab.session import fresh_path
from veritab.sources.tables import read_if_present, read_table
from veritab.streaming.attempts import run_progress
from veritab.streaming.common import run_available, table_stream

GRADES = ("submission_id", "session_id", "rows_points", "nulls_points", "types_points", "casing_points", "score")


def run_payloads(spark: SparkSession, responses: DataFrame, out: str,
                 checkpoint: str) -> DataFrame:
    """Extract answer payloads of a response stream into a parquet file sink."""
    q = (response_payloads(responses).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(out)


def run_grades(spark: SparkSession, submissions: DataFrame, raw: DataFrame, out: str,
               checkpoint: str) -> DataFrame:
    """Grade a stream of submissions into a parquet file sink.

    The expected cleaning of every batch by every recipe is summarised once and
    stored beside ``out``, also for later runs.  Micro-batches join to this
    summary of a few numbers per batch and never read the raw orders.
    """
    expected = f"{out.rstrip('/')}-expected"
    if read_if_present(spark, expected) is None:
        expected_stats(raw, every_recipe(raw)).write.mode("overwrite").parquet(expected)
    graded = grade_measured(measured(parse_payloads(submissions)), spark.read.parquet(expected)).select(*GRADES)
    run_available(graded.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    return spark.read.parquet(out)


def response_code_blocks_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "payload_stream")
    return run_payloads(spark, table_stream(spark, data_dir, "responses"),
                        f"{run}/out", f"{run}/checkpoint")


def attempt_progress_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "progress_stream")
    return run_progress(spark, table_stream(spark, data_dir, "attempt_log"),
                        f"{run}/out", f"{run}/checkpoint")


def session_summary_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "summary_stream")
    return run_progress(spark, table_stream(spark, data_dir, "attempt_log"),
                        f"{run}/out", f"{run}/checkpoint", summarise=True)


def cleaning_submission_scores_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "grade_stream")
    raw = read_table(spark, data_dir, "raw_orders")
    return run_grades(spark, table_stream(spark, data_dir, "csv_submissions"), raw,
                      f"{run}/out", f"{run}/checkpoint")
