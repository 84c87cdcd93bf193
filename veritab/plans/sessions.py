"""Attempt-log jobs: progress, summaries, transcripts, task outcomes and stored
tables that batches of events are merged into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritab.operators.attempts import (
    EVENT_COLUMNS,
    SUMMARY_COLUMNS,
    attempt_progress,
    largest_limit,
    session_summary,
    summary_with_kept,
    task_outcomes,
    with_answers,
)
from veritab.session import fresh_path
from veritab.sources.tables import read_if_present, read_table

PROGRESS_COLUMNS = ("session_id", "seq", "task_id", "attempt", "score", "best_so_far", "attempts_left", "done")
#: Sessions whose ids lie together share a partition of so many ids.
PART_IDS = 100_000


def _log(spark, data_dir):
    return read_table(spark, data_dir, "attempt_log")


def attempt_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_progress(_log(spark, data_dir))


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_log(spark, data_dir))


def task_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_outcomes(session_summary(_log(spark, data_dir)))


def episode_transcript_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept attempt with its score and the answer behind it."""
    return with_answers(attempt_progress(_log(spark, data_dir)), read_table(spark, data_dir, "responses"))


def _part(part_ids: int) -> Column:
    return F.floor(F.col("session_id") / part_ids).cast("long").alias("part")


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, limit: int | None = None, summarise: bool = True,
                part_ids: int = PART_IDS, parts: Sequence[int] | None = None) -> None:
    """Merge a batch of attempt events into the stored table at ``table``.

    The table has one row per session or, without ``summarise``, per kept
    attempt, and in both cases the raw events behind them.  A session's
    partition follows from its id alone, so the batch names the partitions to
    read and replace, and nothing else is touched.  Their sessions are replayed
    from their kept events and the new ones.  Repeated events
    count once, so merging a batch again gives the same rows.

    ``limit`` is the largest attempt limit in the table and the batch, ``parts``
    are the partitions of the batch; they are measured when not given.  Spark replaces the partitions when the job
    commits.  Plain files can't do that in one step, so keep the table in a
    transactional format where readers or a lost driver may come in between.
    """
    events = batch.select(*EVENT_COLUMNS)
    if parts is None:
        parts = [r.part for r in events.select(_part(part_ids)).distinct().collect()]
    if not parts:
        return
    stored = read_if_present(spark, table)
    if stored is not None:
        stored = stored.filter(F.col("part").isin(list(parts)))
        if summarise:
            stored = stored.select("session_id", F.inline("kept"))
        else:
            stored = stored.select("session_id", "seq", "task_id", "max_attempts", F.col("raw_score").alias("score"))
        events = stored.unionByName(events)
    rows = attempt_progress(events, limit, keep_raw=True)
    (summary_with_kept(rows) if summarise else rows).select("*", _part(part_ids)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SUMMARY_COLUMNS)


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*PROGRESS_COLUMNS)


def calendar_month() -> Column:
    """The number of an event's month, counted on through the years."""
    return F.year("ts") * 12 + F.month("ts")


def calendar_week() -> Column:
    """The number of an event's week from Monday to Sunday (UTC), counted on through the years."""
    days = F.floor(F.unix_seconds("ts") / 86_400)
    return F.floor((days + 3) / 7)  # day 0 was a Thursday


def merge_in_batches(spark: SparkSession, log: DataFrame, batch_no: Column, run: str) -> DataFrame:
    """Cut a log into numbered batches, merge them in ascending order, return the sessions table.

    One scan stores the log partitioned by batch, a heavy batch in several
    files, so each merge reads only its own events.  Which batches there are
    comes from the data.
    """
    batches, table = f"{run}/batches", f"{run}/table"
    log.withColumn("batch", batch_no.cast("int")).hint("rebalance", "batch").write.partitionBy("batch").parquet(batches)
    cut = spark.read.schema(T.StructType([*log.schema.fields, T.StructField("batch", T.IntegerType())])).parquet(batches)
    limit = largest_limit(cut)
    for r in cut.groupBy("batch").agg(F.collect_set(_part(PART_IDS)).alias("parts")).orderBy("batch").collect():
        merge_batch(spark, cut.filter(F.col("batch") == r.batch), table, limit, parts=r.parts)
    # Without any event there is no table yet.
    return session_summary(log, limit) if read_if_present(spark, table) is None else read_sessions(spark, table)


def session_summary_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the attempt log month by month into a sessions table."""
    return merge_in_batches(spark, _log(spark, data_dir), calendar_month(), fresh_path(spark, "sessions"))


def session_summary_by_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two years of attempts week by week into a sessions table."""
    return merge_in_batches(spark, read_table(spark, data_dir, "attempt_history"), calendar_week(), fresh_path(spark, "sessions"))
