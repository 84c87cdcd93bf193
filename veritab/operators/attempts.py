"""Attempt logs: per-attempt progress, per-session summaries, per-task outcomes.

Rules.  Identical repeated events count once.  A session's attempts are
taken in ascending ``seq`` order and numbered 1, 2, … without gaps.  The
score is clamped to [0.01, 0.99], a missing score counting as 0.01.  An
attempt is ``done`` when its score is at least 0.99 or its number reaches
the session's limit, and attempts after the first done one are dropped.

Because an attempt whose number reaches the limit is done, a session never
keeps more than ``max_attempts`` attempts: only its ``max_attempts``
smallest distinct ``seq`` values can matter.  The batch plan uses that
bound: a ``row_number() <= K`` filter with K the largest limit in the log,
which Spark executes as a per-task group limit before the shuffle, so even
a session holding a large share of all events sends at most K rows per
task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritab.operators.code_blocks import RESPONSE_PAYLOADS_SQL, code_block

EVENT_COLUMNS = ("session_id", "seq", "task_id", "max_attempts", "score")

SUMMARY_COLUMNS = ("session_id", "task_id", "steps", "last_score", "best_score", "scores",
                   "done", "success")


def clamp_score(c) -> F.Column:
    """Scores limited to [0.01, 0.99]; a missing score counts as 0.01."""
    return F.least(F.lit(0.99), F.greatest(F.lit(0.01), F.coalesce(c, F.lit(0.01))))


def largest_limit(log: DataFrame) -> int:
    """The largest attempt limit in the log (one aggregate value)."""
    k = log.agg(F.max("max_attempts")).first()[0]
    return int(k or 0)


def attempt_progress(log: DataFrame, limit: int | None = None,
                     keep_raw: bool = False) -> DataFrame:
    """Replay each session's attempts in seq order (see module rules).

    ``limit`` is an upper bound on every session's ``max_attempts``; it is
    measured from the log when not given.  ``keep_raw`` adds the unclamped
    score (``raw_score``) and ``max_attempts`` of each kept attempt.
    """
    k = largest_limit(log) if limit is None else limit
    events = log.select(*EVENT_COLUMNS).distinct()
    by_seq = Window.partitionBy("session_id").orderBy("seq")
    head = (events.withColumn("attempt", F.row_number().over(by_seq))
            .filter(F.col("attempt") <= F.lit(k)))
    running = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("session_id")
    scored = (
        head.withColumn("raw_score", F.col("score"))
        .withColumn("score", clamp_score(F.col("score")))
        .withColumn("best_so_far", F.max("score").over(running))
        .withColumn("attempts_left",
                    F.greatest(F.lit(0), F.col("max_attempts") - F.col("attempt")))
        .withColumn("done", (F.col("score") >= 0.99)
                    | (F.col("attempt") >= F.col("max_attempts")))
        .withColumn("_first_done",
                    F.min(F.when(F.col("done"), F.col("attempt"))).over(whole))
    )
    extra = ["raw_score", "max_attempts"] if keep_raw else []
    return scored.filter(
        F.col("_first_done").isNull() | (F.col("attempt") <= F.col("_first_done"))
    ).select(
        "session_id", "seq", "task_id", F.col("attempt").cast("bigint").alias("attempt"),
        "score", "best_so_far", F.col("attempts_left").cast("bigint").alias("attempts_left"),
        "done", *extra,
    )


def session_summary_from_progress(progress: DataFrame, keep_events: bool = False) -> DataFrame:
    """One row per session from its kept attempts.

    The score list is built from at most ``max_attempts`` rows per session.
    With ``keep_events`` (progress from ``attempt_progress(..., keep_raw=True)``)
    the same aggregate also collects ``kept``: the raw kept attempts (seq,
    task_id, max_attempts, score), enough to merge later events.
    """
    ordered = F.sort_array(F.collect_list(F.struct("attempt", "score")))
    extra = []
    if keep_events:
        extra = [F.collect_list(F.struct(
            "seq", "task_id", "max_attempts", F.col("raw_score").alias("score"))).alias("kept")]
    return (
        progress.groupBy("session_id")
        .agg(
            F.min_by("task_id", "attempt").alias("task_id"),
            F.count(F.lit(1)).cast("bigint").alias("steps"),
            F.max_by("score", "attempt").alias("last_score"),
            F.max("score").alias("best_score"),
            ordered.alias("_ordered"),
            F.max_by("done", "attempt").alias("done"),
            *extra,
        )
        .select(
            "session_id", "task_id", "steps", "last_score", "best_score",
            F.col("_ordered.score").alias("scores"), "done",
            (F.col("best_score") > 0.01).alias("success"),
            *(["kept"] if keep_events else []),
        )
    )


def session_summary(log: DataFrame, limit: int | None = None) -> DataFrame:
    """Summarise each session: steps, last and best score, scores, done, success."""
    return session_summary_from_progress(attempt_progress(log, limit))


def task_outcomes(summary: DataFrame) -> DataFrame:
    """Per task: sessions, finished, successes, success rate, mean best score
    and mean length."""
    return summary.groupBy("task_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if("done").cast("bigint").alias("finished"),
        F.count_if("success").cast("bigint").alias("successes"),
        (F.count_if("success") / F.count(F.lit(1))).cast("double").alias("success_rate"),
        F.avg("best_score").alias("mean_best_score"),
        F.avg("steps").alias("mean_steps"),
    )


def summary_with_kept(progress: DataFrame) -> DataFrame:
    """Session summaries that also carry their raw kept attempts (``kept``)."""
    return session_summary_from_progress(progress, keep_events=True)


def with_answers(progress: DataFrame, responses: DataFrame) -> DataFrame:
    """Each kept attempt with the answer that was scored.

    An attempt's response has its session and seq; of several the latest one
    counts, then the highest id.  A response without an answer gives an empty
    text, an attempt without a response nulls.  The answer is only extracted
    from the responses chosen.
    """
    latest = Window.partitionBy("session_id", "seq").orderBy(F.desc("created_at"), F.desc("response_id"))
    chosen = (responses.select("session_id", "seq", "response_id", "created_at", "response")
              .withColumn("_place", F.row_number().over(latest)).filter(F.col("_place") == 1)
              .select("session_id", "seq", "response_id", F.coalesce(code_block("response"), F.lit("")).alias("answer")))
    return progress.select("session_id", "seq", "task_id", "attempt", "score", "best_so_far", "done").join(
        chosen, ["session_id", "seq"], "left")


# The same results in plain SQL over a view named attempt_log.
ATTEMPT_PROGRESS_SQL = """
WITH e AS (SELECT DISTINCT session_id, seq, task_id, max_attempts, score FROM attempt_log),
n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY seq) AS attempt,
         LEAST(CAST(0.99 AS DOUBLE), GREATEST(CAST(0.01 AS DOUBLE),
               COALESCE(score, CAST(0.01 AS DOUBLE)))) AS s
  FROM e
), p AS (
  SELECT session_id, seq, task_id, attempt, s AS score,
         MAX(s) OVER (PARTITION BY session_id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
         GREATEST(0, max_attempts - attempt) AS attempts_left,
         (s >= 0.99 OR attempt >= max_attempts) AS done
  FROM n
), f AS (
  SELECT *, MIN(CASE WHEN done THEN attempt END) OVER (PARTITION BY session_id) AS first_done
  FROM p
)
SELECT session_id, seq, task_id, CAST(attempt AS BIGINT) AS attempt, score, best_so_far,
       CAST(attempts_left AS BIGINT) AS attempts_left, done
FROM f WHERE first_done IS NULL OR attempt <= first_done
"""

SESSION_SUMMARY_SQL = f"""
WITH progress AS ({ATTEMPT_PROGRESS_SQL})
SELECT session_id, arg_min(task_id, attempt) AS task_id, COUNT(*) AS steps,
       arg_max(score, attempt) AS last_score, MAX(score) AS best_score,
       list(score ORDER BY attempt) AS scores, arg_max(done, attempt) AS done,
       MAX(score) > 0.01 AS success
FROM progress GROUP BY session_id
"""

EPISODE_TRANSCRIPT_SQL = f"""
WITH progress AS ({ATTEMPT_PROGRESS_SQL}), payloads AS ({RESPONSE_PAYLOADS_SQL}),
chosen AS (
  SELECT session_id, seq, arg_max(response_id, (created_at, response_id)) AS response_id FROM responses GROUP BY session_id, seq
)
SELECT p.session_id, p.seq, task_id, attempt, score, best_so_far, done, c.response_id,
       CASE WHEN c.response_id IS NOT NULL THEN COALESCE(payload, '') END AS answer
FROM progress p LEFT JOIN chosen c ON c.session_id = p.session_id AND c.seq = p.seq
LEFT JOIN (SELECT DISTINCT response_id, payload FROM payloads) a ON a.response_id = c.response_id
"""
