"""Attempt progress and session summaries maintained from an event stream.

Each micro-batch is merged into an ordinary partitioned table, as monthly or
weekly batches are (``veritab.plans.sessions.merge_batch``).  The table holds
all that a later event can change, so the stream keeps no state of its own
besides which files it has read.  A micro-batch that is replayed after a stop
brings the same events again and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritab.operators.attempts import attempt_progress, session_summary
from veritab.plans.sessions import PART_IDS, merge_batch, read_progress, read_sessions
from veritab.sources.tables import read_if_present
from veritab.streaming.common import run_available


def run_progress(spark: SparkSession, events: DataFrame, table: str, checkpoint: str, summarise: bool = False,
                 part_ids: int = PART_IDS) -> DataFrame:
    """Merge every available event into the table at ``table`` and return its rows.

    Events may arrive late, out of order or twice.  The table has a row per
    session and seq or, with ``summarise``, per session.
    """
    run_available(events.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, _: merge_batch(spark, batch, table, summarise=summarise, part_ids=part_ids))
                  .trigger(availableNow=True).start())
    if read_if_present(spark, table) is None:  # no event yet
        nothing = spark.createDataFrame([], events.schema)
        return session_summary(nothing, 0) if summarise else attempt_progress(nothing, 0)
    return read_sessions(spark, table) if summarise else read_progress(spark, table)
