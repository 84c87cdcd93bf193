"""How many sessions were live at once, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.sources.tables import read_table

#: So many sessions the server keeps at once.
MOST_LIVE = 500
HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def live_peaks(events: DataFrame, most: int = MOST_LIVE) -> DataFrame:
    """Per UTC day with a live session: sessions started and live, their peak and its first moment.

    A session is live from its first to its last event, both included.  The
    number live at a moment is a running sum of starts and ends.  It is built
    from one sum per hour, carried on over the calendar, and running sums
    within each hour, so the busiest day is spread over its hours.
    """
    at = F.unix_micros("ts")
    spans = events.groupBy("session_id").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    days = spans.agg(F.floor(F.min("first") / DAY).alias("a"), F.floor(F.max("last") / DAY).alias("b")).filter("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    # Each midnight is a moment of its own, also without events.
    changes = (spans.select(F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("last").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
        .unionByName(days.select((F.col("day") * DAY).alias("at"), F.lit(0).alias("starts"), F.lit(0).alias("ends")))
        .groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("hour", F.floor(F.col("at") / HOUR)))
    # One row per hour of the calendar, however many sessions there are.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("hour").agg(F.sum(F.col("starts") - F.col("ends")).alias("net")).select(
        "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at")
    live = (F.col("carried") + F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0))
            - F.coalesce(F.sum("ends").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    moments = changes.join(carried, "hour").select("at", "starts", live.alias("live"), F.floor(F.col("at") / DAY).alias("day"))
    midnight = F.col("at") == F.col("day") * DAY
    daily = moments.groupBy("day").agg(
        F.sum("starts").alias("started"),
        F.sum(F.when(midnight, F.col("live")).otherwise(F.col("starts"))).alias("live"),
        F.max(F.struct("live", (-F.col("at")).alias("before"))).alias("top"))
    return daily.filter("live > 0").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"), "started", "live",
        F.col("top.live").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"), (F.col("top.live") > most).alias("over_limit"))


def live_session_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sessions per day over both attempt logs."""
    return live_peaks(read_table(spark, data_dir, "attempt_log").unionByName(read_table(spark, data_dir, "attempt_history")))


LIVE_SESSION_PEAKS_SQL = """
WITH s AS (
  SELECT session_id, MIN(ts) AS a, MAX(ts) AS b FROM (SELECT session_id, ts FROM attempt_log UNION ALL SELECT session_id, ts FROM attempt_history) GROUP BY session_id
), d AS (
  SELECT DISTINCT CAST(UNNEST(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM s
), m AS (
  SELECT day, CAST(day AS TIMESTAMP) AS moment FROM d UNION SELECT date_trunc('day', a), CAST(a AS TIMESTAMP) FROM s
), l AS (
  SELECT m.day, m.moment, (SELECT COUNT(*) FROM s WHERE a <= m.moment AND b >= m.moment) AS n FROM m
)
SELECT CAST(day AS DATE) AS day, (SELECT COUNT(*) FROM s WHERE date_trunc('day', a) = l.day) AS started,
  (SELECT COUNT(*) FROM s WHERE a < l.day + INTERVAL 1 DAY AND b >= l.day) AS live,
  MAX(n) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at, MAX(n) > 500 AS over_limit
FROM l GROUP BY l.day
"""
