"""Reports over the cleaning, grading and attempt jobs.

- ``cleaning_report``: what the cleaning rules find in each raw export
  file, so a data team can see which files are dirty and how.
- ``recipe_grade_summary``: how submissions fare per cleaning recipe.
- ``attempt_funnel``: per task and attempt number, how many sessions get
  that far, how many end there and their mean score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.functions.text import numeral_value, strip, whole_value
from veritab.operators.attempts import attempt_progress
from veritab.operators.cleaning import CLEAN_COLUMNS
from veritab.operators.submissions import grade_submissions
from veritab.sources.tables import read_table

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Per raw batch: rows, exact repeats, and among distinct rows the blank
    names, unreadable prices, invalid quantities, missing countries and
    dates not in YYYY-MM-DD form.

    Exact repeats are counted by grouping on the whole row (partially
    aggregated, so a file full of copies collapses map-side); the per-batch
    counts are a second aggregate over the distinct rows.
    """
    copies = raw.select(*CLEAN_COLUMNS).groupBy(*CLEAN_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    name = strip("customer_name")
    price = numeral_value(strip(F.regexp_replace(F.col("price"), ",", "")))
    qty = whole_value(strip("quantity"))
    return copies.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(name.isNull() | (name == "")).cast("bigint").alias("blank_names"),
        F.count_if(price.isNull()).cast("bigint").alias("bad_prices"),
        F.count_if(qty.isNull()).cast("bigint").alias("bad_quantities"),
        F.count_if(strip("country").isNull() | (strip("country") == "")).cast("bigint")
        .alias("missing_countries"),
        F.count_if(F.col("order_date").isNull() | ~F.col("order_date").rlike(ISO_DATE))
        .cast("bigint").alias("odd_dates"),
    )


def recipe_grade_summary(grades: DataFrame) -> DataFrame:
    """Per recipe: submissions, how many could not be read, mean and best
    score, and how many scored at least 0.99."""
    return grades.groupBy("recipe").agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        F.count_if(~F.col("readable")).cast("bigint").alias("unreadable"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("best_score"),
        F.count_if(F.col("score") >= 0.99).cast("bigint").alias("perfect"),
    )


def attempt_funnel(progress: DataFrame) -> DataFrame:
    """Per task and attempt number: sessions reaching it, sessions ending on
    it (done) and the mean clamped score of those attempts."""
    return progress.groupBy("task_id", "attempt").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if("done").cast("bigint").alias("ended"),
        F.avg("score").alias("mean_score"),
    )


def cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_report(read_table(spark, data_dir, "raw_orders"))


def recipe_grade_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = read_table(spark, data_dir, "csv_submissions")
    raw = read_table(spark, data_dir, "raw_orders")
    return recipe_grade_summary(grade_submissions(subs, raw))


def attempt_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_funnel(attempt_progress(read_table(spark, data_dir, "attempt_log")))
