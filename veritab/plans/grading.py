"""Grading jobs for submitted cleaned-CSV files.

Each submission names the raw-order batch it cleaned and the recipe it
followed; it is graded against that recipe's cleaning of that batch.  The
submissions are parsed row by row (no shuffle) and joined to a summary of
the expected cleanings, which is computed only for the submitted
(batch, recipe) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritab.operators.cell_diff import cell_differences
from veritab.operators.submissions import (
    column_types,
    grade_submissions,
    parse_payloads,
    submission_rows,
)
from veritab.sources.tables import read_table


def _graded(spark, data_dir):
    subs = read_table(spark, data_dir, "csv_submissions")
    raw = read_table(spark, data_dir, "raw_orders")
    return grade_submissions(subs, raw)


def submission_csv_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every submitted payload as text fields."""
    return submission_rows(parse_payloads(read_table(spark, data_dir, "csv_submissions")))


def submission_column_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred type of every column of every readable submission."""
    return column_types(parse_payloads(read_table(spark, data_dir, "csv_submissions")))


def row_count_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graded(spark, data_dir).select(
        "submission_id", "got_rows", "want_rows", "rows_points").withColumnRenamed(
        "rows_points", "points")


def null_count_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graded(spark, data_dir).select(
        "submission_id", "got_nulls", "want_nulls", "nulls_points").withColumnRenamed(
        "nulls_points", "points")


def type_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graded(spark, data_dir).select(
        "submission_id", "price_points", "quantity_points", "types_points").withColumnRenamed(
        "types_points", "points")


def casing_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graded(spark, data_dir).select(
        "submission_id", "style", "share", "casing_points").withColumnRenamed(
        "casing_points", "points")


def cleaning_submission_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graded(spark, data_dir).select(
        "submission_id", "session_id", "rows_points", "nulls_points", "types_points",
        "casing_points", "score")


def submission_cell_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell and row in which a submission differs from the expected cleaning."""
    return cell_differences(read_table(spark, data_dir, "csv_submissions"), read_table(spark, data_dir, "raw_orders"))
