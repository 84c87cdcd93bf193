"""Cleaning exercises: the dirty file of every batch with the rows each recipe should leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.submissions import ORDER_COLUMNS, every_recipe, expected_rows
from veritab.sources.tables import read_table


def csv_field(value: Column) -> Column:
    """A field of a CSV line: null is empty, and only fields that need it are quoted."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\n\r]'), quoted).otherwise(text), F.lit(""))


def cleaning_exercises(raw: DataFrame) -> DataFrame:
    """One row per batch and recipe: the batch as CSV text and the expected rows, both in ascending order.

    A batch is one export file, so its rows fit in a cell.  The text is put
    together once per batch, and the rows are cleaned once for all recipes.
    """
    row = F.struct(*ORDER_COLUMNS)
    lines = F.transform(F.sort_array(F.collect_list(row)), lambda r: F.concat_ws(",", *[csv_field(r[c]) for c in ORDER_COLUMNS]))
    files = raw.groupBy("batch_id").agg(F.array_join(F.concat(F.array(F.lit(",".join(ORDER_COLUMNS))), lines), "\n").alias("dirty_csv"))
    kept = expected_rows(raw, every_recipe(raw)).groupBy("batch_id", "recipe").agg(F.sort_array(F.collect_list(row)).alias("expected"))
    nothing = F.array().cast(kept.schema["expected"].dataType)
    return (every_recipe(raw).join(files, "batch_id").join(kept, ["batch_id", "recipe"], "left")
            .select("batch_id", "recipe", "dirty_csv", F.coalesce("expected", nothing).alias("expected")))


def cleaning_exercises_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_exercises(read_table(spark, data_dir, "raw_orders"))
