"""Ingest order export files as they arrive; a corrected file replaces its batch.

A file's name ends in ``<batch_id>-v<version>``.  Each file is one export of
bounded size and is parsed as one row.  The stored table keeps one row per
batch, with its version and its cleaned rows, so a correction replaces a batch
as a whole, even one without data lines, and a late older version is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.cleaning import CLEAN_COLUMNS, clean
from veritab.operators.submissions import csv_records
from veritab.sources.csv_files import CLEAN_ORDER_SCHEMA
from veritab.sources.tables import read_if_present
from veritab.streaming.common import run_available

FILE_NAME = r".*?(\d+)-v(\d+)(?!.*\d-v\d)"
ROWS = ("order_id", "customer_name", "country", "product", "price", "quantity", "order_date")
#: Batches whose ids lie together share a partition of so many ids.
PART_IDS = 10_000


def order_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream with one row per CSV file in ``folder`` or below: batch_id, version and text."""
    reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    return reader.text(folder, wholetext=True).select(*[F.regexp_extract(path, FILE_NAME, i).cast("long").alias(name) for i, name in ((1, "batch_id"), (2, "version"))],
                                      F.col("value").alias("text"))


def cleaned_batches(files: DataFrame, recipe: str = "standard") -> DataFrame:
    """The newest version of each batch with its cleaned rows: batch_id, version, rows."""
    newest = (files.groupBy("batch_id").agg(F.max(F.struct("version", "text")).alias("file"))
              .select("batch_id", "file.version", csv_records(F.col("file.text")).alias("records")))
    lines = newest.select("batch_id", F.element_at("records", 1).alias("header"), F.explode(F.slice("records", 2, 1 << 30)).alias("line"))
    raw = lines.select("batch_id", *[F.try_element_at("line", F.array_position("header", c).cast("int")).alias(c) for c in ROWS])
    kept = clean(raw.withColumn("order_id", F.col("order_id").cast("long")).select(*CLEAN_COLUMNS), recipe)
    rows = kept.groupBy("batch_id").agg(F.collect_list(F.struct(*ROWS)).alias("rows"))
    return newest.select("batch_id", "version").join(rows, "batch_id", "left").select(
        "batch_id", "version", F.coalesce("rows", F.array().cast(rows.schema["rows"].dataType)).alias("rows"))


def merge_files(spark: SparkSession, files: DataFrame, table: str) -> None:
    """Put the files' batches into the table at ``table`` where they are newer than what it holds.

    Only the partitions of these batches are read and replaced.  Each file is
    opened once, as opening small files takes longer than all else.
    """
    files = files.persist()
    try:
        _merge(spark, files, table)
    finally:
        files.unpersist()


def _merge(spark: SparkSession, files: DataFrame, table: str) -> None:
    part = F.floor(F.col("batch_id") / PART_IDS).cast("long").alias("part")
    touched = [r.part for r in files.select(part).distinct().collect()]
    if not touched:
        return
    new, stored = cleaned_batches(files), read_if_present(spark, table)
    if stored is not None:
        new = new.unionByName(stored.filter(F.col("part").isin(touched)).select(*new.columns))
    newest = new.groupBy("batch_id").agg(F.max_by(F.struct("version", "rows"), "version").alias("b")).select("batch_id", "b.*")
    newest.select("*", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)


def ingest_order_files(spark: SparkSession, folder: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every file that has arrived and return the cleaned rows of all batches with their version."""
    run_available(order_files(spark, folder, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda files, _: merge_files(spark, files, table)).trigger(availableNow=True).start())
    stored = read_if_present(spark, table)
    if stored is None:
        return spark.createDataFrame([], CLEAN_ORDER_SCHEMA).select("batch_id", F.lit(0).cast("long").alias("version"), *ROWS)
    return stored.select("batch_id", "version", F.inline("rows"))
