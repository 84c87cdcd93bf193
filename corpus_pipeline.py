"""Prepare a document corpus for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark passages go, credentials are blacked out, and the
rest is encoded to subword pieces.  Every stage is written as Parquet and read
again, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm import decontamination, jobs, near_duplicates, pieces, secret_scan, toxicity
from veritab.session import fresh_path


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, lets pass."""
    score = _unused(docs, "toxicity")
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, column=score).where(F.col(score) < jobs.TOXIC_FROM).drop(score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group, and of repeated rows one; different texts without words all stay."""
    copy = _unused(docs, "copy_id")
    copies = near_duplicates.near_duplicate_classes(docs).where("id != class_id").select(F.col("id").alias(copy))
    return docs.join(copies, docs.doc_id == copies[copy], "left_anti").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = _unused(docs, "contamination")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.with_contamination(docs, benchmark, column=found).where(F.col(found)["n_hit"] == 0).drop(found)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each credential replaced by a mark and ``n_chars`` counted anew."""
    spans = _unused(docs, "secrets")
    clean = secret_scan.with_secrets(docs, column=spans)
    clean = clean.withColumn("text", secret_scan.redacted(F.col("text"), F.col(spans))).drop(spans)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their subword piece ids."""
    return pieces.with_pieces(docs, jobs.piece_model_file(), column=_unused(docs, "piece_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's output stays in the work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
