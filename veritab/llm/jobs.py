"""Every operator of this package over a folder of tables.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and
returns one row per document, page or query vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.llm import attention_lm, conversation_trie, decontamination, lexical_search, license_notices, near_duplicates, neighbours, pieces, repeated_passages, secret_scan, toxicity, url_filter

#: A document is called toxic from this probability on.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _text_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside fold 2 of 4, which stays for testing."""
    return toxicity.fit(docs.select("doc_id", "text"), labels.select("doc_id", "toxic").where(_fold("doc_id", 4) != 2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks those never learned from."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model, column="score")
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, in windows of ten words."""
    found = decontamination.with_contamination(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        _text_sha256(F.array_join("contamination.items", ",")).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"), "contamination.spans")


def piece_model_file() -> str:
    """The piece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as piece ids, and whether they decode to exactly its text."""
    docs = pieces.with_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model_file())
    decode = pieces.decoder(spark, piece_model_file())
    return docs.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
                       decode("piece_ids").eqNullSafe(F.col("text")).alias("round_trip"))


#: Verdicts on whole hosts and parts of them.
HOST_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: host rules first, then URL patterns, each in a column of its own."""
    hosts = [host + path for _, host, path in HOST_RULES]
    rules = [url_filter.host_rule(*x) for x in HOST_RULES] + [url_filter.pattern_rule(*x) for x in url_filter.DEFAULT_PATTERNS]
    return url_filter.with_verdict(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", F.when(F.col("rule").isin(hosts), F.col("rule")).alias("rule"), "verdict",
        F.when(~F.col("rule").isin(hosts), F.col("rule")).alias("pattern"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts of the known kinds and all places."""
    found = secret_scan.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["rank"] < len(secret_scan.KNOWN))
    counts = [number(kind) for kind in secret_scan.KNOWN]
    return found.select("doc_id", *counts, _text_sha256(places(known)).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document; a document without words is its own."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    classes = near_duplicates.near_duplicate_classes(docs).withColumnRenamed("id", "doc_id").distinct()
    return docs.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what is left."""
    docs = repeated_passages.with_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the attention model; fold 2 of 7 is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(_fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"))
    return attention_lm.with_scores(docs, ~F.col("held_out"), piece_model_file())


def with_shared_openings(conversations: DataFrame, block: int = 20, most: int = 3) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns come from the first conversation of their block of ids.

    How many turns that are, 0 to ``most``, depends on crc32 of the id.  Returns
    the turns with their position ``pos``, and all ids, as some may have no turn left.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).where(
        "conv_id IS NOT NULL").select("conv_id", F.row_number().over(order).cast("long").alias("pos"), "role", "text")
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    ids = conversations.select("conv_id").dropna().distinct()
    openings = turns.where((F.col("conv_id") % block == 0) & (F.col("pos") <= most)).withColumnRenamed("conv_id", "first_id")
    opened = (ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % block).alias("first_id"), shared.alias("shared"))
              .join(openings, "first_id").where("pos <= shared"))
    return turns.where(F.col("pos") > shared).unionByName(opened.select("conv_id", "pos", "role", "text")), ids


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct opening of the conversations, with its members, branching and words that sharing it saves."""
    return conversation_trie.prefix_trie(*with_shared_openings(_table(spark, data_dir, "conversations")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or resembles, and how closely at best."""
    docs = license_notices.with_notices(_table(spark, data_dir, "documents").select("doc_id", "text"))
    named = F.filter("licenses.notices", lambda x: x["notice"].isin([n.text for n in license_notices.NAMES]))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    first_words = F.transform(named, lambda x: x["first_word"])
    return docs.select(
        "doc_id", "licenses.n_words", F.size(named).cast("long").alias("n_base"), F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses.notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses.notices", lambda x: x["similarity"])), F.lit(0.0)).alias("score"), "licenses.notices")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
