"""Which queries answer differently once their tables are held to the constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.compare import result_difference
from veritab.operators.constraints import SHOP_CONSTRAINTS, Constraint, with_broken_rules
from veritab.session import fresh_path
from veritab.sources.sql import read_only_sql
from veritab.sources.tables import SHOP_TABLES, load_tables, read_table


def enforce(tables: dict[str, DataFrame], constraints: tuple[Constraint, ...], folder: str) -> dict[str, DataFrame]:
    """Store each table without repeats and without rows that break a rule; parents come first.

    Rows only have to refer to rows that were kept.
    """
    kept: dict[str, DataFrame] = {}
    for name, df in tables.items():
        judged = with_broken_rules({**kept, name: df}, name, constraints)
        judged.filter(F.size("broken_rules") == 0).drop("broken_rules").write.parquet(f"{folder}/{name}")
        kept[name] = df.sparkSession.read.parquet(f"{folder}/{name}")
    return kept


def result_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the size of both results, and the rows that each has without a counterpart in the other."""
    names = [f"c{i}" for i in range(len(before.columns))]
    difference = result_difference(before.toDF(*names), after.toDF(*names))
    surplus = F.col("got_copies") - F.col("want_copies")
    changed = difference.agg(F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)).alias("vanished"),
                             F.coalesce(F.sum(F.greatest(-surplus, F.lit(0))), F.lit(0)).alias("appeared"))
    return changed.select(before.agg(F.count(F.lit(1))).scalar().alias("delivered_rows"), "vanished", "appeared").select(
        "delivered_rows", (F.col("delivered_rows") - F.col("vanished") + F.col("appeared")).alias("enforced_rows"),
        "vanished", "appeared", ((F.col("vanished") > 0) | (F.col("appeared") > 0)).alias("affected"))


def dirty_data_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every expected query of both suites, how its result changes once the shop tables are enforced.

    The tables stay registered in their delivered form.
    """
    suites = {name: read_table(spark, data_dir, name).collect() for name in ("query_pairs", "costly_pairs")}
    texts = [(suite, r.pair_id, r.expected_sql) for suite, rows in suites.items() for r in rows]
    delivered = load_tables(spark, data_dir, SHOP_TABLES)
    before = [read_only_sql(spark, text) for _, _, text in texts]
    for name, df in enforce(delivered, SHOP_CONSTRAINTS, fresh_path(spark, "enforced")).items():
        df.createOrReplaceTempView(name)
    after = [read_only_sql(spark, text) for _, _, text in texts]
    load_tables(spark, data_dir, SHOP_TABLES)
    out = None
    for (suite, pair_id, _), b, a in zip(texts, before, after):
        row = result_change(b, a).select(F.lit(suite).alias("suite"), F.lit(pair_id).cast("long").alias("pair_id"), "*")
        out = row if out is None else out.unionByName(row)
    return out
