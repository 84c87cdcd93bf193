"""Exact results when one key holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from veritab.operators.attempts import attempt_progress, session_summary
from veritab.operators.constraints import foreign_key_violations
from veritab.plans import shop
from veritab.plans import query_pairs as qp
from veritab.plans.sales import read_partitioned_by_year, write_partitioned_by_year
from veritab.session import fresh_path


def test_attempts_with_one_huge_session(spark):
    # Made-up log: session 0 has 30,000 attempts (a third of the rows).
    n = 90_000
    log = spark.range(n).select(
        F.when(F.col("id") < n // 3, F.lit(0)).otherwise(F.col("id") % 5000 + 1).alias("session_id"),
        (F.col("id") * 7919 % 100_003).alias("seq"),
        F.lit("t").alias("task_id"),
        F.lit(7).cast("bigint").alias("max_attempts"),
        F.lit(0.4).alias("score"),
    )
    rows = attempt_progress(log).filter("session_id = 0").orderBy("attempt").collect()
    seqs = sorted(r.seq for r in log.filter("session_id = 0").select("seq").collect())[:7]
    assert [r.seq for r in rows] == seqs and rows[-1].done and len(rows) == 7
    s = session_summary(log).filter("session_id = 0").first()
    assert s.steps == 7 and s.scores == [0.4] * 7


def test_walk_in_buyer_holding_a_third_of_orders(spark):
    orders = spark.range(30_000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 100 + 2)
        .alias("customer_id"),
        F.lit(1).cast("bigint").alias("product_id"),
        F.lit(2).cast("bigint").alias("quantity"),
        F.lit(10).cast("decimal(18,2)").alias("unit_price"),
        F.lit("2024-01-01").cast("date").alias("order_date"),
        F.lit("completed").alias("status"),
    )
    buyers = spark.range(1, 102).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("b"), F.col("id")).alias("customer_name"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("country"))
    out = {r.customer_name: r.rev for r in shop.revenue_by_customer(orders, buyers).collect()}
    assert out["b1"] == 10_000 * 20


def test_foreign_key_with_a_hot_missing_value(spark):
    child = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 50).alias("k"))
    parent = spark.range(50).select(F.col("id").alias("k"))
    assert foreign_key_violations(child, "k", parent, "k").first().v == 20_000


def test_suite_larger_than_one_chunk(spark):
    spark.range(10).createOrReplaceTempView("t_ten")
    pairs = [(i, "f", f"SELECT id FROM t_ten WHERE id < {i % 10}", "SELECT id FROM t_ten")
             for i in range(70)]
    out = {r.pair_id: r for r in qp.grade_pairs(spark, pairs, chunk=32).collect()}
    assert len(out) == 70
    assert out[0].strict_score == 0.01 and out[5].overlap == 0.5 and out[5].graded_score == 0.4


def test_a_heavy_year_is_written_by_several_tasks(spark):
    # Made-up facts of a single year.
    facts = spark.range(200_000).selectExpr(
        "id AS sale_id", "uuid() AS region", "'s' AS salesperson", "'c' AS product_category",
        "CAST(1 AS DECIMAL(18,2)) AS revenue", "1L AS units_sold", "1L AS sale_month", "2024L AS sale_year")
    path = fresh_path(spark, "heavy-year")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned_by_year(facts, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = read_partitioned_by_year(spark, path)
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 2
