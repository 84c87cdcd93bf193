"""Loads under constraints: every order lands in one table, and a repeated load adds nothing."""

from __future__ import annotations

import os

import pytest

from conftest import duck_rows, rows_of
from veritab.operators.constraints import SHOP_CONSTRAINTS, with_broken_rules
from veritab.plans.loading import SHOP_ORDERS_ENFORCED_LOAD_SQL, load_enforced, load_shop_orders, shop_orders_enforced_load_job
from veritab.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_equals_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = rows_of(shop_orders_enforced_load_job(spark, d))
    assert rows == duck_rows(d, SHOP_ORDERS_ENFORCED_LOAD_SQL, ("shop_orders", "buyers", "products"))
    assert any(r[-1] for r in rows) and any(not r[-1] for r in rows)


def test_second_load_changes_neither_table(spark, tiny, tmp_path):
    paths = f"{tmp_path}/orders", f"{tmp_path}/quarantine"
    load_shop_orders(spark, tiny, *paths)
    before = [rows_of(spark.read.parquet(p)) for p in paths]
    load_shop_orders(spark, tiny, *paths)
    assert [rows_of(spark.read.parquet(p)) for p in paths] == before
    assert before[0] and not {r[0] for r in before[0]} & {r[0] for r in before[1]}


def test_every_kind_of_rule(spark, tmp_path):
    # Made-up orders: a repeat, a shared key, nulls and unknown parents.
    rows = [(1, 1, 1, 1, "done"), (1, 1, 1, 1, "done"), (2, 1, 1, 1, "done"), (2, 1, 1, 2, "done"), (3, None, 9, None, None), (4, 8, 1, 1, "x")]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, product_id long, quantity long, status string").selectExpr(
        "order_id", "customer_id", "product_id", "quantity", "1.00BD AS unit_price", "DATE'2024-01-01' AS order_date", "status")
    tables = {"shop_orders": orders, "buyers": spark.createDataFrame([(1, "a", "b", "c")] * 2, SCHEMAS["buyers"]),
              "products": spark.createDataFrame([(1, "p", None, None)], SCHEMAS["products"])}
    judged = with_broken_rules(tables, "shop_orders", SHOP_CONSTRAINTS)
    assert sorted((r.order_id, r.broken_rules) for r in judged.collect()) == [
        (1, []), (2, ["primary_key order_id"]), (2, ["primary_key order_id"]),
        (3, ["foreign_key product_id", "not_null customer_id", "not_null quantity", "not_null status"]), (4, ["foreign_key customer_id"])]
    # A load that stopped after the first table goes on with the second.
    load_enforced(judged.where("size(broken_rules) = 0"), "order_id", f"{tmp_path}/a", f"{tmp_path}/b")
    load_enforced(judged, "order_id", f"{tmp_path}/a", f"{tmp_path}/b")
    assert spark.read.parquet(f"{tmp_path}/a").count() == 1 and spark.read.parquet(f"{tmp_path}/b").count() == 4
    assert os.path.isdir(f"{tmp_path}/a")
