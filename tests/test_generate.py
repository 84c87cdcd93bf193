"""Generators: same rows under any partitioning, the stated shares, valid keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from veritab.operators.cleaning import clean
from veritab.sources import generate as g


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_dirty_orders_independent_of_partitioning(spark):
    a = g.gen_dirty_orders(spark, 3000, seed=7, partitions=1)
    b = g.gen_dirty_orders(spark, 3000, seed=7, partitions=13)
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(g.gen_dirty_orders(spark, 3000, seed=8))


def test_dirty_orders_shares_and_faults(spark):
    df = g.gen_dirty_orders(spark, 20000, seed=1).cache()
    n = df.count()
    assert 20000 * 1.08 < n < 20000 * 1.14
    blank = df.filter(F.col("customer_name").isNull() | (F.trim("customer_name") == "")).count()
    assert 0.12 < blank / n < 0.18
    for value in ("unknown", "NaN", "1d", "50.00"):
        assert df.filter(F.col("price") == value).count() > 0
    assert df.filter(F.col("price").contains(",")).count() > 0
    for value in ("", "invalid", "2.5", "0"):
        assert df.filter(F.col("quantity") == value).count() > 0
    assert df.filter(F.col("order_date").contains("/")).count() > 0
    assert df.groupBy(df.columns).count().filter("count > 1").count() > 0
    assert clean(df, "standard").count() > 0
    df.unpersist()


def test_shop_keys_valid_and_statuses(spark):
    t = g.gen_shop(spark, 50, 20, 5000, seed=3)
    o = t["shop_orders"]
    assert o.count() == 5000
    walk_in = o.filter("customer_id = 1").count() / o.count()
    assert 0.06 < walk_in < 0.10
    assert o.filter(F.col("unit_price").isNull()).count() == 0
    assert o.join(t["buyers"], "customer_id", "left_anti").count() == 0
    assert o.join(t["products"], "product_id", "left_anti").count() == 0
    share = o.filter("status = 'completed'").count() / 5000
    assert 0.55 < share < 0.65
    b = t["buyers"].filter("customer_id = 1").first()
    assert b.email is None and b.country is None
    a = g.gen_shop(spark, 50, 20, 500, seed=3, partitions=1)["shop_orders"]
    b = g.gen_shop(spark, 50, 20, 500, seed=3, partitions=7)["shop_orders"]
    assert _rows(a) == _rows(b)


def test_sales_ranges(spark):
    s = g.gen_sales(spark, 4000, seed=5)
    r = s.agg(F.min("units_sold"), F.max("units_sold"), F.min("sale_month"),
              F.max("sale_month"), F.countDistinct("sale_year"),
              F.min(F.try_divide("revenue", "units_sold")),
              F.max(F.try_divide("revenue", "units_sold"))).first()
    assert (r[0], r[1], r[2], r[3], r[4]) == (0, 100, 1, 12, 2)
    assert r[5] >= 50 and r[6] <= 500
    house = s.filter("salesperson = 'Counter Desk'").count() / 4000
    assert 0.07 < house < 0.13
    assert s.select("sale_id").distinct().count() == 4000
