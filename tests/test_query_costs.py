"""Rows that queries read: every use of a table counts, wherever it stands in the query."""

from __future__ import annotations

import pytest

from conftest import duck_rows
from veritab.plans.query_costs import query_costs, query_pair_timing_job, returned_rows, table_uses
from veritab.sources.tables import SHOP_TABLES, load_tables

# Queries and how often they read buyers, products and shop_orders.
USES = {
    "SELECT 'shop_orders' AS products -- buyers\n": (0, 0, 0),
    "SELECT customer_id FROM buyers WHERE FALSE LIMIT 1;": (1, 0, 0),
    "SELECT a.order_id FROM shop_orders a JOIN Shop_Orders b ON a.order_id = b.order_id": (0, 0, 2),
    "WITH o AS (SELECT * FROM shop_orders), p AS (SELECT * FROM o, products) SELECT (SELECT COUNT(*) FROM p) + (SELECT MAX(order_id) FROM o)": (0, 1, 2),
    "WITH unused AS (SELECT * FROM buyers) SELECT 1": (0, 0, 0),
    "SELECT * FROM buyers b WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = b.customer_id AND o.product_id IN "
    "(SELECT product_id FROM products)) UNION ALL SELECT * FROM buyers": (2, 1, 1),
    "SELECT customer_id, (WITH q AS (SELECT * FROM products) SELECT COUNT(*) FROM q JOIN q r USING (product_id)) FROM buyers": (1, 2, 0),
}


@pytest.mark.parametrize("text", USES)
def test_every_use_counts(spark, tiny, text):
    load_tables(spark, tiny, SHOP_TABLES)
    assert tuple(table_uses(spark.sql(text), SHOP_TABLES)[t] for t in SHOP_TABLES) == USES[text]


def test_a_failing_query_leaves_the_others_counted(spark):
    fails = spark.sql("SELECT 1 / (id - 3) AS x, id AS x FROM range(5)")
    assert returned_rows({1: spark.range(3), 2: fails, 3: spark.range(4), 4: spark.range(0)}) == {1: 3, 3: 4, 4: 0}


def test_refused_candidates_have_no_figures(spark, tiny):
    load_tables(spark, tiny, SHOP_TABLES)
    suite = spark.createDataFrame(
        [(1, " ", "SELECT 1 AS a"), (2, "DROP VIEW buyers", "SELECT * FROM buyers"), (3, "SELECT * FROM buyers, buyers b LIMIT 0", "SELECT customer_id FROM buyers LIMIT 2")],
        "pair_id long, candidate_sql string, expected_sql string")
    rows = query_costs(spark, {"own": suite}, {"buyers": 10, "products": 1, "shop_orders": 1}, chunk=2).collect()
    assert [tuple(r)[1:] for r in rows] == [(1, None, 0, None, None, 1), (2, None, 10, None, None, spark.table("buyers").count()), (3, 20, 10, 2.0, 0, 2)]


def test_both_suites(spark, sf):
    rows = {(r.suite, r.pair_id): r for r in query_pair_timing_job(spark, sf).collect()}
    assert len(rows) == 32
    for suite in ("query_pairs", "costly_pairs"):
        for pair_id, expected in duck_rows(sf, f"SELECT pair_id, expected_sql FROM {suite}", (suite,)):
            found = duck_rows(sf, f"SELECT COUNT(*) FROM ({expected.rstrip().rstrip(';')})", SHOP_TABLES)
            assert rows[suite, pair_id].want_rows == found[0][0]
            assert (rows[suite, pair_id].want_read > 0) == (" from " in f"{expected} ".lower().replace("\n", " "))
    assert any(r.got_rows is None for r in rows.values()) and any((r.read_ratio or 0) > 1 for r in rows.values())
