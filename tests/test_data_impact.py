"""Query results before and after the shop tables are held to their constraints, checked on DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from veritab.plans.data_impact import dirty_data_impact_job, result_change
from veritab.sources.tables import SHOP_TABLES

ENFORCED_SHOP_SQL = """
CREATE TABLE buyers_ AS SELECT DISTINCT * FROM buyers WHERE customer_name IS NOT NULL;
CREATE TABLE products_ AS SELECT DISTINCT * FROM products;
CREATE TABLE shop_orders_ AS SELECT DISTINCT * FROM shop_orders WHERE quantity IS NOT NULL AND status IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM buyers_) AND product_id IN (SELECT product_id FROM products_);
"""


def test_impact_equals_duckdb(spark, sf):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    texts = {(s, r[0]): r[1] for s in ("query_pairs", "costly_pairs")
             for r in con.execute(f"SELECT pair_id, expected_sql FROM read_parquet('{sf}/{s}.parquet')").fetchall()}
    before = {k: Counter(con.execute(q).fetchall()) for k, q in texts.items()}
    con.execute(ENFORCED_SHOP_SQL)
    for t in SHOP_TABLES:
        con.execute(f"DROP VIEW {t}")
        con.execute(f"ALTER TABLE {t}_ RENAME TO {t}")
    rows = {(r.suite, r.pair_id): r for r in dirty_data_impact_job(spark, sf).collect()}
    assert set(rows) == set(texts)
    limited = {k for k, q in texts.items() if "limit" in q.lower()}  # which of equal rows they return is open
    for k in set(texts) - limited:
        after = Counter(con.execute(texts[k]).fetchall())
        want = before[k].total(), after.total(), (before[k] - after).total(), (after - before[k]).total()
        assert tuple(rows[k])[2:6] == want, (k, texts[k])
        assert rows[k].affected == (want[2] + want[3] > 0)
    assert {r.affected for r in rows.values()} == {True, False}


@pytest.mark.parametrize("before, after, want", [([1, 1, 2, None], [1, 2, 2, None], (4, 4, 1, 1, True)), ([], [], (0, 0, 0, 0, False)), ([1], [], (1, 0, 1, 0, True))])
def test_copies_count(spark, before, after, want):
    sides = [spark.createDataFrame([(x, x) for x in side], "a long, b long").toDF("a", "a") for side in (before, after)]
    assert tuple(result_change(*sides).first()) == want
