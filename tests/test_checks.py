"""Constraint reports against SQL on DuckDB; answer extraction against a
plain-Python statement of the rules."""

from __future__ import annotations

import re

import pytest

from veritab.operators import constraints as cons
from veritab.operators.code_blocks import code_block
from veritab.plans import checks
from conftest import duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_constraint_reports_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    shop = rows_of(checks.shop_constraint_report_job(spark, d))
    assert shop == duck_rows(d, cons.SHOP_CONSTRAINT_REPORT_SQL,
                             ["buyers", "products", "shop_orders"])
    assert len(shop) == 13
    sales = rows_of(checks.sales_constraint_report_job(spark, d))
    assert sales == duck_rows(d, cons.SALES_CONSTRAINT_REPORT_SQL,
                              ["sales_regions", "sellers", "sale_records"])
    assert len(sales) == 13


def py_payload(text):
    if text is None:
        return None
    if "```" in text:
        for b in text.split("```")[1::2]:
            b = b.strip()
            if b[:3].lower() in ("sql", "csv"):
                b = b[3:]
            elif b[:4].lower() == "json":
                b = b[4:]
            b = b.strip()
            if b:
                return b
    return text.strip() or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_code_blocks_match_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    src = {r.response_id: r.response
           for r in spark.read.parquet(f"{d}/responses.parquet").collect()}
    got = {r.response_id: r.payload for r in checks.response_code_blocks_job(spark, d).collect()}
    assert got == {k: py_payload(v) for k, v in src.items()}


def test_code_block_cases(spark):
    # Made-up responses covering fences, tags and blanks.
    cases = [
        "Answer:\n```sql\nSELECT 1\n```", "```CSV\na,b\n``` done", "```json ``` then ```x```",
        "```\nunclosed", "no fence", "   ", None, "```python\nprint(1)\n```",
        "```sql```  ```SQLite\nq```", " ```　 ``` ",
    ]
    df = spark.createDataFrame([(c,) for c in cases], "r string")
    got = [r[0] for r in df.select(code_block("r")).collect()]
    assert got == [py_payload(c) for c in cases]
    assert got[7] == "python\nprint(1)" and got[8] == "ite\nq"
