"""Schema checks and answer extraction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritab.operators.code_blocks import response_payloads
from veritab.operators.constraints import SALES_CONSTRAINTS, SHOP_CONSTRAINTS, constraint_report
from veritab.sources.tables import read_table


def shop_constraint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t) for t in ("buyers", "products", "shop_orders")}
    return constraint_report(tables, SHOP_CONSTRAINTS)


def sales_constraint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t)
              for t in ("sales_regions", "sellers", "sale_records")}
    return constraint_report(tables, SALES_CONSTRAINTS)


def response_code_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_payloads(read_table(spark, data_dir, "responses"))
