"""Loading tables under their declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.constraints import SHOP_CONSTRAINTS, with_broken_rules
from veritab.session import fresh_path
from veritab.sources.tables import SHOP_TABLES, read_if_present, read_table


def load_enforced(judged: DataFrame, key: str, stored: str, set_aside: str) -> None:
    """Append rows to the table at ``stored`` or, if they break rules, at ``set_aside``.

    ``judged`` has ``broken_rules`` (see ``with_broken_rules``).  Rows whose key
    is in either table already are left out, so a load that is repeated, or
    that goes on after a stop between the two tables, adds nothing twice.
    """
    spark = judged.sparkSession
    for path, chosen in ((stored, F.size("broken_rules") == 0), (set_aside, F.size("broken_rules") > 0)):
        new = judged.filter(chosen)
        for known in (read_if_present(spark, stored), read_if_present(spark, set_aside)):
            if known is not None:
                new = new.join(known.select(key), key, "left_anti").select(*judged.columns)
        (new.drop("broken_rules") if path == stored else new).write.mode("append").parquet(path)


def load_shop_orders(spark: SparkSession, data_dir: str, stored: str, set_aside: str) -> None:
    """Load the shop orders of a data folder under the shop schema's constraints."""
    tables = {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}
    load_enforced(with_broken_rules(tables, "shop_orders", SHOP_CONSTRAINTS), "order_id", stored, set_aside)


def shop_orders_enforced_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop orders and return both tables, each order with the rules it breaks."""
    run = fresh_path(spark, "shop_orders_load")
    load_shop_orders(spark, data_dir, f"{run}/orders", f"{run}/quarantine")
    valid = spark.read.parquet(f"{run}/orders").withColumn("broken_rules", F.array().cast("array<string>"))
    return valid.unionByName(spark.read.parquet(f"{run}/quarantine"))


SHOP_ORDERS_ENFORCED_LOAD_SQL = """
SELECT *, list_filter([
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM buyers) THEN 'foreign_key customer_id' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'foreign_key product_id' END,
    CASE WHEN quantity IS NULL THEN 'not_null quantity' END,
    CASE WHEN status IS NULL THEN 'not_null status' END], lambda x: x IS NOT NULL) AS broken_rules
FROM (SELECT DISTINCT * FROM shop_orders)
"""
