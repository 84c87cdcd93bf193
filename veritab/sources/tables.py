"""Parquet tables of the workload and their declared schemas.

Each table lives as ``<data_dir>/<name>.parquet``.  Readers select and cast
to the declared types so that later plans see exactly the declared columns;
projection and filters still reach the parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Declared column types of the shop, sales and grading tables.
SCHEMAS: dict[str, T.StructType] = {
    "buyers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", MONEY),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]),
    "sales_regions": T.StructType([
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
    ]),
    "sellers": T.StructType([
        T.StructField("salesperson_id", T.LongType()),
        T.StructField("salesperson_name", T.StringType()),
        T.StructField("region_id", T.LongType()),
    ]),
    "sale_records": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("salesperson", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("revenue", MONEY),
        T.StructField("units_sold", T.LongType()),
        T.StructField("sale_month", T.LongType()),
        T.StructField("sale_year", T.LongType()),
    ]),
    "raw_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("order_date", T.StringType()),
    ]),
    "attempt_log": T.StructType([
        T.StructField("session_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("max_attempts", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("action_type", T.StringType()),
    ]),
    "responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("response", T.StringType()),
    ]),
    "csv_submissions": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("recipe", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "query_pairs": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("fault", T.StringType()),
        T.StructField("candidate_sql", T.StringType()),
        T.StructField("expected_sql", T.StringType()),
    ]),
}

# Long-running sessions are logged in the same form, and so are further suites.
SCHEMAS["attempt_history"] = SCHEMAS["attempt_log"]
SCHEMAS["costly_pairs"] = SCHEMAS["query_pairs"]

SHOP_TABLES = ("buyers", "products", "shop_orders")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns, in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; declared tables are conformed to their schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_table(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Conform rows to a declared schema and expose them to SQL as ``name``."""
    out = conform(df, schema)
    out.createOrReplaceTempView(name)
    return out


def load_tables(spark: SparkSession, data_dir: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    """Conform each table and expose it to SQL under its own name."""
    out = {}
    for name in names:
        df = read_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def shop_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register buyers, products and shop_orders for SQL and count their rows.

    Each count is a full scan of the registered view, repeats included; the
    three counts run as one job over three scans.
    """
    load_tables(spark, data_dir, SHOP_TABLES)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))
        for name in SHOP_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SHOP_TABLES_LOAD_SQL = """
SELECT 'buyers' AS table_name, COUNT(*) AS rows FROM buyers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
"""
