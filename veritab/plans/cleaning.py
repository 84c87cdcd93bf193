"""Cleaning jobs: dirty order exports in, cleaned CSV folders out.

Each job reads ``raw_orders`` with every non-id column as text, applies one
recipe, writes the cleaned rows as a headered CSV folder under the work
root and returns the folder read back, so the returned rows are exactly what
was stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.functions.text import WHITESPACE_CHARS
from veritab.operators.cleaning import CLEAN_COLUMNS, RECIPES, Recipe, clean, recipe_from_flags
from veritab.session import fresh_path
from veritab.sources.csv_files import (
    read_clean_csv,
    read_orders_csv,
    write_clean_csv,
    write_orders_csv,
)
from veritab.sources.tables import read_table


def clean_to_csv(spark: SparkSession, raw: DataFrame, recipe: str, path: str) -> DataFrame:
    """Clean ``raw`` with a recipe, write it as CSV at ``path`` and read it back."""
    write_clean_csv(clean(raw, recipe), path)
    return read_clean_csv(spark, path)


def _clean_job(spark: SparkSession, data_dir: str, recipe: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_orders")
    return clean_to_csv(spark, raw, recipe, fresh_path(spark, f"clean_{recipe}"))


def clean_orders_standard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_job(spark, data_dir, "standard")


def clean_orders_guest_upper_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_job(spark, data_dir, "guest_upper")


def clean_orders_min_price_lower_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_job(spark, data_dir, "min_price_lower")


def clean_orders_zero_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_job(spark, data_dir, "zero_quantity")


def clean_orders_valid_quantity_upper_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_job(spark, data_dir, "valid_quantity_upper")


# Recipes beyond the five standard ones.
OWN_RECIPES = (
    recipe_from_flags("ledger", "fill_null_guest", "filter_price_50", "type_fix_fill_0", "lower_country"),
    recipe_from_flags("strict", "drop_dup", "drop_null_name", "filter_price_50", "drop_null_quantity", "upper_country"),
    recipe_from_flags("plain", "drop_dup", "type_fix"),
)


def clean_by_own_recipes(raw: DataFrame, recipes: Sequence[Recipe] = OWN_RECIPES) -> DataFrame:
    """The rows that each recipe keeps, under the recipe's name."""
    parts = [clean(raw, r).select(F.lit(r.name).alias("recipe"), *CLEAN_COLUMNS) for r in recipes]
    return reduce(DataFrame.unionByName, parts)


def clean_orders_own_recipes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw orders once by each of OWN_RECIPES."""
    return clean_by_own_recipes(read_table(spark, data_dir, "raw_orders"))


def orders_csv_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw orders as a CSV folder and read the folder back."""
    path = fresh_path(spark, "raw_orders_csv")
    write_orders_csv(read_table(spark, data_dir, "raw_orders"), path)
    return read_orders_csv(spark, path)


# The raw orders as the CSV round trip returns them (empty text reads as null).
ORDERS_CSV_ROUND_TRIP_SQL = """
SELECT order_id, batch_id, NULLIF(customer_name, '') AS customer_name,
       NULLIF(country, '') AS country, NULLIF(product, '') AS product,
       NULLIF(price, '') AS price, NULLIF(quantity, '') AS quantity,
       NULLIF(order_date, '') AS order_date
FROM raw_orders
"""


def _strip_sql(x: str) -> str:
    return f"trim({x}, '{WHITESPACE_CHARS}')"


_NUMERAL_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def clean_sql(recipe: str) -> str:
    """A recipe's cleaning of the raw orders stated in plain SQL (DuckDB)."""
    r = RECIPES[recipe]
    name = _strip_sql("customer_name")
    price_text = _strip_sql("replace(price, ',', '')")
    price = (f"CASE WHEN regexp_full_match({price_text}, {_NUMERAL_SQL}) "
             f"THEN TRY_CAST({price_text} AS DOUBLE) END")
    q = _strip_sql("quantity")
    qd = f"TRY_CAST({q} AS DOUBLE)"
    qty = (f"CASE WHEN regexp_full_match({q}, '[+-]?[0-9]+') THEN TRY_CAST({q} AS BIGINT) "
           f"WHEN regexp_full_match({q}, {_NUMERAL_SQL}) AND {qd} = floor({qd}) "
           f"THEN CAST({qd} AS BIGINT) END")
    c = _strip_sql("country")
    country = {
        "upper": f"upper({c})",
        "lower": f"lower({c})",
        "title": (f"array_to_string(list_transform(regexp_extract_all({c}, "
                  f"'(\\p{{L}}+|\\P{{L}}+)'), lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') "
                  f"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"),
    }[r.country_case]
    name_out = f"COALESCE(NULLIF({name}, ''), 'GUEST')" if r.name_rule == "guest" else name
    qty_out = f"COALESCE({qty}, 0)" if r.quantity_rule == "zero" else qty
    where = ["TRUE"]
    if r.name_rule == "drop":
        where.append(f"{name} IS NOT NULL AND {name} <> ''")
    if r.min_price is not None:
        where.append(f"{price} >= {r.min_price}")
    if r.quantity_rule == "drop":
        where.append(f"{qty} IS NOT NULL")
    return (f"SELECT order_id, batch_id, {name_out} AS customer_name, "
            f"CASE WHEN country IS NULL THEN NULL ELSE {country} END AS country, product, "
            f"{price} AS price, CAST({qty_out} AS BIGINT) AS quantity, order_date "
            f"FROM (SELECT DISTINCT * FROM raw_orders) r WHERE {' AND '.join(where)}")


CLEAN_STANDARD_SQL = clean_sql("standard")
CLEAN_GUEST_UPPER_SQL = clean_sql("guest_upper")
CLEAN_MIN_PRICE_LOWER_SQL = clean_sql("min_price_lower")
CLEAN_ZERO_QUANTITY_SQL = clean_sql("zero_quantity")
CLEAN_VALID_QUANTITY_UPPER_SQL = clean_sql("valid_quantity_upper")


def cleaning_report_sql() -> str:
    """What the cleaning rules find per raw batch, in plain SQL (DuckDB)."""
    name = _strip_sql("customer_name")
    price_text = _strip_sql("replace(price, ',', '')")
    q = _strip_sql("quantity")
    qd = f"TRY_CAST({q} AS DOUBLE)"
    good_qty = (f"(regexp_full_match({q}, '[+-]?[0-9]+') AND TRY_CAST({q} AS BIGINT) IS NOT NULL"
                f" OR regexp_full_match({q}, {_NUMERAL_SQL}) AND {qd} = floor({qd}))")
    country = _strip_sql("country")
    return f"""
WITH d AS (
  SELECT order_id, batch_id, customer_name, country, product, price, quantity, order_date,
         COUNT(*) AS n
  FROM raw_orders GROUP BY ALL
)
SELECT batch_id, CAST(SUM(n) AS BIGINT) AS raw_rows, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
  COUNT(*) FILTER (WHERE {name} IS NULL OR {name} = '') AS blank_names,
  COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match({price_text}, {_NUMERAL_SQL}), FALSE))
    AS bad_prices,
  COUNT(*) FILTER (WHERE NOT COALESCE({good_qty}, FALSE)) AS bad_quantities,
  COUNT(*) FILTER (WHERE {country} IS NULL OR {country} = '') AS missing_countries,
  COUNT(*) FILTER (WHERE order_date IS NULL
                   OR NOT regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
    AS odd_dates
FROM d GROUP BY batch_id
"""


CLEANING_REPORT_SQL = cleaning_report_sql()
