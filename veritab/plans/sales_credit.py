"""Reports on the sales facts beside other years and the register of sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.functions.text import WHITESPACE_CHARS, strip
from veritab.sources.tables import read_table

MONEY_SUM = "decimal(38,2)"


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue and units with those of the same month a year before.

    Groups are each region with each category, each of them over all of the
    other (null), and all sales.  The facts are summed per region, category and
    month first, so the subtotals and comparisons work on few rows.
    """
    month = ("sale_year", "sale_month")
    monthly = sales.groupBy("region", "product_category", *month).agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units"))
    groups = monthly.groupingSets(
        [[*map(F.col, month), *map(F.col, kept)] for kept in (("region", "product_category"), ("region",), ("product_category",), ())],
        *month, "region", "product_category").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").cast("long").alias("units"))
    year_before = Window.partitionBy("region", "product_category", "sale_month").orderBy("sale_year").rangeBetween(-1, -1)
    last = F.col("last_year_revenue")
    return groups.withColumn("last_year_revenue", F.max("revenue").over(year_before)).select(
        "region", "product_category", *month, "revenue", "units", "last_year_revenue",
        F.when(last != 0, F.col("revenue").cast("double") / last.cast("double")).alias("growth_factor"))


def credited_sales(sales: DataFrame, sellers: DataFrame, regions: DataFrame) -> DataFrame:
    """What each registered seller sold, in all and in the home region, and what no seller can be credited with.

    A sale goes to the seller of its name.  Of several with that name it goes
    to the one whose home region it was made in.  Sales without such a seller
    are summed under their name, with a null ``salesperson_id``.  Names are
    stripped.  Sales are summed per name and region before they meet the sellers.
    """
    home = regions.select("region_id", strip("region_name").alias("home_region"))
    people = (sellers.select("salesperson_id", strip("salesperson_name").alias("salesperson_name"), "region_id")
              .join(home, "region_id", "left").select("salesperson_id", "salesperson_name", "home_region"))
    same_name, same_home = Window.partitionBy("salesperson_name"), Window.partitionBy("salesperson_name", "home_region")
    counted = people.withColumns({"named": F.count(F.lit(1)).over(same_name), "at_home": F.count(F.lit(1)).over(same_home)})
    only = counted.filter("named = 1").select("salesperson_name", F.col("salesperson_id").alias("only_id"))
    local = counted.filter("named > 1 AND at_home = 1 AND home_region IS NOT NULL").select(
        "salesperson_name", F.col("home_region").alias("region"), F.col("salesperson_id").alias("local_id"))

    sold = sales.groupBy(strip("salesperson").alias("salesperson_name"), strip("region").alias("region")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))
    credited = sold.join(only, "salesperson_name", "left").join(local, ["salesperson_name", "region"], "left").select(
        F.coalesce("only_id", "local_id").alias("salesperson_id"), "salesperson_name", "region", "sales", "revenue")
    nobody = credited.filter("salesperson_id IS NULL").select("salesperson_id", "salesperson_name", F.lit(None).cast("string").alias("home_region"),
                                                              "region", "sales", "revenue")
    theirs = people.join(credited.drop("salesperson_name").filter("salesperson_id IS NOT NULL"), "salesperson_id", "left")

    def money(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    return theirs.unionByName(nobody).groupBy("salesperson_id", "salesperson_name", "home_region").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), money("revenue").alias("revenue"),
        money(F.when(F.col("region") == F.col("home_region"), F.col("revenue"))).alias("home_revenue"))


def revenue_growth_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_growth(read_table(spark, data_dir, "sale_records"))


def sales_by_registered_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credited_sales(*[read_table(spark, data_dir, t) for t in ("sale_records", "sellers", "sales_regions")])


REVENUE_GROWTH_REPORT_SQL = """
WITH g AS (
  SELECT region, product_category, sale_year, sale_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(units_sold) AS BIGINT) AS units
  FROM sale_records GROUP BY sale_year, sale_month, CUBE (region, product_category)
)
SELECT g.*, b.revenue AS last_year_revenue, CAST(g.revenue AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0) AS growth_factor
FROM g LEFT JOIN g b ON b.region IS NOT DISTINCT FROM g.region AND b.product_category IS NOT DISTINCT FROM g.product_category
  AND b.sale_month = g.sale_month AND b.sale_year = g.sale_year - 1
"""

SALES_BY_REGISTERED_SELLER_SQL = f"""
WITH p AS (
  SELECT salesperson_id, trim(salesperson_name, '{WHITESPACE_CHARS}') AS salesperson_name, trim(region_name, '{WHITESPACE_CHARS}') AS home_region
  FROM sellers LEFT JOIN sales_regions USING (region_id)
), s AS (
  SELECT trim(salesperson, '{WHITESPACE_CHARS}') AS name, trim(region, '{WHITESPACE_CHARS}') AS region, revenue FROM sale_records
), c AS (
  SELECT s.*, CASE WHEN (SELECT COUNT(*) FROM p WHERE salesperson_name = name) = 1 THEN (SELECT MAX(salesperson_id) FROM p WHERE salesperson_name = name)
    WHEN (SELECT COUNT(*) FROM p WHERE salesperson_name = name AND home_region = region) = 1
    THEN (SELECT MAX(salesperson_id) FROM p WHERE salesperson_name = name AND home_region = region) END AS id
  FROM s
)
SELECT salesperson_id, salesperson_name, home_region, COUNT(id) AS sales, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE region = home_region), 0) AS DECIMAL(38,2)) AS home_revenue
FROM p LEFT JOIN c ON c.id = p.salesperson_id GROUP BY ALL
UNION ALL
SELECT NULL, name, NULL, COUNT(*), CAST(SUM(revenue) AS DECIMAL(38,2)), 0 FROM c WHERE id IS NULL GROUP BY name
"""
