"""Sales analytics over the ``sale_records`` fact table.

Each operator takes the facts as a DataFrame and returns a DataFrame; the
``*_job`` functions read the table from a data folder and bind the standard
parameters.  Revenue is summed as decimal so totals are exact and do not
depend on partitioning; every aggregate is a partial (map-side) plus final
hash aggregate, so a hot salesperson or region costs one partial row per
task, not a skewed shuffle.

The ``*_SQL`` constants state the same results in plain SQL over a view
named ``sale_records``; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.session import stable_path
from veritab.sources.tables import SCHEMAS, read_table

TOTAL = "decimal(38,2)"


def _money_sum(col: str):
    return F.sum(col).cast(TOTAL)


def region_totals(s: DataFrame, category: str = "Devices", year: int = 2024) -> DataFrame:
    """Revenue and units per region for one category and year."""
    return (
        s.filter((F.col("product_category") == category) & (F.col("sale_year") == year))
        .groupBy("region")
        .agg(_money_sum("revenue").alias("total_revenue"),
             F.sum("units_sold").cast("bigint").alias("total_units"))
        .orderBy(F.desc("total_revenue"), "region")
    )


REGION_TOTALS_SQL = """
SELECT region, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(units_sold) AS BIGINT) AS total_units
FROM sale_records
WHERE product_category = 'Devices' AND sale_year = 2024
GROUP BY region
ORDER BY total_revenue DESC, region
"""


def monthly_totals(s: DataFrame, category: str = "Licenses") -> DataFrame:
    """Transactions and revenue per (year, month) for one category."""
    return (
        s.filter(F.col("product_category") == category)
        .groupBy("sale_year", "sale_month")
        .agg(F.count(F.lit(1)).alias("num_transactions"),
             _money_sum("revenue").alias("monthly_revenue"))
        .select("sale_month", "sale_year", "num_transactions", "monthly_revenue")
        .orderBy("sale_year", F.desc("monthly_revenue"), "sale_month")
    )


MONTHLY_TOTALS_SQL = """
SELECT sale_month, sale_year, COUNT(*) AS num_transactions,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS monthly_revenue
FROM sale_records
WHERE product_category = 'Licenses'
GROUP BY sale_year, sale_month
ORDER BY sale_year, monthly_revenue DESC, sale_month
"""


def top_salespeople(s: DataFrame, k: int = 3) -> DataFrame:
    """The k salespeople with the highest revenue and their category count.

    The top-k is a ``TakeOrderedAndProject``: each task keeps its own k best
    and only those reach the final merge.
    """
    return (
        s.groupBy("salesperson")
        .agg(_money_sum("revenue").alias("total_revenue"),
             F.countDistinct("product_category").cast("bigint").alias("categories_sold"))
        .orderBy(F.desc("total_revenue"), "salesperson")
        .limit(k)
    )


TOP_SALESPEOPLE_SQL = """
SELECT salesperson, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(DISTINCT product_category) AS categories_sold
FROM sale_records
GROUP BY salesperson
ORDER BY total_revenue DESC, salesperson
LIMIT 3
"""


def revenue_per_unit(s: DataFrame) -> DataFrame:
    """Region revenue divided by region units, as a ratio of sums."""
    return (
        s.groupBy("region")
        .agg(F.sum("revenue").alias("_rev"), F.sum("units_sold").alias("_units"))
        .select("region",
                F.when(F.col("_units") != 0,
                       F.col("_rev").cast("double") / F.col("_units").cast("double"))
                .alias("avg_revenue_per_unit"))
        .orderBy(F.desc_nulls_last("avg_revenue_per_unit"), "region")
    )


REVENUE_PER_UNIT_SQL = """
SELECT region,
       CASE WHEN SUM(units_sold) <> 0
            THEN CAST(SUM(revenue) AS DOUBLE) / CAST(SUM(units_sold) AS DOUBLE) END
         AS avg_revenue_per_unit
FROM sale_records
GROUP BY region
ORDER BY avg_revenue_per_unit DESC NULLS LAST, region
"""


def top_salesperson_by_region(s: DataFrame) -> DataFrame:
    """The best-selling salesperson of each region (ties: smallest name).

    Revenue is first reduced to one row per (region, salesperson), so the
    window sorts only that small table; Spark plans the rank-1 filter as a
    per-task group limit before the window shuffle.
    """
    per_person = s.groupBy("region", "salesperson").agg(_money_sum("revenue").alias("rev"))
    w = Window.partitionBy("region").orderBy(F.desc("rev"), F.asc("salesperson"))
    return (
        per_person.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("region", "salesperson", "rev")
    )


TOP_SALESPERSON_BY_REGION_SQL = """
WITH per_person AS (
  SELECT region, salesperson, CAST(SUM(revenue) AS DECIMAL(38,2)) AS rev
  FROM sale_records GROUP BY region, salesperson
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY rev DESC, salesperson) AS rn
  FROM per_person
)
SELECT region, salesperson, rev FROM ranked WHERE rn = 1
"""


def running_revenue(s: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly revenue of one year and its running total in calendar order.

    The window has no partition key, but it runs after the aggregate, on at
    most one row per month.
    """
    monthly = (
        s.filter(F.col("sale_year") == year)
        .groupBy("sale_month")
        .agg(_money_sum("revenue").alias("monthly_rev"))
    )
    w = Window.orderBy("sale_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "sale_month", "monthly_rev",
        F.sum("monthly_rev").over(w).cast(TOTAL).alias("cumulative_revenue"),
    ).orderBy("sale_month")


RUNNING_REVENUE_SQL = """
WITH monthly AS (
  SELECT sale_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS monthly_rev
  FROM sale_records WHERE sale_year = 2024 GROUP BY sale_month
)
SELECT sale_month, monthly_rev,
       CAST(SUM(monthly_rev) OVER (ORDER BY sale_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS cumulative_revenue
FROM monthly ORDER BY sale_month
"""


def bottom_months(s: DataFrame, k: int = 3) -> DataFrame:
    """The k (year, month) pairs with the lowest revenue."""
    return (
        s.groupBy("sale_year", "sale_month")
        .agg(_money_sum("revenue").alias("total_revenue"))
        .orderBy("total_revenue", "sale_year", "sale_month")
        .limit(k)
    )


BOTTOM_MONTHS_SQL = """
SELECT sale_year, sale_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue
FROM sale_records
GROUP BY sale_year, sale_month
ORDER BY total_revenue, sale_year, sale_month
LIMIT 3
"""


def categories_above_average(s: DataFrame) -> DataFrame:
    """Categories whose revenue is above the plain mean of category totals.

    A total is above the mean if the total times the number of categories is
    above the sum of all; that compares exact decimals, where a mean would be
    rounded.  Sum and number are scalar subqueries, so no join is planned.
    """
    per_cat = s.groupBy("product_category").agg(_money_sum("revenue").alias("cat_rev"))
    everything, number = per_cat.agg(F.sum("cat_rev")).scalar(), per_cat.agg(F.count("*")).scalar()
    return per_cat.filter(F.col("cat_rev") * number > everything).orderBy(F.desc("cat_rev"), "product_category")


CATEGORIES_ABOVE_AVERAGE_SQL = """
WITH per_cat AS (
  SELECT product_category, CAST(SUM(revenue) AS DECIMAL(38,2)) AS cat_rev
  FROM sale_records GROUP BY product_category
)
SELECT product_category, cat_rev FROM per_cat
WHERE cat_rev > (SELECT AVG(cat_rev) FROM per_cat)
ORDER BY cat_rev DESC, product_category
"""


def revenue_year_pivot(s: DataFrame, years=(2023, 2024)) -> DataFrame:
    """Revenue per region with the chosen years as columns (0 when absent).

    A conditional sum per year: one aggregate pass, no pivot value scan.
    """
    cols = [
        F.coalesce(F.sum(F.when(F.col("sale_year") == y, F.col("revenue"))),
                   F.lit(0)).cast(TOTAL).alias(f"rev_{y}")
        for y in years
    ]
    return s.groupBy("region").agg(*cols).orderBy("region")


REVENUE_YEAR_PIVOT_SQL = """
SELECT region,
       CAST(COALESCE(SUM(CASE WHEN sale_year = 2023 THEN revenue END), 0) AS DECIMAL(38,2)) AS rev_2023,
       CAST(COALESCE(SUM(CASE WHEN sale_year = 2024 THEN revenue END), 0) AS DECIMAL(38,2)) AS rev_2024
FROM sale_records
GROUP BY region
ORDER BY region
"""


def revenue_category_pivot(s: DataFrame, categories=("Components", "Licenses")) -> DataFrame:
    """Revenue per salesperson with the chosen categories as columns.

    Everyone in the table gets a row, with 0 for a category they never sold.
    Ordered by the first category's column, highest first.
    """
    names = [f"{c.lower()}_rev" for c in categories]
    cols = [
        F.coalesce(F.sum(F.when(F.col("product_category") == c, F.col("revenue"))),
                   F.lit(0)).cast(TOTAL).alias(n)
        for c, n in zip(categories, names)
    ]
    return s.groupBy("salesperson").agg(*cols).orderBy(F.desc(names[0]), "salesperson")


REVENUE_CATEGORY_PIVOT_SQL = """
SELECT salesperson,
       CAST(COALESCE(SUM(CASE WHEN product_category = 'Components' THEN revenue END), 0)
            AS DECIMAL(38,2)) AS components_rev,
       CAST(COALESCE(SUM(CASE WHEN product_category = 'Licenses' THEN revenue END), 0)
            AS DECIMAL(38,2)) AS licenses_rev
FROM sale_records
GROUP BY salesperson
ORDER BY components_rev DESC, salesperson
"""


def large_sales(s: DataFrame, threshold: float = 5000) -> DataFrame:
    """Single sales strictly above a revenue threshold, largest first."""
    return (
        s.filter(F.col("revenue") > F.lit(threshold).cast("decimal(38,2)"))
        .select("sale_id", "salesperson", "region", "revenue")
        .orderBy(F.desc("revenue"), "sale_id")
    )


LARGE_SALES_SQL = """
SELECT sale_id, salesperson, region, revenue
FROM sale_records WHERE revenue > 5000
ORDER BY revenue DESC, sale_id
"""


def yearly_totals(s: DataFrame) -> DataFrame:
    """Units and revenue per year, ascending."""
    return (
        s.groupBy("sale_year")
        .agg(F.sum("units_sold").cast("bigint").alias("total_volume"),
             _money_sum("revenue").alias("gross_revenue"))
        .orderBy("sale_year")
    )


YEARLY_TOTALS_SQL = """
SELECT sale_year, CAST(SUM(units_sold) AS BIGINT) AS total_volume,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS gross_revenue
FROM sale_records GROUP BY sale_year ORDER BY sale_year
"""


def write_partitioned_by_year(s: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the facts partitioned by ``sale_year``.

    With ``mode='overwrite'`` a re-run replaces the table instead of adding
    a second copy.  Rows are clustered by year before the write so each
    task writes files for few years; adaptive execution splits a heavy year
    over several tasks, and ``maxRecordsPerFile`` bounds their files.
    """
    (s.hint("rebalance", "sale_year")
     .write.mode(mode)
     .option("maxRecordsPerFile", 5_000_000)
     .partitionBy("sale_year")
     .parquet(path))


def read_partitioned_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned facts back with their declared types."""
    schema = SCHEMAS["sale_records"]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# Jobs: read the facts from a data folder and bind the standard parameters.

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def region_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per region for one category and year (category='Devices', year=2024)."""
    return region_totals(_sales(spark, data_dir))


def monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per (year, month) for one category (category='Licenses')."""
    return monthly_totals(_sales(spark, data_dir))


def top_salespeople_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k salespeople with the highest revenue and their category count (k=3)."""
    return top_salespeople(_sales(spark, data_dir))


def revenue_per_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region revenue divided by region units, as a ratio of sums."""
    return revenue_per_unit(_sales(spark, data_dir))


def top_salesperson_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling salesperson of each region (ties: smallest name)."""
    return top_salesperson_by_region(_sales(spark, data_dir))


def running_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of one year and its running total in calendar order (year=2024)."""
    return running_revenue(_sales(spark, data_dir))


def bottom_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k (year, month) pairs with the lowest revenue (k=3)."""
    return bottom_months(_sales(spark, data_dir))


def categories_above_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose revenue is above the plain mean of category totals."""
    return categories_above_average(_sales(spark, data_dir))


def revenue_year_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region with the chosen years as columns (0 when absent) (years=(2023, 2024))."""
    return revenue_year_pivot(_sales(spark, data_dir))


def revenue_category_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per salesperson with the chosen categories as columns (categories=('Components',
    'Licenses')).
    """
    return revenue_category_pivot(_sales(spark, data_dir))


def large_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single sales strictly above a revenue threshold, largest first (threshold=5000)."""
    return large_sales(_sales(spark, data_dir))


def yearly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per year, ascending."""
    return yearly_totals(_sales(spark, data_dir))


def sale_records_partitioned_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by year to this job's own table under the
    work root, replacing the previous run's rows, and read them back."""
    path = stable_path(spark, "sale_records_by_year")
    write_partitioned_by_year(_sales(spark, data_dir), path, mode="overwrite")
    return read_partitioned_by_year(spark, path)


SALE_RECORDS_PARTITIONED_WRITE_SQL = """
SELECT sale_id, region, salesperson, product_category, revenue, units_sold, sale_month,
       sale_year
FROM sale_records
"""
