"""Web-shop questions over ``buyers``, ``products`` and ``shop_orders``.

Identical repeated rows in the order and buyer exports count once, so each
question first takes the distinct rows of the columns it needs (the order
id is always among them, and rows equal in ``order_id`` are copies).
Questions that end per buyer name aggregate the orders per ``customer_id``
first and only then join the (much smaller) per-buyer totals to the buyer
names: the join and the final grouping never see order rows, so the walk-in
account that holds a large share of the orders is one partial row per task.
Joins that must keep order rows are left to adaptive execution, which
broadcasts the dimension only once its measured size is under the
threshold and otherwise splits skewed partitions of a sort-merge join.

The ``*_SQL`` constants state each result in plain SQL over views named
like the tables; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.sources.tables import read_table

TOTAL = "decimal(38,2)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Order rows with copies removed, as every shop question sees them.
DEDUP_CTE = """o AS (SELECT DISTINCT * FROM shop_orders), b AS (SELECT DISTINCT * FROM buyers)"""


def _line_total():
    return (F.col("quantity") * F.col("unit_price")).cast(TOTAL)


def _names(b: DataFrame) -> DataFrame:
    """One row per buyer id with its name (copies of a buyer collapse)."""
    return b.select("customer_id", "customer_name").distinct()


def _per_name(per_customer: DataFrame, b: DataFrame, value: str, agg) -> DataFrame:
    """Roll per-buyer values up to buyer names (null names form one group)."""
    return (
        per_customer.join(_names(b), "customer_id")
        .groupBy("customer_name")
        .agg(agg(value).alias(value))
    )


def revenue_by_customer(o: DataFrame, b: DataFrame, status: str = "completed") -> DataFrame:
    """Revenue of orders with one status per buyer name, highest first."""
    per_customer = (
        o.select("order_id", "customer_id", "quantity", "unit_price", "status")
        .filter(F.col("status") == status)
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum(_line_total()).alias("rev"))
    )
    return (
        _per_name(per_customer, b, "rev", F.sum)
        .select("customer_name", F.col("rev").cast(TOTAL).alias("rev"))
        .orderBy(F.desc_nulls_last("rev"), "customer_name")
    )


REVENUE_BY_CUSTOMER_SQL = f"""
WITH {DEDUP_CTE}
SELECT b.customer_name, CAST(SUM(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS rev
FROM o JOIN b ON o.customer_id = b.customer_id
WHERE o.status = 'completed'
GROUP BY b.customer_name
"""


def order_count_by_customer(o: DataFrame, b: DataFrame, status: str = "completed") -> DataFrame:
    """Number of orders with one status per buyer name."""
    per_customer = (
        o.select("order_id", "customer_id", "status")
        .filter(F.col("status") == status)
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return _per_name(per_customer, b, "cnt", F.sum).select(
        "customer_name", F.col("cnt").cast("bigint").alias("cnt"))


ORDER_COUNT_BY_CUSTOMER_SQL = f"""
WITH {DEDUP_CTE}
SELECT b.customer_name, COUNT(*) AS cnt
FROM o JOIN b ON o.customer_id = b.customer_id
WHERE o.status = 'completed'
GROUP BY b.customer_name
"""


def order_statuses(o: DataFrame) -> DataFrame:
    """Every order's id and status as stored."""
    return o.select("order_id", "status").distinct()


ORDER_STATUSES_SQL = f"""
WITH {DEDUP_CTE}
SELECT order_id, status FROM o
"""


def orders_with_status(o: DataFrame, status: str = "completed") -> DataFrame:
    """All orders whose status equals the value exactly."""
    return o.filter(F.col("status") == status).distinct()


ORDERS_WITH_STATUS_SQL = f"""
WITH {DEDUP_CTE}
SELECT * FROM o WHERE status = 'completed'
"""


def customers_over_quantity(o: DataFrame, b: DataFrame, threshold: int = 5) -> DataFrame:
    """Buyer names whose total ordered quantity is strictly above a threshold."""
    per_customer = (
        o.select("order_id", "customer_id", "quantity")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("q"))
    )
    return (
        _per_name(per_customer, b, "q", F.sum)
        .filter(F.col("q") > threshold)
        .select("customer_name", F.col("q").cast("bigint").alias("q"))
    )


CUSTOMERS_OVER_QUANTITY_SQL = f"""
WITH {DEDUP_CTE}
SELECT b.customer_name, CAST(SUM(o.quantity) AS BIGINT) AS q
FROM o JOIN b ON o.customer_id = b.customer_id
GROUP BY b.customer_name
HAVING SUM(o.quantity) > 5
"""


def customers_without_country(b: DataFrame) -> DataFrame:
    """Names of distinct buyer rows whose country is null."""
    return b.filter(F.col("country").isNull()).distinct().select("customer_name")


CUSTOMERS_WITHOUT_COUNTRY_SQL = f"""
WITH {DEDUP_CTE}
SELECT customer_name FROM b WHERE country IS NULL
"""


def active_orders_in_country(o: DataFrame, b: DataFrame, country: str = "Kelmar",
                             statuses=("completed", "pending")) -> DataFrame:
    """Completed or pending orders of buyers in one country, with buyer details.

    Both filters reach their scans.  Orders are narrowed to that country's
    buyer ids before their repeats are removed, so the repeat removal only
    shuffles the country's orders.
    """
    buyers = b.filter(F.col("country") == country).distinct()
    orders = (o.filter(F.col("status").isin(*statuses))
              .join(buyers.select("customer_id").distinct(), "customer_id", "left_semi")
              .distinct())
    return orders.join(buyers, "customer_id").select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date",
        "status", "customer_name", "email", "country")


ACTIVE_ORDERS_IN_COUNTRY_SQL = f"""
WITH {DEDUP_CTE}
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_date,
       o.status, b.customer_name, b.email, b.country
FROM o JOIN b ON o.customer_id = b.customer_id
WHERE o.status IN ('completed', 'pending') AND b.country = 'Kelmar'
"""


def _ascii_fold(c):
    return F.translate(c, _UPPER, _LOWER)


def products_matching(p: DataFrame, text: str = "Monitor") -> DataFrame:
    """Products whose name contains the text, ignoring ASCII letter case only."""
    return p.filter(F.instr(_ascii_fold(F.col("product_name")), _ascii_fold_text(text)) > 0)


def _ascii_fold_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


PRODUCTS_MATCHING_SQL = """
SELECT * FROM products
WHERE strpos(translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             'monitor') > 0
"""


def order_product_names(o: DataFrame, p: DataFrame) -> DataFrame:
    """Each order with the name of its product; unknown products drop out."""
    return (
        o.select("order_id", "product_id").distinct()
        .join(p.select("product_id", "product_name"), "product_id")
        .select("order_id", "product_name")
    )


ORDER_PRODUCT_NAMES_SQL = f"""
WITH {DEDUP_CTE}
SELECT o.order_id, p.product_name FROM o JOIN products p ON o.product_id = p.product_id
"""


def top_customers(o: DataFrame, k: int = 3) -> DataFrame:
    """The k buyer ids with the highest spend over all statuses."""
    return (
        o.select("order_id", "customer_id", "quantity", "unit_price").distinct()
        .groupBy("customer_id")
        .agg(F.sum(_line_total()).cast(TOTAL).alias("total"))
        .orderBy(F.desc_nulls_last("total"), "customer_id")
        .limit(k)
    )


TOP_CUSTOMERS_SQL = f"""
WITH {DEDUP_CTE}
SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS total
FROM o GROUP BY customer_id
ORDER BY total DESC NULLS LAST, customer_id
LIMIT 3
"""


def quantity_by_category(o: DataFrame, p: DataFrame) -> DataFrame:
    """Units ordered per product category (null category is one group).

    Quantities are summed per product first, so the join to the catalogue
    sees one row per product.
    """
    per_product = (
        o.select("order_id", "product_id", "quantity").distinct()
        .groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))
    )
    return (
        per_product.join(p.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("total_quantity").cast("bigint").alias("total_quantity"))
    )


QUANTITY_BY_CATEGORY_SQL = f"""
WITH {DEDUP_CTE}
SELECT p.category, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM o JOIN products p ON o.product_id = p.product_id
GROUP BY p.category
"""


def customers_in_country(b: DataFrame, country: str = "Kelmar") -> DataFrame:
    """Distinct buyer rows whose country equals the text exactly."""
    return b.filter(F.col("country") == country).distinct()


CUSTOMERS_IN_COUNTRY_SQL = f"""
WITH {DEDUP_CTE}
SELECT * FROM b WHERE country = 'Kelmar'
"""


def order_totals_above(o: DataFrame, threshold: float = 100) -> DataFrame:
    """Line totals strictly above a threshold, one row per distinct order."""
    return (
        o.select("order_id", "quantity", "unit_price").distinct()
        .select(_line_total().alias("total_price"))
        .filter(F.col("total_price") > F.lit(threshold).cast(TOTAL))
    )


ORDER_TOTALS_ABOVE_SQL = f"""
WITH {DEDUP_CTE}
SELECT CAST(quantity * unit_price AS DECIMAL(38,2)) AS total_price
FROM o WHERE quantity * unit_price > 100
"""


def unique_buyers(o: DataFrame) -> DataFrame:
    """Exact number of distinct buyer ids among the orders.

    Planned as a two-level aggregate (distinct ids per partition, then a
    global count), so no single task sees every order.
    """
    return o.agg(F.countDistinct("customer_id").cast("bigint").alias("unique_buyers"))


UNIQUE_BUYERS_SQL = """
SELECT COUNT(DISTINCT customer_id) AS unique_buyers FROM shop_orders
"""


def orders_page(o: DataFrame, limit: int = 5, offset: int = 10) -> DataFrame:
    """One page of distinct orders by descending id, after skipping ``offset``.

    Copies of an order share its id, so the page is found on the id column
    alone (deduplicated map-side, then a top-(offset + limit)); only the
    page's ids, at most ``limit`` rows, are broadcast to pick the full rows.
    """
    ids = o.select("order_id").distinct().orderBy(F.desc("order_id")).offset(offset).limit(limit)
    return (o.join(F.broadcast(ids), "order_id", "left_semi").distinct()
            .orderBy(F.desc("order_id")))


ORDERS_PAGE_SQL = f"""
WITH {DEDUP_CTE}
SELECT * FROM o ORDER BY order_id DESC LIMIT 5 OFFSET 10
"""


def cross_join_counts(o: DataFrame, b: DataFrame, status: str = "completed") -> DataFrame:
    """What a join without a condition counts per buyer name.

    Every completed order pairs with every distinct buyer row, so the count
    per name is (completed orders) x (buyer rows with that name).  Both
    factors are counted separately and multiplied; the product is never
    formed.  The order count is a scalar subquery, a single value.
    """
    n_orders = (
        o.select("order_id", "status").filter(F.col("status") == status)
        .distinct().agg(F.count(F.lit(1))).scalar()
    )
    return (
        b.distinct().groupBy("customer_name").agg(F.count(F.lit(1)).alias("_n"))
        .select("customer_name", (F.col("_n") * n_orders).cast("bigint").alias("cnt"))
        .filter(F.col("cnt") > 0)
    )


CROSS_JOIN_COUNTS_SQL = f"""
WITH {DEDUP_CTE}, c AS (SELECT COUNT(*) AS n FROM o WHERE status = 'completed')
SELECT b.customer_name, COUNT(*) * (SELECT n FROM c) AS cnt
FROM b GROUP BY b.customer_name
HAVING COUNT(*) * (SELECT n FROM c) > 0
"""


def order_details(o: DataFrame, b: DataFrame, p: DataFrame) -> DataFrame:
    """Every distinct order with buyer and product details and its line total.

    Orders with an unknown buyer or product keep null details.
    """
    buyers = b.select("customer_id", "customer_name", "country").distinct()
    products = p.select("product_id", "product_name", "category")
    return (
        o.distinct()
        .join(buyers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select("order_id", "customer_id", "product_id", "quantity", "unit_price",
                "order_date", "status", "customer_name", "country", "product_name",
                "category", _line_total().alias("line_total"))
    )


ORDER_DETAILS_SQL = f"""
WITH {DEDUP_CTE}
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_date,
       o.status, b.customer_name, b.country, p.product_name, p.category,
       CAST(o.quantity * o.unit_price AS DECIMAL(38,2)) AS line_total
FROM o LEFT JOIN b ON o.customer_id = b.customer_id
LEFT JOIN products p ON o.product_id = p.product_id
"""


def unique_buyers_approx(o: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer ids per calendar month (HyperLogLog++).

    Each task merges ids into a fixed-size sketch per month; only sketches
    are shuffled, so memory does not grow with the number of buyers.  A
    relative standard deviation of 1% keeps the estimate well within 5%.
    """
    return (
        o.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers"))
        .orderBy("month")
    )


# Jobs: read the tables from a data folder and bind the standard parameters.

def _o(spark, d):
    return read_table(spark, d, "shop_orders")


def _b(spark, d):
    return read_table(spark, d, "buyers")


def _p(spark, d):
    return read_table(spark, d, "products")


def revenue_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of orders with one status per buyer name, highest first (status='completed')."""
    return revenue_by_customer(_o(spark, data_dir), _b(spark, data_dir))


def order_count_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders with one status per buyer name (status='completed')."""
    return order_count_by_customer(_o(spark, data_dir), _b(spark, data_dir))


def order_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's id and status as stored."""
    return order_statuses(_o(spark, data_dir))


def orders_with_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders whose status equals the value exactly (status='completed')."""
    return orders_with_status(_o(spark, data_dir))


def customers_over_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer names whose total ordered quantity is strictly above a threshold (threshold=5)."""
    return customers_over_quantity(_o(spark, data_dir), _b(spark, data_dir))


def customers_without_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of distinct buyer rows whose country is null."""
    return customers_without_country(_b(spark, data_dir))


def active_orders_in_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed or pending orders of buyers in one country, with buyer details
    (country='Kelmar', statuses=('completed', 'pending')).
    """
    return active_orders_in_country(_o(spark, data_dir), _b(spark, data_dir))


def products_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose name contains the text, ignoring ASCII letter case only (text='Monitor')."""
    return products_matching(_p(spark, data_dir))


def order_product_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the name of its product; unknown products drop out."""
    return order_product_names(_o(spark, data_dir), _p(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k buyer ids with the highest spend over all statuses (k=3)."""
    return top_customers(_o(spark, data_dir))


def quantity_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per product category (null category is one group)."""
    return quantity_by_category(_o(spark, data_dir), _p(spark, data_dir))


def customers_in_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyer rows whose country equals the text exactly (country='Kelmar')."""
    return customers_in_country(_b(spark, data_dir))


def order_totals_above_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line totals strictly above a threshold, one row per distinct order (threshold=100)."""
    return order_totals_above(_o(spark, data_dir))


def unique_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct buyer ids among the orders."""
    return unique_buyers(_o(spark, data_dir))


def orders_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of distinct orders by descending id, after skipping ``offset`` (limit=5,
    offset=10).
    """
    return orders_page(_o(spark, data_dir))


def cross_join_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a join without a condition counts per buyer name (status='completed')."""
    return cross_join_counts(_o(spark, data_dir), _b(spark, data_dir))


def order_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order with buyer and product details and its line total."""
    return order_details(_o(spark, data_dir), _b(spark, data_dir), _p(spark, data_dir))


def unique_buyers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyer ids per calendar month (HyperLogLog++) (rsd=0.01)."""
    return unique_buyers_approx(_o(spark, data_dir))
