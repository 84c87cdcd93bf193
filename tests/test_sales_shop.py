"""Sales and shop questions agree with their plain-SQL statement on DuckDB."""

from __future__ import annotations

import pytest

from veritab.plans import sales, shop
from conftest import duck_rows, rows_of

SALES = [
    ("region_totals", sales.region_totals_job, sales.REGION_TOTALS_SQL),
    ("monthly_totals", sales.monthly_totals_job, sales.MONTHLY_TOTALS_SQL),
    ("top_salespeople", sales.top_salespeople_job, sales.TOP_SALESPEOPLE_SQL),
    ("revenue_per_unit", sales.revenue_per_unit_job, sales.REVENUE_PER_UNIT_SQL),
    ("top_salesperson_by_region", sales.top_salesperson_by_region_job,
     sales.TOP_SALESPERSON_BY_REGION_SQL),
    ("running_revenue", sales.running_revenue_job, sales.RUNNING_REVENUE_SQL),
    ("bottom_months", sales.bottom_months_job, sales.BOTTOM_MONTHS_SQL),
    ("categories_above_average", sales.categories_above_average_job,
     sales.CATEGORIES_ABOVE_AVERAGE_SQL),
    ("revenue_year_pivot", sales.revenue_year_pivot_job, sales.REVENUE_YEAR_PIVOT_SQL),
    ("revenue_category_pivot", sales.revenue_category_pivot_job,
     sales.REVENUE_CATEGORY_PIVOT_SQL),
    ("large_sales", sales.large_sales_job, sales.LARGE_SALES_SQL),
    ("yearly_totals", sales.yearly_totals_job, sales.YEARLY_TOTALS_SQL),
]

SHOP = [
    ("revenue_by_customer", shop.revenue_by_customer_job, shop.REVENUE_BY_CUSTOMER_SQL),
    ("order_count_by_customer", shop.order_count_by_customer_job,
     shop.ORDER_COUNT_BY_CUSTOMER_SQL),
    ("order_statuses", shop.order_statuses_job, shop.ORDER_STATUSES_SQL),
    ("orders_with_status", shop.orders_with_status_job, shop.ORDERS_WITH_STATUS_SQL),
    ("customers_over_quantity", shop.customers_over_quantity_job,
     shop.CUSTOMERS_OVER_QUANTITY_SQL),
    ("customers_without_country", shop.customers_without_country_job,
     shop.CUSTOMERS_WITHOUT_COUNTRY_SQL),
    ("active_orders_in_country", shop.active_orders_in_country_job,
     shop.ACTIVE_ORDERS_IN_COUNTRY_SQL),
    ("products_matching", shop.products_matching_job, shop.PRODUCTS_MATCHING_SQL),
    ("order_product_names", shop.order_product_names_job, shop.ORDER_PRODUCT_NAMES_SQL),
    ("top_customers", shop.top_customers_job, shop.TOP_CUSTOMERS_SQL),
    ("quantity_by_category", shop.quantity_by_category_job, shop.QUANTITY_BY_CATEGORY_SQL),
    ("customers_in_country", shop.customers_in_country_job, shop.CUSTOMERS_IN_COUNTRY_SQL),
    ("order_totals_above", shop.order_totals_above_job, shop.ORDER_TOTALS_ABOVE_SQL),
    ("unique_buyers", shop.unique_buyers_job, shop.UNIQUE_BUYERS_SQL),
    ("orders_page", shop.orders_page_job, shop.ORDERS_PAGE_SQL),
    ("cross_join_counts", shop.cross_join_counts_job, shop.CROSS_JOIN_COUNTS_SQL),
    ("order_details", shop.order_details_job, shop.ORDER_DETAILS_SQL),
]

TABLES = ["sale_records", "buyers", "products", "shop_orders"]


@pytest.mark.parametrize("name,job,sql", SALES + SHOP, ids=[x[0] for x in SALES + SHOP])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    got = rows_of(job(spark, d))
    want = duck_rows(d, sql, TABLES)
    assert got == want
    assert len(got) > 0


def test_unique_buyers_approx_within_five_percent(spark, sf):
    approx = {r["month"]: r["buyers"] for r in shop.unique_buyers_approx_job(spark, sf).collect()}
    exact = dict(duck_rows(sf, "SELECT date_trunc('month', order_date)::DATE, "
                               "COUNT(DISTINCT customer_id) FROM shop_orders GROUP BY 1",
                           ["shop_orders"]))
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_sales_results_do_not_depend_on_partitioning(spark, sf):
    s = spark.read.parquet(f"{sf}/sale_records.parquet")
    a = rows_of(sales.top_salesperson_by_region(s.repartition(1)))
    b = rows_of(sales.top_salesperson_by_region(s.repartition(13, "sale_id")))
    assert a == b


def test_partitioned_write_round_trips_and_prunes(spark, sf):
    back = sales.sale_records_partitioned_write_job(spark, sf)
    src = spark.read.parquet(f"{sf}/sale_records.parquet")
    assert back.exceptAll(src.select(*back.columns)).count() == 0
    assert src.select(*back.columns).exceptAll(back).count() == 0
    again = sales.sale_records_partitioned_write_job(spark, sf)
    assert again.count() == src.count()
    plan = again.filter("sale_year = 2023")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_year" in plan
