"""Seeded generators of dirty orders, shop tables and sales facts.

Every random draw is a hash of (seed, row id, field name), so a row's
values depend only on its id: the output is the same under any
partitioning and any number of tasks, and ``spark.range`` spreads the rows
over the cluster without a shuffle.  Only small fixed word lists are
literals; everything else is built per row from the draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)

# Invented word pools for generated names, places and products.
FIRST_NAMES = ("Arlo", "Beatriz", "Cosmin", "Dagny", "Eamon", "Fenna", "Goran", "Hester",
               "Ilse", "Joaquín", "Kerttu", "Lorcan", "Maëlle", "Niamh", "Oskar", "Pavla")
LAST_NAMES = ("Ashgrove", "Brightwater", "Coldbrook", "Dunmore", "Elmsworth", "Fairhollow",
              "Greystone", "Hartwell", "Ironside", "Juniper", "Kestrel", "Larkspur")
COUNTRIES = ("Ardenia", "Borvale", "Corrin", "Dunmark", "Estrelle", "Faro Isles",
             "Glenmoor", "Hallow-Reach", "Ístrand", "Jorvik Bay")
ADJECTIVES = ("Compact", "Silent", "Rapid", "Foldable", "Smart", "Heavy-Duty", "Portable",
              "Classic")
NOUNS = ("Lamp", "Kettle", "Speaker", "Router", "Keyboard", "Monitor", "Charger", "Blender")
CATEGORIES = ("Appliances", "Audio", "Computing", "Lighting", "Networking")
REGIONS = ("North", "South", "East", "West")
SALES_CATEGORIES = ("Devices", "Components", "Licenses", "Services")


def draw(seed: int, field: str, id_col: str = "id") -> Column:
    """A uniform draw in [0, 1) from (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed), F.col(id_col), F.lit(field))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def pick(seed: int, field: str, values, id_col: str = "id") -> Column:
    """One of ``values``, uniformly, by the draw for ``field``."""
    arr = F.array(*[F.lit(v) for v in values])
    i = (F.floor(draw(seed, field, id_col) * len(values)) + 1).cast("int")
    return F.element_at(arr, i)


def between(seed: int, field: str, lo: int, hi: int, id_col: str = "id") -> Column:
    """A uniform integer in [lo, hi]."""
    return (F.floor(draw(seed, field, id_col) * (hi - lo + 1)) + lo).cast("bigint")


def _date_2024(seed: int, field: str) -> Column:
    return F.make_date(F.lit(2024), between(seed, f"{field}_m", 1, 12),
                       between(seed, f"{field}_d", 1, 28).cast("int"))


def gen_dirty_orders(spark: SparkSession, n: int, seed: int = 42,
                     batch_size: int = 40, partitions: int | None = None) -> DataFrame:
    """``n`` dirty order rows with injected faults, plus repeats.

    Faults: about 15% blank or missing names and the rest with a leading
    space (some with a trailing tab); countries in lower, upper or title
    case, some padded, a few null; prices with thousands commas, padding,
    'unknown', 'NaN', '1d', null or exactly '50.00'; quantities empty,
    null, 'invalid', '3.0', '2.5', ' 4' or 0; dates in two formats, a few
    null.  About 10% of rows are sent twice in a row and about 1% again at
    the end of the batch with only the name's spacing changed.
    """
    base = spark.range(0, n, 1, partitions)

    def u(field):
        return draw(seed, field)

    name = F.concat_ws(" ", pick(seed, "first", FIRST_NAMES), pick(seed, "last", LAST_NAMES))
    name = (F.when(u("name_blank") < 0.05, F.lit(None))
            .when(u("name_blank") < 0.10, F.lit(""))
            .when(u("name_blank") < 0.15, F.lit("   "))
            .when(u("name_tab") < 0.1, F.concat(F.lit(" "), name, F.lit("\t")))
            .otherwise(F.concat(F.lit(" "), name)))
    country = pick(seed, "country", COUNTRIES)
    country = (F.when(u("country_case") < 0.25, F.lower(country))
               .when(u("country_case") < 0.50, F.upper(country))
               .otherwise(country))
    country = (F.when(u("country_null") < 0.02, F.lit(None))
               .when(u("country_pad") < 0.05, F.concat(F.lit(" "), country, F.lit(" ")))
               .otherwise(country))
    product = F.concat_ws(" ", pick(seed, "adj", ADJECTIVES), pick(seed, "noun", NOUNS),
                          between(seed, "model", 10, 999).cast("string"))
    product = F.when(u("long") < 0.01, F.concat(product, F.lit(", with case, cable and stand"))) \
        .otherwise(product)
    cents = between(seed, "cents", 0, 99)
    whole = between(seed, "price", 10, 1500)
    amount = (whole + cents / 100.0).cast("decimal(10,2)")
    price = (
        F.when(u("price_odd") < 0.02, F.lit("unknown"))
        .when(u("price_odd") < 0.03, F.lit("NaN"))
        .when(u("price_odd") < 0.035, F.lit("1d"))
        .when(u("price_odd") < 0.045, F.lit(None))
        .when(u("price_odd") < 0.05, F.lit("50.00"))
        .when((whole >= 1000) & (u("price_comma") < 0.6), F.format_number(amount, 2))
        .when(u("price_pad") < 0.03, F.concat(F.lit(" "), amount.cast("string"), F.lit(" ")))
        .otherwise(amount.cast("string"))
    )
    qty = between(seed, "qty", 1, 5).cast("string")
    quantity = (
        F.when(u("qty_odd") < 0.10, F.lit(""))
        .when(u("qty_odd") < 0.15, F.lit(None))
        .when(u("qty_odd") < 0.25, F.lit("invalid"))
        .when(u("qty_odd") < 0.27, F.lit("2.5"))
        .when(u("qty_odd") < 0.29, F.concat(qty, F.lit(".0")))
        .when(u("qty_odd") < 0.30, F.concat(F.lit(" "), qty))
        .when(u("qty_odd") < 0.31, F.lit("0"))
        .otherwise(qty)
    )
    day = _date_2024(seed, "date")
    order_date = (F.when(u("date_null") < 0.01, F.lit(None))
                  .when(u("date_fmt") < 0.05, F.date_format(day, "yyyy/MM/dd"))
                  .otherwise(F.date_format(day, "yyyy-MM-dd")))
    rows = base.select(
        (F.col("id") + 1001).alias("order_id"),
        (F.floor(F.col("id") / batch_size) + 1).cast("bigint").alias("batch_id"),
        name.alias("customer_name"), country.alias("country"), product.alias("product"),
        price.alias("price"), quantity.alias("quantity"), order_date.alias("order_date"),
        F.when(u("twice") < 0.10, 2).otherwise(1).alias("_copies"),
        (u("resend") < 0.01).alias("_resend"),
    )
    repeated = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_k"))
    resent = rows.filter("_resend").withColumn(
        "customer_name", F.regexp_replace(F.trim(F.col("customer_name")), " ", "  "))
    cols = ["order_id", "batch_id", "customer_name", "country", "product", "price",
            "quantity", "order_date"]
    return repeated.select(*cols).unionByName(resent.select(*cols))


def gen_shop(spark: SparkSession, n_customers: int, n_products: int, n_orders: int,
             seed: int = 42, partitions: int | None = None) -> dict[str, DataFrame]:
    """Buyers, products and orders with valid keys and the project's shares.

    Every declared key, not-null rule and foreign key holds.  Buyer 1 is a
    shared walk-in account without email or country that holds about 8% of
    the orders; other buyers have 15% null countries and 5% null emails.
    Products have 3% null categories and 1% null prices.  Order statuses are
    about 60/20/20 completed/pending/cancelled with 0.5% dirty spellings; an
    order's unit price is its product's price (about 1% discounted, a drawn
    price when the product has none).
    """
    buyers = spark.range(0, n_customers, 1, partitions).select(
        (F.col("id") + 1).alias("customer_id"),
        F.when(F.col("id") == 0, F.lit("Walk-in Customer"))
        .otherwise(F.concat_ws(" ", pick(seed, "first", FIRST_NAMES),
                               pick(seed, "last", LAST_NAMES))).alias("customer_name"),
        F.when((F.col("id") == 0) | (draw(seed, "email_null") < 0.05), F.lit(None))
        .otherwise(F.concat(F.lower(pick(seed, "first", FIRST_NAMES)), F.lit("."),
                            (F.col("id") + 1).cast("string"), F.lit("@example.com")))
        .alias("email"),
        F.when((F.col("id") == 0) | (draw(seed, "country_null") < 0.15), F.lit(None))
        .otherwise(pick(seed, "country", COUNTRIES)).alias("country"),
    )
    products = spark.range(0, n_products, 1, partitions).select(
        (F.col("id") + 501).alias("product_id"),
        F.concat_ws(" ", pick(seed, "adj", ADJECTIVES), pick(seed, "noun", NOUNS),
                    (F.col("id") + 1).cast("string")).alias("product_name"),
        F.when(draw(seed, "category_null") < 0.03, F.lit(None))
        .otherwise(pick(seed, "category", CATEGORIES)).alias("category"),
        F.when(draw(seed, "price_null") < 0.01, F.lit(None))
        .otherwise((between(seed, "price", 2550, 34999) / 100).cast("decimal(18,2)"))
        .alias("base_price"),
    )
    status_draw = draw(seed, "status")
    status = (F.when(status_draw < 0.005, pick(seed, "dirty", ("Completed", "completed ",
                                                               "COMPLETED", "Pending")))
              .when(status_draw < 0.6, "completed").when(status_draw < 0.8, "pending")
              .otherwise("cancelled"))
    customer = F.when(draw(seed, "walk_in") < 0.08, F.lit(1)) \
        .otherwise(between(seed, "customer", 2, max(n_customers, 2)))
    orders = spark.range(0, n_orders, 1, partitions).select(
        (F.col("id") + 1001).alias("order_id"),
        F.least(customer, F.lit(n_customers)).cast("bigint").alias("customer_id"),
        (between(seed, "product", 0, n_products - 1) + 501).alias("product_id"),
        between(seed, "quantity", 1, 5).alias("quantity"),
        F.date_add(F.lit("2022-01-01").cast("date"),
                   between(seed, "day", 0, 1095).cast("int")).alias("order_date"),
        status.alias("status"),
        (draw(seed, "discount") < 0.01).alias("_discount"),
        (between(seed, "fallback_price", 2550, 34999) / 100).alias("_fallback"),
    ).join(products.select("product_id", "base_price"), "product_id")
    price = F.coalesce(F.col("base_price"), F.col("_fallback"))
    unit_price = F.when(F.col("_discount"), price * 0.9).otherwise(price).cast("decimal(18,2)")
    orders = orders.select("order_id", "customer_id", "product_id", "quantity",
                           unit_price.alias("unit_price"), "order_date", "status")
    return {"buyers": buyers, "products": products, "shop_orders": orders}


def gen_sales(spark: SparkSession, n: int, seed: int = 42, years=(2023, 2024),
              people: int = 8, partitions: int | None = None) -> DataFrame:
    """Sales facts over regions, salespeople, categories, months and years.

    The house account 'Counter Desk' holds about 10% of the rows.  Revenue
    is units (1-100, 0.5% zero) times a rate (50-500) to the cent, with 5%
    of rates whole hundreds so equal totals are common.
    """
    units = F.when(draw(seed, "zero_units") < 0.005, F.lit(0).cast("bigint")) \
        .otherwise(between(seed, "units", 1, 100))
    rate = F.when(draw(seed, "round") < 0.05, between(seed, "hundreds", 1, 5) * 100) \
        .otherwise(between(seed, "rate", 5000, 50000) / 100)
    person = F.when(draw(seed, "house") < 0.10, F.lit("Counter Desk")) \
        .otherwise(F.concat(F.lit("Seller "), between(seed, "person", 1, people).cast("string")))
    return spark.range(0, n, 1, partitions).select(
        (F.col("id") + 10001).alias("sale_id"),
        pick(seed, "region", REGIONS).alias("region"),
        person.alias("salesperson"),
        pick(seed, "category", SALES_CATEGORIES).alias("product_category"),
        (units * rate).cast("decimal(18,2)").alias("revenue"),
        units.alias("units_sold"),
        between(seed, "month", 1, 12).alias("sale_month"),
        pick(seed, "year", list(years)).cast("bigint").alias("sale_year"),
    )


# Jobs: generate as many rows as the given tables hold, so the work grows
# with the data.

def _rows(spark, data_dir, name) -> int:
    from veritab.sources.tables import read_table
    return read_table(spark, data_dir, name).count()


def gen_dirty_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gen_dirty_orders(spark, _rows(spark, data_dir, "raw_orders"))


def gen_shop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with their buyer's and product's columns; the inner
    joins keep every order because the generated keys are valid."""
    t = gen_shop(spark, _rows(spark, data_dir, "buyers"), _rows(spark, data_dir, "products"),
                 _rows(spark, data_dir, "shop_orders"))
    return (t["shop_orders"]
            .join(t["buyers"], "customer_id")
            .join(t["products"].drop("base_price"), "product_id")
            .select("order_id", "customer_id", "product_id", "quantity", "unit_price",
                    "order_date", "status", "customer_name", "email", "country",
                    "product_name", "category"))


def gen_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gen_sales(spark, _rows(spark, data_dir, "sale_records"))
