"""Cleaning recipes and CSV folders, checked against a plain-Python statement
of the rules over the same rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from veritab.functions.text import title_case
from veritab.operators.cleaning import RECIPES, Recipe, clean, recipe_from_flags
from veritab.plans import cleaning as jobs
from veritab.session import fresh_path
from veritab.sources.csv_files import RAW_ORDER_SCHEMA, read_orders_csv, write_orders_csv

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_number(s):
    if s is None:
        return None
    return float(s) if NUMERAL.fullmatch(s) else None


def py_whole(s):
    if s is None:
        return None
    v = py_number(s.strip())
    return int(v) if v is not None and v == int(v) else None


def py_title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), s)


def py_clean(rows, recipe):
    r = RECIPES[recipe]
    out = []
    for (oid, bid, name, country, product, price, qty, date) in set(rows):
        name = name.strip() if name is not None else None
        if r.name_rule == "drop" and not name:
            continue
        if r.name_rule == "guest" and not name:
            name = "GUEST"
        p = py_number(price.replace(",", "").strip()) if price is not None else None
        if r.min_price is not None and (p is None or p < r.min_price):
            continue
        q = py_whole(qty)
        if r.quantity_rule == "zero" and q is None:
            q = 0
        if r.quantity_rule == "drop" and q is None:
            continue
        if country is not None:
            c = country.strip()
            country = {"title": py_title, "upper": str.upper, "lower": str.lower}[r.country_case](c)
        out.append((oid, bid, name, country, product, p, q, date))
    return Counter(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, [tuple(x) for x in spark.read.parquet(f"{d}/raw_orders.parquet").collect()]


JOBS = {
    "standard": jobs.clean_orders_standard_job,
    "guest_upper": jobs.clean_orders_guest_upper_job,
    "min_price_lower": jobs.clean_orders_min_price_lower_job,
    "zero_quantity": jobs.clean_orders_zero_quantity_job,
    "valid_quantity_upper": jobs.clean_orders_valid_quantity_upper_job,
}


@pytest.mark.parametrize("recipe", list(JOBS))
def test_recipe_job_matches_rules(spark, raw, recipe):
    d, rows = raw
    got = Counter(tuple(r) for r in JOBS[recipe](spark, d).collect())
    assert got == py_clean(rows, recipe)


def test_hand_made_odd_values(spark):
    # Made-up rows covering each parsing edge.
    rows = [
        (1, 1, "  Ann\t", " UK ", "p", "1,234.50", " 4", "2024-01-01"),
        (1, 1, "  Ann\t", " UK ", "p", "1,234.50", " 4", "2024-01-01"),
        (2, 1, "   ", "guinea-vesta", "p", "50.00", "3.0", None),
        (3, 1, None, "östmark", "p", "NaN", "2.5", None),
        (4, 1, "Bo", None, "p", "1d", "invalid", None),
        (5, 1, "Cy", "new  halden", "p", "unknown", "", None),
        (6, 1, "Di", "x", "p", None, None, None),
        (7, 1, "Ed", "x", "p", "49.99", "0", None),
    ]
    df = spark.createDataFrame(rows, "order_id long, batch_id long, customer_name string, "
                                     "country string, product string, price string, "
                                     "quantity string, order_date string")
    for recipe in RECIPES:
        got = Counter(tuple(r) for r in clean(df, recipe).collect())
        assert got == py_clean(rows, recipe), recipe
    std = {r.order_id: r for r in clean(df, "standard").collect()}
    assert std[1].country == "Uk" and std[1].price == 1234.5 and std[1].quantity == 4
    assert 2 not in std and 3 not in std
    low = {r.order_id: r for r in clean(df, "min_price_lower").collect()}
    assert low[2].customer_name == "" and low[2].price == 50.0 and low[2].quantity == 3
    assert set(low) == {1, 2}


def test_title_case_runs(spark):
    df = spark.createDataFrame([("guinea-vesta",), ("UK",), ("émile o'neil",), (None,), ("",)],
                               "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Guinea-Vesta", "Uk", "Émile O'Neil", None, ""]


def test_orders_csv_write_round_trip(spark, sf):
    back = jobs.orders_csv_write_job(spark, sf)
    src = spark.read.parquet(f"{sf}/raw_orders.parquet")
    want = Counter(tuple(None if v == "" else v for v in r) for r in src.collect())
    assert Counter(tuple(r) for r in back.collect()) == want


def test_csv_values_with_line_breaks_and_quotes(spark, tmp_path):
    from veritab.sources.csv_files import read_csv, write_csv
    # Made-up values with a line break, quotes, commas and edge spaces.
    df = spark.createDataFrame([(1, 'two\nlines', ' "q", x\t'), (2, "", None)],
                               "id long, a string, b string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema, keep_empty_text=True,
                    multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


# Made-up orders; the first has line breaks, quotes and commas in its texts.
ODD_ORDERS = [
    (1, 1, " Ann\nLee", "uk", 'pipe, 5"\r\nlong', "1,200.00", "2", "2024-01-01"),
    (2, 1, " ", "Fr", "mat\rred", "60", "x", None),
    (2, 1, " ", "Fr", "mat\rred", "60", "x", None),
    (3, 1, "Bo", None, "cup", "9.50", "3.0", "2024-01-03"),
]


@pytest.fixture
def odd_orders(spark):
    return spark.createDataFrame(ODD_ORDERS, RAW_ORDER_SCHEMA)


def test_line_breaks_survive_csv_folders(spark, odd_orders):
    path = fresh_path(spark, "odd-orders")
    write_orders_csv(odd_orders, path)
    assert Counter(map(tuple, read_orders_csv(spark, path).collect())) == Counter(
        tuple(None if v == "" else v for v in r) for r in ODD_ORDERS)
    cleaned = jobs.clean_to_csv(spark, odd_orders, "guest_upper", fresh_path(spark, "odd-clean"))
    assert {r["product"] for r in cleaned.collect()} == {r[4] for r in ODD_ORDERS}


def test_own_recipes_follow_their_flags(spark, odd_orders):
    rows = jobs.clean_by_own_recipes(odd_orders).select("recipe", "order_id", "customer_name", "country", "price", "quantity").collect()
    assert Counter(map(tuple, rows)) == Counter([
        ("ledger", 1, "Ann\nLee", "uk", 1200.0, 2), ("ledger", 2, "GUEST", "fr", 60.0, 0), ("ledger", 2, "GUEST", "fr", 60.0, 0),
        ("strict", 1, "Ann\nLee", "UK", 1200.0, 2),
        ("plain", 1, "Ann\nLee", "uk", 1200.0, 2), ("plain", 2, "", "Fr", 60.0, None), ("plain", 3, "Bo", None, 9.5, 3)])
    with pytest.raises(ValueError):
        recipe_from_flags("r", "no_such_flag")


def test_recipe_counts_by_its_fields_not_its_name(spark, odd_orders):
    rows = clean(odd_orders, Recipe("standard", "keep", None, "null", "upper")).collect()
    assert {r.country for r in rows} == {"UK", "FR", None} and len(rows) == 3
