"""Cleaning steps for dirty order exports and the five cleaning recipes.

Every step is a column expression or a filter, so a whole recipe compiles
into one scan, one aggregate (the exact-duplicate removal, which Spark
partially aggregates on the map side) and one projection.  The steps run in
a fixed order whatever recipe is chosen: remove exact repeats, strip the
name, apply the name rule, parse the price, apply the price floor, apply the
quantity rule, then set the letter case of the country.  Rows that only
become equal after cleaning are all kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritab.functions.text import numeral_value, strip, title_case, whole_value

CLEAN_COLUMNS = ("order_id", "batch_id", "customer_name", "country", "product", "price",
                 "quantity", "order_date")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls are equal)."""
    return df.dropDuplicates()


def strip_text(df: DataFrame, col: str) -> DataFrame:
    """Remove surrounding Unicode white space; null stays null."""
    return df.withColumn(col, strip(col))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose value is null or empty."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != ""))


def fill_blank(df: DataFrame, col: str, value: str = "GUEST") -> DataFrame:
    """Replace null or empty values with a fixed text."""
    return df.withColumn(col, F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit(value)))


def parse_amount(df: DataFrame, col: str) -> DataFrame:
    """Remove thousands commas, strip, and parse a plain numeral as double.

    'unknown', 'NaN' and '1d' are not plain numerals and give null.
    """
    return df.withColumn(col, numeral_value(strip(F.regexp_replace(F.col(col), ",", ""))))


def filter_min(df: DataFrame, col: str, minimum: float = 50.0) -> DataFrame:
    """Keep rows whose value is at least ``minimum``; nulls are dropped."""
    return df.filter(F.col(col) >= F.lit(minimum))


def parse_int(df: DataFrame, col: str) -> DataFrame:
    """Strip and parse a whole-valued numeral ('3.0' gives 3); else null."""
    return df.withColumn(col, whole_value(strip(col)).cast("bigint"))


def parse_int_or_default(df: DataFrame, col: str, default: int = 0) -> DataFrame:
    """``parse_int``, with missing and invalid values replaced by ``default``."""
    return df.withColumn(col, F.coalesce(whole_value(strip(col)), F.lit(default)).cast("bigint"))


def drop_invalid_int(df: DataFrame, col: str) -> DataFrame:
    """``parse_int``, dropping rows that did not parse."""
    return parse_int(df, col).filter(F.col(col).isNotNull())


def title_case_col(df: DataFrame, col: str) -> DataFrame:
    """Strip, then capitalise each run of letters ('UK' gives 'Uk')."""
    return df.withColumn(col, title_case(strip(col)))


def upper_case(df: DataFrame, col: str) -> DataFrame:
    """Strip, then upper-case by Unicode rules."""
    return df.withColumn(col, F.upper(strip(col)))


def lower_case(df: DataFrame, col: str) -> DataFrame:
    """Strip, then lower-case by Unicode rules."""
    return df.withColumn(col, F.lower(strip(col)))


@dataclass(frozen=True)
class Recipe:
    """A cleaning recipe: which rule to apply at each fixed step.

    name_rule: 'drop' (drop blank names), 'guest' (name them GUEST) or 'keep'.
    min_price: the price floor, or None.
    quantity_rule: 'null' (bad becomes null), 'zero' (bad becomes 0) or 'drop'.
    country_case: 'title', 'upper', 'lower' or 'keep' (as typed).
    keep_repeats: whether rows equal in every column all stay.
    """

    name: str
    name_rule: str
    min_price: float | None
    quantity_rule: str
    country_case: str
    keep_repeats: bool = False


RECIPES: dict[str, Recipe] = {
    r.name: r
    for r in (
        Recipe("standard", "drop", None, "null", "title"),
        Recipe("guest_upper", "guest", None, "null", "upper"),
        Recipe("min_price_lower", "keep", 50.0, "null", "lower"),
        Recipe("zero_quantity", "drop", None, "zero", "title"),
        Recipe("valid_quantity_upper", "keep", None, "drop", "upper"),
    )
}


# Flags from which recipes are put together, and what each one sets.
FLAGS = {
    "drop_dup": {"keep_repeats": False},
    "fill_null_guest": {"name_rule": "guest"},
    "drop_null_name": {"name_rule": "drop"},
    "filter_price_50": {"min_price": 50.0},
    "type_fix": {"quantity_rule": "null"},
    "type_fix_fill_0": {"quantity_rule": "zero"},
    "drop_null_quantity": {"quantity_rule": "drop"},
    "title_country": {"country_case": "title"},
    "upper_country": {"country_case": "upper"},
    "lower_country": {"country_case": "lower"},
}


def recipe_from_flags(name: str, *flags: str) -> Recipe:
    """A recipe of one's own from any set of FLAGS, in any order.

    Without a flag for it, repeats and blank names stay, there is no price
    floor, bad quantities become null and countries stay as typed.  Of two
    flags for the same step, the one further down in FLAGS counts.
    """
    unknown = set(flags) - set(FLAGS)
    if unknown:
        raise ValueError(f"unknown flags {sorted(unknown)}; known: {', '.join(FLAGS)}")
    rules = {"name_rule": "keep", "min_price": None, "quantity_rule": "null", "country_case": "keep", "keep_repeats": True}
    for flag, rule in FLAGS.items():
        if flag in flags:
            rules |= rule
    return Recipe(name, **rules)


def _follow(df: DataFrame, recipe: Recipe) -> DataFrame:
    """All steps of a recipe after the removal of repeats."""
    out = strip_text(df, "customer_name")
    if recipe.name_rule == "drop":
        out = drop_blank(out, "customer_name")
    elif recipe.name_rule == "guest":
        out = fill_blank(out, "customer_name")
    out = parse_amount(out, "price")
    if recipe.min_price is not None:
        out = filter_min(out, "price", recipe.min_price)
    quantity = {"null": parse_int, "zero": parse_int_or_default, "drop": drop_invalid_int}
    out = quantity[recipe.quantity_rule](out, "quantity")
    cases = {"title": title_case_col, "upper": upper_case, "lower": lower_case}
    return out if recipe.country_case == "keep" else cases[recipe.country_case](out, "country")


def clean_by_recipe(df: DataFrame, recipe_col: str = "recipe") -> DataFrame:
    """Clean rows whose recipe is named in a column, all in one pass.

    Rows naming none of RECIPES are dropped.  Input rows must already be free
    of exact repeats.
    """
    def follows(rule: str, value: str) -> Column:
        return F.col(recipe_col).isin([r.name for r in RECIPES.values() if getattr(r, rule) == value])

    named = df.select(*CLEAN_COLUMNS, recipe_col).filter(F.col(recipe_col).isin(*RECIPES))
    typed = parse_int(parse_amount(strip_text(strip_text(named, "customer_name"), "country"), "price"), "quantity")
    name, country, quantity = F.col("customer_name"), F.col("country"), F.col("quantity")
    floor = F.coalesce(*[F.when(F.col(recipe_col) == r.name, F.lit(r.min_price)) for r in RECIPES.values()])
    kept = typed.filter(
        ~(follows("name_rule", "drop") & F.coalesce(name == "", F.lit(True)))
        & ~(follows("quantity_rule", "drop") & quantity.isNull())
        & (floor.isNull() | F.coalesce(F.col("price") >= floor, F.lit(False))))
    return kept.withColumns({
        "customer_name": F.when(follows("name_rule", "guest"), F.coalesce(F.nullif(name, F.lit("")), F.lit("GUEST"))).otherwise(name),
        "quantity": F.when(follows("quantity_rule", "zero"), F.coalesce(quantity, F.lit(0))).otherwise(quantity),
        "country": F.when(follows("country_case", "title"), title_case(country)).when(follows("country_case", "upper"), F.upper(country))
        .otherwise(F.lower(country)),
    })


def clean(df: DataFrame, recipe: Recipe | str, dedupe: bool = True) -> DataFrame:
    """Apply a recipe, or the one of RECIPES with this name, to raw orders
    (every non-id column text).

    ``dedupe=False`` skips the repeat removal for input that is already
    free of exact repeats.
    """
    if isinstance(recipe, str):
        if recipe not in RECIPES:
            raise ValueError(f"unknown recipe {recipe!r}; known: {', '.join(RECIPES)}")
        recipe = RECIPES[recipe]
    out = df.select(*CLEAN_COLUMNS)
    if dedupe and not recipe.keep_repeats:
        out = drop_exact_duplicates(out)
    return _follow(out, recipe)


# Named recipe presets.

def clean_standard(df: DataFrame) -> DataFrame:
    return clean(df, "standard")


def clean_guest_upper(df: DataFrame) -> DataFrame:
    return clean(df, "guest_upper")


def clean_min_price_lower(df: DataFrame) -> DataFrame:
    return clean(df, "min_price_lower")


def clean_zero_quantity(df: DataFrame) -> DataFrame:
    return clean(df, "zero_quantity")


def clean_valid_quantity_upper(df: DataFrame) -> DataFrame:
    return clean(df, "valid_quantity_upper")
