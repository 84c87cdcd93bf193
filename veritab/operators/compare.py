"""Order-independent comparison of query results.

Results are compared by column name (trimmed, lower-cased) and by value:
numbers become canonical text so that 1 equals 1.0, text that spells a
number is read as that number, nulls equal each other and text stays
case-sensitive.  Rows are compared as multisets with one plan: tag each
side, stack the sides, group by the whole row and count each side's copies.
That is one shuffle, needs no sort and collects nothing.  Many comparisons
(one per pair of queries) stack into the same plan under a pair key, so a
whole suite is compared in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritab.functions.text import canonical_number_text, number_text, numeral_digits, strip

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def normalized_names(columns) -> list[str]:
    """Trimmed, lower-cased names; a repeated name gets the first free '.1', '.2' …"""
    tidy = [c.strip().lower() for c in columns]
    out: list[str] = []
    for n in tidy:
        name, k = n, 0
        while name in out or (k and name in tidy):
            k += 1
            name = f"{n}.{k}"
        out.append(name)
    return out


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_normalized_names(df: DataFrame) -> DataFrame:
    """The same columns under distinct tidy names, given by position."""
    return df.toDF(*normalized_names(df.columns))


def _text_value(c: Column) -> Column:
    """Text that spells a numeral becomes its canonical number text."""
    return F.coalesce(canonical_number_text(strip(c)), c)


def normalize_result(df: DataFrame) -> DataFrame:
    """Tidy column names; in text columns, numerals become canonical numbers.

    Non-text columns and text that is not a plain numeral are unchanged.
    """
    named = with_normalized_names(df)
    cols = []
    for f in named.schema.fields:
        c = _column(f.name)
        if isinstance(f.dataType, T.StringType):
            c = _text_value(c).alias(f.name)
        cols.append(c)
    return named.select(*cols)


def value_key(c: Column, data_type: T.DataType) -> Column:
    """A text form of a cell under which equal values are equal text."""
    if isinstance(data_type, _NUMERIC):
        return number_text(c, data_type)
    if isinstance(data_type, T.StringType):
        return F.coalesce(numeral_digits(strip(c)), c)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def row_key(df: DataFrame, columns: list[str]) -> Column:
    """The row as an array of cell keys, in the given column order.

    ``df`` has normalised names (see ``with_normalized_names``).
    """
    return F.array(*[value_key(_column(c), df.schema[c].dataType) for c in columns])


@dataclass
class Side:
    """One comparison: an expected result and, if it ran, a candidate result."""

    key: int
    want: DataFrame
    got: DataFrame | None


def column_relation(got: DataFrame | None, want: DataFrame) -> tuple[str, int]:
    """'missing' (no got), 'same', 'superset' (got has every want column and
    more) or 'other', with the number of surplus got columns."""
    if got is None:
        return "missing", 0
    g, w = set(normalized_names(got.columns)), set(normalized_names(want.columns))
    if g == w:
        return "same", 0
    if w < g:
        return "superset", len(g - w)
    return "other", len(g - w)


def stacked_rows(sides: list[Side]) -> DataFrame:
    """Both sides of every comparison as (key, row, in_got, in_want).

    A candidate whose columns do not cover the expected ones contributes its
    rows only to its row count (``row`` null).
    """
    schema = "key bigint, row array<string>, in_got int, in_want int"
    parts = []
    for s in sides:
        want = with_normalized_names(s.want)
        cols = sorted(want.columns)
        parts.append(want.select(F.lit(s.key).cast("bigint").alias("key"),
                                 row_key(want, cols).alias("row"),
                                 F.lit(0).alias("in_got"), F.lit(1).alias("in_want")))
        if s.got is None:
            continue
        rel, _ = column_relation(s.got, s.want)
        got = with_normalized_names(s.got)
        row = row_key(got, cols) if rel in ("same", "superset") \
            else F.lit(None).cast("array<string>")
        parts.append(got.select(F.lit(s.key).cast("bigint").alias("key"), row.alias("row"),
                                  F.lit(1).alias("in_got"), F.lit(0).alias("in_want")))
    if not parts:
        return s.want.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_stats(sides: list[Side]) -> DataFrame:
    """Per comparison key: row counts, multiset equality and distinct overlap.

    Columns: key, got_rows, want_rows, rows_equal (each distinct row occurs
    as often in got as in want, got restricted to want's columns), want_distinct,
    found_distinct (distinct want rows that occur in got).
    """
    per_row = (
        stacked_rows(sides)
        .groupBy("key", "row")
        .agg(F.sum("in_got").alias("n_got"), F.sum("in_want").alias("n_want"))
    )
    return per_row.groupBy("key").agg(
        F.sum("n_got").cast("bigint").alias("got_rows"),
        F.sum("n_want").cast("bigint").alias("want_rows"),
        F.bool_and(F.col("row").isNull() | (F.col("n_got") == F.col("n_want")))
        .alias("rows_equal"),
        F.count_if(F.col("row").isNotNull() & (F.col("n_want") > 0)).cast("bigint")
        .alias("want_distinct"),
        F.count_if(F.col("row").isNotNull() & (F.col("n_want") > 0) & (F.col("n_got") > 0))
        .cast("bigint").alias("found_distinct"),
    )


def numbered_names(columns) -> list[str]:
    """The names as they are, with the second of a repeated name called ``name_2`` and so on."""
    out: list[str] = []
    for c in columns:
        name, k = c, 1
        while name in out or (k > 1 and name in columns):
            k += 1
            name = f"{c}_{k}"
        out.append(name)
    return out


def result_difference(got: DataFrame, want: DataFrame) -> DataFrame:
    """The distinct rows that two results don't hold equally often, with both counts.

    Columns are matched by position and may repeat a name; the output numbers
    such names (see ``numbered_names``).  Nulls are equal and text is compared
    exactly.  One shuffle, with each side's copies counted before it.
    """
    if len(got.columns) != len(want.columns):
        raise ValueError(f"{len(got.columns)} columns against {len(want.columns)}")
    names = numbered_names(want.columns)
    sides = [df.toDF(*names).select("*", F.lit(g).alias("got_copies"), F.lit(1 - g).alias("want_copies"))
             for df, g in ((got, 1), (want, 0))]
    counted = sides[0].union(sides[1]).groupBy(*[_column(n) for n in names]).agg(
        F.sum("got_copies").cast("bigint").alias("got_copies"), F.sum("want_copies").cast("bigint").alias("want_copies"))
    return counted.where("got_copies != want_copies")


def tables_equal(got: DataFrame, want: DataFrame) -> bool:
    """True if the column-name sets and the row multisets are equal."""
    rel, _ = column_relation(got, want)
    if rel != "same":
        return False
    r = compare_stats([Side(0, want, got)]).collect()
    return (not r) or bool(r[0]["rows_equal"])


def _normalize_sql_cell(col: str) -> str:
    trimmed = f"trim({col}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')"
    num = f"TRY_CAST({trimmed} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({trimmed}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN "
            f"CASE WHEN {num} = floor({num}) THEN CAST(CAST({num} AS DECIMAL(38,0)) AS VARCHAR) "
            f"ELSE CAST({num} AS VARCHAR) END ELSE {col} END")


# The raw orders in comparable form, in plain SQL (numerals in text columns
# become canonical numbers; the data's numerals are plain decimals).
NORMALIZE_RAW_ORDERS_SQL = (
    "SELECT order_id, batch_id, "
    + ", ".join(f"{_normalize_sql_cell(c)} AS {c}" for c in
                ("customer_name", "country", "product", "price", "quantity", "order_date"))
    + " FROM raw_orders"
)
