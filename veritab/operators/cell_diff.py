"""The cells in which submitted cleaned files differ from what was expected.

Submitted and expected rows are numbered within their order id, so repeated
and missing ids pair up by position.  Both sides are stacked and meet in one
grouping by submission, order id and position, where nulls are equal; no row is
compared with more than one other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritab.functions.text import NULL_TOKENS, numeral_digits, numeral_value, strip
from veritab.operators.submissions import expected_rows, parse_payloads, submission_rows

COMPARED = ("customer_name", "country", "product", "price", "quantity", "order_date")
_ROW = ("submission_id", "order_id", "position")
#: Bytes of submitted files whose rows are sorted together.
PART_BYTES = 4 << 20


def _parts(submissions: DataFrame) -> int:
    """In how many parts to sort the rows, so that a part stays small however many files there are."""
    size = submissions.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    return max(submissions.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES))


def submitted_cells(submissions: DataFrame, parts: int) -> DataFrame:
    """Every data line of the readable submissions, numbered within its order id in line order."""
    rows = submission_rows(parse_payloads(submissions)).filter(F.col("line_no").isNotNull()).repartition(parts, "submission_id")
    order_id = strip("order_id")
    position = F.row_number().over(Window.partitionBy("submission_id", order_id).orderBy("line_no"))
    return rows.select("submission_id", order_id.alias("order_id"), position.cast("bigint").alias("position"),
                       F.struct(F.col("order_id"), *COMPARED).alias("row"))


def expected_cells(submissions: DataFrame, raw: DataFrame, parts: int) -> DataFrame:
    """The rows each submission should hold, numbered within their order id in the order of their cells.

    Each batch is cleaned and numbered once per recipe, then handed to its
    submissions.  Texts that a submission would read as null are null here too.
    """
    def as_read(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(~text.isin(*NULL_TOKENS), text).alias(name)

    cleaned = expected_rows(raw.repartition(parts, "batch_id"), submissions).select(
        "batch_id", "recipe", F.col("order_id").cast("string").alias("order_id"),
        *[F.col(c) if c in ("price", "quantity") else as_read(c) for c in COMPARED]).repartition(parts, "batch_id", "recipe")
    position = F.row_number().over(Window.partitionBy("batch_id", "recipe", "order_id").orderBy(*COMPARED))
    numbered = cleaned.select(
        "batch_id", "recipe", "order_id", position.cast("bigint").alias("position"),
        F.struct("order_id", *[F.col(c).cast("string").alias(c) for c in COMPARED]).alias("row"))
    return submissions.select("submission_id", "batch_id", "recipe").join(numbered, ["batch_id", "recipe"]).select(*_ROW, "row")


def _same(name: str, got: Column, want: Column) -> Column:
    equal = got.eqNullSafe(want)
    if name == "price":
        return equal | F.coalesce(numeral_value(strip(got)) == numeral_value(want), F.lit(False))
    if name == "quantity":
        return equal | F.coalesce(numeral_digits(strip(got)) == numeral_digits(want), F.lit(False))
    return equal


def cell_differences(submissions: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per differing cell, missing row and surplus row of every submission.

    ``kind`` is 'cell', 'missing_row' (only expected) or 'surplus_row' (only
    submitted); rows are reported under the column 'order_id'.  Prices and
    quantities are equal if their numerals have the same value, all other cells
    if their texts are.  Of an unreadable submission every row is missing.
    """
    parts = _parts(submissions)
    got, want = submitted_cells(submissions, parts), expected_cells(submissions, raw, parts)
    nothing = F.lit(None).cast(want.schema["row"].dataType)
    paired = (got.select(*_ROW, F.col("row").alias("got"), nothing.alias("want"))
              .unionByName(want.select(*_ROW, nothing.alias("got"), F.col("row").alias("want")))
              .repartition(parts, "submission_id").groupBy(*_ROW).agg(F.max("got").alias("got"), F.max("want").alias("want")))

    def found(name: str, kind: str, differs: Column) -> Column:
        return F.when(differs, F.struct(
            F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
            F.col("got")[name].alias("got_value"), F.col("want")[name].alias("want_value")))

    both = F.col("got").isNotNull() & F.col("want").isNotNull()
    differences = F.array_compact(F.array(
        found("order_id", "missing_row", F.col("got").isNull()), found("order_id", "surplus_row", F.col("want").isNull()),
        *[found(c, "cell", both & ~_same(c, F.col("got")[c], F.col("want")[c])) for c in COMPARED]))
    return paired.select(*_ROW, F.inline(differences))
