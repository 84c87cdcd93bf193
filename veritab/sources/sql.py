"""Read-only SQL over registered tables, and a bounded text preview.

A caller's text is accepted only when it is one read-only query: it must
start with SELECT or WITH (after white space and comments), and Spark's own
parser and analyser must accept it as ``DESCRIBE QUERY <text>``, which
rejects commands, writes and second statements without executing anything.
Only then is the text handed to ``spark.sql``, which for a query builds a
lazy plan.  This guards against accidents; it is not a security boundary.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.functions.text import number_text

_LEADING = re.compile(r"^(?:\s+|--[^\n]*(?:\n|$)|/\*.*?\*/)*", re.S)
_READ_ONLY_START = re.compile(r"(select|with)\b", re.I)


class QueryRefused(Exception):
    """The text is not one read-only query; nothing was run."""

    error_class = "REFUSED"


def error_class(exc: BaseException) -> str:
    """A short name for why a query could not run."""
    if isinstance(exc, QueryRefused):
        return exc.error_class
    cond = None
    if isinstance(exc, PySparkException):
        cond = exc.getCondition()
    if cond:
        return cond.split(".")[0]
    return type(exc).__name__


def check_read_only(spark: SparkSession, text: str | None) -> None:
    """Raise unless ``text`` is one read-only SELECT or WITH query."""
    if text is None or not text.strip():
        raise QueryRefused("blank query")
    body = text[_LEADING.match(text).end():]
    if not _READ_ONLY_START.match(body):
        raise QueryRefused("only SELECT or WITH queries are accepted")
    spark.sql("DESCRIBE QUERY " + text)


def read_only_sql(spark: SparkSession, text: str | None) -> DataFrame:
    """A lazy DataFrame for one read-only query; raises if it is refused."""
    check_read_only(spark, text)
    return spark.sql(text)


def render_text(df: DataFrame) -> DataFrame:
    """Every value as text: whole numbers as plain digits, null as 'NULL'.

    Names stay as they are, repeated ones too.
    """
    by_position = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    cols = []
    for f in by_position.schema.fields:
        name = f.dataType.simpleString()
        numeric = name in ("tinyint", "smallint", "int", "bigint", "float", "double") \
            or name.startswith("decimal")
        c = number_text(f.name, f.dataType) if numeric else F.col(f.name).cast("string")
        cols.append(F.coalesce(c, F.lit("NULL")).alias(f.name))
    return by_position.select(*cols).toDF(*df.columns)


def preview(df: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows in the query's own order, numbered from 1, as text,
    with the row count of the whole result on every row.

    The limit is the feature: a sorted query plans as a per-task top-n, and
    the full count is a separate aggregate over the whole result (a scalar
    subquery), so no task or driver holds more than ``n`` rows.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    places = [f"c{i}" for i in range(len(df.columns))]
    head = render_text(df.limit(n)).toDF(*places).withColumn("pos", F.monotonically_increasing_id())
    row_no = F.row_number().over(Window.orderBy("pos")).cast("bigint")
    return head.select(row_no, *places, total.cast("bigint")).toDF("row_no", *df.columns, "row_count")


def sandbox_preview(spark: SparkSession, text: str, n: int = 50) -> DataFrame:
    """Run an ad hoc read-only query and return its text preview."""
    return preview(read_only_sql(spark, text), n)
