"""CSV folders in and out.

Readers of known files take a declared schema: nothing is inferred, trimmed or
converted beyond the declared types, so a dirty export is read as text.  Only
``read_csv_inferred`` finds names and types in the files.
Writers keep white space inside fields, quote with double quotes (a quote
inside a field is written as two quotes) and write no index column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritab.functions.text import INTEGER_NUMERAL, NULL_TOKENS, numeral_value, trim_spaces
from veritab.sources.tables import SCHEMAS

RAW_ORDER_SCHEMA = SCHEMAS["raw_orders"]

CLEAN_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_date", T.StringType()),
])

# A null marker that never occurs in the data: with it, an unquoted empty
# field reads as null while a quoted empty field ("") reads as empty text.
_NEVER = "\u0001"

ROWS_PER_FILE = 1_000_000

#: A folder of many small files is read in this many tasks for each core, or more if a task
#: would get over MERGED of Spark's partitions: a task keeps the buffers of all its files.
TASKS_PER_CORE, MERGED = 8, 8

_COMMON = {"header": "true", "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str, empty_as_null: bool = False,
              mode: str = "errorifexists") -> None:
    """Write a headered CSV folder at ``path`` (an existing folder is an
    error unless ``mode`` says otherwise).

    Nulls are written as empty fields.  Empty text is written as ``""`` so
    that it reads back as empty text, unless ``empty_as_null`` asks for it
    to be written (and read back) like a null.  Files hold at most
    ROWS_PER_FILE rows, as a reader that allows line breaks inside fields
    cannot split a file.
    """
    w = (df.write.mode(mode).options(**_COMMON)
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .option("maxRecordsPerFile", ROWS_PER_FILE))
    if empty_as_null:
        w = w.option("emptyValue", "")
    w.csv(path)


def _in_few_tasks(df: DataFrame) -> DataFrame:
    """The same rows in fewer partitions, as Spark makes one for every few small files."""
    return df.coalesce(max(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions() // MERGED))


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             keep_empty_text: bool = False, mode: str = "FAILFAST",
             recursive: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV folder with a declared schema.

    Empty fields are null.  With ``keep_empty_text`` a quoted empty field
    (``""``) reads as empty text instead.  Leading and trailing white space
    is kept.  ``mode='FAILFAST'`` makes a line that does not fit the schema
    an error rather than a silent null.  ``recursive`` also reads files in
    sub-folders (their names are not read as partition columns).
    ``multi_line`` allows quoted fields to hold line breaks; each file is then
    read by one task, so use it for folders of many modest files.
    """
    r = (spark.read.schema(schema).options(**_COMMON)
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .option("mode", mode))
    if keep_empty_text:
        r = r.option("nullValue", _NEVER)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if multi_line:
        return _in_few_tasks(r.option("multiLine", "true").csv(path))
    return r.csv(path)


def read_orders_csv(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read dirty order CSV files: ids as bigint, every other column as text.

    Text may hold line breaks, so one task reads each file.
    """
    return read_csv(spark, path, RAW_ORDER_SCHEMA, recursive=recursive, multi_line=True)


def write_orders_csv(df: DataFrame, path: str) -> None:
    """Write raw orders as CSV; empty text is written like a null."""
    write_csv(df.select(*RAW_ORDER_SCHEMA.fieldNames()), path, empty_as_null=True)


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write cleaned orders as CSV, keeping empty names distinct from nulls."""
    write_csv(df.select(*CLEAN_ORDER_SCHEMA.fieldNames()), path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned orders written by ``write_clean_csv``."""
    return read_csv(spark, path, CLEAN_ORDER_SCHEMA, keep_empty_text=True, multi_line=True)


def read_csv_inferred(spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read a folder of CSV files of unknown shape: names from the header, types from all values.

    A field that is exactly one of ``null_tokens`` is null and has no say in its
    column's type.  A column is bigint if all its other fields are integers that
    fit 64 bits, else double if all are plain decimal numerals (or none is
    left), else text, kept with its white space.  Dates stay text.

    A file with another header than the first, or with a line of more or fewer
    fields than the header, fails the job.  The files are read twice, once for the types; one task
    reads each file, as fields may hold line breaks.
    """
    read = _in_few_tasks(spark.read.options(**_COMMON).options(multiLine="true", enforceSchema="false", columnPruning="false", mode="FAILFAST")
                         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    # Names may repeat or hold dots, so columns are told apart by their place.
    places = [f"c{i}" for i in range(len(read.columns))]
    texts = read.toDF(*places).select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in places])

    number = {c: numeral_value(trim_spaces(c)) for c in places}
    whole = {c: F.when(trim_spaces(c).rlike(INTEGER_NUMERAL), trim_spaces(c).try_cast("bigint")) for c in places}

    def every(value: Column, c: str) -> Column:
        return F.bool_and(F.when(F.col(c).isNotNull(), value.isNotNull()))

    found = texts.agg(*[F.when(every(whole[c], c), "whole").when(F.coalesce(every(number[c], c), F.lit(True)), "number").alias(c)
                        for c in places]).first()
    return texts.select(*[{"whole": whole, "number": number}.get(found[c], texts)[c] for c in places]).toDF(*read.columns)
