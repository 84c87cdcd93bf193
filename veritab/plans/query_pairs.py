"""SQL regression testing: candidate queries against expected ones.

A suite row holds a candidate and an expected query over the shop tables.
Every query runs on the full tables.  The candidate is refused without
running unless it is one read-only query; a refused or failing candidate
has no result and is reported with the kind of failure.

The texts of the suite are read on the driver (they are plans, not data).
All results of the suite are then compared in one job: every side is
stacked under its pair id and grouped by whole row (see
``veritab.operators.compare``), so each expected query runs exactly once
and only one small row of counts per pair comes back to the driver.  If a
candidate fails while executing, the pairs are halved until it is found, and
its side is dropped.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from veritab.operators.compare import (
    Side,
    column_relation,
    compare_stats,
    normalize_result,
    result_difference,
)
from veritab.sources.sql import QueryRefused, error_class, read_only_sql, sandbox_preview
from veritab.sources.tables import SHOP_TABLES, load_tables, read_table

PAIR_SCHEMA = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("fault", T.StringType()),
    T.StructField("got_exists", T.BooleanType()),
    T.StructField("error_class", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("extra_columns", T.LongType()),
    T.StructField("got_rows", T.LongType()),
    T.StructField("want_rows", T.LongType()),
    T.StructField("equal", T.BooleanType()),
    T.StructField("match", T.BooleanType()),
    T.StructField("overlap", T.DoubleType()),
    T.StructField("returned_columns", T.ArrayType(T.StringType())),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("extra_column_names", T.ArrayType(T.StringType())),
    T.StructField("strict_score", T.DoubleType()),
    T.StructField("graded_score", T.DoubleType()),
])


def strict_score(got_exists, relation, got_rows, want_rows, equal) -> float:
    """0.01 without a result or with an empty one where rows are expected;
    0.99 when equal; 0.5 when only the column sets match; else 0.01."""
    if not got_exists:
        return 0.01
    if got_rows == 0 and want_rows > 0:
        return 0.01
    if equal:
        return 0.99
    if relation == "same":
        return 0.5
    return 0.01


def graded_score(got_exists, relation, extra, equal, match, overlap) -> float:
    """Partial credit: 0.99 equal; 1 - 1.3 x min(0.2, 0.1 x surplus columns)
    for an equal projection; 0.4 / 0.2 for half / some of the distinct
    expected rows under the same columns; else 0.01."""
    if not got_exists:
        return 0.01
    if equal:
        return 0.99
    if match:
        return round(1 - 1.3 * min(0.2, 0.1 * extra), 4)
    if relation == "same" and overlap is not None:
        if overlap >= 0.5:
            return 0.4
        if overlap > 0:
            return 0.2
    return 0.01


def _stats(sides: list[Side], failed: dict[int, str]) -> dict[int, dict]:
    """The counts of all comparisons, from one job if no candidate fails.

    If one does, the comparisons are halved until it stands alone; its error
    class goes into ``failed`` and its expected result is counted by itself.
    """
    try:
        return {r["key"]: r.asDict() for r in compare_stats(sides).collect()}
    except PySparkException as exc:
        if not exc.getCondition():  # not a fault of a query
            raise
        if len(sides) > 1:
            half = len(sides) // 2
            return _stats(sides[:half], failed) | _stats(sides[half:], failed)
        if sides[0].got is None:
            raise
        failed[sides[0].key] = error_class(exc)
        return _stats([Side(sides[0].key, sides[0].want, None)], failed)


def grade_pairs(spark: SparkSession, pairs: list[tuple], chunk: int = 32) -> DataFrame:
    """Grade (pair_id, fault, candidate_sql, expected_sql) rows over the tables
    already registered for SQL.  One output row per pair (PAIR_SCHEMA).

    Pairs are compared ``chunk`` at a time, so a large suite never becomes
    one enormous plan.
    """
    rows = []
    for start in range(0, len(pairs), chunk):
        rows.extend(_grade_chunk(spark, pairs[start:start + chunk]))
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def _grade_chunk(spark: SparkSession, pairs: list[tuple]) -> list[tuple]:
    sides: list[Side] = []
    meta: dict[int, dict] = {}
    for pair_id, fault, candidate, expected in pairs:
        want = read_only_sql(spark, expected)
        try:
            got, err = read_only_sql(spark, candidate), None
        except (QueryRefused, PySparkException) as exc:
            got, err = None, error_class(exc)
        sides.append(Side(pair_id, want, got))
        meta[pair_id] = {"fault": fault, "error_class": err}
    return grade_sides(sides, meta)


def grade_sides(sides: list[Side], meta: dict[int, dict] | None = None) -> list[tuple]:
    """Grade comparisons of result DataFrames (one job for all of them).

    ``meta`` carries a fault text and an error class per key.  A candidate
    whose own values make it fail while executing loses its result and gets
    the failure's class; the others are graded as usual.  Any other failure,
    such as a lost executor, is raised.  Rows follow PAIR_SCHEMA.
    """
    meta = meta or {s.key: {"fault": None, "error_class": None} for s in sides}
    failed: dict[int, str] = {}
    stats = _stats(sides, failed)
    sides = [Side(s.key, s.want, None) if s.key in failed else s for s in sides]
    for key, error in failed.items():
        meta[key]["error_class"] = error

    rows = []
    for s in sides:
        m = meta[s.key]
        st = stats.get(s.key, {"got_rows": 0, "want_rows": 0, "rows_equal": True,
                               "want_distinct": 0, "found_distinct": 0})
        rel, extra = column_relation(s.got, s.want)
        exists = s.got is not None
        equal = exists and rel == "same" and bool(st["rows_equal"])
        match = exists and rel == "superset" and bool(st["rows_equal"])
        got_rows = st["got_rows"] if exists else None
        want_rows = st["want_rows"]
        overlap = None
        if exists and rel == "same":
            overlap = 0.0 if (got_rows == 0 or want_rows == 0) else \
                st["found_distinct"] / st["want_distinct"]
        if exists:
            g, w = ([c.strip().lower() for c in df.columns] for df in (s.got, s.want))
            returned, missing = g, sorted(set(w) - set(g))
            extra_names = sorted(set(g) - set(w))
        else:
            returned = missing = extra_names = None
        rows.append((
            s.key, m["fault"], exists, m["error_class"], rel, extra if exists else None,
            got_rows, want_rows, equal, match, overlap, returned, missing, extra_names,
            strict_score(exists, rel, got_rows, want_rows, equal),
            graded_score(exists, rel, extra, equal, match, overlap),
        ))
    return rows


def compare_results(got: DataFrame | None, want: DataFrame) -> DataFrame:
    """Everything known about a result against the expected one, as one row:
    row counts, column lists, equality, distinct overlap, projected match
    and both scores (PAIR_SCHEMA, key 0).  ``got=None`` stands for a query
    that produced no result."""
    spark = want.sparkSession
    return spark.createDataFrame(grade_sides([Side(0, want, got)]), PAIR_SCHEMA)


def row_overlap(got: DataFrame, want: DataFrame) -> DataFrame:
    """Share of distinct expected rows found in ``got`` (null when the column
    sets differ)."""
    return compare_results(got, want).select("overlap")


def projected_match(got: DataFrame, want: DataFrame) -> DataFrame:
    """Whether ``got`` with its surplus columns dropped equals ``want``."""
    return compare_results(got, want).select("extra_columns", "match")


def result_diagnostics(got: DataFrame, want: DataFrame) -> DataFrame:
    """Row counts and returned, missing and surplus column names."""
    return compare_results(got, want).selectExpr(
        "got_rows", "want_rows", "returned_columns", "missing_columns",
        "extra_column_names AS extra_columns")


def score_strict(got: DataFrame | None, want: DataFrame) -> DataFrame:
    """0.99 equal, 0.5 same columns, else 0.01 (see ``strict_score``)."""
    return compare_results(got, want).selectExpr("strict_score AS score")


def score_graded(got: DataFrame | None, want: DataFrame) -> DataFrame:
    """Partial credit for surplus columns and overlapping rows (see
    ``graded_score``)."""
    return compare_results(got, want).selectExpr("graded_score AS score")


def graded_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the shop tables, read the suite and grade every pair."""
    load_tables(spark, data_dir, SHOP_TABLES)
    suite = read_table(spark, data_dir, "query_pairs").orderBy("pair_id")
    pairs = [(r.pair_id, r.fault, r.candidate_sql, r.expected_sql) for r in suite.collect()]
    return grade_pairs(spark, pairs)


def query_pair_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_suite(spark, data_dir).selectExpr(
        "pair_id", "fault", "strict_score AS score", "got_rows", "want_rows", "error_class")


def query_pair_graded_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_suite(spark, data_dir).selectExpr("pair_id", "graded_score AS score")


def tables_equal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_suite(spark, data_dir).select("pair_id", "equal")


def row_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_suite(spark, data_dir).select("pair_id", "overlap")


def projected_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_suite(spark, data_dir).select("pair_id", "extra_columns", "match")


def result_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_suite(spark, data_dir).selectExpr(
        "pair_id", "got_rows", "want_rows", "returned_columns", "missing_columns",
        "extra_column_names AS extra_columns")


DIFF_EXPECTED = ("SELECT * FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id "
                 "WHERE b.country = 'Orinth' AND (o.status = 'completed' OR o.status = 'pending')")
DIFF_CANDIDATE = DIFF_EXPECTED.replace("(o.", "o.").replace("')", "'")


def joined_result_diff_job(spark: SparkSession, data_dir: str, candidate: str = DIFF_CANDIDATE,
                           expected: str = DIFF_EXPECTED) -> DataFrame:
    """The rows by which one query's result over the shop tables differs from another's.

    The standard pair shows what missing parentheses around an OR let in.
    """
    load_tables(spark, data_dir, SHOP_TABLES)
    return result_difference(read_only_sql(spark, candidate), read_only_sql(spark, expected))


JOINED_RESULT_DIFF_SQL = """
WITH j AS (
  SELECT o.*, b.customer_id AS customer_id_2, b.customer_name, b.email, b.country
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
), s AS (
  SELECT *, 1 AS g, 0 AS w FROM j WHERE country = 'Orinth' AND status = 'completed' OR status = 'pending'
  UNION ALL
  SELECT *, 0, 1 FROM j WHERE country = 'Orinth' AND status IN ('completed', 'pending')
)
SELECT * EXCLUDE (g, w), CAST(SUM(g) AS BIGINT) AS got_copies, CAST(SUM(w) AS BIGINT) AS want_copies
FROM s GROUP BY ALL HAVING SUM(g) <> SUM(w)
"""


SANDBOX_EXAMPLE = ("SELECT customer_id, COUNT(*) AS orders FROM shop_orders "
                   "GROUP BY customer_id ORDER BY orders DESC, customer_id")


def sandbox_query_job(spark, data_dir, text: str = SANDBOX_EXAMPLE):
    """Preview an ad hoc read-only query over the shop tables (50 rows)."""
    load_tables(spark, data_dir, SHOP_TABLES)
    return sandbox_preview(spark, text, 50)


SANDBOX_QUERY_SQL = """
WITH r AS (
  SELECT customer_id, COUNT(*) AS orders FROM shop_orders GROUP BY customer_id
), n AS (SELECT COUNT(*) AS row_count FROM r)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, customer_id NULLS FIRST) AS BIGINT) AS row_no,
       COALESCE(CAST(customer_id AS VARCHAR), 'NULL') AS customer_id,
       CAST(orders AS VARCHAR) AS orders, (SELECT row_count FROM n) AS row_count
FROM r ORDER BY row_no LIMIT 50
"""


def normalize_result_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw orders in comparable form (tidy names, canonical numerals)."""
    return normalize_result(read_table(spark, data_dir, "raw_orders"))
