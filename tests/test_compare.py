"""Result comparison and SQL-pair grading on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from veritab.operators.compare import normalize_result, result_difference, tables_equal
from veritab.plans import query_pairs as qp
from veritab.sources.sql import QueryRefused, check_read_only, preview, read_only_sql

from conftest import duck_rows, rows_of


@pytest.fixture(scope="module")
def trip_views(spark):
    # Made-up boat trips: two piers with unequal numbers of trips.
    rows = [(7, "Harbour", "Mira", "spring", 120.5), (8, "Harbour", "Mira", "summer", 310.25),
            (9, "Harbour", "Mira", "summer", 95.25), (10, "Lagoon", "Tove", "autumn", 871.0)]
    spark.createDataFrame(rows, "trip_id long, pier string, guide string, "
                                "season string, fee double").createOrReplaceTempView("t_trips")
    return "t_trips"


EXPECTED = "SELECT pier, SUM(fee) AS fees FROM t_trips GROUP BY pier"


def grade(spark, candidate, expected=EXPECTED):
    return qp.grade_pairs(spark, [(1, "f", candidate, expected)]).collect()[0]


def test_exact_answer_scores_high(spark, trip_views):
    r = grade(spark, "SELECT pier, SUM(fee) AS fees FROM t_trips GROUP BY 1")
    assert r.strict_score == 0.99 and r.graded_score == 0.99 and r.equal


def test_reordered_columns_and_int_vs_float(spark, trip_views):
    r = grade(spark, "SELECT CAST(SUM(fee) AS BIGINT) AS Fees , pier "
                     "FROM t_trips GROUP BY pier")
    assert r.equal and r.strict_score == 0.99


def test_one_surplus_column(spark, trip_views):
    r = grade(spark, "SELECT pier, guide, SUM(fee) AS fees "
                     "FROM t_trips GROUP BY pier, guide")
    assert r.match and r.extra_columns == 1 and r.graded_score == 0.87
    assert r.strict_score == 0.01


def test_two_surplus_columns(spark, trip_views):
    r = grade(spark, "SELECT pier, guide, 1 AS k, SUM(fee) AS fees "
                     "FROM t_trips GROUP BY pier, guide")
    assert r.graded_score == 0.74


def test_half_overlap(spark, trip_views):
    r = grade(spark, "SELECT pier, SUM(fee) AS fees FROM t_trips "
                     "WHERE pier = 'Harbour' GROUP BY pier")
    assert r.overlap == 0.5 and r.graded_score == 0.4 and r.strict_score == 0.5


def test_low_overlap(spark):
    spark.range(5).selectExpr("id AS k").createOrReplaceTempView("t_five")
    r = grade(spark, "SELECT k FROM t_five WHERE k = 0", "SELECT k FROM t_five")
    assert r.overlap == 0.2 and r.graded_score == 0.2


def test_missing_column_and_failures(spark, trip_views):
    assert grade(spark, "SELECT pier FROM t_trips").graded_score == 0.01
    r = grade(spark, "   ")
    assert r.error_class == "REFUSED" and r.strict_score == 0.01 and r.got_rows is None
    r = grade(spark, "SELECT nope FROM t_trips")
    assert r.error_class == "UNRESOLVED_COLUMN" and not r.got_exists
    r = grade(spark, "SELECT pier country pier FROM t_trips")
    assert r.error_class == "PARSE_SYNTAX_ERROR"


def test_empty_candidate_with_rows_expected(spark, trip_views):
    r = grade(spark, "SELECT pier, SUM(fee) AS fees FROM t_trips "
                     "WHERE 1 = 0 GROUP BY pier")
    assert r.strict_score == 0.01 and r.overlap == 0.0


def test_duplicate_counts_matter(spark):
    spark.createDataFrame([(1,), (1,), (2,)], "k long").createOrReplaceTempView("t_dup")
    r = grade(spark, "SELECT DISTINCT k FROM t_dup", "SELECT k FROM t_dup")
    assert not r.equal and r.overlap == 1.0 and r.strict_score == 0.5


def test_null_cells_equal(spark):
    spark.createDataFrame([(1, None), (None, "a")], "k long, v string") \
        .createOrReplaceTempView("t_nulls")
    r = grade(spark, "SELECT v, k FROM t_nulls", "SELECT k, v FROM t_nulls")
    assert r.equal


def test_both_empty_are_equal(spark):
    r = grade(spark, "SELECT 1 AS a WHERE 1 = 0", "SELECT 2 AS a WHERE 1 = 0")
    assert r.equal and r.got_rows == 0 and r.want_rows == 0


def test_runtime_failure_is_isolated(spark):
    spark.createDataFrame([("x",)], "s string").createOrReplaceTempView("t_bad")
    out = qp.grade_pairs(spark, [
        (1, "f", "SELECT CAST(s AS INT) AS s FROM t_bad", "SELECT 1 AS s"),
        (2, "f", "SELECT 1 AS s", "SELECT 1 AS s"),
    ]).orderBy("pair_id").collect()
    assert not out[0].got_exists and out[0].error_class is not None
    assert out[1].equal


def test_writes_and_second_statements_refused(spark, trip_views):
    for text in ["WITH x AS (SELECT 1) INSERT INTO t_trips SELECT * FROM t_trips",
                 "SELECT 1 AS n; DROP TABLE t_trips", "DROP VIEW t_trips",
                 "VALUES (1)"]:
        with pytest.raises(Exception):
            check_read_only(spark, text)
    assert spark.table("t_trips").count() == 4
    check_read_only(spark, "SELECT pier FROM t_trips; -- trailing comment")
    with pytest.raises(QueryRefused):
        check_read_only(spark, None)


def test_tables_equal_helper(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "a long, b string")
    b = spark.createDataFrame([("y", 2.0), ("x", 1.0)], "B string, A double")
    assert tables_equal(a, b)
    assert not tables_equal(a, b.filter("A = 1"))


def test_normalize_result_cells(spark):
    df = spark.createDataFrame(
        [(" 3", "3.0", "NaN", "1,234.50", "", None, "2.50", "abc", "1e3")],
        " Price string, Q string, a string, b string, c string, d string, e string, "
        "f string, g string")
    r = normalize_result(df).collect()[0]
    assert normalize_result(df).columns[0] == "price"
    assert tuple(r) == ("3", "3", "NaN", "1,234.50", "", None, "2.5", "abc", "1000")


def test_preview_numbers_rows_in_order(spark):
    df = spark.range(120).select((F.col("id") * 7 % 120).alias("v"),
                                 F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit(1.0))
                                 .alias("w")).orderBy(F.desc("v"))
    rows = preview(df, 50).collect()
    assert [r.row_no for r in rows] == list(range(1, 51))
    assert [r.v for r in rows] == [str(x) for x in range(119, 69, -1)]
    assert {r.w for r in rows} <= {"NULL", "1"} and rows[0].row_count == 120


def test_sandbox_refuses_commands(spark, tiny):
    with pytest.raises(Exception):
        qp.sandbox_query_job(spark, tiny, "DROP TABLE buyers")
    assert read_only_sql(spark, "SELECT COUNT(*) AS n FROM buyers").collect()[0].n > 0


def test_sandbox_matches_sql(spark, sf):
    from conftest import duck_rows, rows_of
    got = rows_of(qp.sandbox_query_job(spark, sf))
    assert got == duck_rows(sf, qp.SANDBOX_QUERY_SQL, ["shop_orders"]) and len(got) == 50


def test_shop_tables_load(spark, sf):
    from conftest import duck_rows, rows_of
    from veritab.sources import tables
    got = rows_of(tables.shop_tables_load(spark, sf))
    assert got == duck_rows(sf, tables.SHOP_TABLES_LOAD_SQL, tables.SHOP_TABLES)
    assert spark.table("shop_orders").schema["unit_price"].dataType.simpleString() == "decimal(18,2)"


def test_large_whole_values_are_plain_digits(spark):
    from veritab.functions.text import canonical_number_text
    df = spark.createDataFrame([("1e22",), ("12345678901234567890",), ("2e-3",)], "s string")
    got = [r[0] for r in df.select(canonical_number_text("s")).collect()]
    assert got == ["10000000000000000000000", "12345678901234567890", "0.002"]


def test_dataframe_comparisons(spark):
    want = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    extra = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k long, v string, x int")
    half = spark.createDataFrame([(1, "a")], "k long, v string")
    assert qp.projected_match(extra, want).first().match
    assert qp.row_overlap(half, want).first().overlap == 0.5
    d = qp.result_diagnostics(extra, want).first()
    assert (d.got_rows, d.want_rows, d.extra_columns, d.missing_columns) == (2, 2, ["x"], [])
    assert qp.score_strict(want, want).first().score == 0.99
    assert qp.score_graded(extra, want).first().score == 0.87
    assert qp.score_strict(None, want).first().score == 0.01


JOINED = "SELECT * FROM t_trips a JOIN t_trips b ON a.pier = b.pier"


def test_results_may_repeat_column_names(spark, trip_views):
    assert grade(spark, JOINED, JOINED).strict_score == 0.99
    shown = preview(read_only_sql(spark, JOINED), 3)
    assert shown.columns.count("pier") == 2 and [r["row_count"] for r in shown.collect()] == [10] * 3


def test_difference_counts_copies_of_both_results(spark, trip_views):
    twice = spark.sql(JOINED + " AND a.trip_id = 7")
    all_rows = spark.sql(JOINED)
    assert result_difference(all_rows, all_rows).isEmpty()
    rows = result_difference(twice.union(twice), all_rows).collect()
    assert sorted({(r.got_copies, r.want_copies) for r in rows}) == [(0, 1), (2, 1)]
    assert "pier_2" in rows[0].asDict()


def test_joined_result_diff_equals_sql(spark, tiny):
    got = rows_of(qp.joined_result_diff_job(spark, tiny))
    assert got == duck_rows(tiny, qp.JOINED_RESULT_DIFF_SQL, ["shop_orders", "buyers"])


def test_large_totals_a_cent_apart_differ(spark):
    def total(x):
        return spark.sql(f"SELECT {x} AS total")
    assert not tables_equal(total("90071992547409.93BD"), total("90071992547409.94BD"))
    for same in ("1.50BD", "1.5D", "'1.5'", "' 1.50'", "CAST(1.5 AS DECIMAL(38,20))"):
        assert tables_equal(total(same), total("1.5BD")), same
    for same in ("0BD", "-0.0D", "'0.0'"):
        assert tables_equal(total(same), total("0")), same
    assert tables_equal(total("1e25D"), total("CAST('10000000000000000000000000' AS DECIMAL(38,0))"))
