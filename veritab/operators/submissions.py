"""Reading submitted CSV payloads and grading them against expected cleanings.

A payload is one CSV file held in one cell.  It is parsed with regular
expressions inside the JVM into a header (array of names) and its data
lines (array of arrays of fields), so every measurement of one submission
is an array expression on its own row: parsing and grading a submission
never shuffles.  A payload is bounded by the size of one exported file.

CSV rules: double-quote quoting (a quote inside a quoted field is written
twice, a quoted field may hold commas and line breaks), blank lines are
skipped, the first line is the header, a line with fewer fields than the
header is padded with nulls and a line with more makes the submission
unreadable.  An empty field, or exactly NA, N/A, NULL, null, NaN, nan or
None, is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritab.functions.text import (
    INTEGER_NUMERAL,
    NULL_TOKENS,
    NUMERAL,
    strip,
    title_case,
    trim_spaces,
)
from veritab.operators.cleaning import (
    CLEAN_COLUMNS,
    RECIPES,
    clean_by_recipe,
    drop_exact_duplicates,
)

ORDER_COLUMNS = ("order_id", "customer_name", "country", "product", "price", "quantity",
                 "order_date")

# A quoted text: quotes are doubled inside, commas and line feeds may occur.
# Possessive quantifiers keep the matcher flat.
_QUOTED = r'"(?:[^"]++|"")*+"'
# A field: only a quote at its very start opens a quoted text; any other quote
# (5" pipe) is an ordinary character.
_ANY_FIELD = rf'(?:{_QUOTED}[^,\n]*+|[^,\n]*+)'
# One record after a line feed, and one field after a comma.
_RECORD = rf'\n({_ANY_FIELD}(?:,{_ANY_FIELD})*+)'
_FIELD = rf',({_ANY_FIELD})'


def _records(text: Column) -> Column:
    recs = F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_RECORD), 1)
    recs = F.transform(recs, lambda r: F.regexp_replace(r, "\r$", ""))
    return F.filter(recs, lambda r: strip(r) != "")


def _fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    quoted = F.transform(raw, lambda x: F.struct(x.alias("all"), F.regexp_extract(x, f"^{_QUOTED}", 0).alias("start")))
    return F.transform(quoted, lambda x: F.when(x["start"] != "", F.concat(
        F.replace(F.substring(x["start"], F.lit(2), F.length(x["start"]) - 2), F.lit('""'), F.lit('"')),
        F.substring(x["all"], F.length(x["start"]) + 1, F.length(x["all"])),
    )).otherwise(x["all"]))


def csv_records(text: Column) -> Column:
    """All records of a CSV text, header included, as arrays of fields; an empty field is null."""
    return F.transform(_records(text), lambda r: F.transform(_fields(r), lambda x: F.nullif(x, F.lit(""))))


def _null_tokens(fields: Column) -> Column:
    return F.transform(fields, lambda x: F.when(~x.isin(*NULL_TOKENS), x))


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``header`` (array of names), ``lines`` (array of arrays of fields,
    null tokens already null) and ``readable`` to each submission row.

    The records are extracted once into their own column; header, lines and
    the readability test then refer to that column, so the payload is
    scanned by the regular expressions once per row.
    """
    recs = df.withColumn("_recs", _records(strip(payload)))
    parts = recs.select(
        "*",
        F.when(F.size("_recs") > 0, _fields(F.element_at("_recs", 1))).alias("_header"),
        F.transform(F.slice("_recs", 2, 1 << 30),
                    lambda r: _null_tokens(_fields(r))).alias("_lines"),
    )
    readable = F.coalesce(
        F.col("_header").isNotNull()
        & F.forall("_lines", lambda ln: F.size(ln) <= F.size(F.col("_header"))),
        F.lit(False))
    checked = parts.withColumn("readable", readable)
    return checked.select(
        *df.columns,
        F.when(F.col("readable"), F.col("_header")).alias("header"),
        F.when(F.col("readable"), F.col("_lines"))
        .otherwise(F.array().cast("array<array<string>>")).alias("lines"),
        "readable",
    )


def _column_values(name: str) -> Column:
    """The values of the first header column called ``name`` (null-padded),
    or null when the header has no such column."""
    idx = F.array_position(F.col("header"), name)
    return F.when(idx > 0, F.transform(
        "lines", lambda ln: F.when(F.size(ln) >= idx, F.element_at(ln, idx.cast("int")))))


def submission_rows(parsed: DataFrame) -> DataFrame:
    """One row per data line of each readable submission; unreadable ones and
    ones without data lines give one row of nulls with ``line_no`` null."""
    cols = {c: _column_values(c) for c in ORDER_COLUMNS}
    zipped = F.arrays_zip(*[
        F.coalesce(cols[c], F.transform("lines", lambda _: F.lit(None).cast("string"))).alias(c)
        for c in ORDER_COLUMNS
    ])
    with_rows = parsed.select("submission_id", "readable", zipped.alias("_rows"))
    exploded = with_rows.select(
        "submission_id", "readable",
        F.posexplode_outer("_rows").alias("_pos", "_row"))
    return exploded.select(
        "submission_id",
        F.when(F.col("_row").isNotNull(), F.col("_pos") + 1).cast("bigint").alias("line_no"),
        "readable",
        *[F.col("_row")[c].alias(c) for c in ORDER_COLUMNS],
    )


def column_types(parsed: DataFrame) -> DataFrame:
    """Per header column of each readable submission: its position, name,
    null count and the type a reader with inference would give it."""
    # header is null for unreadable submissions.  The outer explode keeps
    # Spark from inferring a filter on the header that it would push below
    # the parse; its null rows are dropped after the explode instead.
    cols = parsed.select(
        "submission_id", "lines", F.posexplode_outer("header").alias("_pos", "column_name")
    ).filter(F.col("_pos").isNotNull())
    vals = F.transform("lines", lambda ln: F.when(
        F.size(ln) > F.col("_pos"), F.element_at(ln, (F.col("_pos") + 1).cast("int"))))
    with_vals = cols.withColumn("_vals", vals).withColumn(
        "_present", F.transform(F.filter("_vals", lambda v: v.isNotNull()), trim_spaces))
    all_int = F.forall("_present", lambda v: v.rlike(INTEGER_NUMERAL)
                       & v.try_cast("bigint").isNotNull())
    all_num = F.forall("_present", lambda v: v.rlike(NUMERAL))
    inferred = (F.when((F.size("_present") > 0) & all_int, F.lit("bigint"))
                .when(all_num, F.lit("double")).otherwise(F.lit("string")))
    return with_vals.select(
        "submission_id",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        "column_name",
        inferred.alias("inferred_type"),
        F.size(F.filter("_vals", lambda v: v.isNull())).cast("bigint").alias("nulls"),
    )


def expected_rows(raw: DataFrame, wanted: DataFrame) -> DataFrame:
    """The expected cleaning of each wanted (batch_id, recipe), with its ``recipe``.

    Raw rows of the wanted batches are deduplicated, joined to the wanted
    (batch, recipe) pairs and cleaned by the recipe named in each row, in one
    pass.  A recipe name that is not one of the recipes has no expected rows.
    """
    pairs = (wanted.select("batch_id", "recipe").distinct()
             .filter(F.col("recipe").isin(*RECIPES)))
    # Keep only submitted batches before removing repeats, so the repeat
    # removal shuffles only the rows that will be graded.
    submitted = raw.select(*CLEAN_COLUMNS).join(pairs.select("batch_id").distinct(),
                                                "batch_id", "left_semi")
    return clean_by_recipe(drop_exact_duplicates(submitted).join(pairs, "batch_id"), "recipe")


def every_recipe(raw: DataFrame) -> DataFrame:
    """Each (batch_id, recipe) pair that could be submitted for the raw orders."""
    return raw.select("batch_id").distinct().select("batch_id", F.explode(F.array(*map(F.lit, RECIPES))).alias("recipe"))


def expected_stats(raw: DataFrame, wanted: DataFrame) -> DataFrame:
    """Summary of ``expected_rows``, one row per wanted (batch_id, recipe).

    Per pair: rows, null cells of each of the seven order columns, and country case
    facts (non-null count, all upper, all lower).
    """
    c = F.col("country")
    return expected_rows(raw, wanted).groupBy("batch_id", "recipe").agg(
        F.count(F.lit(1)).alias("want_rows"),
        *[F.count_if(F.col(k).isNull()).alias(f"want_null_{k}") for k in ORDER_COLUMNS],
        F.count(c).alias("want_countries"),
        F.bool_and(F.when(c.isNotNull(), c == F.upper(c))).alias("want_all_upper"),
        F.bool_and(F.when(c.isNotNull(), c == F.lower(c))).alias("want_all_lower"),
    )


def _is_number(v: Column) -> Column:
    return trim_spaces(v).rlike(NUMERAL)


def _is_whole_number(v: Column) -> Column:
    d = trim_spaces(v).try_cast("double")
    return _is_number(v) & (d % 1 == 0)


def measured(parsed: DataFrame) -> DataFrame:
    """What grading needs to know of each parsed submission, without its rows.

    Per submission: ``got_rows``; the null cells of each order column in its
    header (null for a missing column); the points of its numeric columns; and
    how many of its countries are set and written in each letter case.
    """
    has = {k: F.array_contains(F.coalesce(F.col("header"), F.array().cast("array<string>")), k) for k in ORDER_COLUMNS}
    price, qty, countries = (F.filter(_column_values(k), lambda v: v.isNotNull()) for k in ("price", "quantity", "country"))
    cases = {"upper": F.upper, "lower": F.lower, "title": title_case}

    def written_as(case: str) -> Column:
        return F.size(F.filter(countries, lambda v: v == cases[case](v)))

    return parsed.select(
        "submission_id", "session_id", "batch_id", "recipe", "readable",
        F.size("lines").cast("bigint").alias("got_rows"),
        *[F.when(has[k], F.size(F.filter(_column_values(k), lambda v: v.isNull()))).alias(f"got_null_{k}") for k in ORDER_COLUMNS],
        F.when(has["price"] & F.forall(price, _is_number), 0.5).otherwise(0.0).alias("price_points"),
        F.when(~has["quantity"], 0.0)
        .when((F.size(qty) > 0) & F.forall(qty, _is_whole_number), 0.5)
        .when(F.forall(qty, _is_number), 0.3)
        .otherwise(0.0).alias("quantity_points"),
        F.coalesce(F.size(countries), F.lit(0)).alias("got_countries"),
        *[written_as(case).alias(f"got_{case}") for case in cases],
    )


def grade_measured(got: DataFrame, want: DataFrame) -> DataFrame:
    """All points of each submission.

    ``got`` is ``measured``; ``want`` is ``expected_stats`` for its pairs, so
    the join moves a few numbers per submission.
    """
    style = (
        F.when(F.coalesce(F.col("want_countries"), F.lit(0)) == 0, F.lit(None).cast("string"))
        .when(F.col("want_all_upper"), F.lit("upper"))
        .when(F.col("want_all_lower"), F.lit("lower"))
        .otherwise(F.lit("title"))
    )
    in_style = F.when(F.col("style") == "upper", F.col("got_upper")).when(F.col("style") == "lower", F.col("got_lower")).otherwise(F.col("got_title"))
    nulls = {
        "got_nulls": [F.coalesce(f"got_null_{k}", F.lit(0)) for k in ORDER_COLUMNS],
        "want_nulls": [F.when(F.col(f"got_null_{k}").isNotNull(), F.coalesce(f"want_null_{k}", F.lit(0))).otherwise(0) for k in ORDER_COLUMNS],
    }
    out = (
        got.join(want, ["batch_id", "recipe"], "left")
        .withColumn("want_rows", F.coalesce(F.col("want_rows"), F.lit(0)).cast("bigint"))
        .withColumns({name: sum(counts, F.lit(0)).cast("bigint") for name, counts in nulls.items()})
        .withColumn("style", F.when(F.col("got_countries") > 0, style))
        .withColumn("share", F.when(F.col("style").isNotNull(), in_style / F.col("got_countries")).cast("double"))
    )
    diff = F.abs(F.col("got_rows") - F.col("want_rows"))
    out = (
        out.withColumn("rows_points", F.when(diff <= 2, 0.25)
                       .when(F.col("got_rows") < F.col("want_rows"), 0.10).otherwise(0.0))
        .withColumn("nulls_points", F.when(F.col("got_nulls") == F.col("want_nulls"), 0.25)
                    .when(F.col("got_nulls") <= F.col("want_nulls") + 2, 0.10).otherwise(0.0))
        .withColumn("types_points", 0.25 * (F.col("price_points") + F.col("quantity_points")))
        .withColumn("casing_points", F.when(F.col("share") >= 0.95, 0.25)
                    .when(F.col("share") >= 0.70, 0.12).otherwise(0.0))
    )
    total = (F.col("rows_points") + F.col("nulls_points") + F.col("types_points")
             + F.col("casing_points"))
    score = F.when((F.col("got_rows") == 0) | (F.col("want_rows") == 0), 0.01) \
        .otherwise(F.greatest(F.lit(0.01), F.least(F.lit(0.99), F.round(total, 4))))
    return out.withColumn("score", score.cast("double"))


def grade_submissions(submissions: DataFrame, raw: DataFrame) -> DataFrame:
    """Parse and grade submissions against the expected cleaning of their
    batch and recipe.  Only the (batch, recipe) pairs that were submitted
    are cleaned."""
    return grade_measured(measured(parse_payloads(submissions)), expected_stats(raw, submissions))
