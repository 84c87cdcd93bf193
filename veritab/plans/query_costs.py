"""How much candidate queries read compared with the expected ones.

What a query reads is counted on its analysed plan, before Spark prunes or
shares anything: each use of a table counts all its rows.  So a self join or a
surplus join shows up whatever filters apply, and names in texts or comments
don't.
"""

from __future__ import annotations

from collections import Counter

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.compare import row_key, with_normalized_names
from veritab.sources.sql import QueryRefused, read_only_sql
from veritab.sources.tables import SHOP_TABLES, load_tables, read_table

COST_SCHEMA = ("suite string, pair_id bigint, got_read bigint, want_read bigint, read_ratio double, "
               "got_rows bigint, want_rows bigint")


def table_uses(query: DataFrame, names) -> Counter:
    """How often a query reads each of the views ``names``, subqueries included.

    A WITH part counts at each of its uses.
    """
    parts = {}

    def items(seq) -> list:
        return [seq.apply(i) for i in range(seq.size())]

    def uses(node) -> Counter:
        kind = node.nodeName()
        if kind == "View" and node.desc().identifier().table() in names:
            return Counter([node.desc().identifier().table()])
        if kind == "WithCTE":
            parts.update((d.id(), d) for d in items(node.cteDefs()))
            return uses(node.plan())
        if kind == "CTERelationRef":
            return uses(parts[node.cteId()].child())
        return sum((uses(x) for x in items(node.children()) + items(node.subqueries())), Counter())

    return uses(query._jdf.queryExecution().analyzed())


def returned_rows(queries: dict[int, DataFrame]) -> dict[int, int]:
    """The number of rows of each query; one that fails while running has no entry.

    All queries run in one job that evaluates every column.  Only if it fails
    are they halved until the failing ones stand alone.
    """
    if not queries:
        return {}
    parts = []
    for key, query in queries.items():
        named = with_normalized_names(query)
        parts.append(named.agg(F.lit(key).alias("key"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(row_key(named, named.columns))).alias("read")))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.union(part)
    try:
        return {r.key: r.n for r in counts.collect()}
    except PySparkException as exc:
        if not exc.getCondition():  # not a fault of a query
            raise
        if len(queries) == 1:
            return {}
        keys = list(queries)
        halves = keys[:len(keys) // 2], keys[len(keys) // 2:]
        return {k: n for half in halves for k, n in returned_rows({x: queries[x] for x in half}).items()}


def query_costs(spark: SparkSession, suites: dict[str, DataFrame], sizes: dict[str, int], chunk: int = 32) -> DataFrame:
    """Rows read and returned by both queries of every pair of the named suites.

    ``sizes`` has the number of rows of each table that the queries may name,
    which must be registered for SQL.  ``read_ratio`` is the candidate's share
    of what the expected query reads.  Candidates that are refused or fail have
    no figures.  The suites' texts are read on the driver, ``chunk`` pairs
    share a job.
    """
    pairs = [(suite, *r) for suite, df in suites.items() for r in df.select("pair_id", "candidate_sql", "expected_sql").collect()]

    def read(query: DataFrame) -> int:
        return sum(sizes[name] * times for name, times in table_uses(query, sizes).items())

    rows = []
    for start in range(0, len(pairs), chunk):
        got, want = {}, {}
        for i, (_, _, candidate, expected) in enumerate(pairs[start:start + chunk]):
            want[i] = read_only_sql(spark, expected)
            try:
                got[i] = read_only_sql(spark, candidate)
            except (QueryRefused, PySparkException):
                pass
        got_rows, want_rows = returned_rows(got), returned_rows(want)
        for i, (suite, pair_id, _, _) in enumerate(pairs[start:start + chunk]):
            got_read, want_read = read(got[i]) if i in got_rows else None, read(want[i])
            ratio = got_read / want_read if want_read and got_read is not None else None
            rows.append((suite, pair_id, got_read, want_read, ratio, got_rows.get(i), want_rows.get(i)))
    return spark.createDataFrame(rows, COST_SCHEMA)


def query_pair_timing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and returned for every pair of both suites over the shop tables."""
    tables = load_tables(spark, data_dir, SHOP_TABLES)
    suites = {name: read_table(spark, data_dir, name) for name in ("query_pairs", "costly_pairs")}
    return query_costs(spark, suites, {name: df.count() for name, df in tables.items()})
