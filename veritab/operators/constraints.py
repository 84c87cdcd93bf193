"""Violation counts of declared keys, not-null rules and foreign keys.

One output row per declared constraint, listed even with no violations.
primary_key: rows whose key is null or occurs on more than one row (every
copy counts).  not_null: rows with a null.  foreign_key: rows with a
non-null value that the parent key does not contain.

Plans: all not-null rules of one table are one aggregate over one scan,
whose single row then becomes a row per rule.  A primary key is a partial-then-final count per key value.  A
foreign key is first reduced to a count per distinct child value, and only
those distinct values are anti-joined to the distinct parent keys, so a
child value held by a large share of the rows (a house account) is one row
in the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraint:
    table: str
    column: str
    kind: str  # 'primary_key', 'not_null' or 'foreign_key'
    parent_table: str | None = None
    parent_column: str | None = None


SHOP_CONSTRAINTS = (
    Constraint("buyers", "customer_id", "primary_key"),
    Constraint("buyers", "customer_name", "not_null"),
    Constraint("products", "product_id", "primary_key"),
    Constraint("products", "product_name", "not_null"),
    Constraint("shop_orders", "order_id", "primary_key"),
    Constraint("shop_orders", "customer_id", "not_null"),
    Constraint("shop_orders", "product_id", "not_null"),
    Constraint("shop_orders", "quantity", "not_null"),
    Constraint("shop_orders", "unit_price", "not_null"),
    Constraint("shop_orders", "order_date", "not_null"),
    Constraint("shop_orders", "status", "not_null"),
    Constraint("shop_orders", "customer_id", "foreign_key", "buyers", "customer_id"),
    Constraint("shop_orders", "product_id", "foreign_key", "products", "product_id"),
)

SALES_CONSTRAINTS = (
    Constraint("sales_regions", "region_id", "primary_key"),
    Constraint("sales_regions", "region_name", "not_null"),
    Constraint("sellers", "salesperson_id", "primary_key"),
    Constraint("sellers", "salesperson_name", "not_null"),
    Constraint("sellers", "region_id", "foreign_key", "sales_regions", "region_id"),
    Constraint("sale_records", "sale_id", "primary_key"),
    Constraint("sale_records", "region", "not_null"),
    Constraint("sale_records", "salesperson", "not_null"),
    Constraint("sale_records", "product_category", "not_null"),
    Constraint("sale_records", "revenue", "not_null"),
    Constraint("sale_records", "units_sold", "not_null"),
    Constraint("sale_records", "sale_month", "not_null"),
    Constraint("sale_records", "sale_year", "not_null"),
)


def _row(c: Constraint, violations) -> list:
    return [F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
            F.lit(c.kind).alias("kind"), violations.cast("bigint").alias("violations")]


def primary_key_violations(df: DataFrame, col: str) -> DataFrame:
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col(col).isNull() | (F.col("n") > 1)
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("v"))


def foreign_key_violations(child: DataFrame, col: str, parent: DataFrame,
                           parent_col: str) -> DataFrame:
    values = (child.filter(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    missing = values.join(keys, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))


def constraint_report(tables: dict[str, DataFrame], constraints) -> DataFrame:
    """Violation count of every constraint, in declaration order."""
    parts = []
    not_null: dict[str, list[Constraint]] = {}
    for c in constraints:
        if c.kind == "not_null":
            not_null.setdefault(c.table, []).append(c)
    order_of = {c: i for i, c in enumerate(constraints)}
    for t, cs in not_null.items():
        counts = tables[t].agg(*[F.count_if(F.col(c.column).isNull()).alias(f"nn_{i}") for i, c in enumerate(cs)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(*_row(c, F.col(f"nn_{i}")), F.lit(order_of[c]).alias("_order")) for i, c in enumerate(cs)]))))
    for c, order in order_of.items():
        if c.kind == "primary_key":
            part = primary_key_violations(tables[c.table], c.column).select(*_row(c, F.col("v")))
        elif c.kind == "foreign_key":
            part = foreign_key_violations(tables[c.table], c.column, tables[c.parent_table],
                                          c.parent_column).select(*_row(c, F.col("v")))
        else:
            continue
        parts.append(part.withColumn("_order", F.lit(order)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")


def with_broken_rules(tables: dict[str, DataFrame], table: str, constraints, column: str = "broken_rules") -> DataFrame:
    """The rows of ``table``, exact repeats once, with the rules that each one breaks.

    Rules are named like 'not_null status' and listed in text order; a row that
    keeps them all has an empty list.  A primary key is broken by a null key and
    by every row that shares its key.  A null is no foreign-key violation.

    One shuffle by the primary key serves both the removal of repeats and the
    key check.  For a foreign key only the child's distinct values are compared
    with the parent, and the few unknown ones are joined back.
    """
    rules = [c for c in constraints if c.table == table]
    keys = [c.column for c in rules if c.kind == "primary_key"]
    rows = (tables[table].repartition(*keys) if keys else tables[table]).dropDuplicates()
    columns, broken = rows.columns, []
    for i, c in enumerate(rules):
        value = F.col(c.column)
        if c.kind == "not_null":
            breaks = value.isNull()
        elif c.kind == "primary_key":
            rows = rows.withColumn(f"_rule_{i}", F.count(F.lit(1)).over(Window.partitionBy(c.column)))
            breaks = value.isNull() | (F.col(f"_rule_{i}") > 1)
        else:
            known = tables[c.parent_table].select(F.col(c.parent_column).alias(f"_rule_{i}"))
            unknown = (tables[table].select(value.alias(f"_rule_{i}")).dropna().distinct().join(known, f"_rule_{i}", "left_anti"))
            rows = rows.join(unknown, value == F.col(f"_rule_{i}"), "left")
            breaks = F.col(f"_rule_{i}").isNotNull()
        broken.append(F.when(breaks, F.lit(f"{c.kind} {c.column}")))
    listed = F.array_sort(F.array_compact(F.array(*broken))) if broken else F.array().cast("array<string>")
    return rows.select(*columns, listed.alias(column))


def _report_sql(constraints) -> str:
    parts = []
    for c in constraints:
        head = f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS kind, "
        if c.kind == "primary_key":
            body = (f"CAST(COALESCE(SUM(CASE WHEN {c.column} IS NULL OR n > 1 THEN n END), 0) "
                    f"AS BIGINT) AS violations FROM (SELECT {c.column}, COUNT(*) AS n "
                    f"FROM {c.table} GROUP BY {c.column}) g")
        elif c.kind == "not_null":
            body = (f"CAST(COUNT(*) FILTER (WHERE {c.column} IS NULL) AS BIGINT) AS violations "
                    f"FROM {c.table}")
        else:
            body = (f"CAST(COUNT(*) AS BIGINT) AS violations FROM {c.table} ch "
                    f"WHERE ch.{c.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
                    f"{c.parent_table} p WHERE p.{c.parent_column} = ch.{c.column})")
        parts.append(head + body)
    return "\nUNION ALL\n".join(parts)


# The same reports in plain SQL over views named like the tables.
SHOP_CONSTRAINT_REPORT_SQL = _report_sql(SHOP_CONSTRAINTS)
SALES_CONSTRAINT_REPORT_SQL = _report_sql(SALES_CONSTRAINTS)
