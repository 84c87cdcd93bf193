"""Plan-level and cross-job invariants."""

from __future__ import annotations

import pytest

from veritab.operators.constraints import SHOP_CONSTRAINTS, constraint_report
from veritab.plans import checks, cleaning, grading, query_pairs, sales, sessions, shop
from veritab.sources import generate
from veritab.sources.tables import SCHEMAS, load_table

BATCH_JOBS = [
    sales.region_totals_job, sales.top_salesperson_by_region_job, sales.revenue_year_pivot_job,
    shop.revenue_by_customer_job, shop.order_details_job, shop.orders_page_job,
    shop.cross_join_counts_job, shop.unique_buyers_approx_job,
    grading.cleaning_submission_scores_job, grading.submission_column_types_job,
    grading.submission_csv_parse_job, sessions.attempt_progress_job,
    sessions.session_summary_job, sessions.task_outcomes_job,
    checks.shop_constraint_report_job, checks.response_code_blocks_job,
    query_pairs.normalize_result_job,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_stay_in_the_jvm(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(n in plan for n in PYTHON_NODES)


def test_generated_shop_has_no_violations(spark):
    t = generate.gen_shop(spark, 40, 15, 2000, seed=11)
    report = constraint_report(t, SHOP_CONSTRAINTS).collect()
    assert len(report) == 13 and all(r.violations == 0 for r in report)


def test_cleaning_does_not_depend_on_partitioning(spark, sf):
    raw = spark.read.parquet(f"{sf}/raw_orders.parquet")
    from veritab.operators.cleaning import clean
    from collections import Counter
    a = Counter(tuple(r) for r in clean(raw.repartition(1), "standard").collect())
    b = Counter(tuple(r) for r in clean(raw.repartition(17, "product"), "standard").collect())
    assert a == b


def test_load_table_conforms_and_registers(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/shop_orders.parquet")
    out = load_table(raw, SCHEMAS["shop_orders"], "orders_view")
    assert out.schema == SCHEMAS["shop_orders"] or [f.dataType for f in out.schema] == \
        [f.dataType for f in SCHEMAS["shop_orders"]]
    assert spark.table("orders_view").count() == raw.count()


def test_catalog_lists_runnable_jobs(spark, tiny):
    from veritab.plans.catalog import all_jobs
    jobs = all_jobs()
    assert len(jobs) >= 70 and all(not n.startswith("_") for n in jobs)
    assert jobs["yearly_totals"](spark, tiny).count() > 0
