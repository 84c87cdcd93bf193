"""Attempt, CSV round-trip, partitioned-write and normal-form jobs agree with
their plain-SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from veritab.operators import attempts, code_blocks, compare
from veritab.plans import checks, cleaning, query_pairs, sales, sessions
from veritab.streaming import jobs as streams
from conftest import duck_rows, rows_of

CASES = [
    ("attempt_progress", sessions.attempt_progress_job, attempts.ATTEMPT_PROGRESS_SQL),
    ("session_summary", sessions.session_summary_job, attempts.SESSION_SUMMARY_SQL),
    ("session_summary_merge", sessions.session_summary_merge_job, attempts.SESSION_SUMMARY_SQL),
    ("attempt_progress_stream", streams.attempt_progress_stream_job,
     attempts.ATTEMPT_PROGRESS_SQL),
    ("session_summary_stream", streams.session_summary_stream_job, attempts.SESSION_SUMMARY_SQL),
    ("orders_csv_write", cleaning.orders_csv_write_job, cleaning.ORDERS_CSV_ROUND_TRIP_SQL),
    ("sale_records_partitioned_write", sales.sale_records_partitioned_write_job,
     sales.SALE_RECORDS_PARTITIONED_WRITE_SQL),
    ("normalize_result", query_pairs.normalize_result_job, compare.NORMALIZE_RAW_ORDERS_SQL),
    ("response_code_blocks", checks.response_code_blocks_job, code_blocks.RESPONSE_PAYLOADS_SQL),
    ("response_code_blocks_stream", streams.response_code_blocks_stream_job,
     code_blocks.RESPONSE_PAYLOADS_SQL),
] + [
    (f"clean_orders_{r}", getattr(cleaning, f"clean_orders_{r}_job"), cleaning.clean_sql(r))
    for r in ("standard", "guest_upper", "min_price_lower", "zero_quantity",
              "valid_quantity_upper")
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    got = rows_of(job(spark, d))
    assert got == duck_rows(d, sql, ["attempt_log", "raw_orders", "sale_records", "responses"])
    assert got
