"""Growth, credited sales and live sessions against plain SQL and made-up cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from conftest import duck_rows, rows_of
from veritab.plans import live_sessions, sales_credit
from veritab.sources.tables import SCHEMAS

JOBS = {
    "growth": (sales_credit.revenue_growth_report_job, sales_credit.REVENUE_GROWTH_REPORT_SQL, ("sale_records",)),
    "sellers": (sales_credit.sales_by_registered_seller_job, sales_credit.SALES_BY_REGISTERED_SELLER_SQL, ("sale_records", "sellers", "sales_regions")),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, name, folder):
    job, sql, tables = JOBS[name]
    got = rows_of(job(spark, f"{data_root}/{folder}"))
    assert got == duck_rows(f"{data_root}/{folder}", sql, tables) and got



@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_sessions_equal_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = live_sessions.live_session_peaks_job(spark, d).selectExpr("* EXCEPT (peak_at)", "unix_micros(peak_at) AS at")
    want = duck_rows(d, f"SELECT * EXCLUDE (peak_at), epoch_us(peak_at) AS at FROM ({live_sessions.LIVE_SESSION_PEAKS_SQL})", ("attempt_log", "attempt_history"))
    assert rows_of(got) == want and want


def test_shared_names(spark):
    # Made-up people: two called Ann in different regions, two called Bo in the same one.
    sellers = spark.createDataFrame([(1, "Ann ", 1), (2, "Ann", 2), (3, "Bo", 1), (4, "Bo", 1), (5, "Cy", 9), (6, "Di", None)], SCHEMAS["sellers"])
    regions = spark.createDataFrame([(1, "North"), (2, "South ")], SCHEMAS["sales_regions"])
    sales = spark.createDataFrame([("Ann", "North"), (" Ann", "South"), ("Ann", "East"), ("Bo", "North"), ("Cy", "North"), ("Ed", "North")],
                                  "salesperson string, region string").selectExpr("*", "CAST(2.5 AS DECIMAL(18,2)) AS revenue")
    rows = {(r.salesperson_id, r.salesperson_name): (r.home_region, r.sales, float(r.home_revenue)) for r in sales_credit.credited_sales(sales, sellers, regions).collect()}
    assert rows == {(1, "Ann"): ("North", 1, 2.5), (2, "Ann"): ("South", 1, 2.5), (3, "Bo"): ("North", 0, 0), (4, "Bo"): ("North", 0, 0), (5, "Cy"): (None, 1, 0),
                    (6, "Di"): (None, 0, 0), (None, "Ann"): (None, 1, 0), (None, "Bo"): (None, 1, 0), (None, "Ed"): (None, 1, 0)}


def test_moments_that_touch(spark):
    def at(day, hour):
        return datetime(2024, 1, day, hour, tzinfo=timezone.utc)
    # Made-up sessions: one ends as another starts, one lives over a day without events.
    events = [(1, at(1, 5)), (1, at(1, 7)), (2, at(1, 7)), (2, at(4, 0)), (3, at(2, 9))]
    rows = live_sessions.live_peaks(spark.createDataFrame(events, "session_id long, ts timestamp"), most=1).selectExpr(
        "dayofmonth(day)", "started", "live", "peak", "(unix_seconds(peak_at) div 3600) % 24", "over_limit").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 2, 2, 7, True), (2, 1, 2, 2, 9, True), (3, 0, 1, 1, 0, False), (4, 0, 1, 1, 0, False)]
    assert live_sessions.live_peaks(spark.createDataFrame([], "session_id long, ts timestamp")).count() == 0
