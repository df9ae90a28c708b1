"""Every log job compared with its DuckDB reference SQL on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shoplens.operators import logins, parse
from shoplens.operators.parse import over_log
from shoplens.plans import log_jobs, report_jobs
from pyspark.sql import functions as F

from tests.compare import assert_same, duck


REPORT_CASES = {
    "user_activity_summary": report_jobs.user_activity_summary,
    "daily_order_funnel": report_jobs.daily_order_funnel,
    "product_engagement": report_jobs.product_engagement,
    "login_security_report": report_jobs.login_security_report,
    "hourly_service_health": report_jobs.hourly_service_health,
    "merged_alert_feed": report_jobs.merged_alert_feed,
    "keyed_catalog_view_messages": report_jobs.keyed_catalog_view_messages,
    "trace_range_scan": report_jobs.trace_range_scan,
    "approx_active_viewers": report_jobs.approx_active_viewers,
    "approx_top_products": report_jobs.approx_top_products,
    "archive_raw_log": report_jobs.archive_raw_log,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_reports_match_reference(spark, data_root, folder, name):
    import os

    from shoplens.operators.reports import REPORT_SQL

    base = os.path.join(data_root, folder)
    sql = parse.PARSE_LOGS_SQL if name == "archive_raw_log" else over_log(REPORT_SQL[name])
    json_columns = ("value",) if name == "keyed_catalog_view_messages" else ("data",)
    assert assert_same(REPORT_CASES[name](spark, base), duck(base), sql, json_columns=json_columns) > 0


def test_session_quantiles_within_rank_bounds(spark, sf001):
    import math

    from shoplens.operators import approx as approx_ops

    sessions = logins.session_durations(log_jobs.load_log(spark, sf001))
    by_day = {}
    for r in sessions.select(F.to_date("logout_ts").alias("day"), "duration").collect():
        by_day.setdefault(r.day, []).append(r.duration)
    for r in approx_ops.approx_session_quantiles(sessions).collect():
        values = sorted(by_day[r.day])
        n = len(values)
        assert r.sessions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            assert ranks and any(lo <= k <= hi for k in ranks), (r.day, q, got)
    assert math.isfinite(n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_files_match_reference(spark, data_root, folder):
    import os

    from shoplens.sources import files

    base = os.path.join(data_root, folder)
    con = duck(base)
    assert assert_same(report_jobs.parse_log_files(spark, base), con, files.PARSE_LOG_FILES_SQL) > 0
    assert_same(report_jobs.log_file_dead_letters(spark, base), con, files.LOG_FILE_DEAD_LETTERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_reference(spark, data_root, folder):
    import os

    from shoplens.operators import topics
    from shoplens.plans import stream_jobs

    base = os.path.join(data_root, folder)
    assert assert_same(stream_jobs.ingest_table_topics(spark, base), duck(base), topics.INGEST_TABLE_TOPICS_SQL,
                       json_columns=()) > 0


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from shoplens.operators.reports import REPORT_SQL

    con = duck(sf001)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        funnel = report_jobs.daily_order_funnel(spark, sf001)
        assert_same(funnel, con, over_log(REPORT_SQL["daily_order_funnel"]))
        scanned = report_jobs.trace_range_scan(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert scanned == con.sql(over_log(REPORT_SQL["trace_range_scan"])).df().shape[0]
