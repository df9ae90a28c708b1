"""How often the reports parse the log."""

from __future__ import annotations

from shoplens.plans.report_jobs import user_activity_summary


def test_user_summary_parses_the_whole_log_twice_at_most(spark, sf001):
    plan = user_activity_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    # Scans for some actions only hand a text filter down to the file.
    whole = [line for line in scans if "StringContains" not in line]
    assert len(scans) > len(whole) and 1 <= len(whole) <= 2
