"""Jobs on orders, carts, error rates and the masked log compared with their reference SQL."""

from __future__ import annotations

import os

import pytest

from shoplens.operators import activity, baskets, masking, order_history, topics
from shoplens.operators.parse import over_log
from shoplens.plans import log_jobs, order_jobs, report_jobs
from tests.compare import assert_same, duck

CASES = {
    "order_journeys": (order_jobs.order_journeys, over_log(order_history.ORDER_JOURNEYS_SQL)),
    "daily_revenue": (order_jobs.daily_revenue, over_log(order_history.DAILY_REVENUE_SQL)),
    "payments_without_purchase": (order_jobs.payments_without_purchase, over_log(order_history.PAYMENTS_WITHOUT_PURCHASE_SQL)),
    "payment_failure_bursts": (order_jobs.payment_failure_bursts, over_log(order_history.PAYMENT_FAILURE_BURSTS_SQL)),
    "order_alarm_traces": (order_jobs.order_alarm_traces, over_log(order_history.ORDER_ALARM_TRACES_SQL)),
    "products_ordered_together": (order_jobs.products_ordered_together, over_log(baskets.PRODUCTS_ORDERED_TOGETHER_SQL)),
    "linked_product_clicks": (order_jobs.linked_product_clicks, over_log(baskets.LINKED_PRODUCT_CLICKS_SQL)),
    "error_rate_anomalies": (log_jobs.error_rate_anomalies, over_log(activity.ERROR_RATE_ANOMALIES_SQL)),
    "masked_log_export": (report_jobs.masked_log_export, over_log(masking.MASKED_LOG_SQL)),
    "daily_site_report": (report_jobs.daily_site_report, topics.DAILY_SITE_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    rows = assert_same(job(spark, base), duck(base), sql)
    assert rows > 0 or name in ("error_rate_anomalies", "payment_failure_bursts")
