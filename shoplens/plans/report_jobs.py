"""Batch jobs that combine several results: alert feed, reports, approximations, panels,
archives and stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.flows import PAGE_VIEW_ACTIONS, SESSION_FLOWS
from shoplens.operators import alerts, approx, catalog, checks, logins, masking, orders, panels, reports, topics, traces
from shoplens.operators.parse import decode_messages
from shoplens.plans.log_jobs import flow_actions, load_actions, load_log, load_service, messages
from shoplens.plans.metric_jobs import load_metrics
from shoplens.session import run_folder
from shoplens.sinks import messages as sink_messages
from shoplens.sinks import tables as sink_tables
from shoplens.sources import files as file_source
from shoplens.sources.tables import read_log_files, read_table_messages, table_path


def merged_alert_feed(spark: SparkSession, base: str) -> DataFrame:
    log = load_log(spark, base)
    reqs = orders.requests(load_actions(spark, base, flow_actions("order", "payment")))
    failures = orders.payment_failures(reqs)
    return alerts.merged_alert_feed(
        logins.failed_login_bursts(load_actions(spark, base, ["LoginRep"])),
        failures,
        orders.repeated_payment_failures(failures, 2),
        orders.order_sequence_alerts(reqs),
        orders.unreserved_purchases(reqs),
        checks.request_order_violations(log),
        orders.expired_reservations(reqs, "15 minutes", log=log),
    )


def keyed_catalog_view_messages(spark: SparkSession, base: str) -> DataFrame:
    views = catalog.catalog_views(load_actions(spark, base, ["CatalogReq"]))
    return sink_messages.keyed_messages(views, "user_id", "views")


def archive_raw_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the parsed log partitioned by action to a new folder and read it back."""
    path = run_folder(spark, "archive")
    sink_tables.archive_log(load_log(spark, base), path)
    return sink_tables.read_archive(spark, path)


def masked_log_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the log without credentials, partitioned by action, to a new folder and read it back."""
    path = run_folder(spark, "masked_log")
    sink_tables.archive_log(masking.masked_log(load_log(spark, base)), path)
    return sink_tables.read_archive(spark, path)


def daily_site_report(spark: SparkSession, base: str) -> DataFrame:
    decoded = topics.decode_table_messages(read_table_messages(spark, table_path(base, "table_messages")))
    return topics.daily_site_report(topics.table_rows(decoded))


def trace_range_scan(spark: SparkSession, base: str) -> DataFrame:
    """Store user_trace by year, then read back one day, skipping other years."""
    path = run_folder(spark, "user_trace")
    sink_tables.write_table(traces.user_trace(load_log(spark, base)), path)
    return sink_tables.read_time_range(
        spark, path, dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 6), ["user_id", "time", "log"]
    )


def parse_log_files(spark: SparkSession, base: str) -> DataFrame:
    return file_source.parse_log_files(read_log_files(spark, table_path(base, "log_files")))


def log_file_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    return file_source.file_dead_letters(read_log_files(spark, table_path(base, "log_files")))


def provider_payment_health(spark: SparkSession, base: str) -> DataFrame:
    return orders.provider_payment_health(orders.requests(load_actions(spark, base, flow_actions("payment"))))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    log = load_log(spark, base)
    # Orders and payments are a small share of the log, so they are parsed by themselves.
    order_reqs = orders.requests(load_actions(spark, base, flow_actions("order", "payment")))
    return reports.user_activity_summary(
        log, orders.requests(log),
        logins.users_spend_time_online(load_actions(spark, base, ["LoginReq", "LogoutReq"])),
        catalog.product_view_rows(load_actions(spark, base, ["CatalogProductReq"])),
        catalog.cart_additions(load_actions(spark, base, ["CardActionReq"])),
        orders.user_orders(order_reqs),
        orders.payment_failures(order_reqs),
    )


def daily_order_funnel(spark: SparkSession, base: str) -> DataFrame:
    log = load_log(spark, base)
    reqs = orders.requests(load_actions(spark, base, flow_actions("order", "payment")))
    return reports.daily_order_funnel(reqs, orders.expired_reservations(reqs, "15 minutes", log=log))


def product_engagement(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_engagement(
        catalog.product_view_rows(load_actions(spark, base, ["CatalogProductReq"])),
        catalog.impression_rows(load_actions(spark, base, ["CatalogDbRep"])),
        catalog.cart_additions(load_actions(spark, base, ["CardActionReq"])),
    )


def login_security_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.login_security_report(
        logins.failed_logins(load_actions(spark, base, ["LoginRep"])),
        logins.failed_login_bursts(load_actions(spark, base, ["LoginRep"])),
        logins.unauthenticated_activity(
            load_actions(spark, base, ["LoginRep", "LogoutRep", *flow_actions(*SESSION_FLOWS)])
        ),
        logins.login_state(load_service(spark, base, "Login")),
    )


def hourly_service_health(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_service_health(decode_messages(messages(spark, base)))


def approx_active_viewers(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_active_viewers(load_actions(spark, base, PAGE_VIEW_ACTIONS), "1 hour")


def approx_session_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_session_quantiles(
        logins.session_durations(load_actions(spark, base, ["LoginRep", "LogoutReq"]))
    )


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return approx.top_products(catalog.product_view_rows(load_actions(spark, base, ["CatalogProductReq"])), 10)


def dashboard_panels(spark: SparkSession, base: str) -> DataFrame:
    return panels.dashboard_panels(load_metrics(spark, base), "1 hour")
