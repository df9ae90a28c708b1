"""Batch jobs over the shop's log topic (``log_messages``) and archived log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, catalog, checks, logins, orders, payloads, traces
from shoplens.functions.flows import ACTION_FLOW, PAGE_VIEW_ACTIONS, SESSION_FLOWS
from shoplens.operators.parse import decode_messages, parse_actions, parse_logs as parse_messages, parse_service, rejected
from shoplens.sources.tables import read_log_messages, table_path


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_log_messages(spark, table_path(base, "log_messages"))


def load_log(spark: SparkSession, base: str) -> DataFrame:
    """The canonical log parsed from ``log_messages``."""
    return parse_messages(messages(spark, base))


def load_actions(spark: SparkSession, base: str, actions) -> DataFrame:
    """Log rows of the given actions only; other messages are never parsed."""
    return parse_actions(messages(spark, base), tuple(actions))


def flow_actions(*flows: str) -> list[str]:
    return [a for a, (f, _) in ACTION_FLOW.items() if f in flows]


def load_service(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Log rows a service claims; other messages are never parsed."""
    return parse_service(messages(spark, base), name)


def load_requests(spark: SparkSession, base: str, *flows: str) -> DataFrame:
    """Requests of the given flows (all flows when none are named)."""
    if not flows:
        return orders.requests(load_log(spark, base))
    return orders.requests(load_actions(spark, base, flow_actions(*flows)))


def parse_logs(spark: SparkSession, base: str) -> DataFrame:
    return load_log(spark, base)


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    return rejected(decode_messages(messages(spark, base)))


def service_records(spark: SparkSession, base: str) -> DataFrame:
    return traces.service_records(load_service(spark, base, "Catalog"), "Catalog")


def user_trace(spark: SparkSession, base: str) -> DataFrame:
    return traces.user_trace(load_log(spark, base))


def request_trace(spark: SparkSession, base: str) -> DataFrame:
    return traces.request_trace(load_log(spark, base))


def online_user(spark: SparkSession, base: str) -> DataFrame:
    return traces.online_user(load_actions(spark, base, ["LoginReq"]))


def failed_login(spark: SparkSession, base: str) -> DataFrame:
    return traces.failed_login(load_actions(spark, base, ["LoginRep"]))


def trace_requests(spark: SparkSession, base: str) -> DataFrame:
    decoded = decode_messages(messages(spark, base))
    return traces.trace_requests(decoded.where(decoded.reason.isNull()))


def trace_users(spark: SparkSession, base: str) -> DataFrame:
    decoded = decode_messages(messages(spark, base))
    return traces.trace_users(decoded.where(decoded.reason.isNull()))


def log_preview(spark: SparkSession, base: str) -> DataFrame:
    return traces.log_preview(load_log(spark, base), 10)


def request_timeline(spark: SparkSession, base: str) -> DataFrame:
    return traces.request_timeline(load_log(spark, base), 0)


def user_timeline(spark: SparkSession, base: str) -> DataFrame:
    return traces.user_timeline(load_log(spark, base), 31337)


def users_spend_time_online(spark: SparkSession, base: str) -> DataFrame:
    return logins.users_spend_time_online(load_actions(spark, base, ["LoginReq", "LogoutReq"]))


def time_on_site(spark: SparkSession, base: str) -> DataFrame:
    return logins.time_on_site(
        logins.users_spend_time_online(load_actions(spark, base, ["LoginReq", "LogoutReq"]))
    )


def login_steps(spark: SparkSession, base: str) -> DataFrame:
    return logins.login_steps(load_service(spark, base, "Login"))


def login_state(spark: SparkSession, base: str) -> DataFrame:
    return logins.login_state(load_service(spark, base, "Login"))


def count_online_users(spark: SparkSession, base: str) -> DataFrame:
    return logins.count_online_users(load_service(spark, base, "Login"), times=load_log(spark, base))


def session_durations(spark: SparkSession, base: str) -> DataFrame:
    return logins.session_durations(load_actions(spark, base, ["LoginRep", "LogoutReq"]))


def failed_login_bursts(spark: SparkSession, base: str) -> DataFrame:
    return logins.failed_login_bursts(load_actions(spark, base, ["LoginRep"]))


def unauthenticated_activity(spark: SparkSession, base: str) -> DataFrame:
    return logins.unauthenticated_activity(
        load_actions(spark, base, ["LoginRep", "LogoutRep", *flow_actions(*SESSION_FLOWS)])
    )


def catalog_steps(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_steps(load_service(spark, base, "Catalog"))


def catalog_views(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_views(load_actions(spark, base, ["CatalogReq"]))


def cart_adds(spark: SparkSession, base: str) -> DataFrame:
    return catalog.cart_adds(load_actions(spark, base, ["CardActionReq"]))


def product_views(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_views(load_actions(spark, base, ["CatalogProductReq"]))


def product_user_views(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_user_views(load_actions(spark, base, ["CatalogProductReq"]))


def product_impressions(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_impressions(load_actions(spark, base, ["CatalogDbRep"]), by_user=False)


def active_viewers(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_viewers(load_actions(spark, base, PAGE_VIEW_ACTIONS), "1 hour")


def operation_counts(spark: SparkSession, base: str) -> DataFrame:
    return activity.operation_counts(load_log(spark, base), "1 hour")


def error_rates(spark: SparkSession, base: str) -> DataFrame:
    return activity.error_rates(load_log(spark, base), "1 hour")


def error_rate_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return activity.error_rate_anomalies(error_rates(spark, base))


def product_reply_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.product_reply_payloads(load_actions(spark, base, ["CatalogProductDbRep"]))


def listed_product_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.listed_product_payloads(
        load_actions(spark, base, ["CatalogDbRep", "CatalogLinkedProductsDbRep"])
    )


def cart_listing_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.cart_listing_payloads(load_actions(spark, base, ["CardListRedisRep"]))


def order_action_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.order_action_payloads(load_actions(spark, base, ["OrderActionReq"]))


def payment_request_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.payment_request_payloads(load_actions(spark, base, ["PaymentReq"]))


def requests(spark: SparkSession, base: str) -> DataFrame:
    return load_requests(spark, base)


def expired_reservations(spark: SparkSession, base: str) -> DataFrame:
    log = load_log(spark, base)
    return orders.expired_reservations(orders.requests(log), "15 minutes", log=log)


def unreserved_purchases(spark: SparkSession, base: str) -> DataFrame:
    return orders.unreserved_purchases(load_requests(spark, base, "order"))


def order_sequence_alerts(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_sequence_alerts(load_requests(spark, base, "order", "payment"))


def user_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.user_orders(load_requests(spark, base, "order", "payment"))


def cart_contents(spark: SparkSession, base: str) -> DataFrame:
    return orders.cart_contents(load_requests(spark, base, "order", "cart_action"))


def payment_failures(spark: SparkSession, base: str) -> DataFrame:
    return orders.payment_failures(load_requests(spark, base, "payment"))


def repeated_payment_failures(spark: SparkSession, base: str) -> DataFrame:
    return orders.repeated_payment_failures(orders.payment_failures(load_requests(spark, base, "payment")), 2)


def request_order_violations(spark: SparkSession, base: str) -> DataFrame:
    return checks.request_order_violations(load_log(spark, base))
