"""Batch jobs on orders, payments, carts and linked products, taken over single uses of request ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, order_history, orders
from shoplens.plans.log_jobs import flow_actions, load_actions, load_log


def load_uses(spark: SparkSession, base: str, *flows: str) -> DataFrame:
    """Single uses of request ids of the given flows; messages of other flows are never parsed."""
    return orders.request_uses(load_actions(spark, base, flow_actions(*flows)))


def order_journeys(spark: SparkSession, base: str) -> DataFrame:
    return order_history.order_journeys(load_uses(spark, base, "order", "payment"))


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return order_history.daily_revenue(load_uses(spark, base, "order", "payment"))


def payments_without_purchase(spark: SparkSession, base: str) -> DataFrame:
    return order_history.payments_without_purchase(load_uses(spark, base, "order", "payment"))


def payment_failure_bursts(spark: SparkSession, base: str) -> DataFrame:
    return order_history.payment_failure_bursts(load_uses(spark, base, "payment"))


def order_alarm_traces(spark: SparkSession, base: str) -> DataFrame:
    reqs = load_uses(spark, base, "order", "payment")
    alarms = {
        "payment_failure": orders.payment_failures(reqs),
        "order_sequence": orders.order_sequence_alerts(reqs),
        "unreserved_purchase": orders.unreserved_purchases(reqs),
    }
    return order_history.order_alarm_traces(alarms, load_log(spark, base))


def products_ordered_together(spark: SparkSession, base: str) -> DataFrame:
    return baskets.products_ordered_together(load_uses(spark, base, "order", "cart_action"))


def linked_product_clicks(spark: SparkSession, base: str) -> DataFrame:
    return baskets.linked_product_clicks(
        load_uses(spark, base, "product", "logout"), load_actions(spark, base, ["CatalogLinkedProductsDbRep"]))
