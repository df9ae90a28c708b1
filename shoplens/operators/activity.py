"""Time-window activity: distinct page viewers, operation counts and reply failure rates.

Windows are ``[start, start + size)`` aligned to the epoch (start a multiple of the slide).
All three are partial aggregations, so a busy user or window does not serialize the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import json_fields as J
from shoplens.functions.flows import PAGE_VIEW_ACTIONS


def page_views(log: DataFrame) -> DataFrame:
    """Rows where a user looks at a page: catalog, product page or cart listing requests."""
    return log.where(F.col("action").isin(*PAGE_VIEW_ACTIONS))


def active_viewers(log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Distinct users viewing a page per tumbling window."""
    return (
        page_views(log)
        .groupBy(F.window("ts", size).alias("w"))
        .agg(F.count_distinct("user_id").alias("viewers"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "viewers")
    )


def operations(log: DataFrame) -> DataFrame:
    """First-step rows with ``action_type`` for order requests (null for other flows)."""
    rows = log.where(F.col("step") == 0)
    staged = rows.select(
        "ts", "flow", "user_id",
        F.when(F.col("action") == "OrderActionReq", J.parse(F.col("data"))).alias("_p"),
    )
    n = J.node(F.col("_p"), "$.actionType")
    return staged.select(
        "ts", "flow", "user_id",
        F.when(J.json_type(n) == "STRING", F.try_variant_get(n, "$", "string")).alias("action_type"),
    )


def operation_counts(log: DataFrame, size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Operations (first-step rows) per window, flow and order action type."""
    window = F.window("ts", size, slide or size)
    return (
        operations(log)
        .groupBy(window.alias("w"), "flow", "action_type")
        .agg(F.count(F.lit(1)).alias("operations"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "flow", "action_type", "operations",
        )
    )


def error_rates(log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Replies (known flow, non-null status), failed replies and their share per window and flow."""
    replies = log.where(F.col("flow").isNotNull() & F.col("status").isNotNull())
    return (
        replies.groupBy(F.window("ts", size).alias("w"), "flow")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count_if(F.col("status") == "Invalid").cast("long").alias("failed"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "flow",
            "replies", "failed", (F.col("failed") / F.col("replies")).alias("failure_rate"),
        )
    )


def error_rate_anomalies(rates: DataFrame, history_hours: int = 24, threshold: float = 3.0, min_failed: int = 5) -> DataFrame:
    """Windows of ``error_rates`` in which a flow failed far more often than in the hours before.

    The baseline is the flow's failure share over the ``history_hours`` before the window; ``score`` is how
    many standard errors of a binomial count the window lies above it. Windows without history, or with a
    baseline of 0 or 1, say nothing. Each flow has one row per window, so its ordered group stays small.
    """
    start = F.unix_micros("window_start")
    before = Window.partitionBy("flow").orderBy(start).rangeBetween(-history_hours * 3_600_000_000, -1)
    scored = rates.withColumn("baseline", F.sum("failed").over(before) / F.sum("replies").over(before)).where(
        (F.col("baseline") > 0) & (F.col("baseline") < 1) & (F.col("failed") >= min_failed))
    error = F.sqrt(F.col("baseline") * (1 - F.col("baseline")) / F.col("replies"))
    return scored.withColumn("score", (F.col("failure_rate") - F.col("baseline")) / error).where(F.col("score") > threshold).select(
        "window_start", "flow", "replies", "failed", "failure_rate", "baseline", "score")


# Reference SQL (DuckDB) over the canonical log CTE ``log``; windows of one hour.
ACTIVE_VIEWERS_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       count(DISTINCT user_id) AS viewers
FROM (SELECT floor(epoch_us(ts) / 3600e6)::BIGINT AS h, user_id FROM log
      WHERE action IN ('CatalogReq', 'CatalogProductReq', 'CardListReq'))
GROUP BY h
"""

OPERATION_COUNTS_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       flow, action_type, count(*) AS operations
FROM (SELECT floor(epoch_us(ts) / 3600e6)::BIGINT AS h, flow,
             CASE WHEN action = 'OrderActionReq' AND json_type(data, '$.actionType') = 'VARCHAR'
                  THEN json_extract_string(data, '$.actionType') END AS action_type
      FROM log WHERE step = 0)
GROUP BY h, flow, action_type
"""

ERROR_RATES_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end, flow,
       count(*) AS replies, count(*) FILTER (WHERE status = 'Invalid') AS failed,
       count(*) FILTER (WHERE status = 'Invalid') / count(*) AS failure_rate
FROM (SELECT floor(epoch_us(ts) / 3600e6)::BIGINT AS h, flow, status FROM log
      WHERE flow IS NOT NULL AND status IS NOT NULL)
GROUP BY h, flow
"""

ERROR_RATE_ANOMALIES_SQL = f"""
SELECT window_start, flow, replies, failed, failure_rate, baseline,
       (failure_rate - baseline) / sqrt(baseline * (1 - baseline) / replies) AS score
FROM (SELECT w.*, (SELECT sum(b.failed) / sum(b.replies) FROM ({ERROR_RATES_SQL}) b
                   WHERE b.flow = w.flow AND b.window_start < w.window_start
                     AND b.window_start >= w.window_start - INTERVAL 24 HOUR) AS baseline
      FROM ({ERROR_RATES_SQL}) w)
WHERE failed >= 5 AND baseline > 0 AND baseline < 1
  AND (failure_rate - baseline) / sqrt(baseline * (1 - baseline) / replies) > 3
"""
