"""Approximate answers for dashboards at scale, with exactness where it is cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date

from shoplens.operators.activity import page_views


def approx_active_viewers(log: DataFrame, size: str = "1 hour", log2_entries: int = 14) -> DataFrame:
    """Distinct page viewers per window from one theta sketch each.

    A sketch keeps up to ``2 ** log2_entries`` hashed users. It is exact while they fit; beyond that
    its relative standard error is one over the root of that number, 0.8% by default.
    """
    views = page_views(log).select(F.window("ts", size).alias("w"), "user_id")
    sketches = views.groupBy("w").agg(F.theta_sketch_agg("user_id", log2_entries).alias("_sketch"))
    return sketches.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.theta_sketch_estimate("_sketch").cast("double").alias("viewers"),
    )


def approx_session_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day of logout: exact session count and approximate p50, p90, p99 of durations."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    g = sessions.groupBy(utc_date("logout_ts").alias("day")).agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return g.select("day", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def top_products(view_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products. Counts come from a partial aggregation, so they are
    exact at the cost of one small shuffle; the ranking is a distributed top-k."""
    counts = view_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("views").desc(), F.col("product_id").asc())).cast("int").alias("rank"),
        "product_id", F.col("views").cast("double").alias("views"),
    )
