"""Summary reports: user profiles, the daily order funnel, product engagement, login security
and hourly service health.

Each report merges several per-key results. Rather than joining them one by one (a shuffle
per join), every part is reshaped to the report's columns with zeros elsewhere, the parts are
unioned, and one aggregation per key folds them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date


def _fold(parts: list[DataFrame], key: list[str], sums: list[str], mins=(), maxs=(), extra=()) -> DataFrame:
    cols = [*sums, *mins, *maxs]
    shaped = []
    for p in parts:
        shaped.append(p.select(*key, *[
            (F.col(c) if c in p.columns else (F.lit(0).cast("long") if c in sums else F.lit(None))).alias(c)
            for c in cols
        ], *[F.col(c) if c in p.columns else F.lit(None).alias(c) for c, _ in extra]))
    merged = shaped[0]
    for s in shaped[1:]:
        merged = merged.unionByName(s, allowMissingColumns=True)
    return merged.groupBy(*key).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums],
        *[F.min(c).alias(c) for c in mins],
        *[F.max(c).alias(c) for c in maxs],
        *[agg(F.col(c)).alias(c) for c, agg in extra],
    )


def user_activity_summary(log: DataFrame, reqs: DataFrame, spend: DataFrame, product_view_rows: DataFrame,
                          cart_additions: DataFrame, orders_by_user: DataFrame, failures: DataFrame) -> DataFrame:
    """One profile row per user with at least one log row."""
    base = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("action") == "CatalogReq").alias("catalog_views"),
    )
    parts = [
        base,
        reqs.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests")),
        spend.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum("spent").alias("total_spent")),
        product_view_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("product_views")),
        cart_additions.groupBy("user_id").agg(F.count(F.lit(1)).alias("cart_adds")),
        orders_by_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders")),
        failures.groupBy("user_id").agg(F.count(F.lit(1)).alias("payment_failures")),
    ]
    sums = ["records", "requests", "sessions", "total_spent", "catalog_views", "product_views", "cart_adds",
            "orders", "payment_failures"]
    folded = _fold(parts, ["user_id"], sums, mins=["first_ts"], maxs=["last_ts"])
    return folded.where(F.col("records") > 0).select(
        "user_id", "records", "first_ts", "last_ts", "requests", "sessions", "total_spent", "catalog_views",
        "product_views", "cart_adds", "orders", "payment_failures",
    )


def daily_order_funnel(reqs: DataFrame, expired: DataFrame) -> DataFrame:
    """Per UTC day: reservations, payments, failed payments, purchases, refunds, expiries."""
    valid = F.col("status") == "Valid"
    order = F.col("flow") == "order"
    rows = reqs.where(F.col("flow").isin("order", "payment")).groupBy(utc_date("ts").alias("day")).agg(
        F.count_if(order & (F.col("action_type") == "Reserve") & valid).alias("reservations"),
        F.count_if(F.col("flow") == "payment").alias("payments"),
        F.count_if((F.col("flow") == "payment") & (F.col("status") == "Invalid")).alias("failed_payments"),
        F.count_if(order & (F.col("action_type") == "Paid") & valid).alias("purchases"),
        F.count_if(order & (F.col("action_type") == "Refund") & valid).alias("refunds"),
        F.lit(1).alias("_has_requests"),
    )
    exp = expired.groupBy(utc_date("reserved_ts").alias("day")).agg(F.count(F.lit(1)).alias("expired"))
    sums = ["reservations", "payments", "failed_payments", "purchases", "refunds", "expired", "_has_requests"]
    folded = _fold([rows, exp], ["day"], sums)
    return folded.where(F.col("_has_requests") > 0).select(
        "day", "reservations", "payments", "failed_payments", "purchases", "refunds", "expired",
        F.when(F.col("reservations") > 0, F.col("purchases") / F.col("reservations")).alias("paid_share"),
    )


def product_engagement(view_rows: DataFrame, impression_rows: DataFrame, cart_additions: DataFrame) -> DataFrame:
    """Per product: page views, distinct viewers, listing impressions, cart additions, add share."""
    per_viewer = view_rows.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = [
        per_viewer.groupBy("product_id").agg(F.sum("_n").alias("views"), F.count(F.lit(1)).alias("viewers")),
        impression_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("impressions")),
        cart_additions.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
            F.count(F.lit(1)).alias("cart_adds")
        ),
    ]
    folded = _fold(parts, ["product_id"], ["views", "viewers", "impressions", "cart_adds"])
    return folded.select(
        "product_id", "views", "viewers", "impressions", "cart_adds",
        F.when(F.col("views") > 0, F.col("cart_adds") / F.col("views")).alias("add_share"),
    )


def login_security_report(failed: DataFrame, bursts: DataFrame, unauthenticated: DataFrame,
                          states: DataFrame) -> DataFrame:
    """Per user with failed logins: failures, burst windows, first burst, requests made while
    logged out, and whether the user is online after their last Login-service record."""
    parts = [
        failed.groupBy("user_id").agg(F.count(F.lit(1)).alias("failed_logins")),
        bursts.groupBy("user_id").agg(F.count(F.lit(1)).alias("burst_windows"), F.min("window_start").alias("first_burst")),
        unauthenticated.groupBy("user_id").agg(F.count(F.lit(1)).alias("unauthenticated_requests")),
        states.groupBy("user_id").agg(F.max(F.struct("ts", "seq", "online")).alias("_last")),
    ]
    folded = _fold(
        parts, ["user_id"], ["failed_logins", "burst_windows", "unauthenticated_requests"], mins=["first_burst"],
        extra=[("_last", F.max)],
    )
    return folded.where(F.col("failed_logins") > 0).select(
        "user_id", "failed_logins", "burst_windows", "first_burst", "unauthenticated_requests",
        F.coalesce(F.col("_last.online"), F.lit(False)).alias("online_at_end"),
    )


def hourly_service_health(decoded: DataFrame) -> DataFrame:
    """Per epoch-aligned hour: traffic, users, failed replies, failed logins and payments, and
    dead letters (placed by ingest time). One pass over the decoded messages."""
    ok = F.col("reason").isNull()
    hour_of = F.when(ok, F.col("ts")).otherwise(F.col("ingest_ts"))
    reply = ok & F.col("flow").isNotNull() & F.col("status").isNotNull()
    return decoded.groupBy(F.window(hour_of, "1 hour").start.alias("hour_start")).agg(
        F.count_if(ok).alias("records"),
        F.count_if(ok & (F.col("step") == 0)).alias("requests"),
        F.count_distinct(F.when(ok, F.col("user_id"))).alias("users"),
        F.count_if(reply).alias("replies"),
        F.count_if(reply & (F.col("status") == "Invalid")).alias("failed_replies"),
        F.count_if(ok & (F.col("action") == "LoginRep") & (F.col("status") == "Invalid")).alias("failed_logins"),
        F.count_if(ok & (F.col("action") == "PaymentCredentialsRep") & (F.col("status") == "Invalid")).alias(
            "failed_payments"
        ),
        F.count_if(~ok).alias("dead_letters"),
    ).select(
        "hour_start", *[F.col(c).cast("long").alias(c) for c in (
            "records", "requests", "users", "replies", "failed_replies", "failed_logins", "failed_payments",
            "dead_letters")],
    )


# Reference SQL (DuckDB) over the canonical log CTE ``log`` (see ``parse.over_log``).
def _report_sql() -> dict[str, str]:
    from shoplens.operators import catalog as C
    from shoplens.operators import checks as K
    from shoplens.operators import activity as A
    from shoplens.operators import logins as L
    from shoplens.operators import orders as O
    from shoplens.operators import traces as T
    from shoplens.operators.parse import DECODED_MESSAGES_SQL

    reqs = f", reqs AS ({O.REQUESTS_SQL})\n"
    cart_add_rows = (
        "SELECT user_id, " + C._PRODUCT_ID_OF.format(e="data") + " AS product_id FROM log "
        "WHERE action = 'CardActionReq' AND json_type(data, '$.action') = 'VARCHAR' "
        "AND json_extract_string(data, '$.action') = 'Add'"
    )
    return {
        "user_activity_summary": reqs + f"""
SELECT b.user_id, b.records, b.first_ts, b.last_ts, coalesce(r.n, 0) AS requests,
       coalesce(s.sessions, 0) AS sessions, coalesce(s.total_spent, 0) AS total_spent,
       coalesce(c.n, 0) AS catalog_views, coalesce(p.n, 0) AS product_views, coalesce(a.adds, 0) AS cart_adds,
       coalesce(o.n, 0) AS orders, coalesce(f.n, 0) AS payment_failures
FROM (SELECT user_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts FROM log GROUP BY user_id) b
LEFT JOIN (SELECT user_id, count(*) AS n FROM reqs GROUP BY user_id) r USING (user_id)
LEFT JOIN ({L.TIME_ON_SITE_SQL}) s USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM log WHERE action = 'CatalogReq' GROUP BY user_id) c USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM ({C.PRODUCT_VIEW_ROWS_SQL}) WHERE product_id IS NOT NULL GROUP BY user_id) p
       USING (user_id)
LEFT JOIN ({C.CART_ADDS_SQL}) a USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM ({O.USER_ORDERS_BODY}) GROUP BY user_id) o USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM ({O.PAYMENT_FAILURES_BODY}) GROUP BY user_id) f USING (user_id)
""",
        "daily_order_funnel": reqs + f"""
SELECT d.day, reservations, payments, failed_payments, purchases, refunds, coalesce(e.n, 0) AS expired,
       CASE WHEN reservations > 0 THEN purchases / reservations END AS paid_share
FROM (SELECT ts::DATE AS day,
             count(*) FILTER (WHERE flow = 'order' AND action_type = 'Reserve' AND status = 'Valid') AS reservations,
             count(*) FILTER (WHERE flow = 'payment') AS payments,
             count(*) FILTER (WHERE flow = 'payment' AND status = 'Invalid') AS failed_payments,
             count(*) FILTER (WHERE flow = 'order' AND action_type = 'Paid' AND status = 'Valid') AS purchases,
             count(*) FILTER (WHERE flow = 'order' AND action_type = 'Refund' AND status = 'Valid') AS refunds
      FROM reqs WHERE flow IN ('order', 'payment') GROUP BY 1) d
LEFT JOIN (SELECT reserved_ts::DATE AS day, count(*) AS n FROM ({O.EXPIRED_RESERVATIONS_BODY}) GROUP BY 1) e
       USING (day)
""",
        "product_engagement": f"""
, v AS (SELECT product_id, count(*) AS views, count(DISTINCT user_id) AS viewers
        FROM ({C.PRODUCT_VIEW_ROWS_SQL}) WHERE product_id IS NOT NULL GROUP BY 1),
  i AS (SELECT product_id, impressions FROM ({C.PRODUCT_IMPRESSIONS_SQL})),
  a AS (SELECT product_id, count(*) AS n FROM ({cart_add_rows}) WHERE product_id IS NOT NULL GROUP BY 1)
SELECT k.product_id, coalesce(v.views, 0) AS views, coalesce(v.viewers, 0) AS viewers,
       coalesce(i.impressions, 0) AS impressions, coalesce(a.n, 0) AS cart_adds,
       CASE WHEN coalesce(v.views, 0) > 0 THEN coalesce(a.n, 0) / v.views END AS add_share
FROM (SELECT product_id FROM v UNION SELECT product_id FROM i UNION SELECT product_id FROM a) k
LEFT JOIN v USING (product_id) LEFT JOIN i USING (product_id) LEFT JOIN a USING (product_id)
""",
        "login_security_report": f"""
SELECT f.user_id, f.n AS failed_logins, coalesce(b.n, 0) AS burst_windows, b.first_burst,
       coalesce(u.n, 0) AS unauthenticated_requests, coalesce(s.online, false) AS online_at_end
FROM (SELECT user_id, count(*) AS n FROM log WHERE action = 'LoginRep' AND status = 'Invalid' GROUP BY 1) f
LEFT JOIN (SELECT user_id, count(*) AS n, min(window_start) AS first_burst FROM ({L.FAILED_LOGIN_BURSTS_SQL})
           GROUP BY 1) b USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM ({L.UNAUTHENTICATED_ACTIVITY_SQL}) GROUP BY 1) u USING (user_id)
LEFT JOIN (SELECT user_id, arg_max(online, (ts, seq)) AS online FROM ({L.LOGIN_STATE_SQL}) GROUP BY 1) s
       USING (user_id)
""",
        "hourly_service_health": f"""
SELECT to_timestamp(h * 3600) AS hour_start,
       count(*) FILTER (WHERE ok) AS records,
       count(*) FILTER (WHERE ok AND step = 0) AS requests,
       count(DISTINCT user_id) FILTER (WHERE ok) AS users,
       count(*) FILTER (WHERE ok AND flow IS NOT NULL AND status IS NOT NULL) AS replies,
       count(*) FILTER (WHERE ok AND flow IS NOT NULL AND status = 'Invalid') AS failed_replies,
       count(*) FILTER (WHERE ok AND action = 'LoginRep' AND status = 'Invalid') AS failed_logins,
       count(*) FILTER (WHERE ok AND action = 'PaymentCredentialsRep' AND status = 'Invalid') AS failed_payments,
       count(*) FILTER (WHERE NOT ok) AS dead_letters
FROM (SELECT *, reason IS NULL AS ok,
             floor(epoch_us(CASE WHEN reason IS NULL THEN ts ELSE ingest_ts END) / 3600e6)::BIGINT AS h
      FROM ({DECODED_MESSAGES_SQL}))
GROUP BY h
""",
        "merged_alert_feed": reqs + f"""
SELECT 'failed_login_burst' AS kind, user_id, NULL::BIGINT AS ref_id, window_start AS ts,
       failures::VARCHAR AS detail FROM ({L.FAILED_LOGIN_BURSTS_SQL})
UNION ALL SELECT 'payment_failure', user_id, request_id, ts, provider FROM ({O.PAYMENT_FAILURES_BODY})
UNION ALL SELECT 'repeated_payment_failure', user_id, order_id, first_ts, failures::VARCHAR
          FROM ({O.REPEATED_PAYMENT_FAILURES_BODY})
UNION ALL SELECT 'order_sequence', user_id, request_id, ts, reason FROM ({O.ORDER_SEQUENCE_ALERTS_BODY})
UNION ALL SELECT 'unreserved_purchase', user_id, request_id, ts, NULL FROM ({O.UNRESERVED_PURCHASES_BODY})
UNION ALL SELECT 'request_order', user_id, request_id, NULL::TIMESTAMPTZ, reason FROM ({K.REQUEST_ORDER_VIOLATIONS_SQL})
UNION ALL SELECT 'expired_reservation', user_id, request_id, deadline, NULL FROM ({O.EXPIRED_RESERVATIONS_BODY})
""",
        "keyed_catalog_view_messages": f"""
SELECT user_id::VARCHAR AS key, json_object('key', user_id, 'value', views)::VARCHAR AS value
FROM ({C.CATALOG_VIEWS_SQL})
""",
        "trace_range_scan": f"""
SELECT user_id, time, log FROM ({T.USER_TRACE_SQL})
WHERE time >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-06 00:00:00+00'
""",
        "approx_active_viewers": f"""
SELECT window_start, window_end, viewers::DOUBLE AS viewers
FROM ({A.ACTIVE_VIEWERS_SQL})
""",
        "approx_top_products": f"""
SELECT rank::INTEGER AS rank, product_id, views::DOUBLE AS views FROM (
    SELECT row_number() OVER (ORDER BY views DESC, product_id) AS rank, product_id, views
    FROM ({C.PRODUCT_VIEWS_SQL})
) WHERE rank <= 10
""",
    }


REPORT_SQL = _report_sql()
