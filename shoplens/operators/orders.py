"""Requests, orders, carts and payments.

``requests`` assembles each request from its step records (arguments from the first step,
outcome from the reply). The order operators work on requests keyed by ``(user_id, order_id)``:
order ids are random per user, and an order and its payment have different request ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.scan import time_bucket
from shoplens.functions.times import utc_date, utc_literal

from shoplens.operators.payloads import request_arguments

ARGUMENT_COLUMNS = ["product_id", "cart_action", "order_id", "action_type", "provider", "amount"]
REQUEST_COLUMNS = [
    "user_id", "request_id", "flow", "ts", "seq", "records", *ARGUMENT_COLUMNS, "status",
]
ORDER_KEY = ["user_id", "order_id"]


def request_aggregates() -> list[Column]:
    """Aggregates that fold a request's records into one row (partial-aggregation friendly)."""
    first_step = F.min(
        F.when(F.col("step") == 0, F.struct("ts", "seq", *[F.col(c) for c in ARGUMENT_COLUMNS]))
    ).alias("_first")
    reply = F.min(F.when(F.col("step") == 2, F.struct("ts", "seq", "status"))).alias("_reply")
    return [F.min("seq").alias("seq"), F.count(F.lit(1)).alias("records"), first_step, reply]


def finish_requests(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "user_id", "request_id", "flow", "ts", "seq", "records",
        *[F.col(f"_first.{c}").alias(c) for c in ARGUMENT_COLUMNS],
        F.col("_reply.status").alias("status"),
    )


def request_records(log: DataFrame) -> DataFrame:
    """Records of known flows with the typed arguments of first steps."""
    return request_arguments(
        log.where(F.col("flow").isNotNull()).select("user_id", "request_id", "flow", "ts", "seq", "step", "status", "action", "data")
    )


def requests(log: DataFrame) -> DataFrame:
    """One row per ``(user_id, request_id, flow)``: start, record count, arguments, reply status."""
    grouped = request_records(log).groupBy("user_id", "request_id", "flow").agg(F.min("ts").alias("ts"), *request_aggregates())
    return finish_requests(grouped)


def request_uses(log: DataFrame) -> DataFrame:
    """As ``requests``, but one row per use of a request id.

    Services restart their id counters, so an id returns days later for another request. All
    records of one request share ``ts``, which therefore tells its uses apart.
    """
    return finish_requests(request_records(log).groupBy("user_id", "request_id", "flow", "ts").agg(*request_aggregates()))


def valid_order(action_type: str) -> Column:
    return (F.col("flow") == "order") & (F.col("action_type") == action_type) & (F.col("status") == "Valid")


def latest_time(log: DataFrame) -> Column:
    """The greatest ``ts`` of the log, as a scalar subquery evaluated by the query itself."""
    return log.agg(F.max("ts")).scalar()


def expired_reservations(reqs: DataFrame, ttl: str = "15 minutes", as_of: dt.datetime | Column | None = None,
                         log: DataFrame | None = None) -> DataFrame:
    """Valid reservations with no Valid Paid for the order within ``[ts, ts + ttl]`` whose
    deadline is at or before ``as_of`` (default: the latest time of ``log``, else of ``reqs``).

    For each reservation the nearest later payment time comes from a running window over the
    order's reservations and purchases in reverse time order, so no pairs are formed.
    """
    if as_of is None:
        as_of = latest_time(log if log is not None else reqs)
    elif not isinstance(as_of, Column):
        as_of = utc_literal(as_of)
    interval = F.expr(f"INTERVAL {ttl}")
    rows = reqs.where(valid_order("Reserve") | valid_order("Paid")).select(
        *ORDER_KEY, "request_id", "ts", valid_order("Paid").alias("_paid"),
    )
    w = Window.partitionBy(*ORDER_KEY).orderBy(F.col("ts").desc(), F.col("_paid").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = rows.withColumn("_next_paid", F.last(F.when(F.col("_paid"), F.col("ts")), ignorenulls=True).over(w))
    deadline = F.col("ts") + interval
    return scanned.where(
        ~F.col("_paid")
        & (F.col("_next_paid").isNull() | (F.col("_next_paid") > deadline))
        & (deadline <= as_of)
    ).select(*ORDER_KEY, "request_id", F.col("ts").alias("reserved_ts"), deadline.alias("deadline"))


def _earlier(flag: Column) -> Column:
    """Whether any row of the same order strictly before this one (by ts, seq) has ``flag``."""
    w = Window.partitionBy(*ORDER_KEY).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max(flag).over(w), F.lit(False))


def unreserved_purchases(reqs: DataFrame) -> DataFrame:
    """Valid Paid order requests with no earlier Valid Reserve for the same order."""
    rows = reqs.where(valid_order("Reserve") | valid_order("Paid")).select(
        *ORDER_KEY, "request_id", "ts", "seq", valid_order("Paid").alias("_paid"),
    )
    return rows.withColumn("_reserved", _earlier(~F.col("_paid"))).where(
        F.col("_paid") & ~F.col("_reserved")
    ).select(*ORDER_KEY, "request_id", "ts")


def order_sequence_alerts(reqs: DataFrame) -> DataFrame:
    """Valid Paid order requests that follow a Valid Refund (``paid_after_refund``) or have no
    earlier Valid payment (``paid_without_payment``); one row per applicable reason."""
    rows = reqs.where(F.col("flow").isin("order", "payment")).select(
        *ORDER_KEY, "request_id", "ts", "seq",
        valid_order("Paid").alias("_paid"),
        valid_order("Refund").alias("_refund"),
        ((F.col("flow") == "payment") & (F.col("status") == "Valid")).alias("_payment"),
    )
    flagged = rows.withColumn("_after_refund", _earlier(F.col("_refund"))).withColumn(
        "_paid_before", _earlier(F.col("_payment"))
    ).where(F.col("_paid"))
    reasons = F.filter(
        F.array(
            F.when(F.col("_after_refund"), F.lit("paid_after_refund")),
            F.when(~F.col("_paid_before"), F.lit("paid_without_payment")),
        ),
        lambda r: r.isNotNull(),
    )
    return flagged.select(*ORDER_KEY, "request_id", "ts", F.explode(reasons).alias("reason"))


def user_orders(reqs: DataFrame) -> DataFrame:
    """Per order: latest Valid action, first and last activity, latest Valid payment, counts."""
    rows = reqs.where(F.col("flow").isin("order", "payment"))
    is_order = F.col("flow") == "order"
    is_payment = F.col("flow") == "payment"
    valid = F.col("status") == "Valid"
    agg = rows.groupBy(*ORDER_KEY).agg(
        F.max(F.when(is_order & valid, F.struct("ts", "seq", "action_type"))).alias("_last_order"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(is_payment & valid, F.struct("ts", "seq", "provider", "amount"))).alias("_last_pay"),
        F.count_if(is_order).cast("long").alias("order_requests"),
        F.count_if(is_payment).cast("long").alias("payment_requests"),
    )
    return agg.select(
        *ORDER_KEY,
        F.col("_last_order.action_type").alias("last_action"),
        "first_ts", "last_ts",
        F.col("_last_pay.provider").alias("provider"),
        F.col("_last_pay.amount").alias("amount"),
        "order_requests", "payment_requests",
    )


def cart_moves(reqs: DataFrame) -> DataFrame:
    """Valid cart actions as steps of +1 and -1: ``user_id, product_id, ts, seq, _d``."""
    return reqs.where(
        (F.col("flow") == "cart_action") & (F.col("status") == "Valid") & F.col("cart_action").isin("Add", "Remove")
    ).select(
        "user_id", "product_id", "ts", "seq",
        F.when(F.col("cart_action") == "Add", F.lit(1)).otherwise(F.lit(-1)).alias("_d"),
    )


def cart_quantities(moves: DataFrame, key: list[str]) -> DataFrame:
    """``key, quantity``: what each cart line holds after its moves, never falling below 0; empty lines are dropped.

    The floor at 0 is applied without replaying row by row: for a walk of +1/-1 steps with
    running sum ``s``, the clamped end value is ``s_n - min(0, min_k s_k)``. Sums and lowest
    running sums are taken per hour in parallel, then combined.
    """
    # Dealt anew: a very active user's moves would else stay in the task of an earlier join.
    hours = moves.withColumn("_hour", time_bucket(F.col("ts"), 3600)).repartition(*key, "_hour")
    w = Window.partitionBy(*key, "_hour").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = hours.withColumn("_s", F.sum("_d").over(w)).groupBy(*key, "_hour").agg(
        F.sum("_d").alias("_total"), F.min("_s").alias("_low")
    )
    earlier = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    final = parts.withColumn("_low", before + F.col("_low")).groupBy(*key).agg(
        F.sum("_total").alias("_total"), F.min("_low").alias("_low")
    )
    return final.select(
        *key, (F.col("_total") - F.least(F.lit(0), F.col("_low"))).cast("long").alias("quantity")
    ).where(F.col("quantity") > 0)


def cart_contents(reqs: DataFrame) -> DataFrame:
    """Current cart per user and product from Valid cart actions since the user's last Valid
    reservation: Add is +1, Remove is -1 but never below 0. Products at 0 are dropped."""
    resets = reqs.where(valid_order("Reserve")).groupBy("user_id").agg(
        F.max(F.struct("ts", "seq")).alias("_reset")
    )
    live = cart_moves(reqs).join(resets, "user_id", "left").where(
        F.col("_reset").isNull() | (F.struct("ts", "seq") > F.col("_reset"))
    )
    return cart_quantities(live, ["user_id", "product_id"])


def payment_failures(reqs: DataFrame) -> DataFrame:
    """Payment requests whose reply is Invalid, with order, provider and amount."""
    return reqs.where((F.col("flow") == "payment") & (F.col("status") == "Invalid")).select(
        "user_id", "request_id", "order_id", "provider", "amount", "ts"
    )


def repeated_payment_failures(failures: DataFrame, at_least: int = 2, size: str | None = None) -> DataFrame:
    """Orders with at least ``at_least`` failed payments (null order ids grouped together).

    With ``size``, failures are counted per window of that length, given as ``window_start``.
    """
    windows = [] if size is None else [F.window("ts", size).start.alias("window_start")]
    return (
        failures.groupBy(*ORDER_KEY, *windows)
        .agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("failures") >= at_least)
    )


# Reference SQL (DuckDB) over the canonical log CTE ``log``. ``REQUESTS_SQL`` is also the
# body of a ``reqs`` CTE for the order checks below (see ``over_requests``).
def _requests_sql(more: str = "") -> str:
    from shoplens.operators.payloads import REQUEST_ARGUMENTS_SQL

    return f"""
SELECT user_id, request_id, flow, ts, seq, records,
       a.product_id, a.cart_action, a.order_id, a.action_type, a.provider, a.amount, r.status
FROM (
    SELECT user_id, request_id, flow, min(ts) AS ts, min(seq) AS seq, count(*) AS records,
           arg_min({{'product_id': product_id, 'cart_action': cart_action, 'order_id': order_id,
                     'action_type': action_type, 'provider': provider, 'amount': amount}}, (ts, seq))
               FILTER (WHERE step = 0) AS a,
           arg_min({{'status': status}}, (ts, seq)) FILTER (WHERE step = 2) AS r
    FROM ({REQUEST_ARGUMENTS_SQL}) AS steps
    GROUP BY user_id, request_id, flow{more}
)
"""


REQUESTS_SQL = _requests_sql()
REQUEST_USES_SQL = _requests_sql(", steps.ts")


def over_requests(body: str) -> str:
    """Reference SQL ``body`` with a ``reqs`` CTE of requests, after the ``log`` CTE."""
    return f", reqs AS ({REQUESTS_SQL})\n{body}"


def over_uses(body: str) -> str:
    """Reference SQL ``body`` with a ``reqs`` CTE of single uses of request ids, after the ``log`` CTE."""
    return f", reqs AS ({REQUEST_USES_SQL})\n{body}"


PAYMENT_FAILURES_BODY = (
    "SELECT user_id, request_id, order_id, provider, amount, ts FROM reqs "
    "WHERE flow = 'payment' AND status = 'Invalid'"
)
PAYMENT_FAILURES_SQL = over_requests(PAYMENT_FAILURES_BODY)

REPEATED_PAYMENT_FAILURES_BODY = """
SELECT user_id, order_id, count(*) AS failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM reqs WHERE flow = 'payment' AND status = 'Invalid'
GROUP BY user_id, order_id HAVING count(*) >= 2
"""
REPEATED_PAYMENT_FAILURES_SQL = over_requests(REPEATED_PAYMENT_FAILURES_BODY)

USER_ORDERS_BODY = """
SELECT user_id, order_id,
       arg_max({'a': action_type}, (ts, seq)) FILTER (WHERE flow = 'order' AND status = 'Valid').a AS last_action,
       min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max({'p': provider, 'm': amount}, (ts, seq)) FILTER (WHERE flow = 'payment' AND status = 'Valid').p
           AS provider,
       arg_max({'p': provider, 'm': amount}, (ts, seq)) FILTER (WHERE flow = 'payment' AND status = 'Valid').m
           AS amount,
       count(*) FILTER (WHERE flow = 'order') AS order_requests,
       count(*) FILTER (WHERE flow = 'payment') AS payment_requests
FROM reqs WHERE flow IN ('order', 'payment')
GROUP BY user_id, order_id
"""
USER_ORDERS_SQL = over_requests(USER_ORDERS_BODY)

UNRESERVED_PURCHASES_BODY = """
SELECT p.user_id, p.order_id, p.request_id, p.ts FROM reqs p
WHERE p.flow = 'order' AND p.action_type = 'Paid' AND p.status = 'Valid'
  AND NOT EXISTS (SELECT 1 FROM reqs r
                  WHERE r.flow = 'order' AND r.action_type = 'Reserve' AND r.status = 'Valid'
                    AND r.user_id = p.user_id AND r.order_id IS NOT DISTINCT FROM p.order_id
                    AND (r.ts, r.seq) < (p.ts, p.seq))
"""
UNRESERVED_PURCHASES_SQL = over_requests(UNRESERVED_PURCHASES_BODY)

ORDER_SEQUENCE_ALERTS_BODY = """
SELECT p.user_id, p.order_id, p.request_id, p.ts, 'paid_after_refund' AS reason FROM reqs p
WHERE p.flow = 'order' AND p.action_type = 'Paid' AND p.status = 'Valid'
  AND EXISTS (SELECT 1 FROM reqs r WHERE r.flow = 'order' AND r.action_type = 'Refund' AND r.status = 'Valid'
              AND r.user_id = p.user_id AND r.order_id IS NOT DISTINCT FROM p.order_id
              AND (r.ts, r.seq) < (p.ts, p.seq))
UNION ALL
SELECT p.user_id, p.order_id, p.request_id, p.ts, 'paid_without_payment' AS reason FROM reqs p
WHERE p.flow = 'order' AND p.action_type = 'Paid' AND p.status = 'Valid'
  AND NOT EXISTS (SELECT 1 FROM reqs r WHERE r.flow = 'payment' AND r.status = 'Valid'
                  AND r.user_id = p.user_id AND r.order_id IS NOT DISTINCT FROM p.order_id
                  AND (r.ts, r.seq) < (p.ts, p.seq))
"""
ORDER_SEQUENCE_ALERTS_SQL = over_requests(ORDER_SEQUENCE_ALERTS_BODY)

EXPIRED_RESERVATIONS_BODY = """
SELECT r.user_id, r.order_id, r.request_id, r.ts AS reserved_ts, r.ts + INTERVAL 15 MINUTE AS deadline
FROM reqs r
WHERE r.flow = 'order' AND r.action_type = 'Reserve' AND r.status = 'Valid'
  AND r.ts + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM log)
  AND NOT EXISTS (SELECT 1 FROM reqs p WHERE p.flow = 'order' AND p.action_type = 'Paid' AND p.status = 'Valid'
                  AND p.user_id = r.user_id AND p.order_id IS NOT DISTINCT FROM r.order_id
                  AND p.ts BETWEEN r.ts AND r.ts + INTERVAL 15 MINUTE)
"""
EXPIRED_RESERVATIONS_SQL = over_requests(EXPIRED_RESERVATIONS_BODY)

# The clamp at zero is replayed step by step with a recursive walk over each cart line.
CART_CONTENTS_BODY = """
, moves AS (
    SELECT m.user_id, m.product_id, m.ts, m.seq,
           CASE WHEN m.cart_action = 'Add' THEN 1 ELSE -1 END AS d,
           row_number() OVER (PARTITION BY m.user_id, m.product_id ORDER BY m.ts, m.seq) AS n
    FROM reqs m
    WHERE m.flow = 'cart_action' AND m.status = 'Valid' AND m.cart_action IN ('Add', 'Remove')
      AND NOT EXISTS (SELECT 1 FROM reqs r WHERE r.flow = 'order' AND r.action_type = 'Reserve'
                      AND r.status = 'Valid' AND r.user_id = m.user_id AND (r.ts, r.seq) > (m.ts, m.seq))
), walk AS (
    SELECT user_id, product_id, n, greatest(d, 0) AS q FROM moves WHERE n = 1
    UNION ALL
    SELECT w.user_id, w.product_id, m.n, greatest(w.q + m.d, 0)
    FROM walk w JOIN moves m ON m.user_id = w.user_id AND m.product_id IS NOT DISTINCT FROM w.product_id
                            AND m.n = w.n + 1
)
SELECT user_id, product_id, arg_max(q, n)::BIGINT AS quantity FROM walk
GROUP BY user_id, product_id HAVING arg_max(q, n) > 0
"""
CART_CONTENTS_SQL = over_requests(CART_CONTENTS_BODY)


def provider_payment_health(reqs: DataFrame) -> DataFrame:
    """Per payment provider and UTC day: payment requests, failed ones (reply Invalid) and
    the failure share, so a failing provider stands apart from failing users."""
    pays = reqs.where(F.col("flow") == "payment")
    g = pays.groupBy(utc_date("ts").alias("day"), "provider").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == "Invalid").cast("long").alias("failed"),
    )
    return g.select("day", "provider", "payments", "failed", (F.col("failed") / F.col("payments")).alias("failure_share"))


PROVIDER_PAYMENT_HEALTH_BODY = """
SELECT ts::DATE AS day, provider, count(*) AS payments, count(*) FILTER (WHERE status = 'Invalid') AS failed,
       count(*) FILTER (WHERE status = 'Invalid') / count(*) AS failure_share
FROM reqs WHERE flow = 'payment' GROUP BY ALL
"""
PROVIDER_PAYMENT_HEALTH_SQL = over_requests(PROVIDER_PAYMENT_HEALTH_BODY)
