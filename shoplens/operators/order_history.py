"""What became of orders and their money: journeys, revenue, lost payments, failure bursts and
what users did before an alarm.

All operators take one row per use of a request id (``orders.request_uses``) and order the rows of
one ``(user_id, order_id)`` by ``(ts, seq)``. A very active user has many orders, so its rows spread
over many groups; rows without an order id never enter an ordered group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date
from shoplens.operators.orders import ORDER_KEY, over_uses, valid_order

RESERVATION_SECONDS = 15 * 60


def _in_order() -> WindowSpec:
    return Window.partitionBy(*ORDER_KEY).orderBy("ts", "seq")


def _payment(status: str) -> Column:
    return (F.col("flow") == "payment") & (F.col("status") == status)


def order_journeys(reqs: DataFrame) -> DataFrame:
    """Every order and payment request in the sequence of its order, failed and unanswered ones too.

    ``event`` is the kind of order action, or Payment; ``waited`` the seconds since the step before.
    Requests without an order id belong to no order and are left out.
    """
    rows = reqs.where(F.col("flow").isin("order", "payment") & F.col("order_id").isNotNull())
    is_payment = F.col("flow") == "payment"
    since = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(_in_order()))
    return rows.select(
        *ORDER_KEY, F.row_number().over(_in_order()).alias("position"), "ts", "request_id",
        F.when(is_payment, F.lit("Payment")).otherwise(F.col("action_type")).alias("event"), "status",
        F.when(is_payment, F.col("provider")).alias("provider"), F.when(is_payment, F.col("amount")).alias("amount"),
        (since / F.lit(1_000_000.0)).alias("waited"),
    )


def daily_revenue(reqs: DataFrame) -> DataFrame:
    """Money received, refunded and kept per UTC day and payment provider.

    A Valid refund returns the order's latest receipt before it, once: among the order's receipts and
    refunds it counts only if a receipt stands directly before it. Its amount and provider are those of
    the receipt, its day its own. Null amounts count as 0.
    """
    received = reqs.where(_payment("Valid")).select(
        utc_date("ts").alias("day"), "provider", F.lit(1).alias("_receipts"), F.coalesce("amount", F.lit(0)).alias("_received"))
    entries = reqs.where((_payment("Valid") | valid_order("Refund")) & F.col("order_id").isNotNull())
    receipt = F.when(_payment("Valid"), F.struct("provider", "amount"))
    matched = entries.withColumn("_receipt", F.lag(receipt).over(_in_order())).where(valid_order("Refund") & F.col("_receipt").isNotNull())
    returned = matched.select(
        utc_date("ts").alias("day"), F.col("_receipt.provider").alias("provider"), F.lit(1).alias("_refunds"),
        F.coalesce("_receipt.amount", F.lit(0)).alias("_refunded"))
    sums = [F.coalesce(F.sum(f"_{name}"), F.lit(0)).cast("long").alias(name) for name in ("receipts", "received", "refunds", "refunded")]
    totals = received.unionByName(returned, allowMissingColumns=True).groupBy("day", "provider").agg(*sums)
    return totals.withColumn("net", F.col("received") - F.col("refunded"))


def payments_without_purchase(reqs: DataFrame) -> DataFrame:
    """Valid payments that neither a Valid purchase nor a Valid refund followed before the order's next payment."""
    rows = reqs.where((_payment("Valid") | valid_order("Paid") | valid_order("Refund")) & F.col("order_id").isNotNull())
    settled = F.coalesce(F.lead(F.col("flow") == "order").over(_in_order()), F.lit(False))
    return rows.withColumn("_settled", settled).where((F.col("flow") == "payment") & ~F.col("_settled")).select(
        *ORDER_KEY, "request_id", "ts", "provider", "amount")


def payment_failure_bursts(reqs: DataFrame, seconds: int = RESERVATION_SECONDS, at_least: int = 2) -> DataFrame:
    """Every failed payment that is at least the ``at_least``-th of its order within the ``seconds`` up to it."""
    failures = reqs.where(_payment("Invalid") & F.col("order_id").isNotNull()).select(
        *ORDER_KEY, "request_id", "ts", "seq", F.unix_micros("ts").alias("_us"))
    trailing = Window.partitionBy(*ORDER_KEY).orderBy("_us").rangeBetween(1 - seconds * 1_000_000, 0)
    moment = Window.partitionBy(*ORDER_KEY, "_us")
    # The range holds all failures of the same moment; those with a later seq are taken off again.
    later = F.count("*").over(moment) - F.row_number().over(moment.orderBy("seq"))
    counted = failures.withColumn("failures", (F.count("*").over(trailing) - later).cast("long"))
    return counted.where(F.col("failures") >= at_least).select(*ORDER_KEY, "request_id", "ts", "failures")


def order_alarm_traces(alarms: dict[str, DataFrame], log: DataFrame, seconds: int = RESERVATION_SECONDS) -> DataFrame:
    """For every alarm, what its user did in the ``seconds`` up to it, alarm included.

    ``alarms`` maps a kind to rows with ``user_id, request_id, ts``. Alarms meet log rows by user and
    time slot, so a very active user is split over many keys. No payload is shown.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000)).cast("long")
    named = [rows.select(F.lit(kind).alias("kind"), "user_id", "request_id", "ts") for kind, rows in alarms.items()]
    wanted = reduce(DataFrame.unionByName, named).distinct().select(
        "kind", "user_id", "request_id", F.col("ts").alias("alarm_ts"), F.explode(F.array(slot, slot - 1)).alias("_slot"))
    records = log.select(
        "user_id", "seq", "ts", F.col("request_id").alias("record_request_id"), "action", "status", slot.alias("_slot"))
    before = F.unix_micros("alarm_ts") - F.unix_micros("ts")
    return records.join(wanted, ["user_id", "_slot"]).where(before.between(0, seconds * 1_000_000)).select(
        "kind", "user_id", "request_id", "alarm_ts", "seq", "ts", "record_request_id", "action", "status")


# Reference SQL (DuckDB) over the ``log`` and ``reqs`` CTEs.
ORDER_JOURNEYS_SQL = over_uses("""
SELECT user_id, order_id, row_number() OVER w AS position, ts, request_id,
       CASE flow WHEN 'payment' THEN 'Payment' ELSE action_type END AS event, status, provider, amount,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS waited
FROM reqs WHERE flow IN ('order', 'payment') AND order_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id, order_id ORDER BY ts, seq)
""")

# Each refund looks up its receipt; of several refunds of one receipt the first counts.
DAILY_REVENUE_SQL = over_uses("""
, receipts AS (SELECT * FROM reqs WHERE flow = 'payment' AND status = 'Valid'),
refunds AS (SELECT * FROM reqs WHERE flow = 'order' AND action_type = 'Refund' AND status = 'Valid'),
returned AS (
    SELECT receipt, min({'ts': ts, 'seq': seq}).ts AS ts FROM (
        SELECT f.ts, f.seq, max({'ts': r.ts, 'seq': r.seq, 'provider': r.provider, 'amount': r.amount}) AS receipt, r.user_id, r.order_id
        FROM refunds f JOIN receipts r ON r.user_id = f.user_id AND r.order_id = f.order_id AND (r.ts, r.seq) < (f.ts, f.seq)
        GROUP BY f.ts, f.seq, r.user_id, r.order_id
    ) GROUP BY receipt, user_id, order_id
), entries AS (
    SELECT ts::DATE AS day, provider, 1 AS receipts, coalesce(amount, 0) AS received, 0 AS refunds, 0 AS refunded FROM receipts
    UNION ALL
    SELECT ts::DATE, receipt.provider, 0, 0, 1, coalesce(receipt.amount, 0) FROM returned
)
SELECT day, provider, sum(receipts)::BIGINT AS receipts, sum(received)::BIGINT AS received, sum(refunds)::BIGINT AS refunds,
       sum(refunded)::BIGINT AS refunded, (sum(received) - sum(refunded))::BIGINT AS net
FROM entries GROUP BY day, provider
""")

PAYMENTS_WITHOUT_PURCHASE_SQL = over_uses("""
, paid AS (
    SELECT *, (SELECT min({'ts': n.ts, 'seq': n.seq}) FROM reqs n WHERE n.flow = 'payment' AND n.status = 'Valid' AND n.user_id = p.user_id
                 AND n.order_id = p.order_id AND (n.ts, n.seq) > (p.ts, p.seq)) AS next
    FROM reqs p WHERE flow = 'payment' AND status = 'Valid' AND order_id IS NOT NULL
)
SELECT user_id, order_id, request_id, ts, provider, amount FROM paid p
WHERE NOT EXISTS (SELECT 1 FROM reqs o WHERE o.flow = 'order' AND o.status = 'Valid' AND o.action_type IN ('Paid', 'Refund')
                  AND o.user_id = p.user_id AND o.order_id = p.order_id AND (o.ts, o.seq) > (p.ts, p.seq)
                  AND (p.next IS NULL OR (o.ts, o.seq) < (p.next.ts, p.next.seq)))
""")

PAYMENT_FAILURE_BURSTS_SQL = over_uses("""
, failed AS (SELECT * FROM reqs WHERE flow = 'payment' AND status = 'Invalid' AND order_id IS NOT NULL)
SELECT f.user_id, f.order_id, f.request_id, f.ts, count(*) AS failures
FROM failed f JOIN failed e ON e.user_id = f.user_id AND e.order_id = f.order_id
     AND e.ts > f.ts - INTERVAL 15 MINUTE AND (e.ts, e.seq) <= (f.ts, f.seq)
GROUP BY f.user_id, f.order_id, f.request_id, f.ts, f.seq HAVING count(*) >= 2
""")


def _order_alarm_traces_sql() -> str:
    from shoplens.operators.orders import ORDER_SEQUENCE_ALERTS_BODY, PAYMENT_FAILURES_BODY, UNRESERVED_PURCHASES_BODY

    bodies = {"payment_failure": PAYMENT_FAILURES_BODY, "order_sequence": ORDER_SEQUENCE_ALERTS_BODY,
              "unreserved_purchase": UNRESERVED_PURCHASES_BODY}
    alarms = "\nUNION\n".join(f"SELECT '{kind}' AS kind, user_id, request_id, ts FROM ({body})" for kind, body in bodies.items())
    return over_uses(f"""
, alarms AS ({alarms})
SELECT a.kind, a.user_id, a.request_id, a.ts AS alarm_ts, l.seq, l.ts, l.request_id AS record_request_id, l.action, l.status
FROM alarms a JOIN log l ON l.user_id = a.user_id AND l.ts BETWEEN a.ts - INTERVAL 15 MINUTE AND a.ts
""")


ORDER_ALARM_TRACES_SQL = _order_alarm_traces_sql()
