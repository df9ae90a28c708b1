"""Typed columns of action payloads (the ``data`` JSON of a log record).

Ids and prices come bare (``"productId": 7``) or wrapped (``"productId": {"productId": 7}``);
misspelled keys and wrong JSON types give null in that column, never a lost row. Payment
credentials are never read into any column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json_fields as J

PAYLOAD = "_p"


def with_payload(df: DataFrame) -> DataFrame:
    """Add the parsed ``data`` as a VARIANT column; later projections read it without re-parsing."""
    return df.withColumn(PAYLOAD, J.parse(F.col("data")))


def typed(node: Column, kind: str, spark_type: str) -> Column:
    """Value of a variant node when its JSON type is ``kind`` (e.g. BIGINT, STRING), else null."""
    return F.when(J.json_type(node) == kind, F.try_variant_get(node, "$", spark_type))


def field_long(v: Column, key: str) -> Column:
    """JSON integer ``v.key``, else null."""
    return typed(J.node(v, f"$.{key}"), "BIGINT", "bigint")


def field_string(v: Column, key: str) -> Column:
    """JSON string ``v.key`` exactly as written, else null."""
    return typed(J.node(v, f"$.{key}"), "STRING", "string")


def field_id(v: Column, key: str) -> Column:
    """Integer ``v.key`` written bare or wrapped as ``{key: n}``, else null."""
    n = J.node(v, f"$.{key}")
    return F.coalesce(typed(n, "BIGINT", "bigint"), typed(J.node(n, f"$.{key}"), "BIGINT", "bigint"))


def product_id_of(v: Column) -> Column:
    return field_id(v, "productId")


def elements(v: Column, key: str) -> Column:
    """Array ``v.key`` as an array of variants; null when absent or not an array."""
    return F.try_variant_get(v, f"$.{key}", "array<variant>")


def product_reply_payloads(log: DataFrame) -> DataFrame:
    """Product-page replies (CatalogProductDbRep): the product returned and the status."""
    rows = with_payload(log.where(F.col("action") == "CatalogProductDbRep"))
    prod = J.node(F.col(PAYLOAD), "$.data")
    staged = rows.select("seq", "user_id", "request_id", "ts", "status", prod.alias("_prod"))
    p = F.col("_prod")
    return staged.select(
        "seq", "user_id", "request_id", "ts", "status",
        product_id_of(p).alias("product_id"),
        field_string(p, "description").alias("description"),
        field_id(p, "price").alias("price"),
    )


LISTING_ACTIONS = {"CatalogDbRep": "catalog", "CatalogLinkedProductsDbRep": "linked"}


def listed_product_payloads(log: DataFrame) -> DataFrame:
    """One row per product element of catalog and linked-product listings, 1-based ``position``."""
    rows = with_payload(log.where(F.col("action").isin(*LISTING_ACTIONS)))
    listing = F.when(F.col("action") == "CatalogDbRep", F.lit("catalog")).otherwise(F.lit("linked"))
    exploded = rows.select(
        "seq", "user_id", "request_id", "ts", listing.alias("listing"), "status",
        F.posexplode(elements(F.col(PAYLOAD), "products")).alias("_pos", "_e"),
    )
    e = F.col("_e")
    return exploded.select(
        "seq", "user_id", "request_id", "ts", "listing", "status",
        (F.col("_pos") + 1).cast("int").alias("position"),
        product_id_of(e).alias("product_id"),
        field_string(e, "description").alias("description"),
        field_id(e, "price").alias("price"),
    )


def cart_listing_payloads(log: DataFrame) -> DataFrame:
    """One row per ``[product, quantity]`` pair of cart list replies (CardListRedisRep)."""
    rows = with_payload(log.where(F.col("action") == "CardListRedisRep"))
    exploded = rows.select(
        "seq", "user_id", "ts", "status",
        F.posexplode(elements(F.col(PAYLOAD), "products")).alias("_pos", "_e"),
    )
    e = F.col("_e")
    pair = F.try_variant_get(e, "$", "array<variant>")
    staged = exploded.select("seq", "user_id", "ts", "status", "_pos", pair.alias("_pair"))
    first = typed(F.col("_pair")[0], "BIGINT", "bigint")
    second = typed(F.col("_pair")[1], "BIGINT", "bigint")
    is_pair = (F.size("_pair") == 2) & first.isNotNull() & second.isNotNull()
    return staged.select(
        "seq", "user_id", "ts", "status",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.when(is_pair, first).alias("product_id"),
        F.when(is_pair, second).alias("quantity"),
    )


def order_action_payloads(log: DataFrame) -> DataFrame:
    """Order action requests (OrderActionReq): ``order_id`` and ``action_type``."""
    rows = with_payload(log.where(F.col("action") == "OrderActionReq"))
    v = F.col(PAYLOAD)
    return rows.select(
        "seq", "user_id", "request_id", "ts",
        field_long(v, "orderId").alias("order_id"),
        field_string(v, "actionType").alias("action_type"),
    )


def payment_request_payloads(log: DataFrame) -> DataFrame:
    """Payment requests (PaymentReq): order, provider and amount; never the credentials."""
    rows = with_payload(log.where(F.col("action") == "PaymentReq"))
    v = F.col(PAYLOAD)
    return rows.select(
        "seq", "user_id", "request_id", "ts",
        field_long(v, "orderId").alias("order_id"),
        field_string(v, "provider").alias("provider"),
        field_long(v, "amount").alias("amount"),
    )


ARGUMENT_ACTIONS = ("CatalogProductReq", "CardActionReq", "OrderActionReq", "PaymentReq")


def request_arguments(rows: DataFrame) -> DataFrame:
    """Add the typed arguments of first-step records: ``product_id`` (product page, cart action),
    ``cart_action``, ``order_id`` (order, payment), ``action_type``, ``provider``, ``amount``.

    Only rows whose action carries arguments are parsed; the others get nulls.
    """
    a = F.col("action")
    staged = rows.withColumn(PAYLOAD, F.when(a.isin(*ARGUMENT_ACTIONS), J.parse(F.col("data"))))
    v = F.col(PAYLOAD)
    return staged.select(
        *[c for c in rows.columns],
        F.when(a.isin("CatalogProductReq", "CardActionReq"), product_id_of(v)).alias("product_id"),
        F.when(a == "CardActionReq", field_string(v, "action")).alias("cart_action"),
        F.when(a.isin("OrderActionReq", "PaymentReq"), field_long(v, "orderId")).alias("order_id"),
        F.when(a == "OrderActionReq", field_string(v, "actionType")).alias("action_type"),
        F.when(a == "PaymentReq", field_string(v, "provider")).alias("provider"),
        F.when(a == "PaymentReq", field_long(v, "amount")).alias("amount"),
    )


# Reference SQL (DuckDB) over the canonical log CTE ``log``.
def _sql_id(e: str, key: str) -> str:
    return (
        f"coalesce(CASE WHEN json_type({e}, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract({e}, '$.{key}')::VARCHAR AS BIGINT) END, "
        f"CASE WHEN json_type({e}, '$.{key}.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract({e}, '$.{key}.{key}')::VARCHAR AS BIGINT) END)"
    )


def _sql_long(e: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({e}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract({e}, '{path}')::VARCHAR AS BIGINT) END"
    )


def _sql_string(e: str, path: str) -> str:
    return f"CASE WHEN json_type({e}, '{path}') = 'VARCHAR' THEN json_extract_string({e}, '{path}') END"


PRODUCT_REPLY_PAYLOADS_SQL = f"""
SELECT seq, user_id, request_id, ts, status,
       {_sql_id("p", "productId")} AS product_id, {_sql_string("p", "$.description")} AS description,
       {_sql_id("p", "price")} AS price
FROM (SELECT *, CASE WHEN json_type(data, '$.data') = 'OBJECT' THEN json_extract(data, '$.data') END AS p
      FROM log WHERE action = 'CatalogProductDbRep')
"""

LISTED_PRODUCT_PAYLOADS_SQL = f"""
SELECT seq, user_id, request_id, ts, listing, status, position::INTEGER AS position,
       {_sql_id("e", "productId")} AS product_id, {_sql_string("e", "$.description")} AS description,
       {_sql_id("e", "price")} AS price
FROM (SELECT seq, user_id, request_id, ts, status,
             CASE WHEN action = 'CatalogDbRep' THEN 'catalog' ELSE 'linked' END AS listing,
             unnest(items) AS e, generate_subscripts(items, 1) AS position
      FROM (SELECT *, json_extract(data, '$.products[*]') AS items FROM log
            WHERE action IN ('CatalogDbRep', 'CatalogLinkedProductsDbRep')
              AND json_type(data, '$.products') = 'ARRAY'))
"""

CART_LISTING_PAYLOADS_SQL = f"""
SELECT seq, user_id, ts, status, position::INTEGER AS position,
       CASE WHEN ok THEN {_sql_long("e", "$[0]")} END AS product_id,
       CASE WHEN ok THEN {_sql_long("e", "$[1]")} END AS quantity
FROM (SELECT *, coalesce(json_type(e) = 'ARRAY' AND json_array_length(e) = 2
                         AND json_type(e, '$[0]') IN ('BIGINT', 'UBIGINT')
                         AND json_type(e, '$[1]') IN ('BIGINT', 'UBIGINT'), false) AS ok
      FROM (SELECT seq, user_id, ts, status, unnest(items) AS e, generate_subscripts(items, 1) AS position
            FROM (SELECT *, json_extract(data, '$.products[*]') AS items FROM log
                  WHERE action = 'CardListRedisRep' AND json_type(data, '$.products') = 'ARRAY')))
"""

ORDER_ACTION_PAYLOADS_SQL = f"""
SELECT seq, user_id, request_id, ts, {_sql_long("data", "$.orderId")} AS order_id,
       {_sql_string("data", "$.actionType")} AS action_type
FROM log WHERE action = 'OrderActionReq'
"""

PAYMENT_REQUEST_PAYLOADS_SQL = f"""
SELECT seq, user_id, request_id, ts, {_sql_long("data", "$.orderId")} AS order_id,
       {_sql_string("data", "$.provider")} AS provider, {_sql_long("data", "$.amount")} AS amount
FROM log WHERE action = 'PaymentReq'
"""

REQUEST_ARGUMENTS_SQL = f"""
SELECT *,
       CASE WHEN action IN ('CatalogProductReq', 'CardActionReq') THEN {_sql_id("data", "productId")} END
           AS product_id,
       CASE WHEN action = 'CardActionReq' THEN {_sql_string("data", "$.action")} END AS cart_action,
       CASE WHEN action IN ('OrderActionReq', 'PaymentReq') THEN {_sql_long("data", "$.orderId")} END AS order_id,
       CASE WHEN action = 'OrderActionReq' THEN {_sql_string("data", "$.actionType")} END AS action_type,
       CASE WHEN action = 'PaymentReq' THEN {_sql_string("data", "$.provider")} END AS provider,
       CASE WHEN action = 'PaymentReq' THEN {_sql_long("data", "$.amount")} END AS amount
FROM log WHERE flow IS NOT NULL
"""
