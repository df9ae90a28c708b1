"""Parse raw log messages into the canonical log, and quarantine the ones that do not parse.

A message is accepted when it is a JSON object with a string ``action`` and a ``commonData``
object holding an ISO-8601 ``time`` with a zone and integer ``userId`` and ``requestId``, each
bare (``7``) or wrapped (``{"userId": 7}``). Everything else becomes a dead letter with the
first reason that applies: ``blank``, ``malformed``, ``missing_field`` or ``bad_time``.

The JSON is parsed once per message into a VARIANT; ``decode_messages`` computes the canonical
columns and the rejection reason side by side, so ``parse_logs`` and ``dead_letters`` are two
filters of one projection and together account for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json_fields as J
from shoplens.functions.flows import flow_of, step_of
from shoplens.functions.times import iso_instant, utc_date

LOG_COLUMNS = [
    "seq", "ts", "action", "flow", "step", "log_level", "server_name",
    "user_id", "request_id", "status", "data",
]

LOG_SCHEMA = (
    "seq long, ts timestamp, action string, flow string, step int, log_level string, "
    "server_name string, user_id long, request_id long, status string, data string"
)


def _typed(node: Column, kind: str, spark_type: str) -> Column:
    return F.when(J.json_type(node) == kind, F.try_variant_get(node, "$", spark_type))


def decode_records(frame: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Canonical columns (except ``seq``) and the rejection ``reason`` of JSON records in ``text``.

    The record is parsed once; the projections are staged so that each stage reads the
    previous stage's columns instead of parsing again. ``keep`` columns are carried through.
    """
    frame.sparkSession.conf.set(J.REPEATED_MEMBERS, "true")
    parsed = frame.select(*keep, F.col(text).alias("_text"), J.parse_wrapped(F.col(text)).alias("_w"))
    w = F.col("_w")
    r = J.RECORD
    nodes = parsed.select(
        *keep,
        "_text",
        "_w",
        (~J.is_single_object(F.col("_text"), w)).alias("_invalid"),
        J.node(w, f"{r}.action").alias("_action"),
        J.node(w, f"{r}.commonData.time").alias("_time"),
        J.node(w, f"{r}.commonData.userId").alias("_uid"),
        J.node(w, f"{r}.commonData.requestId").alias("_rid"),
        J.node(w, f"{r}.commonData.logLevel").alias("_level"),
        J.node(w, f"{r}.commonData.serverName").alias("_server"),
        J.node(w, f"{r}.data.status").alias("_status"),
    )
    typed = nodes.select(
        *keep,
        "_text",
        "_invalid",
        F.when(~F.col("_invalid"), _typed(F.col("_action"), "STRING", "string")).alias("action"),
        (F.col("_time").isNotNull() & ~F.is_variant_null(F.col("_time"))).alias("_time_present"),
        iso_instant(F.try_variant_get(F.col("_time"), "$", "string")).alias("ts"),
        F.coalesce(
            _typed(F.col("_uid"), "BIGINT", "bigint"),
            _typed(J.node(F.col("_uid"), "$.userId"), "BIGINT", "bigint"),
        ).alias("user_id"),
        F.coalesce(
            _typed(F.col("_rid"), "BIGINT", "bigint"),
            _typed(J.node(F.col("_rid"), "$.requestId"), "BIGINT", "bigint"),
        ).alias("request_id"),
        _typed(F.col("_level"), "STRING", "string").alias("log_level"),
        _typed(F.col("_server"), "STRING", "string").alias("server_name"),
        _typed(F.col("_status"), "STRING", "string").alias("status"),
        "_w",
    )
    text_col = F.col("_text")
    reason = (
        F.when(text_col.isNull() | text_col.rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("_invalid"), F.lit("malformed"))
        .when(
            F.col("action").isNull() | ~F.col("_time_present")
            | F.col("user_id").isNull() | F.col("request_id").isNull(),
            F.lit("missing_field"),
        )
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    fields = [
        reason.alias("reason"),
        F.col("ts"), F.col("action"),
        flow_of(F.col("action")).alias("flow"),
        step_of(F.col("action")).alias("step"),
        *[F.col(c) for c in ("log_level", "server_name", "user_id", "request_id", "status")],
    ]
    # One-element inline: filters on the decoded columns stay above this node instead of
    # being pushed into the scan with the JSON parse inlined once per column reference.
    # The parsed record rides beside it; the payload is serialized only when a query
    # selects ``data``.
    barrier = typed.select(*keep, "_w", F.inline(F.array(F.struct(*fields))))
    return barrier.select(
        *keep, "reason", "ts", "action", "flow", "step", "log_level", "server_name",
        "user_id", "request_id", "status", F.to_json(J.node(F.col("_w"), f"{r}.data")).alias("data"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its canonical columns, ``raw`` text, ``ingest_ts`` and ``reason``.

    ``reason`` is null for accepted messages. Works on batch and streaming DataFrames.
    """
    framed = messages.select(
        F.col("topic_offset").alias("seq"), "ingest_ts", F.col("value").alias("raw")
    )
    return decode_records(framed, "raw", ["seq", "ingest_ts", "raw"])


def accepted(decoded: DataFrame) -> DataFrame:
    """The canonical log from decoded messages."""
    return decoded.where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Dead letters from decoded messages: ``seq, raw, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "raw", "reason")


def parse_logs(messages: DataFrame) -> DataFrame:
    """The canonical log: one row per well-formed message, ``seq`` being its topic offset."""
    return accepted(decode_messages(messages))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that ``parse_logs`` rejects, unchanged, with the reason."""
    return rejected(decode_messages(messages))


def mentioning(messages: DataFrame, actions: list[str] | tuple[str, ...]) -> DataFrame:
    """Messages that can hold one of ``actions``: a cheap text test run before any JSON parse.

    An action name can only be spelled differently in JSON through ``\\u`` escapes, so a
    message that contains neither the name nor an escape cannot carry that action. Jobs that
    need a few actions parse a small share of the log this way.
    """
    cond = F.col("value").contains("\\u")
    for a in actions:
        cond = cond | F.col("value").contains(f'"{a}"')
    return messages.where(cond)


def dated_since(messages: DataFrame, time: Column) -> DataFrame:
    """Messages that can hold an instant at or after ``time``: a cheap text test like ``mentioning``.

    A time zone moves an instant by less than a day, so the written day is at most one day earlier.
    """
    days = F.regexp_extract_all("value", F.lit(r'"(\d{4}-\d{2}-\d{2})T'), F.lit(1))
    earliest = F.date_sub(utc_date(time), 1).cast("string")
    return messages.where(F.col("value").contains("\\u") | (F.array_max(days) >= earliest))


def parse_actions(messages: DataFrame, actions: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows of ``parse_logs`` whose action is one of ``actions``."""
    return parse_logs(mentioning(messages, actions)).where(F.col("action").isin(*actions))


# Reference SQL (DuckDB): every record with its canonical columns and rejection reason,
# written independently of the Spark code above. ``source`` selects ``raw`` plus the
# ``carried`` columns (for the log topic: ``seq, ingest_ts``).
def decode_sql(source: str, carried: str) -> str:
    return r"""
SELECT @C@, raw,
       CASE WHEN raw IS NULL OR regexp_matches(raw, '^\s*$') THEN 'blank'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
            WHEN action IS NULL OR time_type IS NULL OR time_type = 'NULL'
                 OR user_id IS NULL OR request_id IS NULL THEN 'missing_field'
            WHEN ts IS NULL THEN 'bad_time' END AS reason,
       ts, action, f.flow, f.step, log_level, server_name, user_id, request_id, status, data
FROM (
    SELECT @C@, raw, j,
           CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS action,
           json_type(j, '$.commonData.time') AS time_type,
           CASE WHEN json_type(j, '$.commonData.time') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(j, '$.commonData.time'),
                     '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                THEN try_cast(json_extract_string(j, '$.commonData.time') AS TIMESTAMPTZ) END AS ts,
           coalesce(
               CASE WHEN json_type(j, '$.commonData.userId') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract(j, '$.commonData.userId')::VARCHAR AS BIGINT) END,
               CASE WHEN json_type(j, '$.commonData.userId.userId') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract(j, '$.commonData.userId.userId')::VARCHAR AS BIGINT) END
           ) AS user_id,
           coalesce(
               CASE WHEN json_type(j, '$.commonData.requestId') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract(j, '$.commonData.requestId')::VARCHAR AS BIGINT) END,
               CASE WHEN json_type(j, '$.commonData.requestId.requestId') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract(j, '$.commonData.requestId.requestId')::VARCHAR AS BIGINT) END
           ) AS request_id,
           CASE WHEN json_type(j, '$.commonData.logLevel') = 'VARCHAR'
                THEN json_extract_string(j, '$.commonData.logLevel') END AS log_level,
           CASE WHEN json_type(j, '$.commonData.serverName') = 'VARCHAR'
                THEN json_extract_string(j, '$.commonData.serverName') END AS server_name,
           CASE WHEN json_type(j, '$.data.status') = 'VARCHAR'
                THEN json_extract_string(j, '$.data.status') END AS status,
           json_extract(j, '$.data')::VARCHAR AS data
    FROM (
        SELECT @C@, raw, CASE WHEN json_valid(raw) THEN raw END AS j FROM (@S@)
    )
) d
LEFT JOIN (VALUES
    ('LoginReq', 'login', 0), ('LoginDbReq', 'login', 1), ('LoginRep', 'login', 2),
    ('LogoutReq', 'logout', 0), ('LogoutDbReq', 'logout', 1), ('LogoutRep', 'logout', 2),
    ('CatalogProductReq', 'product', 0), ('CatalogProductDbReq', 'product', 1),
    ('CatalogProductDbRep', 'product', 2), ('CatalogLinkedProductsDbReq', 'product', 3),
    ('CatalogLinkedProductsDbRep', 'product', 4),
    ('CatalogReq', 'catalog', 0), ('CatalogDbReq', 'catalog', 1), ('CatalogDbRep', 'catalog', 2),
    ('CardActionReq', 'cart_action', 0), ('CardActionRedisReq', 'cart_action', 1),
    ('CardActionRedisRep', 'cart_action', 2),
    ('CardListReq', 'cart_list', 0), ('CardListRedisReq', 'cart_list', 1), ('CardListRedisRep', 'cart_list', 2),
    ('OrderActionReq', 'order', 0), ('OrderActionDbReq', 'order', 1), ('OrderActionDbRep', 'order', 2),
    ('PaymentReq', 'payment', 0), ('PaymentCredentialsReq', 'payment', 1), ('PaymentCredentialsRep', 'payment', 2)
) f(f_action, flow, step) ON f.f_action = d.action
""".replace("@C@", carried).replace("@S@", source)


DECODED_MESSAGES_SQL = decode_sql(
    "SELECT topic_offset AS seq, ingest_ts, value AS raw FROM log_messages", "seq, ingest_ts"
)

# The canonical log as a reference CTE body: ``WITH log AS (LOG_SQL) ...``.
LOG_SQL = (
    "SELECT seq, ts, action, flow, step::INTEGER AS step, log_level, server_name, user_id, request_id, "
    f"status, data FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL"
)

PARSE_LOGS_SQL = LOG_SQL

DEAD_LETTERS_SQL = f"SELECT seq, raw, reason FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL"


def over_log(body: str) -> str:
    """Reference SQL ``body`` run against the canonical log CTE ``log``."""
    return f"WITH RECURSIVE log AS ({LOG_SQL})\n{body}"


def parse_service(messages: DataFrame, name: str) -> DataFrame:
    """Rows of ``parse_logs`` whose ``server_name`` is ``name``, parsing only messages that
    mention the name as a JSON string (or hold escapes)."""
    return parse_logs(mentioning(messages, [name])).where(F.col("server_name") == name)
