"""Decoding the five result-table topics back into typed rows.

Each topic has a fixed message shape; ids are JSON integers, bare or wrapped
(``{"userId": n}``), ``time`` is ``YYYY-MM-DDTHH:MM:SS`` UTC with an optional fraction and
``Z``. Messages that do not decode are quarantined with a reason, first that applies:
``blank``, ``malformed``, ``unknown_topic``, ``missing_field``, ``wrong_type``, ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json_fields as J
from shoplens.functions.times import to_second, utc_date

# Topic -> required fields of its message.
TOPIC_FIELDS = {
    "request_trace": ("request_id", "time", "log"),
    "user_trace": ("user_id", "time", "log"),
    "online_user": ("user_id", "time"),
    "failed_login": ("user_id", "time"),
    "users_spend_time_online": ("user_id", "time", "spent"),
}
ID_WRAPPERS = {"user_id": "userId", "request_id": "requestId"}
TABLE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
TABLE_COLUMNS = ["topic", "topic_partition", "topic_offset", "user_id", "request_id", "time", "log", "spent"]


def _needs(field: str) -> Column:
    return F.col("topic").isin(*[t for t, fs in TOPIC_FIELDS.items() if field in fs])


def decode_table_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed columns and quarantine ``reason`` (null when decoded)."""
    keep = ["topic", "topic_partition", "topic_offset"]
    parsed = messages.select(*keep, F.col("value").alias("_text"), J.parse_object(F.col("value")).alias("_v"))
    v = F.col("_v")
    nodes = parsed.select(
        *keep, "_text", v.isNull().alias("_invalid"),
        *[J.node(v, f"$.{f}").alias(f"_n_{f}") for f in ("user_id", "request_id", "time", "log", "spent")],
    )

    def present(f: str) -> Column:
        n = F.col(f"_n_{f}")
        return n.isNotNull() & ~F.is_variant_null(n)

    def typed(f: str, kind: str, spark_type: str) -> Column:
        n = F.col(f"_n_{f}")
        return F.when(J.json_type(n) == kind, F.try_variant_get(n, "$", spark_type))

    def ident(f: str) -> Column:
        n = F.col(f"_n_{f}")
        wrapped = J.node(n, f"$.{ID_WRAPPERS[f]}")
        return F.coalesce(typed(f, "BIGINT", "bigint"),
                          F.when(J.json_type(wrapped) == "BIGINT", F.try_variant_get(wrapped, "$", "bigint")))

    time_text = typed("time", "STRING", "string")
    values = nodes.select(
        *keep, "_text", "_invalid",
        *[present(f).alias(f"_has_{f}") for f in ("user_id", "request_id", "time", "log", "spent")],
        ident("user_id").alias("user_id"), ident("request_id").alias("request_id"),
        time_text.alias("_time_text"),
        typed("log", "STRING", "string").alias("log"),
        typed("spent", "BIGINT", "bigint").alias("spent"),
    )
    missing = F.lit(False)
    wrong = F.lit(False)
    for f in ("user_id", "request_id", "time", "log", "spent"):
        missing = missing | (_needs(f) & ~F.col(f"_has_{f}"))
    for f in ("user_id", "request_id", "log", "spent"):
        wrong = wrong | (_needs(f) & F.col(f"_has_{f}") & F.col(f).isNull())
    wrong = wrong | (F.col("_has_time") & F.col("_time_text").isNull())
    utc_text = F.concat(F.regexp_replace(F.col("_time_text"), "Z$", ""), F.lit("Z"))
    ts = F.when(F.col("_time_text").rlike(TABLE_TIME), utc_text.try_cast("timestamp"))
    text = F.col("_text")
    reason = (
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("_invalid"), F.lit("malformed"))
        .when(~F.col("topic").isin(*TOPIC_FIELDS), F.lit("unknown_topic"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    decoded = values.select(
        *keep, "_text", reason.alias("reason"),
        F.when(_needs("user_id"), F.col("user_id")).alias("user_id"),
        F.when(_needs("request_id"), F.col("request_id")).alias("request_id"),
        to_second(ts).alias("time"),
        F.when(_needs("log"), F.col("log")).alias("log"),
        F.when(_needs("spent"), F.col("spent")).alias("spent"),
    )
    barrier = decoded.select(*keep, "_text", F.inline(F.array(F.struct(
        "reason", "user_id", "request_id", "time", "log", "spent"))))
    return barrier.withColumnRenamed("_text", "value")


def table_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages as typed rows of their tables."""
    return decoded.where(F.col("reason").isNull()).select(*TABLE_COLUMNS)


def table_dead_letters(decoded: DataFrame) -> DataFrame:
    """Undecodable messages: ``topic, topic_partition, topic_offset, value, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "topic_partition", "topic_offset", "value", "reason"
    )


def daily_site_report(rows: DataFrame) -> DataFrame:
    """Usage of the shop per UTC day from the rows of the five result tables.

    Redelivered messages count once. Negative session times are faults and left out; a day without
    sessions has no average.
    """
    tables = rows.select("topic", "user_id", "request_id", "time", "log", "spent").distinct()

    def of(topic: str) -> Column:
        return F.col("topic") == topic

    session = of("users_spend_time_online") & (F.col("spent") >= 0)
    days = tables.groupBy(utc_date("time").alias("day")).agg(
        F.count_distinct(F.when(of("user_trace"), F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(of("request_trace"), F.col("request_id"))).alias("requests"),
        F.count_if(of("online_user")).cast("long").alias("logins"),
        F.count_if(of("failed_login")).cast("long").alias("failed_logins"),
        F.count_if(session).cast("long").alias("sessions"),
        F.coalesce(F.sum(F.when(session, F.col("spent"))), F.lit(0)).cast("long").alias("total_spent"),
    )
    return days.withColumn("avg_spent", F.try_divide("total_spent", "sessions"))


# Reference SQL (DuckDB) over a view ``table_messages``.
def _id_sql(field: str, wrapper: str) -> str:
    return (
        f"coalesce(CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract(j, '$.{field}')::VARCHAR AS BIGINT) END, "
        f"CASE WHEN json_type(j, '$.{field}.{wrapper}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract(j, '$.{field}.{wrapper}')::VARCHAR AS BIGINT) END)"
    )


def _present_sql(field: str) -> str:
    return f"coalesce(json_type(j, '$.{field}') <> 'NULL', false)"


INGEST_TABLE_TOPICS_SQL = f"""
SELECT topic, topic_partition, topic_offset,
       CASE WHEN nu THEN user_id END AS user_id, CASE WHEN nr THEN request_id END AS request_id,
       date_trunc('second', t) AS time, CASE WHEN nl THEN log END AS log, CASE WHEN ns THEN spent END AS spent
FROM (
    SELECT *,
           CASE WHEN value IS NULL OR regexp_matches(value, '^\\s*$') THEN 'blank'
                WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                WHEN topic NOT IN ('request_trace', 'user_trace', 'online_user', 'failed_login',
                                   'users_spend_time_online') THEN 'unknown_topic'
                WHEN (nu AND NOT pu) OR (nr AND NOT pr) OR NOT pt OR (nl AND NOT pl) OR (ns AND NOT ps)
                    THEN 'missing_field'
                WHEN (nu AND user_id IS NULL) OR (nr AND request_id IS NULL) OR (nl AND log IS NULL)
                     OR (ns AND spent IS NULL) OR time_text IS NULL THEN 'wrong_type'
                WHEN t IS NULL THEN 'bad_time'
           END AS reason
    FROM (
        SELECT *,
               topic IN ('user_trace', 'online_user', 'failed_login', 'users_spend_time_online') AS nu,
               topic = 'request_trace' AS nr,
               topic IN ('request_trace', 'user_trace') AS nl,
               topic = 'users_spend_time_online' AS ns,
               {_present_sql("user_id")} AS pu, {_present_sql("request_id")} AS pr, {_present_sql("time")} AS pt,
               {_present_sql("log")} AS pl, {_present_sql("spent")} AS ps,
               {_id_sql("user_id", "userId")} AS user_id, {_id_sql("request_id", "requestId")} AS request_id,
               CASE WHEN json_type(j, '$.log') = 'VARCHAR' THEN json_extract_string(j, '$.log') END AS log,
               CASE WHEN json_type(j, '$.spent') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract(j, '$.spent')::VARCHAR AS BIGINT) END AS spent,
               CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time_text,
               CASE WHEN regexp_full_match(json_extract_string(j, '$.time'),
                                           '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?')
                    THEN try_cast(regexp_replace(json_extract_string(j, '$.time'), 'Z$', '') AS TIMESTAMP) END AS t
        FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM table_messages)
    )
) WHERE reason IS NULL
"""

DAILY_SITE_REPORT_SQL = f"""
SELECT time::DATE AS day,
       count(DISTINCT user_id) FILTER (WHERE topic = 'user_trace') AS users,
       count(DISTINCT request_id) FILTER (WHERE topic = 'request_trace') AS requests,
       count(*) FILTER (WHERE topic = 'online_user') AS logins,
       count(*) FILTER (WHERE topic = 'failed_login') AS failed_logins,
       count(*) FILTER (WHERE topic = 'users_spend_time_online' AND spent >= 0) AS sessions,
       coalesce(sum(spent) FILTER (WHERE topic = 'users_spend_time_online' AND spent >= 0), 0)::BIGINT AS total_spent,
       avg(spent) FILTER (WHERE topic = 'users_spend_time_online' AND spent >= 0) AS avg_spent
FROM (SELECT DISTINCT topic, user_id, request_id, time, log, spent FROM ({INGEST_TABLE_TOPICS_SQL}))
GROUP BY 1
"""
