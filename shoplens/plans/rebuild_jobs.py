"""Rebuilding the live tables from archived log files, such as after an outage of the router."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import logins, traces
from shoplens.plans.stream_jobs import LIVE_TABLES, read_routed
from shoplens.session import run_folder
from shoplens.sinks import tables as sink_tables
from shoplens.sources.files import PARSE_LOG_FILES_SQL, read_split_log_files

LOOKUP = {"user_trace": ["user_id"], "request_trace": ["request_id"]}


def rebuild_tables(spark: SparkSession, log_folder: str, out_root: str | None = None) -> DataFrame:
    """Write the five live tables and ``dead_letters`` below ``out_root`` and return the tables' rows.

    All files of ``log_folder`` are one log, ordered by time, then path and line: a session may begin in
    one file and end in another, and the order in which files are read doesn't matter. Rows are tagged with
    their table in ``target``. By default the tables go to a new folder below ``spark.checkpoint.dir``.
    """
    out_root = out_root or run_folder(spark, "rebuilt_tables")
    records = read_split_log_files(spark, log_folder)
    records.where("reason IS NOT NULL").select("path", "line_no", "reason").write.parquet(os.path.join(out_root, "dead_letters"))
    log = records.where("reason IS NULL").withColumn("seq", F.struct("path", "line_no"))
    tables = {name: build(log) for name, build in LIVE_TABLES.items()}
    tables["users_spend_time_online"] = logins.users_spend_time_online(log)
    for name, rows in tables.items():
        sink_tables.write_table(rows, os.path.join(out_root, name), lookup=LOOKUP.get(name, ["user_id"]))
    return read_routed(spark, out_root)


# Reference SQL (DuckDB) over a view ``log_files``.
REBUILT_TABLES_SQL = f"""
WITH log AS (SELECT *, {{'path': path, 'line_no': line_no}} AS seq FROM ({PARSE_LOG_FILES_SQL}))
SELECT 'user_trace' AS target, user_id, NULL::BIGINT AS request_id, time, log, NULL::BIGINT AS spent FROM ({traces.USER_TRACE_SQL})
UNION ALL SELECT 'request_trace', NULL, request_id, time, log, NULL FROM ({traces.REQUEST_TRACE_SQL})
UNION ALL SELECT 'online_user', user_id, NULL, time, NULL, NULL FROM ({traces.ONLINE_USER_SQL})
UNION ALL SELECT 'failed_login', user_id, NULL, time, NULL, NULL FROM ({traces.FAILED_LOGIN_SQL})
UNION ALL SELECT 'users_spend_time_online', user_id, NULL, time, NULL, spent FROM ({logins.USERS_SPEND_TIME_ONLINE_SQL})
"""
