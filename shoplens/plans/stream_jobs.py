"""Long-running jobs: the log router and the result-table ingest, as Structured Streaming
queries with checkpoints and exactly-once file output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.scan import running_total
from shoplens.operators import topics, traces
from shoplens.operators.parse import LOG_COLUMNS, accepted, decode_messages, mentioning, parse_actions, parse_logs, rejected
from shoplens.session import run_folder
from shoplens.sinks import messages as sink_messages
from shoplens.sinks import tables as sink_tables
from shoplens.sources.tables import stream_table_messages, table_path
from shoplens.streaming import jobs
from shoplens.streaming.runner import read_latest

LIVE_TABLES = {
    "user_trace": traces.user_trace,
    "request_trace": traces.request_trace,
    "online_user": traces.online_user,
    "failed_login": traces.failed_login,
}
ROUTE_COLUMNS = ["target", "user_id", "request_id", "time", "log", "spent"]


def _publish(df: DataFrame, servers: str | None, topic: str) -> None:
    if servers:
        sink_messages.write_topic(sink_messages.row_messages(df), servers, topic)


def route_batches(out_root: str, servers: str | None = None):
    """``foreachBatch`` function of the router: dead letters and
    the four stateless live tables, each batch into its own folder (idempotent on retry)."""

    def route(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        try:
            rejected(decoded).write.mode("overwrite").parquet(os.path.join(out_root, "dead_letters", f"batch={batch_id}"))
            log = accepted(decoded).select(*LOG_COLUMNS)
            for name, build in LIVE_TABLES.items():
                rows = build(log)
                sink_tables.write_table(rows, os.path.join(out_root, name, f"batch={batch_id}"), mode="overwrite")
                _publish(rows, servers, name)
        finally:
            decoded.unpersist()

    return route


def run_router(spark: SparkSession, messages: DataFrame, out_root: str, checkpoint_root: str,
               servers: str | None = None, delay: str = "6 hours") -> None:
    """Route a stream of log messages into the five live tables until the input is drained.

    Two queries share the source: a stateless fan-out and the spend-time match, which keeps
    each user's latest login in state across batches and restarts.
    """
    decoded = decode_messages(messages)
    fan_out = (
        decoded.writeStream.option("checkpointLocation", os.path.join(checkpoint_root, "fan_out"))
        .foreachBatch(route_batches(out_root, servers)).trigger(availableNow=True).start()
    )
    spend = jobs.stream_sessions(accepted(decoded), delay, kinds=("spend",)).select("user_id", "time", "spent")

    def write_spend(batch: DataFrame, batch_id: int) -> None:
        sink_tables.write_table(batch, os.path.join(out_root, "users_spend_time_online", f"batch={batch_id}"),
                                mode="overwrite")
        _publish(batch, servers, "users_spend_time_online")

    spend_q = (
        spend.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint_root, "spend"))
        .foreachBatch(write_spend).trigger(availableNow=True).start()
    )
    for q in (fan_out, spend_q):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_routed(spark: SparkSession, out_root: str) -> DataFrame:
    """The five routed tables as one DataFrame tagged with ``target``."""
    parts = []
    for name in [*LIVE_TABLES, "users_spend_time_online"]:
        path = os.path.join(out_root, name)
        t = sink_tables.read_written(spark, path)
        if t is None:
            continue
        parts.append(t.select(
            F.lit(name).alias("target"),
            *[(F.col(c) if c in t.columns else F.lit(None)).cast(dt).alias(c) for c, dt in (
                ("user_id", "long"), ("request_id", "long"), ("time", "timestamp"), ("log", "string"),
                ("spent", "long"))],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_batches(out_root: str):
    """``foreachBatch`` function of the ingest: each topic's rows to its table, bad messages
    to the quarantine, each batch into its own folder."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        try:
            topics.table_dead_letters(decoded).write.mode("overwrite").parquet(
                os.path.join(out_root, "quarantine", f"batch={batch_id}")
            )
            rows = topics.table_rows(decoded)
            for name in topics.TOPIC_FIELDS:
                sink_tables.write_table(rows.where(F.col("topic") == name),
                                        os.path.join(out_root, name, f"batch={batch_id}"), mode="overwrite")
        finally:
            decoded.unpersist()

    return ingest


def run_ingest(spark: SparkSession, table_messages: DataFrame, out_root: str, checkpoint: str) -> None:
    """Decode a stream of result-table messages into per-topic tables until it is drained."""
    q = (
        topics.decode_table_messages(table_messages).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batches(out_root)).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    parts = []
    for name in topics.TOPIC_FIELDS:
        path = os.path.join(out_root, name)
        t = sink_tables.read_written(spark, path)
        if t is not None:
            parts.append(t.select(*topics.TABLE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_table_topics(spark: SparkSession, base: str) -> DataFrame:
    """Stream ``table_messages`` into stored tables, then return the stored rows."""
    root = run_folder(spark, "ingest")
    run_ingest(spark, stream_table_messages(spark, table_path(base, "table_messages")),
               os.path.join(root, "tables"), os.path.join(root, "checkpoint"))
    return read_ingested(spark, os.path.join(root, "tables"))


def online_count_batches(out_root: str):
    """``foreachBatch`` function turning online changes into a running count: ``second, online_users``.

    A batch holds the changes between two watermarks, so all of them lie after those of earlier batches. It
    starts from the net change of every earlier batch and stores its own changes beside its rows; a batch that
    is run again after a failure does the same again.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = os.path.join(out_root, "changes")
        # Stored before anything reads them: each read of the batch itself would run its stateful steps again.
        stored = os.path.join(totals, f"batch={batch_id}")
        batch.groupBy(F.date_trunc("second", "ts").alias("second")).agg(F.sum("delta").alias("change")).write.mode("overwrite").parquet(stored)
        changes = spark.read.schema("second timestamp, change long").parquet(stored)
        before = spark.read.parquet(totals).where(F.col("batch") < batch_id).agg(F.coalesce(F.sum("change"), F.lit(0))).first()[0]
        running_total(changes, "second", "change", "online_users").select(
            "second", (F.col("online_users") + before).cast("long").alias("online_users")
        ).write.mode("overwrite").parquet(os.path.join(out_root, "seconds", f"batch={batch_id}"))

    return count


def run_online_count(messages: DataFrame, out_root: str, checkpoint: str, delay: str = "6 hours") -> None:
    """Keep the number of users online from a stream of log messages until it is drained.

    One row per second in which some user's state changes, final once the watermark has passed it; a second
    that the watermark cuts in two is written twice, and the later row counts (see ``read_online_count``).
    """
    deltas = jobs.stream_login_state(parse_logs(mentioning(messages, ["Login"])), delay)
    query = (
        deltas.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(online_count_batches(out_root)).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_online_count(spark: SparkSession, out_root: str) -> DataFrame:
    """``second, online_users``: the last count written for each second."""
    return read_latest(spark, os.path.join(out_root, "seconds"), ["second"])


FEED_COLUMNS = ["kind", "key", "value"]
FEED_KINDS = ["failed_login_burst", "online_delta", "request_trace", "session", "user_counters", "user_trace"]


def _keyed(df: DataFrame, kind: str, key: str) -> DataFrame:
    """Rows as feed messages: ``kind``, ``key`` (decimal text), ``value`` (JSON of the rest)."""
    rest = [c for c in df.columns if c != key]
    return df.select(
        F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in rest])).alias("value"),
    )


def _start(stream: DataFrame, mode: str, sink: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    return (
        stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )


def run_stream_processor(spark: SparkSession, messages: DataFrame, out_root: str, checkpoint_root: str,
                         burst_size: str = "30 seconds", burst_slide: str = "1 second", more_than: int = 3,
                         delay: str = "6 hours") -> None:
    """The stream job: online-state deltas, failed-login bursts, sessions, per-user view and
    cart counters and request/user traces, each written as keyed messages to one feed."""
    from shoplens.operators import logins
    from shoplens.streaming import windows

    decoded = decode_messages(messages)
    log = accepted(decoded)
    ok = decoded.where(F.col("reason").isNull())
    # Feeds of few actions parse only the messages that mention them.
    login = parse_logs(mentioning(messages, ["Login"]))
    visits = parse_actions(messages, ["LoginReq", "LoginRep", "LogoutReq"])
    counted = parse_actions(messages, ["CatalogReq", "CardActionReq"])
    feeds = {
        "online_delta": ("append", _keyed(jobs.stream_login_state(login, delay), "online_delta", "user_id")),
        "failed_login_burst": ("append", _keyed(
            logins.failed_login_bursts(log.withWatermark("ts", delay), burst_size, burst_slide, more_than),
            "failed_login_burst", "user_id")),
        "session": ("append", _keyed(jobs.stream_sessions(visits, delay), "session", "user_id")),
        "user_counters": ("update", _keyed(windows.stream_user_counters(counted), "user_counters", "user_id")),
        "request_trace": ("append", _keyed(traces.trace_requests(ok), "request_trace", "request_id")),
        "user_trace": ("append", _keyed(traces.trace_users(ok), "user_trace", "user_id")),
    }
    started = [
        _start(stream, mode, os.path.join(out_root, kind), os.path.join(checkpoint_root, kind))
        for kind, (mode, stream) in feeds.items()
    ]
    for q in started:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_feed(spark: SparkSession, out_root: str) -> DataFrame:
    """The feed: every appended message, and the last state of each updated counter."""
    from pyspark.sql import Window

    parts = []
    for kind in FEED_KINDS:
        t = sink_tables.read_written(spark, os.path.join(out_root, kind))
        if t is None:
            continue
        if kind == "user_counters":
            w = Window.partitionBy("key").orderBy(F.col("batch").desc())
            t = t.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
        parts.append(t.select(*FEED_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
