"""Stream equals batch on made-up records split over micro-batches, with a late record and a
restart from the checkpoint halfway; a closing record far in the future moves the watermark."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shoplens.operators import logins
from shoplens.operators.parse import dated_since, parse_logs
from shoplens.plans.stream_jobs import online_count_batches, read_online_count, run_online_count
from shoplens.sources.tables import stream_log_messages
from tests.logrows import login, logout, messages, record

HOUR = 3600.0


def _batches():
    first = login(1, 1, 0) + login(2, 1, 10) + [record("CatalogReq", 1, 2, 20, server="Catalog")]
    second = logout(1, 3, 2 * HOUR) + login(1, 4, 2 * HOUR + 5, ok=False)
    # user 2 logs out; its login reply of request 6 arrives late (event time 1 h, after 2 h records)
    third = logout(2, 5, 3 * HOUR) + login(2, 6, 1 * HOUR) + [record("CatalogReq", 2, 7, 3 * HOUR, server="Catalog")]
    closing = [record("LoginReq", -1, -1, 0, time_text="2100-01-01T00:00:00Z"),
               record("CatalogReq", -1, -1, 0, server="Catalog", time_text="2100-01-01T00:00:00Z")]
    return [first, second, third, closing]


def _stage(spark, folder, batches, start_offset=0):
    offset = start_offset
    for i, values in batches:
        df = messages(spark, values).withColumn("topic_offset", F.col("topic_offset") + offset)
        df.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
        offset += 10 * len(values) + 10
    return offset


def test_online_count_across_restart(spark, tmp_path):
    source, out = os.path.join(str(tmp_path / "input"), "part-*", "*.parquet"), str(tmp_path / "out")
    batches = list(enumerate(_batches()))
    offset = _stage(spark, str(tmp_path / "input"), batches[:2])
    run_online_count(stream_log_messages(spark, source, max_files=1), out, str(tmp_path / "checkpoint"))
    _stage(spark, str(tmp_path / "input"), batches[2:], offset)
    run_online_count(stream_log_messages(spark, source, max_files=1), out, str(tmp_path / "checkpoint"))
    counts = {(r.second.hour, r.second.second): r.online_users for r in read_online_count(spark, out).collect()}
    # Users 1 and 2 log in, 2 anew after an hour, then both log out. Each new login first ends the one before.
    assert counts == {(10, 0): 1, (10, 10): 2, (11, 0): 2, (12, 0): 1, (13, 0): 0}
    everything = parse_logs(spark.read.parquet(source)).where(F.col("user_id") != -1)
    assert logins.count_online_users(everything).first().online_users == 0


def test_online_count_computes_a_batch_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(delta):
        computed.add(1)
        return delta

    changes = spark.createDataFrame([(10, 1), (10, 1), (12, -1)], "s long, d int").select(
        F.timestamp_seconds("s").alias("ts"), counted.asNondeterministic()("d").alias("delta"))
    online_count_batches(str(tmp_path))(changes, 0)
    assert sorted(r.online_users for r in read_online_count(spark, str(tmp_path)).collect()) == [1, 2]
    assert computed.value == 3


class _Stored:
    """Stands in for a key's stored value and counts how often it is used."""

    value, calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_only_messages_dated_since_a_time_are_parsed(spark):
    times = ["2026-03-01T23:59:59Z", "2026-03-03T10:00:00Z", "2026-03-02T20:00:00-11:00", "2026-03-0\\u0034T00:00:00Z"]
    values = [record("LoginReq", 1, n, 0, time_text=text).replace("\\\\u", "\\u") for n, text in enumerate(times)]
    recent = dated_since(messages(spark, [*values, None, "2027"]), F.lit("2026-03-03 05:00:00").cast("timestamp"))
    assert sorted(r.request_id for r in parse_logs(recent).collect()) == [1, 2, 3] and recent.count() == 3
