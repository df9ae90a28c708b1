"""Strict JSON and times, the log archive, and stream alerts whatever the batching, on made-up records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shoplens.operators.parse import dead_letters, parse_logs
from tests.logrows import messages, record


@pytest.mark.parametrize("text", ['%s] {"x":1}', "%s junk", "%s%s", "%s,%s", "[%s]", "%s]"])
def test_text_around_an_object_is_malformed(spark, text):
    value = text.replace("%s", record("LoginReq", 1, 1, 0))
    frame = messages(spark, [value])
    assert parse_logs(frame).count() == 0
    assert [r.reason for r in dead_letters(frame).collect()] == ["malformed"]


@pytest.mark.parametrize("time, second", [
    ("2026-03-02T10:00:05.123456789012Z", "10:00:05"), ("2026-03-02T13:00:05+0300", "10:00:05"),
    ("2026-03-02T10:00Z", "10:00:00"), ("2026-03-02T13:00+03", "10:00:00"), ("2026-03-02T10:00:05", None),
])
def test_iso_instants(spark, time, second):
    frame = messages(spark, [record("LoginReq", 1, 1, 0, time_text=time)])
    found = [r[0] for r in parse_logs(frame).select(F.date_format("ts", "HH:mm:ss")).collect()]
    assert found == ([second] if second else [])
    assert dead_letters(frame).count() == (0 if second else 1)
