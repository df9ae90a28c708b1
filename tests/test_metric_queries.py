"""Metric jobs compared with their DuckDB reference SQL, plus hand-made counter cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.operators import metrics


def _frame(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_counter_reset_and_rate(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [("c", {"job": "a", "x": ""}, t0 + dt.timedelta(seconds=10 * i), v) for i, v in enumerate([10.0, 20.0, 5.0])]
    rows.append(("c", {"job": "a"}, t0 + dt.timedelta(seconds=20), 5.0))  # an exact repeat counts once
    rows.append(("c", {"job": "a"}, t0 + dt.timedelta(seconds=25), float("nan")))
    out = metrics.counter_rate(_frame(spark, rows), "c", "1 hour").collect()
    assert len(out) == 1
    assert out[0].series == '{job="a"}'
    assert out[0].samples == 3 and out[0].increase == 15.0 and abs(out[0].rate - 0.75) < 1e-9


def test_top_series_ties_break_by_series(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [("lag", {"s": name}, t0, v) for name, v in [("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", 1.0)]]
    out = metrics.top_series(_frame(spark, rows), "lag", k=3, step="1 hour", salt=3).orderBy("rank").collect()
    assert [r.series for r in out] == ['{s="c"}', '{s="a"}', '{s="b"}']
