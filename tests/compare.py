"""Compare a Spark DataFrame with a DuckDB reference query as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("log_messages", "log_files", "table_messages", "metric_samples", "consumer_metrics")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _cell(v, json_text: bool):
    if v is None:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
        if v is None:
            return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).value // 1000 if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").value // 1000
    if isinstance(v, dt.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, False) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x, False)) for k, x in v.items()))
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return v


def rows(pdf: pd.DataFrame, json_columns=()) -> Counter:
    out = Counter()
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_cell(None if (not isinstance(v, (list, tuple, np.ndarray, dict)) and pd.isna(v)) else v,
                        c in json_columns) for c, v in zip(cols, rec))] += 1
    return out


def assert_same(spark_df, con, sql: str, json_columns=("data",), columns=None):
    """Assert the Spark result equals the DuckDB result (same columns, same rows with counts)."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.sql(sql).df()
    if columns is not None:
        got_pdf, want_pdf = got_pdf[columns], want_pdf[columns]
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got, want = rows(got_pdf, json_columns), rows(want_pdf, json_columns)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
    return sum(got.values())
