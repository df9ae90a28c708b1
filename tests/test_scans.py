"""The bucketed per-key scans agree with a plain per-key fold, also for one very busy key."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.functions.scan import ordered_position, previous_rows, prior_nonnull


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k long, ts timestamp, seq long, v long")


def _expected(rows):
    by_key = {}
    for k, ts, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append((seq, v))
    prior, prev1, prev2 = {}, {}, {}
    for items in by_key.values():
        last = None
        for i, (seq, v) in enumerate(items):
            prior[seq] = last
            prev1[seq] = items[i - 1][1] if i >= 1 else None
            prev2[seq] = items[i - 2][1] if i >= 2 else None
            if v is not None:
                last = v
    return prior, prev1, prev2


rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 400), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_scans_match_a_fold(spark, raw):
    base = dt.datetime(2026, 3, 2)
    rows = [(k, base + dt.timedelta(seconds=s), i, v) for i, (k, s, v) in enumerate(raw)]
    prior, prev1, prev2 = _expected(rows)
    df = _frame(spark, rows)
    got = {r.seq: r.p for r in prior_nonnull(df, ["k"], ["ts", "seq"], "v", "p", bucket_seconds=60).collect()}
    assert got == prior
    full = [(k, ts, seq, v if v is not None else -1) for k, ts, seq, v in rows]
    _, prev1, prev2 = _expected(full)
    lagged = previous_rows(_frame(spark, full), ["k"], ["ts", "seq"], "v", depth=2, bucket_seconds=60).collect()
    assert {r.seq: r.prev1 for r in lagged} == prev1
    assert {r.seq: r.prev2 for r in lagged} == prev2


def test_busy_key_spread_over_buckets(spark):
    base = dt.datetime(2026, 3, 2)
    random.seed(7)
    rows = [(1, base + dt.timedelta(seconds=random.randint(0, 3600)), i, random.choice([None, 1, 2])) for i in range(3000)]
    rows += [(2, base, 10_000, 5)]
    prior, _, _ = _expected(rows)
    got = {r.seq: r.p for r in prior_nonnull(_frame(spark, rows), ["k"], ["ts", "seq"], "v", "p", bucket_seconds=60).collect()}
    assert got == prior
    positions = ordered_position(_frame(spark, rows).where("k = 1"), ["ts", "seq"], bucket_seconds=60).collect()
    order = [r.seq for r in sorted(positions, key=lambda r: r.position)]
    assert order == [seq for _, _, seq, _ in sorted((r for r in rows if r[0] == 1), key=lambda r: (r[1], r[2]))]
    assert sorted(r.position for r in positions) == list(range(1, 3001))
