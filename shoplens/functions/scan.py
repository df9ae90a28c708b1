"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(user)`` sends all rows of a user to one task, so one very active
user (a monitoring bot, say) would serialize the whole job. These helpers cut each key's
timeline into short time buckets, scan every (key, bucket) in parallel, and then carry the
last values of earlier buckets forward through a small per-bucket summary: a two-level
prefix scan. The summary has at most one row per key and bucket, so its per-key window is
bounded by the number of buckets in the time span, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long bucket holding ``ts``, counted from the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def prior_nonnull(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    ts: str = "ts",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same key strictly before
    each row by ``order`` (which must begin with the timestamp column ``ts``)."""
    key = list(key)
    order = list(order)
    b = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    w_in = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.last(value, ignorenulls=True).over(w_in))
    summary = b.groupBy(*key, "_bucket").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
        .alias("_last")
    )
    w_b = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*key, "_bucket", F.last(F.col("_last._v"), ignorenulls=True).over(w_b).alias("_carry"))
    return (
        local.join(carry, [*key, "_bucket"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry", "_bucket")
    )


def previous_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    ts: str = "ts",
    depth: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev1`` (and ``prev2`` when ``depth`` is 2): ``value`` of the row one (two) places
    earlier within the key by ``order``. ``value`` must be non-null on every row; wrap
    nullable fields in a struct."""
    key = list(key)
    order = list(order)
    b = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    w_in = Window.partitionBy(*key, "_bucket").orderBy(*order)
    local = b.withColumn("_l1", F.lag(value, 1).over(w_in))
    if depth > 1:
        local = local.withColumn("_l2", F.lag(value, 2).over(w_in))
    summary = local.groupBy(*key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"), F.col("_l1").alias("_p"))).alias("_s")
    )
    w_b = Window.partitionBy(*key).orderBy("_bucket")
    carry = summary.select(
        *key,
        "_bucket",
        F.lag(F.col("_s._v"), 1).over(w_b).alias("_v1"),
        F.coalesce(F.lag(F.col("_s._p"), 1).over(w_b), F.lag(F.col("_s._v"), 2).over(w_b)).alias("_v2"),
    )
    joined = local.join(carry, [*key, "_bucket"], "left").withColumn(
        "prev1", F.coalesce(F.col("_l1"), F.col("_v1"))
    )
    if depth > 1:
        joined = joined.withColumn(
            "prev2",
            F.when(F.col("_l2").isNotNull(), F.col("_l2"))
            .when(F.col("_l1").isNotNull(), F.col("_v1"))
            .otherwise(F.col("_v2")),
        ).drop("_l2")
    return joined.drop("_l1", "_v1", "_v2", "_bucket")


def ordered_position(
    df: DataFrame,
    order: Sequence[str],
    out: str = "position",
    ts: str = "ts",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over the whole DataFrame.

    A global ``row_number`` would pull every row into one task. Instead rows are numbered
    within time buckets in parallel, and each bucket is offset by the row count of all
    earlier buckets, taken from a small per-bucket count table.
    """
    order = list(order)
    b = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    local = b.withColumn("_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        local.join(offsets, "_bucket", "left")
        .withColumn(out, (F.col("_n") + F.col("_off")).cast("long"))
        .drop("_bucket", "_n", "_off")
    )


def running_total(df: DataFrame, ts: str, value: str, out: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to each row by ``ts``, which is unique.

    Summed within time buckets in parallel; a small table of bucket sums carries the rest.
    """
    b = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    local = b.withColumn("_sum", F.sum(value).over(Window.partitionBy("_bucket").orderBy(ts)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = b.groupBy("_bucket").agg(F.sum(value).alias("_all")).select(
        "_bucket", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    return local.join(carry, "_bucket").withColumn(out, F.col("_sum") + F.col("_before")).drop("_bucket", "_sum", "_before")
