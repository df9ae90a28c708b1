"""Computations of the service dashboards over scraped metric samples.

Input: ``metric, labels, ts, value``. NaN marks a stale sample and is ignored; exactly
repeated samples count once. Steps and windows are ``[start, start + size)`` aligned to the
epoch. Every operator is a partial aggregation or a window bounded by one series and one step,
so more series or denser sampling only add parallel work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.series import label, matches, present_labels, series_text


def samples(m: DataFrame, metric: str | Sequence[str] | None = None,
            matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Non-NaN samples of the named metric(s) that pass the matchers, with ``series`` text."""
    rows = m
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        rows = rows.where(F.col("metric").isin(*names))
    rows = rows.where(~F.isnan("value"))
    if matchers:
        rows = rows.where(matches(F.col("labels"), matchers))
    return rows.withColumn("series", series_text(F.col("labels")))


def distinct_samples(rows: DataFrame) -> DataFrame:
    """One row per exactly repeated sample (same series, time and value)."""
    return rows.groupBy("metric", "series", "ts", "value").agg(F.first("labels").alias("labels"))


def latest_per_step(rows: DataFrame, step: str) -> DataFrame:
    """Latest sample of each series in each step (equal times: the greater value)."""
    g = rows.groupBy("metric", "series", F.window("ts", step).start.alias("step_start")).agg(
        F.max(F.struct("ts", "value")).alias("_l"), F.first("labels").alias("labels")
    )
    return g.select("metric", "series", "labels", "step_start", F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"))


def select_series(m: DataFrame, name: str = "consumergroup_group_lag",
                  matchers: Sequence[tuple[str, str, str]] = (("group", "=", "router"), ("topic", "=~", "shop-.*|request-.*")),
                  step: str = "1 hour") -> DataFrame:
    """Matching series' latest sample per step: ``series, step_start, ts, value``."""
    return latest_per_step(samples(m, name, matchers), step).select("series", "step_start", "ts", "value")


def counter_windows(m: DataFrame, metric: str | Sequence[str] = "consumer_records_consumed_total", size: str = "1 hour",
                    matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Per series and window: samples, increase (a drop is a counter reset) and per-second rate.

    The increase sums consecutive differences, taking the new value after a drop; the rate
    divides by the sampled span without extrapolating to the window edges. Windows with fewer
    than two samples give no row.
    """
    rows = distinct_samples(samples(m, metric, matchers)).withColumn("window_start", F.window("ts", size).start)
    w = Window.partitionBy("metric", "series", "window_start").orderBy("ts", "value")
    prev = F.lag("value").over(w)
    stepped = rows.withColumn(
        "_inc", F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    )
    g = stepped.groupBy("metric", "series", "window_start").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("_inc").alias("increase"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.first("labels").alias("labels"),
    ).where(F.col("samples") >= 2)
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)
    return g.select(
        "metric", "series", "window_start", "samples", "increase", F.try_divide(F.col("increase"), span).alias("rate"), "labels"
    )


def counter_rate(m: DataFrame, metric: str = "consumer_records_consumed_total", size: str = "1 hour") -> DataFrame:
    """Per-second increase of each counter series per window."""
    return counter_windows(m, metric, size).drop("metric", "labels")


def summed_rate(m: DataFrame, metric: str = "consumer_records_consumed_total", size: str = "1 hour",
                by: Sequence[str] = ("topic",)) -> DataFrame:
    """Sum of per-series rates grouped by labels (rates first, then the sum)."""
    rates = counter_windows(m, metric, size)
    return rates.groupBy("window_start", *[label(F.col("labels"), b).alias(b) for b in by]).agg(
        F.sum("rate").alias("rate"), F.count(F.lit(1)).alias("series_count")
    )


def aggregate_by(m: DataFrame, metric: str = "consumergroup_group_lag", labels: Sequence[str] = ("topic",),
                 step: str = "1 hour") -> DataFrame:
    """Sum, max, average and count of the series' latest values per step and label values."""
    latest = latest_per_step(samples(m, metric), step)
    return latest.groupBy("step_start", *[label(F.col("labels"), b).alias(b) for b in labels]).agg(
        F.sum("value").alias("sum_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).alias("series_count"),
    )


def aggregate_without(m: DataFrame, metric: str = "jvm_memory_bytes_used", without: Sequence[str] = ("area",),
                      step: str = "1 hour") -> DataFrame:
    """Sum of the series' latest values per step over the named labels, keeping the others."""
    latest = latest_per_step(samples(m, metric), step)
    return latest.groupBy("step_start", series_text(F.col("labels"), without).alias("series")).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("series_count")
    )


def top_series(m: DataFrame, metric: str = "consumergroup_group_lag", k: int = 25, step: str = "1 hour",
               matchers: Sequence[tuple[str, str, str]] = (), salt: int = 64) -> DataFrame:
    """The ``k`` series with the greatest latest value at each step (ties: series ascending).

    Two-phase top-k: candidates are first ranked within hash slices of the series, so no task
    ever ranks all series of a step; only ``k`` per slice reach the final ranking.
    """
    latest = latest_per_step(samples(m, metric, matchers), step).withColumn(
        "_slice", F.pmod(F.xxhash64("series"), F.lit(salt))
    )
    order = [F.col("value").desc(), F.col("series").asc()]
    local = latest.withColumn("_r", F.row_number().over(Window.partitionBy("step_start", "_slice").orderBy(*order)))
    ranked = local.where(F.col("_r") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("step_start").orderBy(*order))
    )
    return ranked.where(F.col("rank") <= k).select("step_start", F.col("rank").cast("int").alias("rank"), "series", "value")


def match_series(m: DataFrame, group_regex: str = ".*", step: str = "1 hour",
                 on: Sequence[str] = ("cluster_name", "topic", "partition")) -> DataFrame:
    """Latest offsets of the partitions each consumer group reads, summed per step.

    Left: ``consumergroup_group_offset`` series whose group matches; right:
    ``partition_latest_offset``; pairs share the step and the ``on`` labels (many to one).
    """
    left = latest_per_step(samples(m, "consumergroup_group_offset", [("group", "=~", group_regex)]), step)
    right = latest_per_step(samples(m, "partition_latest_offset"), step)
    keys = [label(F.col("labels"), k).alias(f"_k_{k}") for k in on]
    lk = left.select("step_start", *keys)
    rk = right.select("step_start", *keys, F.col("value").alias("_right"))
    pairs = lk.join(rk, ["step_start", *[f"_k_{k}" for k in on]], "inner")
    return pairs.groupBy("step_start").agg(F.sum("_right").alias("value"), F.count(F.lit(1)).alias("pairs"))


def label_values(m: DataFrame, metric: str = "consumer_records_consumed_total", name: str = "topic",
                 matchers: Sequence[tuple[str, str, str]] = (("job", "=", "router"),)) -> DataFrame:
    """Distinct non-empty values of a label among matching series, with their series count."""
    rows = m.where(F.col("metric") == metric).where(matches(F.col("labels"), matchers))
    pairs = rows.select(label(F.col("labels"), name).alias("label_value"), series_text(F.col("labels")).alias("series"))
    return pairs.where(F.col("label_value") != "").groupBy("label_value").agg(
        F.count_distinct("series").alias("series_count")
    )


# Health bands: metric -> (first threshold, second threshold, higher is better).
STATUS_BANDS = {
    "zk_nodes_alive": (3.0, 2.0, True),
    "zk_num_alive_connections": (60.0, 120.0, False),
    "zk_znode_count": (500.0, 800.0, False),
    "zk_watch_count": (100.0, 200.0, False),
}


def current_status(m: DataFrame, bands: dict | None = None) -> DataFrame:
    """Latest value of each health series placed in an ok, warning or critical band."""
    bands = bands or STATUS_BANDS
    latest = samples(m, list(bands)).groupBy("metric", "series").agg(F.max(F.struct("ts", "value")).alias("_l"))
    v = F.col("_l.value")
    band = None
    for name, (first, second, higher) in bands.items():
        if higher:
            b = F.when(v >= first, "ok").when(v >= second, "warning").otherwise("critical")
        else:
            b = F.when(v < first, "ok").when(v < second, "warning").otherwise("critical")
        band = F.when(F.col("metric") == name, b) if band is None else band.when(F.col("metric") == name, b)
    return latest.select("metric", "series", F.col("_l.ts").alias("ts"), v.alias("value"), band.alias("band"))


# Alert rules: metric -> limit the five-minute average must not exceed.
ALERT_RULES = {"zk_outstanding_requests": 10.0, "zk_avg_latency": 10.0, "zk_max_latency": 20.0}


def threshold_alerts(m: DataFrame, rules: dict | None = None, window_minutes: int = 5) -> DataFrame:
    """Evaluate each rule every whole minute over the trailing window ``(t - 5 min, t]``.

    States: ``alerting`` above the limit, ``ok`` otherwise, ``no_data`` for an empty window.
    Evaluation times run from the first whole minute at or after the earliest sample to the
    latest sample. Each sample is credited to the five evaluation times whose window holds it,
    and the grid of (series, time) comes from a ``sequence`` per series, so no join multiplies
    series by samples.
    """
    rules = rules or ALERT_RULES
    first_t = F.timestamp_seconds(F.ceil(F.unix_micros(m.agg(F.min("ts")).scalar()) / F.lit(60_000_000)) * 60)
    last_t = m.agg(F.max("ts")).scalar()
    rule_rows = m.where(F.col("metric").isin(*rules)).withColumn("series", series_text(F.col("labels")))
    grid = rule_rows.select("metric", "series").distinct().select(
        "metric", "series", F.explode(F.sequence(first_t, last_t, F.expr("INTERVAL 1 MINUTE"))).alias("eval_ts")
    )
    clean = distinct_samples(rule_rows.where(~F.isnan("value")))
    minute = F.ceil(F.unix_micros("ts") / F.lit(60_000_000)).cast("long")
    credited = clean.select(
        "metric", "series", "value",
        F.explode(F.sequence(minute, minute + (window_minutes - 1))).alias("_m"),
    ).select("metric", "series", "value", F.timestamp_seconds(F.col("_m") * 60).alias("eval_ts"))
    avgs = credited.groupBy("metric", "series", "eval_ts").agg(F.avg("value").alias("avg_value"))
    limit = None
    for name, lim in rules.items():
        limit = F.when(F.col("metric") == name, F.lit(lim)) if limit is None else limit.when(F.col("metric") == name, F.lit(lim))
    return grid.join(avgs, ["metric", "series", "eval_ts"], "left").select(
        "metric", "series", "eval_ts", "avg_value",
        F.when(F.col("avg_value").isNull(), "no_data").when(F.col("avg_value") > limit, "alerting").otherwise("ok").alias("state"),
    )


# Reference SQL (DuckDB) over a view ``metric_samples``, written independently of the code above.
# A NaN sample is one that is neither finite nor infinite.
def _series_sql(labels: str) -> str:
    return (
        "'{' || array_to_string(list_transform(list_sort(list_filter(map_entries(" + labels
        + "), lambda e: e.value <> '')), lambda e: e.key || '=\"' || e.value || '\"'), ',') || '}'"
    )


SERIES_SQL = _series_sql("labels")


def _hour(col: str) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / 3600e6) * 3600)"


def _latest_sql(where: str) -> str:
    return f"""
SELECT metric, series, any_value(labels) AS labels, {_hour("ts")} AS step_start,
       arg_max(ts, (ts, value)) AS ts, max({{'ts': ts, 'value': value}}).value AS value
FROM (SELECT *, {SERIES_SQL} AS series FROM metric_samples WHERE (isfinite(value) OR isinf(value)) AND {where})
GROUP BY metric, series, step_start
"""


SELECT_SERIES_SQL = f"""
SELECT series, step_start, ts, value FROM ({_latest_sql(
    "metric = 'consumergroup_group_lag' AND coalesce(labels['group'], '') = 'router' "
    "AND regexp_full_match(coalesce(labels['topic'], ''), 'shop-.*|request-.*')")})
"""

_COUNTER_WINDOWS_SQL = f"""
SELECT series, window_start, count(*) AS samples,
       sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span, any_value(topic) AS topic
FROM (SELECT *, lag(value) OVER (PARTITION BY series, window_start ORDER BY ts, value) AS prev
      FROM (SELECT DISTINCT {SERIES_SQL} AS series, coalesce(labels['topic'], '') AS topic, ts, value,
                   {_hour("ts")} AS window_start
            FROM metric_samples WHERE metric = 'consumer_records_consumed_total' AND (isfinite(value) OR isinf(value))))
GROUP BY series, window_start HAVING count(*) >= 2
"""

COUNTER_RATE_SQL = f"""
SELECT series, window_start, samples, increase,
       CASE WHEN span > 0 THEN increase / span END AS rate
FROM ({_COUNTER_WINDOWS_SQL})
"""

SUMMED_RATE_SQL = f"""
SELECT window_start, topic, sum(CASE WHEN span > 0 THEN increase / span END) AS rate, count(*) AS series_count
FROM ({_COUNTER_WINDOWS_SQL}) GROUP BY window_start, topic
"""

AGGREGATE_BY_SQL = f"""
SELECT step_start, coalesce(labels['topic'], '') AS topic, sum(value) AS sum_value, max(value) AS max_value,
       avg(value) AS avg_value, count(*) AS series_count
FROM ({_latest_sql("metric = 'consumergroup_group_lag'")}) GROUP BY ALL
"""

AGGREGATE_WITHOUT_SQL = f"""
SELECT step_start, {_series_sql("map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'area'))")}
           AS series, sum(value) AS value, count(*) AS series_count
FROM ({_latest_sql("metric = 'jvm_memory_bytes_used'")}) GROUP BY ALL
"""

TOP_LAGGING_SERIES_SQL = f"""
SELECT step_start, rank::INTEGER AS rank, series, value FROM (
    SELECT *, row_number() OVER (PARTITION BY step_start ORDER BY value DESC, series ASC) AS rank
    FROM ({_latest_sql("metric = 'consumergroup_group_lag'")})
) WHERE rank <= 25
"""

MATCH_SERIES_SQL = f"""
SELECT l.step_start, sum(r.value) AS value, count(*) AS pairs
FROM ({_latest_sql("metric = 'consumergroup_group_offset' AND regexp_full_match(coalesce(labels['group'], ''), '.*')")}) l
JOIN ({_latest_sql("metric = 'partition_latest_offset'")}) r
  ON l.step_start = r.step_start
 AND coalesce(l.labels['cluster_name'], '') = coalesce(r.labels['cluster_name'], '')
 AND coalesce(l.labels['topic'], '') = coalesce(r.labels['topic'], '')
 AND coalesce(l.labels['partition'], '') = coalesce(r.labels['partition'], '')
GROUP BY l.step_start
"""

LABEL_VALUES_SQL = f"""
SELECT coalesce(labels['topic'], '') AS label_value, count(DISTINCT {SERIES_SQL}) AS series_count
FROM metric_samples
WHERE metric = 'consumer_records_consumed_total' AND coalesce(labels['job'], '') = 'router'
  AND coalesce(labels['topic'], '') <> ''
GROUP BY 1
"""

CURRENT_STATUS_SQL = f"""
SELECT metric, series, l.ts AS ts, l.value AS value,
       CASE metric
           WHEN 'zk_nodes_alive' THEN CASE WHEN l.value >= 3 THEN 'ok' WHEN l.value >= 2 THEN 'warning' ELSE 'critical' END
           WHEN 'zk_num_alive_connections' THEN CASE WHEN l.value < 60 THEN 'ok' WHEN l.value < 120 THEN 'warning' ELSE 'critical' END
           WHEN 'zk_znode_count' THEN CASE WHEN l.value < 500 THEN 'ok' WHEN l.value < 800 THEN 'warning' ELSE 'critical' END
           WHEN 'zk_watch_count' THEN CASE WHEN l.value < 100 THEN 'ok' WHEN l.value < 200 THEN 'warning' ELSE 'critical' END
       END AS band
FROM (SELECT metric, {SERIES_SQL} AS series, max({{'ts': ts, 'value': value}}) AS l FROM metric_samples
      WHERE metric IN ('zk_nodes_alive', 'zk_num_alive_connections', 'zk_znode_count', 'zk_watch_count')
        AND (isfinite(value) OR isinf(value))
      GROUP BY ALL)
"""

THRESHOLD_ALERTS_SQL = f"""
WITH bounds AS (
    SELECT to_timestamp(ceil(epoch_us(min(ts)) / 60e6) * 60) AS t0, max(ts) AS t1 FROM metric_samples
), rules(metric, lim) AS (
    VALUES ('zk_outstanding_requests', 10.0), ('zk_avg_latency', 10.0), ('zk_max_latency', 20.0)
), s AS (
    SELECT DISTINCT metric, {SERIES_SQL} AS series, ts, value FROM metric_samples
    WHERE metric IN (SELECT metric FROM rules)
), grid AS (
    SELECT DISTINCT s.metric, s.series, g.t AS eval_ts
    FROM s, bounds, generate_series(bounds.t0, bounds.t1, INTERVAL 1 MINUTE) g(t)
)
SELECT g.metric, g.series, g.eval_ts,
       avg(s.value) AS avg_value,
       CASE WHEN avg(s.value) IS NULL THEN 'no_data' WHEN avg(s.value) > any_value(r.lim) THEN 'alerting' ELSE 'ok' END
           AS state
FROM grid g JOIN rules r ON r.metric = g.metric
LEFT JOIN s ON s.metric = g.metric AND s.series = g.series AND (isfinite(s.value) OR isinf(s.value))
            AND s.ts > g.eval_ts - INTERVAL 5 MINUTE AND s.ts <= g.eval_ts
GROUP BY g.metric, g.series, g.eval_ts
"""
