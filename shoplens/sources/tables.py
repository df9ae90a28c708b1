"""Batch and streaming readers of the raw input tables.

Each reader takes the path of a Parquet table (file or folder) and returns it with an explicit
schema, so nothing is inferred and streams and batches share one schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_MESSAGES_SCHEMA = "topic_offset long, ingest_ts timestamp, value string"
LOG_FILES_SCHEMA = "path string, modified timestamp, content string"
TABLE_MESSAGES_SCHEMA = "topic string, topic_partition int, topic_offset long, ts timestamp, value string"
METRIC_SAMPLES_SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_log_messages(spark: SparkSession, path: str) -> DataFrame:
    """The log topic as consumed: ``topic_offset, ingest_ts, value``."""
    return spark.read.schema(LOG_MESSAGES_SCHEMA).parquet(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived log files, one row per file: ``path, modified, content``."""
    return spark.read.schema(LOG_FILES_SCHEMA).parquet(path)


def read_table_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages of the five result-table topics."""
    return spark.read.schema(TABLE_MESSAGES_SCHEMA).parquet(path)


def read_metric_samples(spark: SparkSession, path: str) -> DataFrame:
    """Scraped metric samples, of services or of the topics' consumers: ``metric, labels, ts, value``."""
    return spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(path)


def _stream_parquet(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    # A single Parquet file: stream its folder, restricted to that file name.
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_log_messages(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The log topic as a stream over Parquet files landing in ``path``."""
    return _stream_parquet(spark, path, LOG_MESSAGES_SCHEMA, max_files)


def stream_table_messages(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The result-table topics as a stream over Parquet files landing in ``path``."""
    return _stream_parquet(spark, path, TABLE_MESSAGES_SCHEMA, max_files)


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic and expose it with the log table's columns.

    Needs the Spark Kafka connector on the classpath. The topic offset becomes ``topic_offset``
    (the arrival order used to break timestamp ties) and the broker time ``ingest_ts``.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .selectExpr("offset AS topic_offset", "timestamp AS ingest_ts", "CAST(value AS STRING) AS value")
    )
