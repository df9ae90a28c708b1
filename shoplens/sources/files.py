"""Archived log files: JSON lines (LF or CRLF, maybe a byte-order mark and a cut-off last
line) or one pretty-printed record per file, turned into the canonical log with positions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import json_fields as J
from shoplens.operators.parse import decode_records
from shoplens.session import run_folder

FILE_LOG_COLUMNS = [
    "path", "line_no", "ts", "action", "flow", "step", "log_level", "server_name",
    "user_id", "request_id", "status", "data",
]


def file_records(files: DataFrame) -> DataFrame:
    """One row per record candidate: ``path, line_no, line``.

    A file whose content (after one leading byte-order mark, ignoring outer blanks) is a single
    JSON object is one record at line 1. Otherwise it is split at LF, one trailing CR is dropped
    per line, lines are numbered from 1 and blank lines are skipped.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    staged = files.select("path", text.alias("_text"))
    whole = J.parse_object(F.col("_text")).isNotNull()
    flagged = staged.select("path", "_text", whole.alias("_whole"))
    single = flagged.where(F.col("_whole")).select("path", F.lit(1).cast("long").alias("line_no"), F.col("_text").alias("line"))
    lines = flagged.where(~F.col("_whole")).select(
        "path", F.posexplode(F.split(F.col("_text"), "\n")).alias("_pos", "_line")
    ).select(
        "path",
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace(F.col("_line"), "\r$", "").alias("line"),
    ).where(~F.col("line").rlike(r"^\s*$"))
    return single.unionByName(lines)


def decode_files(files: DataFrame) -> DataFrame:
    """Every record candidate with its canonical columns and rejection ``reason``."""
    return decode_records(file_records(files), "line", ["path", "line_no"])


def parse_log_files(files: DataFrame) -> DataFrame:
    """Accepted records of the files: ``path, line_no`` and the canonical columns but ``seq``."""
    return decode_files(files).where(F.col("reason").isNull()).select(*FILE_LOG_COLUMNS)


def file_dead_letters(files: DataFrame) -> DataFrame:
    """Rejected records of the files: ``path, line_no, reason``."""
    return decode_files(files).where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


MAX_RECORD_BYTES = 16 << 20
"""A record spread over the lines of a file of its own is at most this long; larger files hold one record per line."""


def _saved(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_split_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record candidate of a folder of raw log files: ``path, line_no``, canonical columns, ``reason``.

    Follows ``file_records``, but large files are read by several tasks, one block of the file each. A
    task knows only the order of lines within its block, so the lines of each block are counted and added
    up in file order, which gives every block the number of its first line. Lines are parsed and stored
    before that (below ``spark.checkpoint.dir``); only the small table of blocks is joined to them.

    A small file whose first line is not a record of its own may be one record spread over many lines.
    Such files, and only they, are put together again.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", "\r$", "").alias("line"))
    folder = run_folder(spark, "log_lines")
    staged = _saved(decode_records(lines, "line", ["path", "block", "size", "id"]), os.path.join(folder, "lines"))

    filled = F.coalesce(F.col("reason") != "blank", F.lit(True))
    counts = staged.groupBy("path", "block").agg(
        F.max("size").alias("size"), F.min("id").alias("first_id"), F.count("*").alias("lines"), F.count_if(filled).alias("filled"),
        F.min(F.when(filled, F.struct("id", (F.coalesce("reason", F.lit("")) == "malformed").alias("broken")))).alias("first"))
    in_file = Window.partitionBy("path").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("path")
    blocks = _saved(counts.select(
        "path", "block", "first_id", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        F.sum("filled").over(whole_file).alias("filled"),
        ((F.col("size") <= MAX_RECORD_BYTES) & F.first("first.broken", ignorenulls=True).over(
            in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("spread"),
    ), os.path.join(folder, "blocks"))

    spread = blocks.where((F.col("filled") > 1) & F.col("spread")).select("path").distinct()
    texts = lines.where(F.col("size") <= MAX_RECORD_BYTES).join(spread, "path").groupBy("path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "id", "line"))), lambda x: x["line"]), "\n").alias("line"))
    records = texts.where(J.parse_object(F.col("line")).isNotNull()).withColumn("line_no", F.lit(1).cast("long"))
    whole = _saved(decode_records(records, "line", ["path", "line_no"]), os.path.join(folder, "whole"))

    numbered = staged.join(blocks.join(whole.select("path"), "path", "left_anti"), ["path", "block"]).where(filled)
    number = F.when(F.col("filled") == 1, 1).otherwise(F.col("before") + F.col("id") - F.col("first_id") + 1)
    return numbered.withColumn("line_no", number.cast("long")).select(*whole.columns).unionByName(whole)


def _contents(files: DataFrame) -> DataFrame:
    return files.select("path", F.col("modificationTime").alias("modified"), F.col("content").cast("string").alias("content"))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder and its subfolders, one row per file (``path, modified, content``)."""
    return _contents(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path))


def stream_log_files(spark: SparkSession, path: str) -> DataFrame:
    """New files landing in a folder, one row per file (``path, modified, content``)."""
    return _contents(spark.readStream.format("binaryFile").load(path))


def _file_records_sql() -> str:
    return r"""
SELECT path, 1::BIGINT AS line_no, text AS raw FROM f
WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END
UNION ALL
SELECT path, line_no, raw FROM (
    SELECT path, generate_subscripts(parts, 1)::BIGINT AS line_no, regexp_replace(unnest(parts), '\r$', '') AS raw
    FROM (SELECT path, string_split(text, chr(10)) AS parts FROM f
          WHERE NOT CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END)
) WHERE NOT regexp_matches(raw, '^\s*$')
"""


def _files_sql(select: str) -> str:
    from shoplens.operators.parse import decode_sql

    return (
        "WITH f AS (SELECT path, CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END "
        "AS text FROM log_files), r AS (" + _file_records_sql() + ")\n"
        + select.replace("@D@", decode_sql("SELECT path, line_no, raw FROM r", "path, line_no"))
    )


# Reference SQL (DuckDB) over a view ``log_files``.
PARSE_LOG_FILES_SQL = _files_sql(
    "SELECT path, line_no, ts, action, flow, step::INTEGER AS step, log_level, server_name, user_id, request_id, "
    "status, data FROM (@D@) WHERE reason IS NULL"
)
LOG_FILE_DEAD_LETTERS_SQL = _files_sql("SELECT path, line_no, reason FROM (@D@) WHERE reason IS NOT NULL")
