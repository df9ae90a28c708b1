"""Archived log files: JSON lines with CRLF, a byte-order mark and a cut-off last record, and
a single pretty-printed record (all records made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from shoplens.plans.rebuild_jobs import rebuild_tables
from shoplens.sources.files import file_dead_letters, parse_log_files, read_log_files, read_split_log_files
from tests.logrows import record


def test_lines_and_whole_files(spark):
    a = record("LoginReq", 1, 1, 0, {"passwordHash": "made-up"})
    b = record("LogoutReq", 1, 2, 5)
    pretty = json.dumps(json.loads(record("CatalogReq", 2, 3, 9, server="Catalog")), indent=2)
    files = [
        ("f1.jsonl", "\ufeff" + a + "\r\n\r\n  \n" + b + "\r\n" + a[:40]),
        ("f2.json", "\n" + pretty + "\n"),
        ("f3.jsonl", a + "\n" + a + "\n"),
    ]
    df = spark.createDataFrame([(p, dt.datetime(2026, 3, 3), c) for p, c in files], "path string, modified timestamp, content string")
    got = sorted((r.path, r.line_no, r.action) for r in parse_log_files(df).collect())
    assert got == [("f1.jsonl", 1, "LoginReq"), ("f1.jsonl", 4, "LogoutReq"), ("f2.json", 1, "CatalogReq"),
                   ("f3.jsonl", 1, "LoginReq"), ("f3.jsonl", 2, "LoginReq")]
    dead = [(r.path, r.line_no, r.reason) for r in file_dead_letters(df).collect()]
    assert dead == [("f1.jsonl", 5, "malformed")]


def test_folder_of_files(spark, tmp_path):
    (tmp_path / "day1").mkdir()
    (tmp_path / "day1" / "a.jsonl").write_text(record("LoginReq", 1, 1, 0) + "\n" + record("LogoutReq", 1, 2, 5) + "\n")
    (tmp_path / "b.json").write_text(record("CatalogReq", 2, 3, 9, server="Catalog"))
    rows = parse_log_files(read_log_files(spark, str(tmp_path))).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.action) for r in rows) == [
        ("a.jsonl", 1, "LoginReq"), ("a.jsonl", 2, "LogoutReq"), ("b.json", 1, "CatalogReq")]


def test_files_split_over_tasks_keep_their_line_numbers(spark, tmp_path):
    lines = [record("LoginReq", n, n, n) if n % 7 else " " * (n % 3) for n in range(1, 400)]
    pretty = json.dumps(json.loads(record("CatalogReq", 2, 3, 9, server="Catalog")), indent=2)
    contents = {
        "a.jsonl": "\ufeff" + "\r\n".join(lines), "b.json": "\n" + pretty + "\n", "c.json": "\n\n" + lines[0], "d.jsonl": "{ cut off\n" + lines[1] + "\r\n" + lines[2],
        "empty.jsonl": "", "blank.jsonl": "\n \n", "e f.jsonl": lines[3] + " junk\n" + lines[4],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    whole = read_log_files(spark, str(tmp_path))
    limits = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "100"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        split = read_split_log_files(spark, str(tmp_path))
    finally:
        for name in limits:
            spark.conf.unset(name)

    def found(rows):
        return sorted((r.path.rsplit("/", 1)[1].replace("%20", " "), r.line_no, r.action, r.data) for r in rows.collect())

    assert found(split.where("reason IS NULL")) == found(parse_log_files(whole))
    dead = [(r.path.rsplit("/", 1)[1], r.line_no, r.reason) for r in split.where("reason IS NOT NULL").collect()]
    assert sorted(dead) == [("d.jsonl", 1, "malformed"), ("e%20f.jsonl", 1, "malformed")]


def test_rebuilt_sessions_span_files(spark, tmp_path):
    (tmp_path / "b.jsonl").write_text(record("LoginReq", 1, 1, 0) + "\n" + record("LoginRep", 1, 1, 1, {"status": "Invalid"}) + "\nnot a record")
    (tmp_path / "a.jsonl").write_text(record("LogoutReq", 1, 2, 65) + "\n" + record("LogoutReq", 2, 3, 70))
    out = str(tmp_path / "out")
    tables = {}
    for row in rebuild_tables(spark, str(tmp_path / "*.jsonl"), out).collect():
        tables.setdefault(row.target, []).append((row.user_id, row.request_id, row.log, row.spent))
    assert tables["users_spend_time_online"] == [(1, None, None, 65)]
    assert tables["online_user"] == [(1, None, None, None)] and tables["failed_login"] == [(1, None, None, None)]
    assert sorted(tables["user_trace"]) == [(1, None, "LoginRep", None), (1, None, "LoginReq", None), (1, None, "LogoutReq", None), (2, None, "LogoutReq", None)]
    assert len(tables["request_trace"]) == 4
    assert [(r.line_no, r.reason) for r in spark.read.parquet(out + "/dead_letters").collect()] == [(3, "malformed")]
