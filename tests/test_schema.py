"""Descriptor-driven schema operators on spool lines the test builds.

The spool lines below are made up for the test: one table whose descriptor
adds a column, then drops one and retypes another.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tablesync.operators import schema
from tablesync.sources import spool


def line(ts: str, tx: int, cols: list[tuple[str, str]], **data) -> str:
    body = {
        "__m_op": "I", "__m_ord": 1, "__m_lsn": tx, "__m_send_ts": ts, "__m_size": 1, "__m_wal_end": 1,
        "__tx_lsn": tx, "__tx_commit_ts": ts, "__tx_id": tx,
        "__tb": {"fqn": "db.public.t", "proto_classname": "X", "proto_filename": "x",
                 "columns": [{"pk": 0, "name": n, "dtype": d, "bq_dtype": "STRING", "proto_dtype": "string"} for n, d in cols]},
        **data,
    }
    return json.dumps(body)


def events(spark):
    v1 = [("id", "integer"), ("a", "text")]
    v2 = v1 + [("b", "numeric")]
    v3 = [("id", "integer"), ("b", "text")]
    rows = [
        ("f1", 1, line("2025-01-01T00:00:00+00:00", 1, v1, id=1, a="x")),
        ("f1", 2, line("2025-01-02T00:00:00+00:00", 2, v2, id=2, a="y", b=1.5)),
        ("f2", 1, line("2025-01-03T00:00:00+00:00", 3, v3, id=3, b="z")),
        ("f2", 2, line("2025-01-03T00:00:00+00:00", 4, v3, id=4, b="w")),
    ]
    return spool.parse_envelope(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"))


def test_evolution_plan(spark):
    got = {(r.column, r.position, r.dtype, r.initial) for r in schema.schema_evolve(events(spark)).collect()}
    assert got == {("id", 1, "integer", True), ("a", 2, "text", True), ("b", 3, "numeric", False)}


def test_drift_reports_drop_and_retype_once(spark):
    got = {(r.column, r.change, r.at.day) for r in schema.schema_drift(events(spark), bucket_seconds=60).collect()}
    assert got == {("a", "dropped", 3), ("b", "retyped", 3)}


def test_latest_schema(spark):
    row = schema.latest_schema(events(spark)).first()
    assert row.columns == ["id", "b"] and row.dtypes == ["integer", "text"] and row.n_columns == 2


def test_json_lines_are_compressed_in_bounded_files(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(spool, "FILE_EVENTS", 300)
    log = spark.read.parquet(f"{small}/loan_changes.parquet").coalesce(1)
    spool.write_changelog_json(log, str(tmp_path / "log"), F.lit("a.b.c"), F.lit("{}"))
    files = list((tmp_path / "log" / "fqn=a.b.c").glob("part-*"))
    assert len(files) == -(-log.count() // 300) and all(f.name.endswith(".json.gz") for f in files)
