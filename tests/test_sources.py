"""Writers and loaders: what they refuse, what they keep, and exact round trips."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from tablesync.sources.loads import APPEND, OVERWRITE, load_table

T0 = dt.datetime(2025, 1, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
ROW_SCHEMA = "id bigint, at timestamp, amount decimal(10,2), note string, ok boolean, day date"


def odd_rows(spark):
    # made-up text for the test: quotes, commas, newlines, outer spaces, non-ASCII, empty and NULL
    notes = ['say "hi", then', "two\nlines", "  padded  ", "naïve 日本", "", None, "\\N-like"]
    rows = [(i, T0 + dt.timedelta(microseconds=i), decimal.Decimal("1.05") * i, n, i % 2 == 0, dt.date(2025, 1, 1 + i))
            for i, n in enumerate(notes)]
    return spark.createDataFrame(rows, ROW_SCHEMA)


ENV = (
    "__m_op string, __m_ord bigint, __m_lsn bigint, __m_send_ts timestamp, __m_size bigint, __m_wal_end bigint, "
    "__tx_lsn bigint, __tx_commit_ts timestamp, __tx_id bigint, id bigint"
)


def test_load_refuses_mismatched_layout_and_appends(spark, tmp_path):
    path = str(tmp_path / "table")
    df = odd_rows(spark)
    load_table(spark, df.where("id < 3"), path, "at", ["id"], OVERWRITE)
    table = load_table(spark, df.where("id >= 3"), path, "at", ["id"], APPEND)
    assert table.read().count() == df.count()
    with pytest.raises(ValueError):
        load_table(spark, df.drop("note"), path, "at", ["id"], APPEND)
    with pytest.raises(ValueError):
        load_table(spark, df, path, "day", ["id"], APPEND)
    with pytest.raises(ValueError):
        load_table(spark, df, path, "at", ["id", "note"], APPEND)
    again = load_table(spark, df.where("id = 0"), path, "at", ["id"], OVERWRITE)
    assert again.read().count() == 1


def test_spool_load_rerun_appends_nothing(spark, small, tmp_path):
    from tablesync.plans import spool

    lines = spark.read.parquet(f"{small}/spool_lines.parquet")
    out = str(tmp_path / "logs")
    first = {r.fqn: r.rows for r in spool.load_spool(spark, lines, out).collect()}
    spool.load_spool(spark, lines, out)
    for fqn, rows in first.items():
        log = spark.read.parquet(f"{out}/{spool.log_name(fqn)}")
        assert log.count() == rows
        assert log.where("__m_op IS NULL OR __tx_lsn IS NULL").count() == 0
