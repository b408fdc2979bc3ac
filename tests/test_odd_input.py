"""Input that a source should not send but does. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from tablesync.operators import wal


def test_cells_without_a_column_are_left_out(spark):
    cells = "array(named_struct('kind', 't', 'value', 'x'), named_struct('kind', 'u', 'value', string(null)), named_struct('kind', 't', 'value', 'y'))"
    mapping, unchanged = wal.named_cells(F.expr("array('a', 'b')"), F.expr(cells))
    assert tuple(spark.range(1).select(mapping, unchanged).first()) == ({"a": "x"}, ["b"])


def test_changes_count_only_between_begin_and_commit(spark):
    tags = "BICIBIBIC"  # a commit, a change outside, a Begin that never commits, a commit
    rows = [("s", i, t, i, None, i) for i, t in enumerate(tags)]
    decoded = spark.createDataFrame(rows, "stream string, seq long, tag string, final_lsn long, commit_ts timestamp, xid long")
    assert sorted((r.seq, r["__tx_lsn"], r["__m_ord"]) for r in wal.attach_transactions(decoded, 2).collect()) == [(1, 0, 1), (7, 6, 1)]
