"""Physical plans keep their promises: pruning, map-side reduction, no single-task windows."""

from __future__ import annotations

import pytest

from tablesync.operators import changelog as cl
from tablesync.operators import wal


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_replay_reduces_each_key_before_the_shuffle(spark, small):
    state = cl.state_as_of(spark.read.parquet(f"{small}/loan_changes.parquet"), ["id"], "2025-02-15 00:00")
    text = plan_text(state)
    assert text.count("WindowGroupLimit") >= 2


def test_frame_context_never_uses_a_single_partition(spark, small):
    decoded = wal.decode_frames(spark.read.parquet(f"{small}/wal_frames.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(wal.attach_transactions(decoded)) + plan_text(wal.attach_relations(decoded))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in text
