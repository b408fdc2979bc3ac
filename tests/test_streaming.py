"""Streams equal their batch counterparts for any split into micro-batches, across restarts."""

from __future__ import annotations


import pyarrow.parquet as pq
import pytest

from tablesync.operators import changelog as cl
from tablesync.streaming import  merge

from helpers import rows_of


def split_table(src: str, dest, chunks: int, order: str, shuffle_seed: int | None = None) -> list[str]:
    """Write a table as ``chunks`` Parquet files in ``order`` (the arrival of a stream)."""
    import random

    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    bounds = [n * i // chunks for i in range(chunks + 1)]
    pieces = [table.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(pieces)
    names = []
    for i, piece in enumerate(pieces):
        name = dest / f"part-{i:03d}.parquet"
        pq.write_table(piece, name)
        names.append(str(name))
    return names


def arrive(names: list[str], folder) -> None:
    """Copy files into a stream's folder with increasing modification times (arrival order)."""
    import os
    import shutil
    import time

    base = time.time()
    for i, name in enumerate(names):
        target = shutil.copy(name, folder)
        os.utime(target, (base + i, base + i))


@pytest.fixture(scope="module")
def frames_dir(small, tmp_path_factory):
    staged = tmp_path_factory.mktemp("staged")
    d = tmp_path_factory.mktemp("frames")
    arrive(split_table(f"{small}/wal_frames.parquet", staged, 5, "seq"), d)
    return d


def test_stream_merge_out_of_order_batches_equal_replay(spark, small, tmp_path):
    src = tmp_path / "changes"
    src.mkdir()
    split_table(f"{small}/loan_changes.parquet", src, 6, "__tx_commit_ts", shuffle_seed=7)
    schema = spark.read.parquet(f"{small}/loan_changes.parquet").schema
    store = merge.stream_merge(spark, str(src), schema, str(tmp_path / "m"), ["id"], "created_at", ["id"], max_files=1)
    expected = cl.state_as_of(spark.read.parquet(f"{small}/loan_changes.parquet"), ["id"])
    assert rows_of(store.read().collect()) == rows_of(expected.collect())


def test_lag_stream_matches_batch(spark, small, tmp_path):
    from tablesync.operators import monitor as batch_monitor
    from tablesync.streaming import monitor

    src = tmp_path / "changes"
    src.mkdir()
    names = split_table(f"{small}/loan_changes.parquet", tmp_path, 3, "__m_send_ts")
    arrive(names, src)
    schema = spark.read.parquet(f"{small}/loan_changes.parquet").schema
    got = monitor.lag_stream(spark, str(src), schema, str(tmp_path / "lag"), watermark="3650 days")
    expected = batch_monitor.replication_lag(spark.read.parquet(f"{small}/loan_changes.parquet"))
    assert rows_of(got.collect()) == rows_of(expected.collect())
