"""Keep a replica current from a change log that arrives as a stream.

Batches arrive out of event order and with copies, so a batch is never
applied by itself: it is appended to the log, and then the log *window*
from the batch's earliest commit up to the replica's cutoff (or the batch's
latest commit, if later) is merged.  Re-merging an overlap is idempotent in
``replica`` mode, so an older batch after a newer one cannot revive a
deleted row, and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import changelog as cl
from tablesync.operators import merge as mg
from tablesync.plans.logs import append_log, read_log
from tablesync.sources.replica import ReplicaStore
from tablesync.streaming.common import committed, file_stream, mark_committed, run_until_caught_up


def merge_batch(out: str, keys: Sequence[str], partition_col: str | None, cluster_cols: Sequence[str] | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed(spark, out, batch_id):
            return
        span = batch.agg(F.min(cl.COMMIT_TS).alias("lo"), F.max(cl.COMMIT_TS).alias("hi")).first()
        if span.lo is not None:
            append_log(spark, batch, f"{out}/log")
            log = read_log(spark, f"{out}/log")
            store = ReplicaStore(spark, f"{out}/replica", partition_col, cluster_cols)
            cutoff = store.cutoff()
            lo = cl.collected_instant(span.lo) - dt.timedelta(microseconds=1)
            hi = cl.collected_instant(span.hi)
            if cutoff is not None:
                hi = max(hi, cl.collected_instant(cutoff))
            mg.merge_into_store(store, log, keys, lo, hi)
        mark_committed(spark, out, batch_id)

    return handle


def stream_merge(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out: str,
    keys: Sequence[str],
    partition_col: str | None = None,
    cluster_cols: Sequence[str] | None = None,
    glob: str | None = None,
    max_files: int | None = 1,
    max_bytes: int | None = None,
    processing_time: str | None = None,
    timeout_s: float | None = None,
) -> ReplicaStore:
    """Merge change events arriving under ``source`` into the replica at ``out/replica``."""
    stream = file_stream(spark, source, schema, glob, max_files, max_bytes)
    run_until_caught_up(stream, merge_batch(out, keys, partition_col, cluster_cols), f"{out}/_checkpoint", processing_time, timeout_s)
    return ReplicaStore(spark, f"{out}/replica", partition_col, cluster_cols)
