"""Jobs over the ``loan`` change log: windows, barriers, replays and merges.

Each job takes ``(spark, root)`` where ``root`` is a folder of Parquet tables
(``loan_changes.parquet`` and friends), plus keyword parameters whose defaults
are the schedule used in production: a daily merge at 07:00 UTC with the
cutoff at midnight.  Writes go to fresh folders under the session's shared
checkpoint folder; nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import changelog as cl
from tablesync.operators import merge as mg
from tablesync.session import use_utc, work_dir
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table

LOAN_KEYS = ("id",)
LOAN_LOG = "loan_changes"
LOAN_PARTITION = "created_at"


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, LOAN_LOG)


def change_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Source rows of the log: the nine envelope columns removed by exact name."""
    return cl.strip_envelope(_log(spark, root))


def log_window(spark: SparkSession, root: str, lo="2025-01-20 00:00", hi="2025-02-01 00:00") -> DataFrame:
    """Events a merge between two cutoffs may apply: ``lo < commit <= hi``, ops I/U/D.

    The log is appended to a commit-date partitioned copy first, so the window
    prunes partitions at planning time rather than filtering every row.
    """
    from tablesync.plans.logs import append_log, read_log

    path = work_dir(spark, "log")
    append_log(spark, _log(spark, root), path)
    log = read_log(spark, path)
    return cl.log_window(log, lo, hi).drop(cl.COMMIT_DATE)


def latest_truncate(spark: SparkSession, root: str, hi="2025-03-01 00:00") -> DataFrame:
    """Position of the latest truncate up to ``hi``, or the epoch when none."""
    return cl.latest_truncate(_log(spark, root), hi)


def truncate_barrier(spark: SparkSession, root: str, hi="2025-03-01 00:00") -> DataFrame:
    """Events up to ``hi`` strictly after the latest truncate (full event order)."""
    log = _log(spark, root)
    return cl.drop_helpers(cl.after_last_truncate(cl.up_to(log, hi)).select(*log.columns))


def latest_per_key(spark: SparkSession, root: str, lo="2025-01-20 00:00", hi="2025-03-01 00:00") -> DataFrame:
    """Each id's last I/U/D event in the window; redelivered copies collapse."""
    log = _log(spark, root)
    return cl.last_per_key(cl.log_window(log, lo, hi), LOAN_KEYS).select(*log.columns)


def change_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event identity ``(__tx_lsn, __m_ord, __m_op)``."""
    return cl.dedup_events(_log(spark, root))


def state_as_of(spark: SparkSession, root: str, at="2025-02-15 00:00") -> DataFrame:
    """The loan table as it stood at ``at``, from its change log alone."""
    return cl.state_as_of(_log(spark, root), LOAN_KEYS, at)


def key_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every loan with its validity interval."""
    return mg.key_history(_log(spark, root), LOAN_KEYS)


def _replica_at(spark: SparkSession, log: DataFrame, cutoff, name: str) -> ReplicaStore:
    store = ReplicaStore(spark, work_dir(spark, name), LOAN_PARTITION, list(LOAN_KEYS))
    store.write_full(cl.state_as_of(log, LOAN_KEYS, cutoff), cl.instant(cutoff))
    return store


def cdc_merge(spark: SparkSession, root: str, c1="2025-01-20 00:00", c2="2025-02-01 00:00") -> DataFrame:
    """Replica at ``c1`` merged with the window ``(c1, c2]``; equals the replay at ``c2``.

    At most the day partitions (by ``created_at``) holding touched rows, old or new,
    are rewritten.
    """
    log = _log(spark, root)
    store = _replica_at(spark, log, c1, "loan-replica")
    mg.merge_into_store(store, log, LOAN_KEYS, c1, c2)
    return store.read()


def cdc_merge_literal(spark: SparkSession, root: str, c1="2025-01-20 00:00", c2="2025-02-01 00:00") -> DataFrame:
    """Two windows merged the classic way, faults included (see ``apply_window_literal``)."""
    log = _log(spark, root)
    empty = log.select(*cl.data_columns(log)).limit(0)
    first = mg.apply_window_literal(empty, cl.log_window(log, cl.EPOCH, c1, ops=None), LOAN_KEYS)
    from tablesync.session import cut_lineage

    first = cut_lineage(first)
    return mg.apply_window_literal(first, cl.log_window(log, c1, c2, ops=None), LOAN_KEYS)


def merge_lookback(
    spark: SparkSession,
    root: str,
    c1="2025-02-01 00:00",
    c2="2025-02-02 00:00",
    run_delay=dt.timedelta(hours=7),
    lookback=dt.timedelta(days=1),
) -> DataFrame:
    """Two daily runs; the second re-merges one day before its previous cutoff.

    Each run sees only events that had arrived (``__m_send_ts``) by its run
    time, so the overlap picks up events that came in after their cutoff.
    """
    log = _log(spark, root)
    c1, c2 = cl.instant(c1), cl.instant(c2)
    seen1 = log.where(F.col("__m_send_ts") <= F.lit(c1 + run_delay))
    store = _replica_at(spark, seen1, c1, "loan-lookback")
    seen2 = log.where(F.col("__m_send_ts") <= F.lit(c2 + run_delay))
    mg.merge_into_store(store, seen2, LOAN_KEYS, c1, c2, lookback=lookback)
    return store.read()


def replica_write(spark: SparkSession, root: str, at="2025-03-01 00:00") -> DataFrame:
    """Create the replica from the log's state at ``at``: day-partitioned, sorted by key."""
    log = _log(spark, root)
    store = _replica_at(spark, log, at, "loan-replica")
    return store.read()


def merge_backfill(
    spark: SparkSession,
    root: str,
    table=("lending", "public", "loan"),
    until="2025-03-01 00:00",
    replica: str | None = None,
) -> DataFrame:
    """Catch up after a stop: one merge per missed day, each committed with its cutoff.

    Starts from the stored cutoff in the control table.  With ``replica`` naming the
    folder of an earlier run's replica, it goes on from the cutoff committed there and
    reports only the days that it merged itself.  The missed events are laid out by
    commit date first, so each merge reads its own days and not the whole log.
    Reports rows, inserts and deletes per day.
    """
    from tablesync.plans.control import backfill_days
    from tablesync.plans.logs import append_log

    log = _log(spark, root)
    control = read_table(spark, root, "merge_control")
    store = ReplicaStore(spark, replica or work_dir(spark, "loan-backfill"), LOAN_PARTITION, list(LOAN_KEYS))
    if not store.exists():
        row = control.where(
            (F.col("database") == table[0]) & (F.col("schema") == table[1]) & (F.col("table") == table[2])
        ).select("last_cutoff_ts").first()
        merged = cl.collected_instant(row.last_cutoff_ts) if row and row.last_cutoff_ts else cl.EPOCH
        store.write_full(cl.state_as_of(log, LOAN_KEYS, merged), merged)
    start = cl.collected_instant(store.cutoff())
    path = work_dir(spark, "log")
    append_log(spark, cl.log_window(log, start, until, ops=None), path)
    missed = spark.read.schema(cl.with_commit_date(log).schema).parquet(path)
    return backfill_days(spark, store, missed, LOAN_KEYS, until)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Change events that missed the 07:00 merge of their cutoff day, with the delay."""
    from tablesync.operators import monitor

    return monitor.late_events(_log(spark, root))


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Messages, latest commit and position, and delay per hour of send time."""
    from tablesync.operators import monitor

    return monitor.replication_lag(_log(spark, root))


def replica_partition_audit(spark: SparkSession, root: str, c1="2025-01-20 00:00", c2="2025-02-01 00:00") -> DataFrame:
    """Merge the loan replica from ``c1`` to ``c2``, then audit its day partitions.

    Every live day partition's row count in the manifest is compared with a
    recount of its files.
    """
    from tablesync.sources.replica import partition_audit

    log = _log(spark, root)
    store = _replica_at(spark, log, c1, "loan-audit")
    mg.merge_into_store(store, log, LOAN_KEYS, c1, c2)
    return partition_audit(store)


def snapshot_replay(spark: SparkSession, root: str, snapshot_at="2025-01-20 00:00", at="2025-02-15 00:00") -> DataFrame:
    """The loan table at ``at`` from a snapshot taken at ``snapshot_at`` plus the log after it.

    The snapshot is materialized like a bootstrapped replica (its state at
    ``snapshot_at``); only the log window after its cutoff is replayed on top.
    """
    log = _log(spark, root)
    store = _replica_at(spark, log, snapshot_at, "loan-snapshot")
    return mg.state_from_snapshot(store.read(), store.cutoff(), log, LOAN_KEYS, at)
