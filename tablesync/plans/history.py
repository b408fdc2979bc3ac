"""Jobs that look back through the loan change log: audits, daily books, bootstrapped replicas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import changelog as cl
from tablesync.operators import history
from tablesync.plans.control import backfill_days
from tablesync.plans.logs import append_log
from tablesync.plans.merging import LOAN_KEYS, LOAN_LOG, LOAN_PARTITION
from tablesync.session import use_utc, work_dir
from tablesync.sources.compacted import BASE, CompactedLog
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, LOAN_LOG)


def loan_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of loan updates: which field changed when, with its old and new value."""
    return history.field_changes(_log(spark, root))


def key_history_as_of(spark: SparkSession, root: str, at="2025-02-15 00:00") -> DataFrame:
    """Audit the stored loan replica, at its own cutoff, against the row versions valid then."""
    log = _log(spark, root)
    named = history.without_null_keys(log, LOAN_KEYS)
    store = ReplicaStore(spark, work_dir(spark, "loan-replica"), LOAN_PARTITION, list(LOAN_KEYS))
    store.write_full(cl.state_as_of(named, LOAN_KEYS, at), cl.instant(at))
    return history.audit_versions(log, store.read(), LOAN_KEYS, cl.collected_instant(store.cutoff()))


def loan_book_daily(spark: SparkSession, root: str, first=dt.date(2025, 1, 2), last=dt.date(2025, 3, 1)) -> DataFrame:
    """Loans, open loans and outstanding balance per product at every midnight (UTC)."""
    return history.daily_book(_log(spark, root), read_table(spark, root, "repayments"), first, last)


def loan_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each repayment with the loan's terms in force when it was made and the balance it left."""
    return history.statement(_log(spark, root), read_table(spark, root, "repayments"))


def log_compaction(spark: SparkSession, root: str, horizon="2025-02-15 00:00") -> DataFrame:
    """Fold the loan log up to ``horizon`` into one base row per live loan; later events stay as they are."""
    log = _log(spark, root)
    folder = work_dir(spark, "log")
    append_log(spark, log, folder)
    compacted = CompactedLog(spark, work_dir(spark, "compacted"), folder, LOAN_KEYS)
    compacted.compact(horizon)
    return compacted.events().select(*log.columns, BASE)


def bootstrap_and_merge(
    spark: SparkSession, root: str, snapshot_start="2025-02-15 00:00", until="2025-03-01 00:00", replica: str | None = None
) -> DataFrame:
    """A loan replica started from a snapshot and kept current with one merge a day.

    The snapshot was read while changes went on, so merges begin at the time its reading
    began; changes that it already holds are applied again without harm.  With ``replica``
    naming a folder that holds an earlier run's replica, the job goes on from the cutoff
    stored there, and does nothing if that is ``until``.
    """
    log = _log(spark, root)
    path = replica or work_dir(spark, "loan-replica")
    store = ReplicaStore(spark, path, LOAN_PARTITION, list(LOAN_KEYS))
    if not store.exists():
        store.write_full(read_table(spark, root, "loans"), cl.instant(snapshot_start))
    cutoff = cl.collected_instant(store.cutoff())
    if cutoff < cl.instant(until):
        missed = history.restore_unsent(history.without_null_keys(cl.log_window(log, cutoff, until, ops=None), LOAN_KEYS))
        folder = work_dir(spark, "log")
        append_log(spark, missed, folder)
        by_day = spark.read.schema(cl.with_commit_date(log).schema).parquet(folder)
        # Each merge opens the stored replica anew, as separate daily runs do.
        backfill_days(spark, ReplicaStore(spark, path, LOAN_PARTITION, list(LOAN_KEYS)), by_day, LOAN_KEYS, until)
    return ReplicaStore(spark, path, LOAN_PARTITION, list(LOAN_KEYS)).read()
