"""The control table and the scheduled merge of every replicated table.

The control table has one row per replicated table: active flag, partition,
cluster and validation columns, and the last cutoff merged.  It is small, so
its rows are read on the driver to decide what to run; the data work of each
merge runs on the cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import catalog
from tablesync.operators import changelog as cl
from tablesync.operators import merge as mg
from tablesync.session import cut_lineage, path_exists, use_utc, work_dir
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("replica_rows", T.LongType()),
        T.StructField("last_cutoff_ts", T.TimestampType()),
    ]
)


def primary_key_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key columns of every table, in attribute order, from the catalog."""
    return catalog.primary_key_discovery(
        read_table(spark, root, "catalog_indexes"), read_table(spark, root, "catalog_attributes")
    )


def merge_config_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Proposed control rows for every replicable source table."""
    return catalog.merge_config_defaults(
        read_table(spark, root, "catalog_columns"),
        read_table(spark, root, "catalog_indexes"),
        read_table(spark, root, "catalog_attributes"),
    )


def column_type_map(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse and Spark type of every source column."""
    return catalog.column_type_map(read_table(spark, root, "catalog_columns"))


def merge_table(
    spark: SparkSession,
    store: ReplicaStore,
    log: DataFrame,
    keys: Sequence[str],
    last_cutoff,
    cutoff,
    lookback: dt.timedelta | None = None,
) -> int:
    """Merge ``(last_cutoff, cutoff]`` into ``store`` and return the replica's row count."""
    return mg.merge_into_store(store, log, keys, last_cutoff, cutoff, lookback=lookback)["rows"]


def run_daily_merge(
    spark: SparkSession,
    control: DataFrame,
    keys: DataFrame,
    logs: Mapping[tuple[str, str, str], DataFrame],
    stores: Mapping[tuple[str, str, str], ReplicaStore],
    cutoff,
    parallelism: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Merge every active table up to ``cutoff``; return (report, updated control).

    Actions, in order: ``inactive``; ``no_key`` (no primary key in the
    catalog); ``up_to_date`` (stored cutoff at or past ``cutoff``; NULL means
    never merged); ``no_log``; else ``merged``.  Only merged tables get a new
    cutoff and ``update_ts``; the replica commits its cutoff with its data
    before the control row moves, so a failure never leaves the control row
    ahead of the replica, and a rerun with the same cutoff does nothing.
    """
    cutoff = cl.instant(cutoff)
    key_rows = {
        (r.database, r.schema, r.table): r.key_cols
        for r in keys.where(F.col("key_cols").isNotNull()).collect()
    }
    decisions = []
    for row in control.orderBy("id").collect():
        name = (row.database, row.schema, row.table)
        last = cl.collected_instant(row.last_cutoff_ts) or cl.EPOCH
        if not row.is_active:
            action = "inactive"
        elif name not in key_rows:
            action = "no_key"
        elif last >= cutoff:
            action = "up_to_date"
        elif name not in logs:
            action = "no_log"
        else:
            action = "merged"
        decisions.append((row, name, last, action))
    # Tables merge concurrently (each merge is its own set of Spark jobs);
    # every table commits its replica and cutoff on its own.
    todo = [(row, name, last) for row, name, last, action in decisions if action == "merged"]
    counts: dict = {}
    if todo:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo)))) as pool:
            futures = {
                pool.submit(merge_table, spark, stores[name], logs[name], key_rows[name], last, cutoff): row.id
                for row, name, last in todo
            }
            for fut, row_id in futures.items():
                counts[row_id] = fut.result()
    report, updates = [], {}
    for row, name, _, action in decisions:
        if action == "merged":
            updates[row.id] = cutoff
        report.append((*name, action, counts.get(row.id), updates.get(row.id, row.last_cutoff_ts)))
    now = F.current_timestamp()
    new_control = control
    if updates:
        moved = F.col("id").isin(list(updates))
        new_control = control.withColumn(
            "last_cutoff_ts", F.when(moved, F.lit(cutoff)).otherwise(F.col("last_cutoff_ts"))
        ).withColumn("update_ts", F.when(moved, now).otherwise(F.col("update_ts")))
    return spark.createDataFrame(report, REPORT_SCHEMA), new_control


LOGS = {("lending", "public", "loan"): "loan_changes"}


def stored_control(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int]:
    """The control table as the last run below ``folder`` left it, and its version; (None, 0) before the first."""
    if not path_exists(spark, f"{folder}/_control"):
        return None, 0
    versions = spark.read.parquet(f"{folder}/_control")
    newest = versions.agg(F.max("v")).first()[0]
    return cut_lineage(versions.where(F.col("v") == newest).drop("v")), newest


def daily_incremental_merge(spark: SparkSession, root: str, cutoff="2025-03-01 00:00", folder: str | None = None) -> DataFrame:
    """Scheduled merge of every control row up to ``cutoff``; returns the run report.

    A replica that does not exist yet starts from its table's state at the stored
    cutoff.  Replicas and the updated control table stay below ``folder`` (default: a
    new one), and a run that is given an earlier run's folder goes on from there.  Each
    run that merged something adds a version of the control table; of two runs at once
    the second to finish fails, and its merges, repeated by the next run, do no harm.
    """
    use_utc(spark)
    base = folder or work_dir(spark, "daily-merge")
    control, version = stored_control(spark, base)
    control = read_table(spark, root, "merge_control") if control is None else control
    keys = catalog.table_keys(
        read_table(spark, root, "catalog_columns"),
        read_table(spark, root, "catalog_indexes"),
        read_table(spark, root, "catalog_attributes"),
    )
    logs, stores = {}, {}
    for row in control.collect():
        name = (row.database, row.schema, row.table)
        if name not in LOGS:
            continue
        log = read_table(spark, root, LOGS[name])
        logs[name] = log
        store = ReplicaStore(
            spark, f"{base}/{row.database}.{row.schema}__{row.table}", row.partition_col, row.cluster_cols
        )
        last = cl.collected_instant(row.last_cutoff_ts) or cl.EPOCH
        key_list = [r.key_cols for r in keys.where(
            (F.col("database") == row.database) & (F.col("schema") == row.schema) & (F.col("table") == row.table)
        ).collect() if r.key_cols]
        if key_list and row.is_active and not store.exists():
            store.write_full(cl.state_as_of(log, key_list[0], last), last)
        stores[name] = store
    report, new_control = run_daily_merge(spark, control, keys, logs, stores, cutoff)
    if version == 0 or not report.where("action = 'merged'").isEmpty():
        new_control.write.mode("errorifexists").parquet(f"{base}/_control/v={version + 1}")
    return report


def backfill_days(
    spark: SparkSession, store: ReplicaStore, log: DataFrame, keys: Sequence[str], until
) -> DataFrame:
    """One merge per day from the store's cutoff to ``until``, each committed in turn.

    Resumable: the loop starts from the cutoff committed with the replica, so
    a rerun after a failure continues with the first day not yet committed.
    Returns per day: replica rows, keys inserted and keys deleted.
    """
    until = cl.instant(until)
    day = dt.timedelta(days=1)
    rows = []
    current = cl.collected_instant(store.cutoff())
    while current + day <= until:
        target = current + day
        rep = mg.merge_into_store(store, log, keys, current, target, with_counts=True)
        rows.append((target, rep["rows"], rep["inserted"], rep["deleted"]))
        current = target
    schema = "cutoff timestamp, replica_rows bigint, inserted bigint, deleted bigint"
    return spark.createDataFrame(rows, schema)
