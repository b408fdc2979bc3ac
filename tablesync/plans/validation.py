"""Validating replicas against their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.numeric import numeric_form
from tablesync.operators import changelog as cl
from tablesync.operators import repair, validate
from tablesync.operators.history import without_null_keys
from tablesync.session import use_utc, work_dir
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table

SNAPSHOT = "2025-03-01 00:00"
LOAN = ("lending", "public", "loan")
SOURCES = {LOAN: ("loans", "loan_changes", ("id",))}


def numeric_form_query(spark: SparkSession, root: str) -> DataFrame:
    """Numeric forms of a timestamp, a date, a decimal, an integer, a boolean and a text column."""
    use_utc(spark)
    loans = read_table(spark, root, "loans")
    cols = ["created_at", "first_due_date", "amount", "interest_rate", "is_paid_off", "note"]
    return loans.select("id", *[numeric_form(F.col(c), loans.schema[c].dataType).alias(c) for c in cols])


def _validate_cols(spark: SparkSession, root: str, table=LOAN) -> list[str]:
    control = read_table(spark, root, "merge_control")
    row = control.where(
        (F.col("database") == table[0]) & (F.col("schema") == table[1]) & (F.col("table") == table[2])
    ).first()
    return list(row.validate_cols)


def column_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of the loan table's validation columns."""
    use_utc(spark)
    return validate.column_fingerprint(read_table(spark, root, "loans"), _validate_cols(spark, root))


def reconcile(spark: SparkSession, root: str, at=SNAPSHOT) -> DataFrame:
    """Loans against the replay of their change log at the snapshot time, every column but the key."""
    use_utc(spark)
    loans = read_table(spark, root, "loans")
    replay = cl.state_as_of(read_table(spark, root, "loan_changes"), ["id"], at)
    cols = [c for c in loans.columns if c != "id"]
    return validate.reconcile(loans, replay, cols)


def replica_row_diff(spark: SparkSession, root: str, at=SNAPSHOT) -> DataFrame:
    """Row-by-row differences between loans and the replay of their change log."""
    use_utc(spark)
    loans = read_table(spark, root, "loans")
    replay = cl.state_as_of(read_table(spark, root, "loan_changes"), ["id"], at)
    return validate.row_diff(loans, replay.select(*loans.columns), ["id"])


def merge_validation(spark: SparkSession, root: str, at=SNAPSHOT, fail: bool = False) -> DataFrame:
    """After a merge: each active table's validation columns, source against log replay.

    Empty sources give no rows.  With ``fail=True`` the job raises after
    listing every failing column.
    """
    use_utc(spark)
    control = read_table(spark, root, "merge_control").where(F.col("is_active"))
    reports = []
    for row in control.collect():
        name = (row.database, row.schema, row.table)
        if name not in SOURCES:
            continue
        source_name, log_name, keys = SOURCES[name]
        source = read_table(spark, root, source_name)
        if source.isEmpty():
            continue
        replay = cl.state_as_of(read_table(spark, root, log_name), list(keys), at)
        rep = validate.reconcile(source, replay, list(row.validate_cols))
        reports.append(
            rep.select(
                F.lit(row.database).alias("database"),
                F.lit(row.schema).alias("schema"),
                F.lit(row.table).alias("table"),
                "column",
                F.col("a_avg").alias("source_avg"),
                F.col("b_avg").alias("log_avg"),
                F.col("a_rows").alias("source_rows"),
                F.col("b_rows").alias("log_rows"),
                "match_places",
                "status",
            )
        )
    if not reports:
        schema = ("database string, schema string, table string, column string, source_avg double, log_avg double, "
                  "source_rows bigint, log_rows bigint, match_places int, status string")
        return spark.createDataFrame([], schema)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    if fail:
        validate.raise_on_mismatch(out, "merge validation")
    return out


def replica_repair(spark: SparkSession, root: str, at=SNAPSHOT, replica: str | None = None) -> DataFrame:
    """Mend the stored loan replica where it differs from the loans table; one row per range of 100 ids that did.

    With ``replica`` naming the folder of an earlier run's replica, that one is mended;
    else it is first built from the change log as of ``at``.
    """
    use_utc(spark)
    source, log_name, keys = SOURCES[LOAN]
    store = ReplicaStore(spark, replica or work_dir(spark, "loan-replica"), "created_at", list(keys))
    if not store.exists():
        log = without_null_keys(read_table(spark, root, log_name), keys)
        store.write_full(cl.state_as_of(log, keys, at), cl.instant(at))
    return repair.repair_replica(store, read_table(spark, root, source), keys[0])
