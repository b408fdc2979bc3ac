"""Jobs over spool lines (``spool_lines``) and JSON-line change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.jsontext import canonical_json
from tablesync.operators import changelog as cl
from tablesync.operators import schema
from tablesync.plans.logs import append_log, log_name, read_log
from tablesync.session import cut_lineage, path_exists, use_utc, work_dir
from tablesync.sources import spool
from tablesync.sources.tables import read_table

REPAYMENT_COLUMNS = (
    ("id", "bigint"),
    ("created_at", "timestamp with time zone"),
    ("updated_at", "timestamp with time zone"),
    ("loan_id", "bigint"),
    ("amount", "numeric"),
    ("note", "text"),
)


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spool.parse_envelope(read_table(spark, root, "spool_lines"))


def changelog_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Repayment spool lines as typed rows (money as decimal(10,2)); ``__tb`` dropped."""
    ev = _events(spark, root).where(F.col("fqn").endswith(".public.repayment"))
    typed = spool.typed_data(ev, REPAYMENT_COLUMNS, overrides={"numeric": "decimal(10,2)"})
    return typed.select(
        "file_name", "line_no", "fqn", *cl.ENVELOPE, *[n for n, _ in REPAYMENT_COLUMNS]
    )


def changelog_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the loan change log as JSON lines (one folder per table) and read it back."""
    use_utc(spark)
    log = read_table(spark, root, "loan_changes")
    catalog = read_table(spark, root, "catalog_columns")
    cols = [
        (r.column_name, r.data_type)
        for r in catalog.where(
            (F.col("table_catalog") == "lending") & (F.col("table_schema") == "public") & (F.col("table_name") == "loan")
        )
        .orderBy("ordinal_position")
        .collect()
    ]
    path = work_dir(spark, "spool-json")
    fqn = "lending.public.loan"
    spool.write_changelog_json(log, path, F.lit(fqn), spool.descriptor_for(fqn, cols, ["id"]))
    data_schema = T.StructType([log.schema[c] for c in cl.data_columns(log)])
    back = spool.read_changelog_json(spark, path, data_schema)
    return back.select(*log.columns)


def latest_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each table's newest descriptor among pending spool events."""
    return schema.latest_schema(_events(spark, root))


def row_size_guard(spark: SparkSession, root: str, limit: int = spool.MAX_ROW_BYTES) -> DataFrame:
    """Spool lines too large to load: UTF-8 length above ``limit`` bytes."""
    use_utc(spark)
    lines = read_table(spark, root, "spool_lines")
    size = F.octet_length("value").cast("bigint")
    return lines.where(size > limit).select("file_name", "line_no", size.alias("bytes"))


def timestamp_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Commit, send and row-creation times of each spool line as Unix microseconds."""
    ev = _events(spark, root)
    created = spool.parse_timestamp(F.get_json_object("value", "$.created_at"))
    return ev.select(
        "file_name",
        "line_no",
        F.unix_micros("__tx_commit_ts").alias("commit_us"),
        F.unix_micros("__m_send_ts").alias("send_us"),
        F.unix_micros(created).alias("created_us"),
    )


def json_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each spool line re-printed in canonical JSON."""
    lines = read_table(spark, root, "spool_lines")
    return lines.select("file_name", "line_no", canonical_json(F.col("value")).alias("value_norm"))


def schema_evolve(spark: SparkSession, root: str) -> DataFrame:
    """Add-only evolution plan of each table's log from its descriptors."""
    return schema.schema_evolve(_events(spark, root))


def schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Dropped or retyped columns between consecutive descriptors of a table."""
    return schema.schema_drift(_events(spark, root))


def load_spool(spark: SparkSession, lines: DataFrame, logs_root: str, limit: int = spool.MAX_ROW_BYTES) -> DataFrame:
    """Load spool lines into one typed, day-partitioned change log per table.

    Oversized lines are rejected; repeats of an event identity
    ``(fqn, __tx_lsn, __m_ord, __m_op)`` load once, also across reruns (events
    already in a log are skipped).  Each log takes its table's evolved
    schema; new columns are added, older rows read NULL.  Returns one summary
    row per table.
    """
    use_utc(spark)
    ident = ["fqn", *cl.EVENT_IDENTITY]
    parsed = spool.parse_envelope(lines).withColumn("bytes", F.octet_length("value"))
    parsed = cut_lineage(parsed)
    accepted = parsed.where(F.col("bytes") <= limit).dropDuplicates(ident)
    rejected = (
        parsed.where(F.col("bytes") > limit).select(*ident).distinct().groupBy("fqn").agg(F.count(F.lit(1)).alias("rejected"))
    )
    plan = schema.schema_evolve(accepted).collect()
    by_table: dict[str, list[tuple[int, str, str]]] = {}
    for r in plan:
        by_table.setdefault(r.fqn, []).append((r.position, r.column, r.dtype))
    for fqn, cols in sorted(by_table.items()):
        columns = [(n, d) for _, n, d in sorted(cols)]
        part = spool.typed_data(accepted.where(F.col("fqn") == fqn), columns)
        part = part.select(*cl.ENVELOPE, *[n for n, _ in columns])
        path = f"{logs_root.rstrip('/')}/{log_name(fqn)}"
        if path_exists(spark, path):
            # Only the commit-date partitions these events fall in can hold them already.
            days = [r[0] for r in part.select(F.to_date(cl.COMMIT_TS)).distinct().collect()]
            existing = read_log(spark, path).where(F.col(cl.COMMIT_DATE).isin(days)).select(*cl.EVENT_IDENTITY)
            part = part.join(existing, list(cl.EVENT_IDENTITY), "left_anti")
        append_log(spark, part, path)
    columns = F.transform(F.array_sort(F.collect_list(F.struct("position", "column"))), lambda c: c["column"])
    col_lists = schema.schema_evolve(accepted).groupBy("fqn").agg(columns.alias("columns"))
    op = F.col("__m_op")
    summary = accepted.groupBy("fqn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(op == "I", 1)).alias("inserts"),
        F.count(F.when(op == "U", 1)).alias("updates"),
        F.count(F.when(op == "B", 1)).alias("before_images"),
        F.count(F.when(op == "D", 1)).alias("deletes"),
        F.count(F.when(op == "T", 1)).alias("truncates"),
        F.min(cl.COMMIT_TS).alias("first_commit_ts"),
        F.max(cl.COMMIT_TS).alias("last_commit_ts"),
    )
    out = summary.join(rejected, "fqn", "full_outer")
    out = out.join(col_lists, "fqn", "left")
    return out.select(
        "fqn",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserts", "updates", "before_images", "deletes", "truncates")],
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "columns",
        "first_commit_ts",
        "last_commit_ts",
    )


def spool_to_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """Load every spool line into per-table change logs; one summary row per table."""
    use_utc(spark)
    return load_spool(spark, read_table(spark, root, "spool_lines"), work_dir(spark, "change-logs"))


def spool_silences(spark: SparkSession, root: str, threshold_s: float = 600.0) -> DataFrame:
    """Times when a database's capture delivered no spool file for longer than the threshold."""
    use_utc(spark)
    return spool.delivery_gaps(read_table(spark, root, "spool_lines").select("file_name"), threshold_s)
