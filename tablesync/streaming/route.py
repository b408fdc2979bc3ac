"""Route a mixed stream of spool events into one change log per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import changelog as cl
from tablesync.operators import schema
from tablesync.plans.logs import append_log, log_name, read_log
from tablesync.session import path_exists
from tablesync.sources import spool
from tablesync.streaming.common import committed, file_stream, mark_committed, run_until_caught_up


def route_batch(out: str):
    """``foreachBatch`` handler: split by ``__tb.fqn`` and append each part to its own log.

    Each log is typed by the newest descriptor seen for its table (columns it
    already has stay; new ones are added).  Events already in a log are
    skipped by identity, looking only at the commit-date partitions the
    batch touches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed(spark, out, batch_id):
            return
        parsed = spool.parse_envelope(batch).dropDuplicates(["fqn", *cl.EVENT_IDENTITY]).persist()
        tables = schema.latest_schema(parsed).collect()
        spark.createDataFrame([(row.fqn,) for row in tables], "fqn string").write.mode("append").parquet(f"{out}/_tables")
        for row in tables:
            path = f"{out}/logs/{log_name(row.fqn)}"
            part = spool.typed_data(parsed.where(F.col("fqn") == row.fqn), list(zip(row.columns, row.dtypes)))
            part = part.select(*cl.ENVELOPE, *row.columns)
            if path_exists(spark, path):
                log = read_log(spark, path)
                days = [r[0] for r in part.select(F.to_date(cl.COMMIT_TS)).distinct().collect()]
                seen = log.where(F.col(cl.COMMIT_DATE).isin(days)).select(*cl.EVENT_IDENTITY)
                part = part.join(seen, list(cl.EVENT_IDENTITY), "left_anti")
                for f in log.schema.fields:
                    if f.name not in part.columns and f.name != cl.COMMIT_DATE:
                        part = part.withColumn(f.name, F.lit(None).cast(f.dataType))
            append_log(spark, part, path)
        mark_committed(spark, out, batch_id)
        parsed.unpersist()

    return handle


def routed_events(spark: SparkSession, out: str) -> DataFrame:
    """Every routed event once: table, identity, log name and commit time."""
    rows = []
    if path_exists(spark, f"{out}/_tables"):
        for fqn in sorted(r.fqn for r in spark.read.parquet(f"{out}/_tables").distinct().collect()):
            name = log_name(fqn)
            if path_exists(spark, f"{out}/logs/{name}"):
                log = read_log(spark, f"{out}/logs/{name}")
                rows.append(log.select(F.lit(fqn).alias("fqn"), *cl.EVENT_IDENTITY, F.lit(name).alias("log_name"), cl.COMMIT_TS))
    if not rows:
        return spark.createDataFrame([], "fqn string, __tx_lsn bigint, __m_ord bigint, __m_op string, log_name string, __tx_commit_ts timestamp")
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df.dropDuplicates(["fqn", *cl.EVENT_IDENTITY]).select(
        "fqn", "__tx_lsn", "__m_ord", "__m_op", "log_name", "__tx_commit_ts"
    )


def route(
    spark: SparkSession,
    source: str,
    out: str,
    glob: str | None = None,
    max_files: int | None = 1,
    max_bytes: int | None = None,
    processing_time: str | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    stream = file_stream(spark, source, spool.LINE_SCHEMA, glob, max_files, max_bytes)
    run_until_caught_up(stream, route_batch(out), f"{out}/_checkpoint", processing_time, timeout_s)
    return routed_events(spark, out)
