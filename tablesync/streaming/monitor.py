"""Replication lag per hour, kept up to date from a stream of change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import monitor
from tablesync.session import path_exists
from tablesync.streaming.common import file_stream


def lag_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out: str,
    watermark: str = "3 days",
    glob: str | None = None,
    max_files: int | None = 1,
) -> DataFrame:
    """Hourly lag windows from events arriving under ``source``.

    Copies are dropped within the watermark; each micro-batch writes the
    windows it changed (update mode) to ``out/updates/batch_id=<n>`` (a replayed
    batch appends the same rows again), and the
    current figures are the latest update of each window.
    """
    events = file_stream(spark, source, schema, glob, max_files)
    lag = monitor.replication_lag(events, watermark=watermark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/updates/batch_id={batch_id}")

    query = (
        lag.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_lag(spark, out)


def current_lag(spark: SparkSession, out: str) -> DataFrame:
    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, messages bigint, latest_commit_ts timestamp, latest_lsn bigint, delay_s double")
    upd = spark.read.parquet(f"{out}/updates")
    w = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    latest = upd.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    return latest.select("window_start", "window_end", "messages", "latest_commit_ts", "latest_lsn", "delay_s")
