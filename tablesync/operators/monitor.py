"""Capture monitoring: lag per interval and events that missed their merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators import changelog as cl


def replication_lag(events: DataFrame, interval: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Per tumbling window of send time: messages, latest commit, latest LSN, delay.

    ``delay_s`` is the time from the window's latest commit to the window's
    end.  Copies count once by event identity.  With ``watermark`` the same
    plan runs on a stream (late rows beyond the watermark are dropped).
    """
    ev = events
    if watermark is not None:
        ev = ev.withWatermark("__m_send_ts", watermark).dropDuplicatesWithinWatermark(list(cl.EVENT_IDENTITY))
    else:
        ev = ev.dropDuplicates(list(cl.EVENT_IDENTITY))
    agg = ev.groupBy(F.window("__m_send_ts", interval).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(cl.COMMIT_TS).alias("latest_commit_ts"),
        F.max("__m_lsn").alias("latest_lsn"),
    )
    delay = (F.unix_micros("w.end") - F.unix_micros("latest_commit_ts")) / F.lit(1_000_000.0)
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        "latest_commit_ts",
        "latest_lsn",
        delay.cast("double").alias("delay_s"),
    )


def late_events(events: DataFrame, run_delay: dt.timedelta = dt.timedelta(hours=7)) -> DataFrame:
    """Events that arrived after the daily merge that should have included them.

    Merges run daily at ``run_delay`` past midnight with that midnight as the
    cutoff, so an event is due at the first midnight at or after its commit
    (plus ``run_delay``) and late if sent after that.
    """
    ts = F.col(cl.COMMIT_TS)
    midnight = F.date_trunc("day", ts)
    due_day = F.when(ts == midnight, midnight).otherwise(midnight + F.expr("INTERVAL 1 DAY"))
    due = due_day + F.make_dt_interval(F.lit(0), F.lit(int(run_delay.total_seconds() // 3600)), F.lit(0), F.lit(0))
    # Copies are identical, so lateness is decided before removing them: only
    # the (few) late events are shuffled.
    late = events.withColumn("due_run", due).where(F.col("__m_send_ts") > F.col("due_run"))
    late = late.dropDuplicates(list(cl.EVENT_IDENTITY))
    delay = F.floor((F.unix_micros("__m_send_ts") - F.unix_micros("due_run")) / F.lit(1_000_000)).cast("bigint")
    return late.select(
        *cl.EVENT_IDENTITY,
        F.when(F.col("__m_op") != "T", F.col("id")).alias("id"),
        cl.COMMIT_TS,
        "__m_send_ts",
        "due_run",
        delay.alias("delay_s"),
    )
