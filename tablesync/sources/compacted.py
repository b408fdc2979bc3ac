"""Change logs whose old days are folded into one base row per live key.

A log only grows, and a replay reads all of it.  Compaction replays the log once up to
a horizon and stores the event that decided each live key, as a *base*.  Later states
then need the base and the days after it.  The log itself stays as it is: its days up
to the oldest base may be archived by whoever owns the folder.

Layout below ``root``: ``<microseconds>-<attempt>/part-*.parquet``, where the number is
the horizon.  A folder counts once Spark has committed it; one that a stopped run left
behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import changelog as cl
from tablesync.operators import history
from tablesync.plans.logs import read_log
from tablesync.session import path_exists

BASE = "base"


class CompactedLog:
    """A day-partitioned change log at ``log_path`` with bases below ``root``."""

    def __init__(self, spark: SparkSession, root: str, log_path: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = log_path
        self.keys = list(keys)

    def bases(self) -> dict[int, str]:
        """Folders of the complete bases by horizon, in microseconds since 1970, oldest first."""
        if not path_exists(self.spark, self.root):
            return {}
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = sorted(status.getPath().getName() for status in found)
        return {int(n.split("-")[0]): f"{self.root}/{n}" for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")}

    def events(self, at=None) -> DataFrame:
        """What a replay to ``at`` (default: to the end) needs: the nearest base and the events after it.

        ``base`` tells base rows from events.  An instant before the oldest base is refused;
        without any base all events come back.
        """
        bases = self.bases()
        until = None if at is None else int(cl.instant(at).timestamp() * 1_000_000)
        usable = [h for h in bases if until is None or h <= until]
        if bases and not usable:
            raise ValueError(f"no base at or before {at}; the oldest is at {min(bases)} microseconds")
        log = read_log(self.spark, self.log_path)
        if at is not None:
            log = cl.up_to(log, at)
        if not usable:
            return cl.dedup_events(log).drop(cl.COMMIT_DATE).withColumn(BASE, F.lit(False))
        horizon = F.timestamp_micros(F.lit(usable[-1]))
        # The date prunes folders, the time decides within the horizon's own day.
        later = log.where((F.col(cl.COMMIT_DATE) >= F.to_date(horizon)) & (F.col(cl.COMMIT_TS) > horizon))
        base = self.spark.read.parquet(bases[usable[-1]]).withColumn(BASE, F.lit(True))
        recent = cl.dedup_events(later).drop(cl.COMMIT_DATE).withColumn(BASE, F.lit(False))
        return base.unionByName(recent, allowMissingColumns=True)

    def state_as_of(self, at) -> DataFrame:
        """The table at ``at``, values that updates did not send restored."""
        events = history.restore_unsent(history.without_null_keys(self.events(at).drop(BASE), self.keys))
        return cl.state_as_of(events, self.keys, at)

    def compact(self, horizon) -> None:
        """Store the base for ``horizon``, built from the nearest one before it; nothing happens if it is there."""
        micros = int(cl.instant(horizon).timestamp() * 1_000_000)
        if micros in self.bases():
            return
        events = history.restore_unsent(history.without_null_keys(self.events(horizon).drop(BASE), self.keys))
        last = cl.last_per_key(cl.after_last_truncate(events), self.keys)
        last.where(F.col("__m_op").isin("I", "U")).select(events.columns).write.parquet(f"{self.root}/{micros:020d}-{uuid.uuid4().hex}")
