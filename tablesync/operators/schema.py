"""Schemas of change streams: newest descriptor, add-only evolution, drift.

Every spool event carries its table descriptor (``__tb``).  These operators
reduce descriptors per table with partial aggregates, or look at the previous
event's descriptor through a bucketed ordered scan, so no table's whole
stream is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators import ordered

SPOOL_ORDER = ("__tx_commit_ts", "__tx_id", "__m_ord", "file_name", "line_no")


def _order(cols: Sequence[str] = SPOOL_ORDER):
    return F.struct(*[F.col(c) for c in cols])


def latest_schema(events: DataFrame, order: Sequence[str] = SPOOL_ORDER) -> DataFrame:
    """Per table, the descriptor of its last event: column names, types and count."""
    last = events.groupBy("fqn").agg(F.max_by(F.col("__tb"), _order(order)).alias("tb"))
    return last.select(
        "fqn",
        F.transform("tb.columns", lambda c: c["name"]).alias("columns"),
        F.transform("tb.columns", lambda c: c["dtype"]).alias("dtypes"),
        F.size("tb.columns").cast("int").alias("n_columns"),
    )


def schema_evolve(events: DataFrame, order: Sequence[str] = SPOOL_ORDER) -> DataFrame:
    """Add-only evolution plan: every column ever listed, in first-seen order.

    Per (table, column): 1-based position, source type when first seen, the
    commit time of the first event listing it, and whether the table's first
    event already had it.
    """
    pos = _order(order)
    cols = events.select("fqn", pos.alias("at"), F.posexplode("__tb.columns").alias("idx", "c"))
    first = cols.groupBy("fqn", F.col("c.name").alias("column")).agg(
        F.min(F.struct("at", "idx", F.col("c.dtype").alias("dtype"))).alias("f")
    )
    start = events.groupBy("fqn").agg(F.min(pos).alias("start"))
    w = Window.partitionBy("fqn").orderBy(F.col("f.at"), F.col("f.idx"))
    return first.join(start, "fqn").select(
        "fqn",
        "column",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("f.dtype").alias("dtype"),
        F.col("f.at.__tx_commit_ts").alias("added_at"),
        (F.col("f.at") == F.col("start")).alias("initial"),
    )


def schema_drift(events: DataFrame, order: Sequence[str] = SPOOL_ORDER, bucket_seconds: int = 3600) -> DataFrame:
    """Changes an add-only log cannot take, between consecutive descriptors of a table.

    ``dropped``: a name no longer listed; ``retyped``: same name, another
    source type.  One row per (table, column, change) with the commit time
    where it was first seen.  Only change points (descriptor differs from the
    previous event's) are compared, against a small table of distinct
    descriptors.
    """
    ev = events.withColumn("__h", F.xxhash64(F.to_json("__tb.columns")))
    bucket = F.floor(F.unix_seconds(F.col("__tx_commit_ts")) / F.lit(bucket_seconds))
    scanned = ordered.scan(ev.select("fqn", *order, "__h"), ["fqn"], order, bucket, previous={"__prev": "__h"})
    changes = scanned.where(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("__h")))
    descs = ev.groupBy("fqn", "__h").agg(F.first("__tb.columns").alias("cols"))
    cur = descs.select("fqn", F.col("__h"), F.col("cols").alias("cur"))
    prev = descs.select("fqn", F.col("__h").alias("__prev"), F.col("cols").alias("prev"))
    pairs = changes.join(cur, ["fqn", "__h"]).join(prev, ["fqn", "__prev"])
    old = pairs.select("fqn", "__tx_commit_ts", "cur", F.explode("prev").alias("p"))
    now = F.filter("cur", lambda c: c["name"] == F.col("p.name"))
    drift = old.select(
        "fqn",
        F.col("p.name").alias("column"),
        F.when(F.size(now) == 0, F.lit("dropped"))
        .when(F.get(now, 0)["dtype"] != F.col("p.dtype"), F.lit("retyped"))
        .alias("change"),
        "__tx_commit_ts",
    ).where(F.col("change").isNotNull())
    return drift.groupBy("fqn", "column", "change").agg(F.min("__tx_commit_ts").alias("at"))
