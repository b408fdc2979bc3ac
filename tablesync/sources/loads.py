"""Loading batches into day-partitioned tables by overwrite or append."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.replica import ReplicaStore

OVERWRITE, APPEND = "OVERWRITE", "APPEND"


def load_table(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    partition_col: str | None,
    cluster_cols: Sequence[str] | None = None,
    strategy: str = OVERWRITE,
    replace: bool = False,
) -> ReplicaStore:
    """Load ``batch`` into the table at ``path``, creating it day-partitioned if missing.

    Unless ``replace`` is set, the load is refused when an existing
    (name, type) pair is absent from the batch, or the partition column or
    the set of cluster columns differs.  ``OVERWRITE`` replaces the whole
    table, ``APPEND`` adds to it.  The batch is always written in full before
    the table's manifest moves to it, so a failed load changes nothing.
    """
    table = ReplicaStore(spark, path, partition_col, cluster_cols)
    if not replace:
        table.check_layout(batch.schema)
    if strategy == OVERWRITE or replace or not table.exists():
        table.write_full(batch, None)
    elif strategy == APPEND:
        table.append(batch)
    else:
        raise ValueError(f"unknown load strategy {strategy!r}")
    return table
