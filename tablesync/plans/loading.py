"""Loading snapshot batches into day-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.changelog import instant
from tablesync.session import use_utc, work_dir
from tablesync.sources.loads import APPEND, OVERWRITE, load_table
from tablesync.sources.tables import read_table


def table_load(spark: SparkSession, root: str, split="2025-02-01 00:00") -> DataFrame:
    """Repayments before ``split`` by overwrite, then the rest by append, into one table."""
    use_utc(spark)
    repayments = read_table(spark, root, "repayments")
    path = work_dir(spark, "repayment")
    when = F.lit(instant(split))
    load_table(spark, repayments.where(F.col("created_at") < when), path, "created_at", ["id"], OVERWRITE)
    table = load_table(spark, repayments.where(F.col("created_at") >= when), path, "created_at", ["id"], APPEND)
    return table.read()
