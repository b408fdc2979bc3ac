"""Jobs over captured replication frames (``wal_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import wal
from tablesync.session import cut_lineage, use_utc
from tablesync.sources.tables import read_table


def decoded_frames(spark: SparkSession, root: str) -> DataFrame:
    """Decoded frames, materialized once in the shared checkpoint folder."""
    use_utc(spark)
    return cut_lineage(wal.decode_frames(read_table(spark, root, "wal_frames")))


def wal_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed relation, begin, change, truncate and commit rows from binary frames."""
    use_utc(spark)
    d = wal.decode_frames(read_table(spark, root, "wal_frames"))
    return d.select(
        "stream", "seq", "tag", "rel_oid", "rel_schema", "rel_name", "rel_columns", "final_lsn", "commit_ts",
        "xid", "old_kind", "old_tuple", "new_tuple", "trunc_oids",
    )


def tx_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each change frame inside a transaction with its transaction's position, time, id and ordinal."""
    d = decoded_frames(spark, root)
    tx = wal.attach_transactions(d)
    return tx.join(d.select("stream", "seq", "tag"), ["stream", "seq"]).select(
        "stream", "seq", "tag", "__tx_lsn", "__tx_commit_ts", "__tx_id", "__m_ord"
    )


def tx_framing_check(spark: SparkSession, root: str) -> DataFrame:
    """Frames that break transaction framing."""
    return wal.framing_violations(decoded_frames(spark, root))


def relation_versions(spark: SparkSession, root: str) -> DataFrame:
    """Column lists of each replicated table over arrival order."""
    return wal.relation_versions(decoded_frames(spark, root))


def row_events(spark: SparkSession, root: str) -> DataFrame:
    """Row events I, B, U, D with named cells, named by the relation in force."""
    d = decoded_frames(spark, root)
    return wal.row_events(d, wal.attach_relations(d)).select("stream", "seq", "op", "fqn", "cells", "unchanged")


def truncate_fanout(spark: SparkSession, root: str) -> DataFrame:
    """One data-less T event per table listed in a truncate inside a transaction."""
    d = decoded_frames(spark, root)
    tx = wal.attach_transactions(d)
    rel = wal.attach_relations(d)
    t = d.where(F.col("tag") == "T").select("stream", "seq", F.explode("trunc_oids").alias("rel_oid"))
    return t.join(tx, ["stream", "seq"]).join(rel, ["stream", "seq", "rel_oid"], "left").select(
        "stream", "seq", "rel_oid", F.col("rel.fqn").alias("fqn"), "__m_ord", "__tx_id", "__tx_commit_ts"
    )


REPAYMENT_TYPES = (
    ("id", "bigint"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
    ("loan_id", "bigint"),
    ("amount", "decimal(10,2)"),
    ("note", "string"),
)


def tuple_to_row(spark: SparkSession, root: str, schema: str = "public", table: str = "repayment") -> DataFrame:
    """Typed rows of every tuple sent for one table, NULL and unchanged cells kept apart."""
    d = decoded_frames(spark, root)
    ev = wal.row_events(d, wal.attach_relations(d)).where(
        (F.col("rel_oid").isNotNull()) & F.col("fqn").isNotNull()
    )
    rel = wal.attach_relations(d).select("stream", "seq", "rel_oid", F.col("rel.schema").alias("s"), F.col("rel.name").alias("n"))
    ev = ev.join(rel, ["stream", "seq", "rel_oid"]).where((F.col("s") == schema) & (F.col("n") == table))
    image = F.when(F.col("op").isin("B", "D"), F.lit("old")).otherwise(F.lit("new"))
    typed = [F.col("cells").getItem(c).try_cast(t).alias(c) if t != "string" else F.col("cells").getItem(c).alias(c) for c, t in REPAYMENT_TYPES]
    return ev.select("stream", "seq", image.alias("image"), *typed, "unchanged")


def frame_seq_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of lost frames per stream."""
    use_utc(spark)
    return wal.seq_gaps(read_table(spark, root, "wal_frames"))


def idle_gaps(spark: SparkSession, root: str, threshold_s: float = 60.0) -> DataFrame:
    """Silences over the warning threshold in each capture stream."""
    use_utc(spark)
    return wal.idle_gaps(read_table(spark, root, "wal_frames"), threshold_s)


def change_events(spark: SparkSession, root: str) -> DataFrame:
    """All change events inside transactions, with envelopes and named cells."""
    d = decoded_frames(spark, root)
    return wal.change_events(d, wal.attach_relations(d), wal.attach_transactions(d))


def unchanged_cell_fill(spark: SparkSession, root: str) -> DataFrame:
    """Recovered values of unchanged out-of-line cells in update events."""
    d = decoded_frames(spark, root)
    ev = wal.row_events(d, wal.attach_relations(d)).join(wal.attach_transactions(d), ["stream", "seq"])
    return wal.unchanged_fill(ev)


def relation_change_guard(spark: SparkSession, root: str) -> DataFrame:
    """Per relation message: columns added, missing and retyped, and whether capture may go on."""
    use_utc(spark)
    return wal.relation_guard(wal.decode_frames(read_table(spark, root, "wal_frames")))
