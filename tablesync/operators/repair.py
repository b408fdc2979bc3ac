"""Finding where a replica differs from its source, and mending only that.

Both sides are reduced to one digest per range of keys, so only a few numbers per range
are shuffled. Rows are looked at one by one in ranges whose digests differ, and only the
day partitions that hold differing rows are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.keys import join_on_keys
from tablesync.session import cut_lineage
from tablesync.sources.replica import DAY, ReplicaStore, day_of

RANGE = "range_start"
REPORT = (RANGE, "source_rows", "replica_rows", "inserted", "updated", "deleted")


def range_of(key: str, width: int) -> Column:
    """First key of the range that holds ``key``; NULL keys are a range of their own."""
    return (F.col(key) - F.pmod(F.col(key), F.lit(width))).cast("bigint")


def digests(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Rows and a digest of all ``columns`` for each value of ``by``, whatever the order of rows.

    Equal rows always give equal digests. They are sums of two 64-bit hashes, each in
    halves, so repeated rows count and sums don't overflow. A hash passes over NULLs,
    so the places of the NULLs are hashed too.
    """
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    hashes = df.select(by, F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("second"), *columns, nulls).alias("b"))
    halves = [part for h in ("a", "b") for part in (F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    return hashes.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.sum(p) for p in halves]).alias("digest"))


def differences(source: DataFrame, replica: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Values of ``by`` whose rows differ, with ``source_rows`` and ``replica_rows``."""
    left = digests(source, by, columns).select(by, F.col("rows").alias("source_rows"), F.col("digest").alias("__s"))
    right = digests(replica, by, columns).select(by, F.col("rows").alias("replica_rows"), F.col("digest").alias("__r"))
    both = join_on_keys(left, right, [by], "full_outer").where(~F.col("__s").eqNullSafe(F.col("__r")))
    return both.select(by, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("source_rows", "replica_rows")])


def within(df: DataFrame, ranges: DataFrame, key: str, width: int) -> DataFrame:
    """Rows of ``df`` in ``ranges``; files whose keys lie outside all of them are not read."""
    ends = ranges.agg(F.min(RANGE).alias("lo"), F.max(RANGE).alias("hi")).first()
    near = F.col(key).isNull() if ends.lo is None else F.col(key).isNull() | F.col(key).between(ends.lo, ends.hi + width - 1)
    return join_on_keys(df.where(near).withColumn(RANGE, range_of(key, width)), ranges.select(RANGE), [RANGE], "left_semi")


def repair_replica(store: ReplicaStore, source: DataFrame, key: str, width: int = 100) -> DataFrame:
    """Make the stored replica equal ``source``; one report row per range of ``width`` keys that differed.

    ``source`` needs the replica's columns and must not change while this runs. The repaired
    replica is published as one new version with the old cutoff, so later merges go on
    from there. It is then compared with the source again, and a difference is an error.
    A replica without differences is left alone. Several rows with one key are replaced together.
    """
    schema = store.schema()
    columns = schema.names
    source = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    by_range = lambda df: df.withColumn(RANGE, range_of(key, width))
    ranges = cut_lineage(differences(by_range(source), by_range(store.read()), RANGE, columns))
    if ranges.isEmpty():
        none = F.lit(0).cast("bigint")
        return ranges.select(*REPORT[:3], *[none.alias(c) for c in REPORT[3:]])
    wanted, held = within(source, ranges, key, width), within(store.read(), ranges, key, width)
    changed = cut_lineage(differences(wanted, held, key, columns))
    day = day_of(store.partition_col).alias(DAY)
    moved = [join_on_keys(df, changed.select(key), [key], "left_semi") for df in (wanted, held)]
    days = [r[0] for r in moved[0].select(day).union(moved[1].select(day)).distinct().collect()]
    kept = join_on_keys(store.read(days=days), changed.select(key), [key], "left_anti")
    store.write_partial(kept.unionByName(moved[0].select(*columns)), days, store.cutoff(), schema)
    if not differences(by_range(source), by_range(store.read()), RANGE, columns).isEmpty():
        raise RuntimeError(f"replica at {store.root} still differs from its source after the repair")
    count = lambda cond, name: F.count(F.when(cond, 1)).alias(name)
    kinds = by_range(changed).groupBy(RANGE).agg(
        count(F.col("replica_rows") == 0, "inserted"),
        count((F.col("replica_rows") > 0) & (F.col("source_rows") > 0), "updated"),
        count(F.col("source_rows") == 0, "deleted"),
    )
    return join_on_keys(ranges, kinds, [RANGE]).select(*REPORT)
