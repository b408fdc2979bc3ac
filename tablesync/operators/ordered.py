"""Ordered scans without one task per partition key.

A naive ``Window.partitionBy(stream).orderBy(seq)`` sends a whole stream (or a
whole hot key) to one task.  These scans split the order into buckets
(``seq div N``, a time slice, ...), work inside each bucket in parallel, and
stitch buckets together through a per-bucket summary that is itself tiny (one
row per bucket).  These scans are offered, all in one pass:

* ``forward``  - last non-NULL value at or before each row (carry forward)
* ``backward`` - first non-NULL value strictly after each row (carry backward)
* ``previous`` - last non-NULL value strictly before each row (a lag when
  the column is never NULL)
* ``counts``   - running count of rows matching a condition, up to and
  including each row
* ``sums``     - running sum of a column, up to and including each row
* ``segments`` - the same count restarted at every row matching a reset
  condition (rows since the last reset)

Rows must be totally ordered by ``order_cols`` within ``part_cols``; the
bucket must be monotone in that order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B = "__bucket"


def _non_null(col: Column, dtype: T.DataType) -> Column:
    """``col`` with NULL replaced by a fixed value of its type (paired with an is-null flag)."""
    if isinstance(dtype, T.StringType):
        sentinel = F.lit("")
    elif isinstance(dtype, T.BooleanType):
        sentinel = F.lit(False)
    elif isinstance(dtype, T.NumericType):
        sentinel = F.lit(0).cast(dtype)
    elif isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        sentinel = F.lit("1970-01-01").cast(dtype)
    else:
        return col
    return F.coalesce(col, sentinel)


def scan(
    df: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    forward: Mapping[str, str] | None = None,
    backward: Mapping[str, str] | None = None,
    counts: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
    segments: Mapping[str, tuple[Column, Column]] | None = None,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    segments = dict(segments or {})
    previous = dict(previous or {})
    forward = dict(forward or {})
    backward = dict(backward or {})
    counts = dict(counts or {})
    sums = dict(sums or {})
    order = [F.col(c) for c in order_cols]
    # Partition keys as non-NULL (is-null flag, value-or-sentinel) pairs: NULL
    # keys group together, and the windows, the summary and the final join all
    # hash on the same columns, so the big side is shuffled once.
    d = df.withColumn(_B, bucket)
    part = []
    for i, c in enumerate(part_cols):
        d = d.withColumn(f"__pn{i}", F.col(c).isNull()).withColumn(f"__pv{i}", _non_null(F.col(c), df.schema[c].dataType))
        part += [f"__pn{i}", f"__pv{i}"]
    for name, cond in counts.items():
        d = d.withColumn(f"__hit_{name}", F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    for name, src in sums.items():
        d = d.withColumn(f"__hit_{name}", F.coalesce(F.col(src), F.lit(0)))
    for name, (hit, reset) in segments.items():
        d = d.withColumn(f"__hit_{name}", F.when(hit, F.lit(1)).otherwise(F.lit(0)))
        d = d.withColumn(f"__rst_{name}", F.when(reset, F.lit(1)).otherwise(F.lit(0)))

    inner = Window.partitionBy(*part, _B).orderBy(*order)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A look-ahead reads the reversed order: a frame that reaches forward to the end
    # of its partition is walked again for every row, one that reaches back is not.
    reversed_inner = Window.partitionBy(*part, _B).orderBy(*[c.desc() for c in order])
    after = reversed_inner.rowsBetween(Window.unboundedPreceding, -1)
    for name, src in forward.items():
        d = d.withColumn(f"__loc_{name}", F.last(F.col(src), ignorenulls=True).over(upto))
    for name, src in backward.items():
        d = d.withColumn(f"__loc_{name}", F.last(F.col(src), ignorenulls=True).over(after))
    strictly_before = inner.rowsBetween(Window.unboundedPreceding, -1)
    for name, src in previous.items():
        d = d.withColumn(f"__loc_{name}", F.last(F.col(src), ignorenulls=True).over(strictly_before))
    for name in (*counts, *sums):
        d = d.withColumn(f"__loc_{name}", F.sum(f"__hit_{name}").over(upto))
    for name in segments:
        d = d.withColumn(f"__hc_{name}", F.sum(f"__hit_{name}").over(upto))
        d = d.withColumn(f"__rs_{name}", F.sum(f"__rst_{name}").over(upto))
        d = d.withColumn(
            f"__hr_{name}", F.last(F.when(F.col(f"__rst_{name}") == 1, F.col(f"__hc_{name}")), ignorenulls=True).over(upto)
        )

    # One row per bucket: its last/first non-NULL values and its match counts.
    ordering = F.struct(*order)
    aggs = []
    for name, src in {**forward, **previous}.items():
        aggs.append(F.max_by(F.col(src), F.when(F.col(src).isNotNull(), ordering)).alias(f"__s_{name}"))
    for name, src in backward.items():
        aggs.append(F.min_by(F.col(src), F.when(F.col(src).isNotNull(), ordering)).alias(f"__s_{name}"))
    for name in (*counts, *sums):
        aggs.append(F.sum(f"__hit_{name}").alias(f"__s_{name}"))
    for name in segments:
        # Per bucket: whether it resets, its hits, and its hits after its last reset.
        aggs.append(F.max(f"__rst_{name}").alias(f"__sr_{name}"))
        aggs.append(F.sum(f"__hit_{name}").alias(f"__st_{name}"))
        aggs.append(
            (F.sum(f"__hit_{name}") - F.coalesce(F.max(f"__hr_{name}"), F.lit(0))).alias(f"__sa_{name}")
        )
    summary = d.groupBy(*part, _B).agg(*aggs)

    outer = Window.partitionBy(*part).orderBy(_B)
    before = outer.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*part).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(c) for c in (*part, _B)]
    for name in {**forward, **previous}:
        carry.append(F.last(f"__s_{name}", ignorenulls=True).over(before).alias(f"__in_{name}"))
    for name in backward:
        carry.append(F.last(f"__s_{name}", ignorenulls=True).over(later).alias(f"__in_{name}"))
    for name in (*counts, *sums):
        carry.append(F.coalesce(F.sum(f"__s_{name}").over(before), F.lit(0)).alias(f"__in_{name}"))
    for name in segments:
        total_before = F.coalesce(F.sum(f"__st_{name}").over(before), F.lit(0))
        total_upto = F.sum(f"__st_{name}").over(outer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        last_reset = F.last(
            F.when(F.col(f"__sr_{name}") == 1, F.struct(total_upto.alias("upto"), F.col(f"__sa_{name}").alias("after"))),
            ignorenulls=True,
        ).over(before)
        carry.append(
            F.when(last_reset.isNull(), total_before)
            .otherwise(last_reset["after"] + total_before - last_reset["upto"])
            .alias(f"__in_{name}")
        )
    entering = summary.select(*carry)

    out = d.join(entering, [*part, _B], "left")
    for name in {**forward, **previous}:
        out = out.withColumn(name, F.coalesce(f"__loc_{name}", f"__in_{name}"))
    for name in backward:
        out = out.withColumn(name, F.coalesce(f"__loc_{name}", f"__in_{name}"))
    for name in counts:
        out = out.withColumn(name, (F.col(f"__loc_{name}") + F.col(f"__in_{name}")).cast("bigint"))
    for name in sums:
        out = out.withColumn(name, F.col(f"__loc_{name}") + F.col(f"__in_{name}"))
    for name in segments:
        seen_reset = F.col(f"__rs_{name}") > 0
        local = F.col(f"__hc_{name}") - F.col(f"__hr_{name}")
        carried = F.col(f"__in_{name}") + F.col(f"__hc_{name}")
        out = out.withColumn(name, F.when(seen_reset, local).otherwise(carried).cast("bigint"))
    prefixes = ("__loc_", "__in_", "__hit_", "__rst_", "__hc_", "__rs_", "__hr_")
    helpers = [c for c in out.columns if c.startswith(prefixes)] + [_B, *part]
    return out.drop(*helpers)

