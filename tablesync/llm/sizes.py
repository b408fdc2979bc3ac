"""Joins that broadcast a side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import cut_lineage

#: 8-byte values that a broadcast may hold (some tens of megabytes).
BROADCAST_VALUES = 4_000_000


def counted_side(side: DataFrame, values: int = BROADCAST_VALUES) -> DataFrame:
    """``side`` materialized, with a broadcast hint if it holds at most ``values`` values.

    Columns count one value a row, arrays their length (short strings count as one
    too). A larger side is shuffled and hashed, so that the rows it meets, often with
    their texts, are not sorted too.
    """
    held = cut_lineage(side)
    arrays = [F.coalesce(F.size(name), F.lit(0)) for name, kind in side.dtypes if kind.startswith("array")]
    size = held.agg(F.sum(sum(arrays, F.lit(len(side.columns) - len(arrays))).cast("long"))).first()[0]
    return held.hint("broadcast" if (size or 0) <= values else "shuffle_hash")
