"""Joins on key columns where NULL is a key value like any other.

A replay groups events by key with a window, and a window puts all NULL
keys in one group; merges must agree with the replay, so their joins on keys
use NULL-safe equality (``<=>``).  Spark still plans these as equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on ``keys`` with NULL-safe equality.

    The result has one copy of each key column (coalesced for full outer
    joins), like ``left.join(right, keys, how)``.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    others_left = [c for c in left.columns if c not in keys]
    others_right = [c for c in right.columns if c not in keys]
    if how in ("full_outer", "full", "outer"):
        key_cols = [F.coalesce(left[k], renamed[f"__rk_{k}"]).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [renamed[f"__rk_{k}"].alias(k) for k in keys]
    else:
        key_cols = [left[k] for k in keys]
    return joined.select(*key_cols, *[left[c] for c in others_left], *[renamed[c] for c in others_right])
