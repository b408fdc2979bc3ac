"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_left_join(big: DataFrame, big_key: str, small: DataFrame, small_key: str, salts: int = 16) -> DataFrame:
    """``big LEFT JOIN small ON big_key = small_key`` with the hot keys spread out.

    Each row of ``big`` takes a salt from a hash of the whole row, and
    ``small`` (one row per key) is repeated once per salt, so a key carried by
    a third of ``big`` lands on ``salts`` tasks instead of one.  The lookup
    side grows ``salts`` times, which is the price of the spread.  Spark would judge
    it by its size before that and send it to every task, so a sort-merge join is asked for.
    """
    salt_range = F.sequence(F.lit(0), F.lit(salts - 1))
    b = big.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int"))
    s = small.withColumn("__salt", F.explode(salt_range)).hint("merge")
    joined = b.join(s, (b[big_key] == s[small_key]) & (b["__salt"] == s["__salt"]), "left")
    return joined.drop(b["__salt"]).drop(s["__salt"])
