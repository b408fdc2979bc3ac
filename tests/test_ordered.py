"""Ordered scans against a plain loop, and look-ahead over a large bucket."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablesync.operators import ordered


def test_scan_equals_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(p, s, rng.choice([None, None, s * 10]), rng.random() < 0.3, rng.random() < 0.2) for p in ("a", None, "b") for s in rng.sample(range(200), 90)]
    df = spark.createDataFrame(rows, "p string, s int, v int, hit boolean, reset boolean")
    for size in (1, 7, 1000):
        got = ordered.scan(
            df, ["p"], ["s"], F.floor(F.col("s") / size), forward={"f": "v"}, backward={"b": "v"}, previous={"q": "v"},
            counts={"c": F.col("hit")}, segments={"g": (F.col("hit"), F.col("reset"))},
        )
        found = {(r.p, r.s): (r.f, r.b, r.q, r.c, r.g) for r in got.collect()}
        expected = {}
        for part in ("a", None, "b"):
            own = sorted(r for r in rows if r[0] == part)
            for i, row in enumerate(own):
                values = [r[2] for r in own]
                last = lambda vs: next((v for v in reversed(vs) if v is not None), None)
                since = max((k for k in range(i + 1) if own[k][4]), default=-1)
                expected[part, row[1]] = (
                    last(values[: i + 1]), next((v for v in values[i + 1 :] if v is not None), None), last(values[:i]),
                    sum(r[3] for r in own[: i + 1]), sum(r[3] for r in own[since + 1 : i + 1]),
                )
        assert found == expected


def test_look_ahead_stays_linear_in_a_large_bucket(spark):
    """100,000 rows of one bucket whose next value stands at the very end."""
    df = spark.range(100_000).select("id", F.when(F.col("id") == 99_999, F.lit("end")).alias("v"))
    scanned = ordered.scan(df, [], ["id"], F.lit(0), backward={"next": "v"})
    assert scanned.where("next = 'end'").count() == 99_999
