"""Reconciling a replica with its source: fingerprints, stepwise rounding, row diffs.

Fingerprints are single-pass aggregates (partial on every map task, one
tiny final row per side), so comparing two huge tables costs two scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.numeric import numeric_form

MAX_PLACES = 6


def numeric_forms(df: DataFrame, columns: Sequence[str], source_types: Mapping[str, str] | None = None) -> DataFrame:
    """The numeric form of each of ``columns`` (same names)."""
    types = dict(source_types or {})
    return df.select(*[numeric_form(F.col(c), df.schema[c].dataType, types.get(c)).alias(c) for c in columns])


def column_fingerprint(df: DataFrame, columns: Sequence[str], source_types=None) -> DataFrame:
    """One row per column: mean of the non-NULL numeric forms and their count."""
    forms = numeric_forms(df, columns, source_types)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).cast("double").alias(f"a{i}"), F.count(c).alias(f"n{i}")]
    row = forms.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"a{i}").alias("avg_value"), F.col(f"n{i}").alias("values")) for i, c in enumerate(columns)])
    )
    return row.select(stacked.alias("s")).select("s.*")


def _side(df: DataFrame, columns: Sequence[str], source_types, tag: str) -> DataFrame:
    forms = numeric_forms(df, columns, source_types)
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.avg(c).cast("double").alias(f"a{i}") for i, c in enumerate(columns)]
    row = forms.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"a{i}").alias(f"{tag}_avg")) for i, c in enumerate(columns)]))
    return row.select(stacked.alias("s"), F.col("rows").alias(f"{tag}_rows")).select("s.*", f"{tag}_rows")


def match_places(a, b, max_places: int = MAX_PLACES):
    """Largest p in max..0 where both values rounded to p places agree, else NULL."""
    expr = None
    for p in range(max_places, -1, -1):
        hit = F.when(F.round(a, p) == F.round(b, p), F.lit(p))
        expr = hit if expr is None else F.coalesce(expr, hit)
    return expr.cast("int")


def reconcile(a: DataFrame, b: DataFrame, columns: Sequence[str], source_types=None, max_places: int = MAX_PLACES) -> DataFrame:
    """Per column: both means and row counts, the agreeing precision and pass/fail.

    A column passes when the means agree at some precision or are both NULL;
    a NULL on one side only fails.
    """
    left = _side(a, columns, source_types, "a")
    right = _side(b, columns, source_types, "b")
    joined = left.join(right, "column")
    places = match_places(F.col("a_avg"), F.col("b_avg"), max_places)
    status = F.when(places.isNotNull() | (F.col("a_avg").isNull() & F.col("b_avg").isNull()), F.lit("pass")).otherwise(F.lit("fail"))
    return joined.select("column", "a_avg", "b_avg", "a_rows", "b_rows", places.alias("match_places"), status.alias("status"))


def raise_on_mismatch(report: DataFrame, label: str = "reconciliation") -> DataFrame:
    """Fail after listing every failing column (the report is tiny)."""
    bad = report.where(F.col("status") == "fail").collect()
    if bad:
        lines = "\n".join(f"  {r.asDict()}" for r in bad)
        raise AssertionError(f"{label}: {len(bad)} column(s) differ\n{lines}")
    return report


def row_diff(source: DataFrame, replica: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys missing on either side, or present on both with differing columns.

    Columns compare NULL-safe; ``columns`` lists differing ones in source
    order (NULL unless ``changed``).  One full outer join on the keys.
    """
    others = [c for c in source.columns if c not in keys]
    s = source.select(*keys, F.struct(*others).alias("s"))
    r = replica.select(*keys, F.struct(*[F.col(c) for c in others]).alias("r"))
    j = s.join(r, list(keys), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col("s")[c].eqNullSafe(F.col("r")[c]), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    kind = F.when(F.col("r").isNull(), F.lit("source_only")).when(F.col("s").isNull(), F.lit("replica_only")).otherwise(F.lit("changed"))
    out = j.select(*keys, kind.alias("kind"), diffs.alias("d"))
    out = out.where((F.col("kind") != "changed") | (F.size("d") > 0))
    return out.select(*keys, "kind", F.when(F.col("kind") == "changed", F.col("d")).alias("columns"))
