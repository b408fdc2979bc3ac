"""BI folder trees stored as materialized paths (``/12/345/``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.skew import salted_left_join


def path_explode(collections: DataFrame) -> DataFrame:
    """One row per path piece: 1-based ``pos`` (root first) and ``part`` as a number.

    A root (``'/'``) gives one row with ``pos`` 1 and a NULL part.
    """
    pieces = F.split(F.btrim(F.col("location"), F.lit("/")), "/")
    exploded = collections.select("id", F.posexplode(pieces).alias("p", "piece"))
    return exploded.select(
        "id",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.expr("try_cast(nullif(piece, '') AS bigint)").alias("part"),
    )


def collection_ancestors(collections: DataFrame, salts: int = 16) -> DataFrame:
    """Ancestor names root to parent, then the collection's own name.

    NULL for a root; an ancestor id with no row gives a NULL element.  The
    path pieces are joined back to the tree with a salted join, because the
    top folders appear in nearly every path.
    """
    parts = path_explode(collections).join(collections.select("id", F.col("name").alias("own")).hint("merge"), "id")
    names = collections.select(F.col("id").alias("anc_id"), F.col("name").alias("anc_name"))
    joined = salted_left_join(parts, "part", names, "anc_id", salts)
    grouped = joined.groupBy("id", "own").agg(
        F.sort_array(F.collect_list(F.struct("pos", "part", "anc_name"))).alias("chain")
    )
    is_root = F.forall("chain", lambda x: x["part"].isNull())
    parents = F.concat(F.transform("chain", lambda x: x["anc_name"]), F.array(F.col("own")))
    return grouped.select("id", F.when(is_root, F.lit(None)).otherwise(parents).alias("parents"))


def slug(name: Column) -> Column:
    """Each code point that is not an ASCII letter or digit becomes ``-`` (runs kept), lower-cased."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", "-"))


def entity_url(site: Column, kind: Column, entity_id: Column, name: Column) -> Column:
    """``site/kind/id-slug``; NULL if any argument is NULL."""
    return F.concat(site, F.lit("/"), kind, F.lit("/"), entity_id.cast("string"), F.lit("-"), slug(name))
