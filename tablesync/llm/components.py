"""Connected components of a link table by distributed union-find.

Links are (a, b) pairs of node ids. Each round hangs every node below the
smallest node known to be connected to it, first for larger neighbours, then
for smaller ones, until the forest is flat. The state is one row for each link at
most, kept in the session's shared checkpoint folder between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import cut_lineage


def _below_smallest(directed: DataFrame, keep: str) -> DataFrame:
    """Hang each node's neighbours (``keep``: "larger" ones or "all") below its smallest neighbour.

    ``directed`` has (u, v) rows. The minimum is aggregated before the join, so
    a node with very many neighbours reaches the shuffle as a few rows; adaptive
    execution splits its side of the join.
    """
    least = directed.groupBy("u").agg(F.min("v").alias("m"))
    if keep == "larger":
        least = least.select("u", F.least("u", "m").alias("m"))
        hung = directed.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hung = directed.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.unionByName(least.select("u", F.col("m").alias("v")))
    return hung.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node of its component.

    ``links`` has two columns of node ids in any direction; links with a NULL
    end and from a node to itself say nothing. No links give an empty table.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = cut_lineage(edges.where("u <> v and {0} is not null and {1} is not null".format("u", "v")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _below_smallest(both, "larger")
        edges = cut_lineage(_below_smallest(larger, "all"))
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and checksum: equal after a round that changed nothing."""
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(mixed)).first())
