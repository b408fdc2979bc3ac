"""From hash buckets to connected components of confirmed links.

Rows that share a bucket are candidates. Buckets that overlap form clusters, and a
cluster's full contents are compared inside tasks, each pair by the exact size of its
intersection. A task returns no more links than it needs to join what belongs
together, so their number grows with the rows and not with the pairs. A large
cluster is cut into blocks, and every two blocks meet in a task of their own, which
bounds a task's memory and leaves out no pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import text_blocks, whole_groups
from tablesync.llm.components import components
from tablesync.llm.sizes import counted_side

BLOCK_ROWS = 500
PART_BYTES = 1 << 20
_COLUMNS = 2048


def linked_components(
    members: DataFrame, contents: DataFrame, sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], percent: int
) -> DataFrame:
    """(node, root) of every node with a confirmed link; root is the smallest node of its component.

    ``members`` has (bucket, node) rows and ``contents`` (node, content); a node that
    stands there repeatedly is taken with one of its contents. ``sets`` turns a
    column of contents into sorted distinct 64-bit elements, end to end, and their
    bounds. Two nodes are linked if 100 * |A and B| >= ``percent`` * |A or B|.
    """
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = members.join(hubs, "bucket").where("node <> hub").select("hub", "node").distinct()
    clusters = components(near).withColumnRenamed("root", "cluster")

    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("n")), "cluster").select(
        "cluster", "node", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    cell = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))
    cells = placed.select("node", cell.alias("cell"))
    held = contents.join(counted_side(clusters.select("node")), "node", "left_semi").dropDuplicates(["node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            for part in _bounded_parts(batch):
                cell, nodes = part.column("cell").to_numpy(), part.column("node").to_numpy()
                values, bounds = _all_sets(part.column("content"), sets)
                cuts = _group_starts(cell)
                roots = [a + _joined(values[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], percent) for a, b in zip(cuts, cuts[1:])]
                first = np.concatenate(roots)
                moved = np.flatnonzero(first != np.arange(len(first)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[first[moved]])], names=["a", "b"])

    kind = members.schema["node"].dataType.simpleString()
    met = cells.join(held, "node").repartition("cell").sortWithinPartitions("cell")
    return components(met.mapInArrow(compare, f"a {kind}, b {kind}"))


def _group_starts(values: np.ndarray) -> list[int]:
    """Where runs of equal values begin, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1, [len(values)])).tolist()


def _bounded_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of whole cells with at most ``PART_BYTES`` of content each; a larger cell stands alone."""
    ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(batch.column("content")), 0).to_numpy())))
    start = stop = 0
    for cut in _group_starts(batch.column("cell").to_numpy())[1:]:
        if ends[cut] - ends[start] > PART_BYTES and stop > start:
            yield batch.slice(start, stop - start)
            start = stop
        stop = cut
    yield batch.slice(start)


def _all_sets(contents: pa.Array, sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sets of all ``contents``, computed for a block of text at a time, which bounds what lies in memory besides."""
    found = [sets(block.column("content")) for block, _, _ in text_blocks(pa.record_batch({"content": contents}), "content")]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in found])
    return np.concatenate([values for values, _ in found]), np.concatenate(([0], np.cumsum(sizes)))


def _joined(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that links lead to, itself included."""
    sizes = np.diff(bounds)
    if len(sizes) == 2:
        common = len(np.intersect1d(values[: bounds[1]], values[bounds[1] :], assume_unique=True))
        return np.array([0, 0 if common and 100 * common >= percent * (len(values) - common) else 1])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, element, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, _COLUMNS):
        a, b = np.searchsorted(element, (first, first + _COLUMNS))
        held = np.zeros((len(sizes), _COLUMNS), np.float32)
        held[owner[a:b], element[a:b] - first] = 1
        common += held @ held.T
    total = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * total) & (common > 0)
    np.fill_diagonal(linked, True)
    roots = np.arange(len(sizes))
    while True:
        lower = np.where(linked, roots, len(sizes)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, roots):
            return roots
        roots = lower
