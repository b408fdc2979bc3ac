"""Exact top-k search by term-at-a-time accumulation.

Vectors are rows of integer weights over their components (the terms). Data and
queries are packed into blocks. In a task, each component that a block of queries
uses scatters query weight times posting weight into a dense array of scores, one
for each row of the data block; a partition selection keeps each query's best k, and the
partial lists of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import cut_lineage


def quantize(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024) -> DataFrame:
    """(id, weights): floor(scale * x) of every component x, taken as double.

    Rows with a NULL id or vector, or with a NULL or non-finite component, are left out.
    """
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    weights = F.transform(x, lambda c: F.floor(c * scale).cast("long"))
    return vectors.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), weights.alias("weights")
    )


def _pack(rows: DataFrame, block_rows: int, name: str) -> DataFrame:
    """Rows as blocks: ids, row starts and weights, each as packed bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                part = batch.slice(start, block_rows)
                weights = part.column("weights")
                sizes = pc.list_value_length(weights).to_numpy(zero_copy_only=False)
                packed = [
                    part.column("id").to_numpy(zero_copy_only=False).astype(np.int64),
                    np.concatenate(([0], np.cumsum(sizes))).astype(np.int64),
                    weights.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in packed], names=[f"{name}_{c}" for c in ("ids", "starts", "weights")])

    return rows.mapInArrow(run, ", ".join(f"{name}_{c} binary" for c in ("ids", "starts", "weights")))


def _postings(starts: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(term, rows, weights) of every component that some row holds with a weight other than 0."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    terms = np.arange(len(weights)) - starts[rows]
    used = np.flatnonzero(weights)
    used = used[np.argsort(terms[used], kind="stable")]
    cuts = np.flatnonzero(np.diff(terms[used])) + 1
    for own in np.split(used, cuts) if len(used) else ():
        yield int(terms[own[0]]), rows[own], weights[own]


def _block_scores(queries: list[np.ndarray], data: list[np.ndarray]) -> np.ndarray:
    """Inner products, one row for each query and one column for each data row."""
    scores = np.zeros((len(queries[0]), len(data[0])), np.int64)
    asked = {term: (rows, weights) for term, rows, weights in _postings(*queries[1:])}
    for term, rows, weights in _postings(*data[1:]):
        if term in asked:
            for query, weight in zip(*asked[term]):
                if len(rows) == scores.shape[1]:
                    scores[query] += weight * weights
                else:
                    scores[query, rows] += weight * weights
    return scores


def top_k(queries: DataFrame, data: DataFrame, k: int = 10, query_rows: int = 256, data_rows: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` data rows with the highest inner product.

    Both tables are (id, weights) as ``quantize`` gives them; vectors may differ
    in length, missing components count as 0. A query is not compared with rows
    of its own id. Equal scores go to the smaller id. A query with fewer than
    ``k`` candidates gets all of them, one with none no row. A query id
    that is repeated is asked once, with the smallest of its vectors.

    Every query block meets every data block, so tasks hold one pair of blocks at
    a time however many queries there are. Each pair passes on ``k`` rows a query, and
    the final ranking cuts those down again before it shuffles.
    """
    asked = cut_lineage(_pack(queries.groupBy("id").agg(F.min("weights").alias("weights")), query_rows, "q"))
    held = cut_lineage(_pack(data, data_rows, "d"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                blocks = [np.frombuffer(column[row].as_py(), np.int64) for column in batch.columns]
                query_ids, ids = blocks[0], blocks[3]
                scores = _block_scores(blocks[:3], blocks[3:])
                found = [_best(scores[q], ids, query_ids[q], k) for q in range(len(query_ids))]
                sizes = [len(f) for f in found]
                best = np.concatenate(found)
                of = np.repeat(np.arange(len(found)), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[of]), pa.array(ids[best]), pa.array(scores[of, best])], names=["query_id", "id", "score"])

    partial = asked.crossJoin(held).mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores, equal scores by smaller id, without the row of id ``own``."""
    places = np.flatnonzero(ids != own)
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]
