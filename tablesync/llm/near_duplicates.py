"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Each permutation of the hash
space gives two signature values, the smallest and the largest hash of the set, so
half as many evaluations as with minima alone fill the bands. Documents with equal
sets are one class from the start. Classes that share a band are compared on their
full sets, and confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import NOT_SPACE, combine, lower_ascii, mix, ragged, running_hash, span_hash, text_blocks, word_spans
from tablesync.llm.components import components
from tablesync.llm.links import linked_components
from tablesync.llm.sizes import counted_side
from tablesync.session import cut_lineage

_U = np.uint64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds.

    A text with fewer than ``width`` words has one shingle, its whole sequence; one
    without words has none.
    """
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets, NOT_SPACE)
    words = span_hash(running_hash(data), starts, ends)
    grams = combine(words, width)
    sets, bounds = [], np.zeros(len(offsets), np.int64)
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        if b - a >= width:
            own = np.sort(grams[a : b - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            sets.append(combine(words[a:b], b - a) + _U(b - a))
        bounds[i + 1] = bounds[i] + (len(sets[-1]) if b > a else 0)
    return (np.concatenate(sets) if sets else np.zeros(0, _U)), bounds


def _band_hashes(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """(texts, bands) hashes of the min-max signature, ``rows`` values a band."""
    values = []
    for seed in mix(np.arange(1, (bands * rows + 1) // 2 + 1, dtype=_U)):
        permuted = hashes * (seed | _U(1))
        values += [np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)]
    # Both ends of one permutation go to different bands: value i to band i % bands.
    out = np.zeros((len(starts), bands), _U)
    for i, value in enumerate(values[: bands * rows]):
        out[:, i % bands] = mix(out[:, i % bands] * _U(31) + value)
    return out


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(id, node, size, low, high, bands): set size, 128-bit fingerprint of the set and band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                hashes, bounds = shingle_sets(data, offsets, width)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                prints = np.zeros((2, len(sizes)), _U)
                found = np.zeros((len(sizes), bands), _U)
                if len(filled):
                    starts = bounds[filled]
                    prints[0, filled] = np.add.reduceat(mix(hashes + _U(1)), starts)
                    prints[1, filled] = np.add.reduceat(mix(hashes + _U(2)), starts)
                    found[filled] = _band_hashes(hashes, starts, bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("node"), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), ragged(found.view(np.int64).ravel(), np.arange(len(sizes) + 1) * bands, pa.int64())],
                    names=["id", "node", "size", "low", "high", "bands"],
                )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, node long, size long, low long, high long, bands array<long>")


def _joined_ids(roots: DataFrame, texts: DataFrame) -> DataFrame:
    """``roots`` with the (id, node) rows of ``texts`` that share an id linked too."""
    shared = texts.join(texts.groupBy("id").agg(F.min("node").alias("other")), "id").select("node", "other")
    return components(roots.unionByName(shared.withColumnRenamed("other", "root")))


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    bands: int = 24,
    rows: int = 6,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``docs``.

    Words are what stands between white space, A-Z as a-z. Documents are linked if
    100 * |A and B| >= ``percent`` * |A or B| for their sets of ``width``-word
    shingles; component_id is the smallest id that links lead to, and kept marks
    the row that has it. A text that is NULL, empty or blank has no shingles and
    stays alone; texts of one id belong together, whatever they say; rows with a
    NULL id join no component but that of an equal text. With the given bands, a
    pair at a similarity of 0.85 is missed once in 80,000 times, one at 0.8 once in
    1,300, and nearly always only where no other pair joins the two.
    """
    source = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("node"), F.col(text_column).alias("text"))
    signed = cut_lineage(_signatures(source, width, bands, rows))
    named = signed.where("size > 0 and id is not null")
    # One text stands for all with an equal set.
    classes = cut_lineage(named.groupBy("low", "high").agg(F.min("node").alias("node"), F.min("id").alias("first")))
    firsts = named.join(classes.select("node", "low", "high"), ["node", "low", "high"], "left_semi")
    members = firsts.select("node", F.posexplode("bands").alias("band", "hash")).select(F.xxhash64("band", "hash").alias("bucket"), "node").distinct()

    def sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ((_, data, offsets),) = text_blocks(pa.record_batch({"text": texts}), "text", max_bytes=1 << 62)
        return shingle_sets(data, offsets, width)

    roots = linked_components(members, source.select("node", F.col("text").alias("content")), sets, percent)
    repeated = named.groupBy("id").agg(F.min("low").alias("l"), F.max("low").alias("h")).where("l < h").select("id")
    if not repeated.isEmpty():
        roots = _joined_ids(roots, named.drop("node").join(counted_side(repeated), "id").join(classes.drop("first"), ["low", "high"]).select("id", "node"))
    groups = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components_of = groups.join(groups.groupBy("root").agg(F.min("first").alias("component")), "root")
    placed = components_of.select("low", "high", F.col("component").alias("node"))
    joined = signed.drop("node").join(placed, ["low", "high"], "left")
    component = F.when(F.col("size") > 0, F.coalesce("node", "id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )
