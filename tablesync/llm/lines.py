"""Fuzzy line deduplication by MinHash.

Every line becomes the set of its character shingles. The set is hashed once; the
hashes fall into bins, and the smallest of each bin is the line's signature. Bands
of the signature bring similar lines together, their exact Jaccard similarity is
checked on the text, and confirmed links are joined by distributed union-find. Of
each component the first line stays: that of the smallest document id, then the
smallest line number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import NOT_SPACE, byte_table, distinct_by_row, mix, running_hash, span_hash, text_blocks, word_spans
from tablesync.llm.links import linked_components
from tablesync.llm.sizes import counted_side
from tablesync.session import cut_lineage

_U = np.uint64
_IN_LINE = byte_table(b"\n")
_EMPTY = np.uint32(0xFFFFFFFF)
SHINGLE = 8


def _shingle_hashes(sums: np.ndarray, characters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of every shingle of the lines that reach from character ``low`` to ``high``; a short line is one."""
    counts = np.maximum(high - low - SHINGLE + 1, 1)
    line = np.repeat(np.arange(len(low)), counts)
    first = np.arange(len(line)) + np.repeat(low - np.cumsum(counts) + counts, counts)
    last = np.minimum(first + SHINGLE, np.repeat(high, counts))
    return line, span_hash(sums, characters[first], characters[last])


class _Lines:
    """The lines of a block of texts that are not blank: spans, hashes, text and line numbers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, firsts = word_spans(data, offsets, _IN_LINE)
        self.data, self.sums = data, running_hash(data)
        self.characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        low, high = np.searchsorted(self.characters, starts), np.searchsorted(self.characters, ends)
        visible = np.concatenate(([0], np.cumsum(NOT_SPACE[data])))
        filled = visible[ends] > visible[starts]
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        breaks = np.concatenate(([0], np.cumsum(data == 10)))
        self.number = (breaks[starts] - breaks[offsets[text]])[filled]
        self.starts, self.ends, self.text, self.low, self.high = starts[filled], ends[filled], text[filled], low[filled], high[filled]
        self.hashes = span_hash(self.sums, self.starts, self.ends)

    def signatures(self, chosen: np.ndarray, bins: int) -> np.ndarray:
        """(lines, bins) smallest shingle hash of each bin; an empty bin borrows from another."""
        low, high = self.low[chosen], self.high[chosen]
        line, hashes = _shingle_hashes(self.sums, self.characters, low, high)
        signature = np.full(len(chosen) * bins, _EMPTY)
        place = line * bins + ((hashes >> _U(32)) * _U(bins) >> _U(32)).astype(np.int64)
        np.minimum.at(signature, place, hashes.astype(np.uint32) >> np.uint32(1))
        signature = signature.reshape(-1, bins)
        single = np.count_nonzero(signature != _EMPTY, axis=1) == 1
        signature[single] = signature[single].min(axis=1, keepdims=True)  # all that its bins could borrow
        full, turn = signature.copy(), 0
        rows, columns = np.nonzero(signature == _EMPTY)
        while len(rows):
            turn += 1
            source = (mix(columns.astype(_U) * _U(1000003) + _U(turn)) % _U(bins)).astype(np.int64)
            borrowed = full[rows, source]
            signature[rows, columns] = borrowed
            open_ = borrowed == _EMPTY
            rows, columns = rows[open_], columns[open_]
        return signature


def _bands(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(bucket, node) of the lines of ``docs``: a hash of each band, and the line's own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                lines = _Lines(data, offsets)
                nodes, chosen = np.unique(lines.hashes, return_index=True)
                if not len(nodes):
                    continue
                values = lines.signatures(chosen, bands * rows).reshape(len(nodes), bands, rows).astype(_U)
                bucket = np.broadcast_to(np.arange(bands, dtype=_U), (len(nodes), bands))
                for k in range(rows):
                    bucket = mix(bucket * _U(31) + values[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64).ravel()), pa.array(np.repeat(nodes.view(np.int64), bands))], names=["bucket", "node"]
                )

    return docs.select("text").mapInArrow(run, "bucket long, node long")


def _shared(bands: DataFrame) -> DataFrame:
    """The distinct rows of buckets that hold more than one line, from one sorted pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)
        sent = False  # whether ``last`` has been returned

        for batch in batches:
            new = np.stack([batch.column("bucket").to_numpy(), batch.column("node").to_numpy()])
            rows = np.concatenate((last, new), axis=1)
            changes = np.any(rows[:, 1:] != rows[:, :-1], axis=0)
            first = np.concatenate(([True], changes))
            rows = rows[:, first]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.concatenate(([False], same)) | np.concatenate((same, [False]))
            out = keep.copy()
            if last.size and sent:
                out[0] = False
            sent = bool(keep[-1]) if rows.shape[1] > 1 or not last.size else sent
            last = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(r[out]) for r in rows], names=["bucket", "node"])

    return bands.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(run, "bucket long, node long")


def _places(docs: DataFrame) -> DataFrame:
    """(node, id, key, line) of every line of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                lines = _Lines(data, offsets)
                own = part.select(["id", "key"]).take(pa.array(lines.text))
                yield pa.RecordBatch.from_arrays([pa.array(lines.hashes.view(np.int64)), *own.columns, pa.array(lines.number)], names=["node", "id", "key", "line"])

    return docs.mapInArrow(run, f"node long, id {docs.schema['id'].dataType.simpleString()}, key long, line long")


def _texts(docs: DataFrame) -> DataFrame:
    """(node, content) with the text of every line of ``docs``, once a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                lines, whole = _Lines(data, offsets), data.tobytes()
                nodes, chosen = np.unique(lines.hashes, return_index=True)
                texts = [whole[a:b] for a, b in zip(lines.starts[chosen].tolist(), lines.ends[chosen].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(texts, pa.string())], names=["node", "content"])

    return docs.select("text").mapInArrow(run, "node long, content string")


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each line's character shingles, end to end, and their bounds."""
    ((_, data, offsets),) = text_blocks(pa.record_batch({"text": lines}), "text", max_bytes=1 << 62)
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    at = np.searchsorted(characters, offsets)
    line, hashes = _shingle_hashes(running_hash(data), characters, at[:-1], at[1:])
    return distinct_by_row(hashes, np.searchsorted(line, np.arange(len(lines) + 1)))


def _line_masks(lines: DataFrame) -> DataFrame:
    """(key, removed) of (key, line) rows: a number for each 32 lines of a text, their place above a bit for each line.

    Most texts need one number, so the table stays small enough to be sent to the texts.
    """
    bit = F.expr("shiftleft(1L, cast(line % 32 AS int))")
    masks = lines.groupBy("key", F.shiftright("line", 5).alias("place")).agg(F.bit_or(bit).alias("bits"))
    return masks.groupBy("key").agg(F.collect_list(F.shiftleft("place", 32).bitwiseOR(F.col("bits"))).alias("removed"))


def _is_marked(mask: Column, line: Column) -> Column:
    """Whether ``line`` is one of the lines that ``mask`` stands for."""
    return (F.shiftright(mask, 32) == F.shiftright(line, 5)) & (F.getbit(mask, line % 32) == 1)


def dedup_lines(
    docs: DataFrame,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    bands: int = 10,
    rows: int = 4,
) -> DataFrame:
    """``docs`` with only one line of each group of similar lines, and n_removed, the lines taken out.

    Lines end at newlines. Two lines are linked if their sets of eight-character
    shingles have a Jaccard similarity of ``percent`` per cent or more; bands find
    199 of 200 pairs at 80 per cent and more above it. A line of fewer than eight
    characters is one shingle, so only its exact copies are similar. Blank lines
    always stay. A text of which nothing is removed stays as it is, a NULL one NULL;
    a text that loses all its lines is empty. Rows equal in id and text keep the
    same lines. All columns of ``docs`` are returned; one called n_removed is
    replaced.
    """
    source = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    members = cut_lineage(_shared(_bands(source, bands, rows)))
    roots = linked_components(members, _texts(source), _shingles, percent)
    places = cut_lineage(_places(source))
    first = F.min(F.struct("id", "line", "key"))
    nodes = places.groupBy("node").agg(first.alias("first"), F.count("*").alias("n"))
    nodes = nodes.join(roots, "node", "left").withColumn("linked", F.col("root").isNotNull())
    several = cut_lineage(nodes.where("n > 1 or linked").withColumn("root", F.coalesce("root", "node")))
    kept = several.groupBy("root").agg(F.min("first").alias("kept"))
    group = several.select("node", "root").join(kept, "root").select("node", "kept")
    extra = places.join(group, "node").where(~(F.col("key").eqNullSafe(F.col("kept.key")) & (F.col("line") == F.col("kept.line"))))
    removed = counted_side(_line_masks(extra))

    left = F.filter(F.split(text_column, "\n"), lambda _, i: ~F.exists("__removed", lambda mask: _is_marked(mask, i)))
    keyed = docs.withColumn("__key", F.xxhash64(id_column, text_column))
    marked = keyed.join(removed.select(F.col("key").alias("__key"), F.col("removed").alias("__removed")), "__key", "left")
    text = F.when(F.col("__removed").isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_column else F.col(c) for c in docs.columns if c != "n_removed"]
    count = F.aggregate("__removed", F.lit(0), lambda n, mask: n + F.bit_count(mask.bitwiseAND(F.lit(0xFFFFFFFF))))
    return marked.select(*columns, F.coalesce(count, F.lit(0)).alias("n_removed"))
