"""Passages that repeat within or across documents, found by super-k-mers.

A window is a run of ``window`` consecutive words. Its minimiser is the smallest
hash among the shorter word grams in it; neighbouring windows mostly share theirs,
so a stretch of them travels as one packed string (a super-k-mer) to the bucket of
the minimiser. Equal windows have equal minimisers and meet there, where sorting
their hashes counts them.

A window can only repeat if its minimiser does. Minimisers are therefore counted
first, as bare hashes, and only stretches with a repeated one are packed. Documents
with equal text are handled as one text that repeats as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import NOT_SPACE, combine, running_hash, span_hash, text_blocks, word_spans
from tablesync.llm.sizes import counted_side
from tablesync.session import cut_lineage

_U = np.uint64


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _stretches(words: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, number of windows) of each stretch in one text's word hashes."""
    least = _window_minimum(combine(words, gram), window - gram + 1)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[starts], starts, np.diff(np.append(starts, len(least)))


def _occurrences(words: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Hashes of the grams that are the minimiser of some window, one for each place where such a gram stands."""
    grams, width = combine(words, gram), window - gram + 1
    least = np.pad(_window_minimum(grams, width), width - 1)
    return grams[grams == ~_window_minimum(~least, width)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(other columns, text bytes, word starts, word ends, word hashes) of every text."""
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, "text"):
            starts, ends, firsts = word_spans(data, offsets, NOT_SPACE)
            hashes = span_hash(running_hash(data), starts, ends)
            for i, row in enumerate(rows.drop_columns(["text"]).to_pylist()):
                a, b, at = firsts[i], firsts[i + 1], offsets[i]
                yield row, data[at : offsets[i + 1]], starts[a:b] - at, ends[a:b] - at, hashes[a:b]


def _minimisers(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """(minimiser, key) for every place of a minimiser in ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row["key"], _occurrences(words, window, gram)) for row, *_, words in _texts(iter([batch])) if len(words) >= window]
            if found:
                keys = np.repeat([key for key, _ in found], [len(own) for _, own in found])
                least = np.concatenate([own for _, own in found])
                yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(keys)], names=["minimiser", "key"])

    return texts.select("key", "text").mapInArrow(run, "minimiser long, key long")


_STRETCH = pa.schema([("bucket", pa.int64()), ("key", pa.int64()), ("first", pa.int64()), ("text", pa.string())])


def _packed(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """(bucket, key, first, text) of the stretches whose minimiser is in the text's ``shared`` or ``busy`` list.

    A stretch of a busy minimiser is split into its windows, each in a bucket of its
    own hash and without text, so that a common phrase does not fill one bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list, list] = ([], [], [], [])
            for row, data, starts, ends, words in _texts(iter([batch.filter(batch.column("shared").is_valid())])):
                if len(words) < window:
                    continue
                least, firsts, counts = _stretches(words, window, gram)
                signed = least.view(np.int64)
                for i in np.flatnonzero(np.isin(signed, row["shared"])).tolist():
                    first = firsts[i]
                    stretch = data[starts[first] : ends[first + counts[i] + window - 2]]
                    for column, value in zip(out, (signed[i], row["key"], first, stretch.tobytes())):
                        column.append(value)
                if row["busy"]:
                    hashes = combine(words, window).view(np.int64)
                    for first in np.flatnonzero(np.repeat(np.isin(signed, row["busy"]), counts)).tolist():
                        for column, value in zip(out, (hashes[first], row["key"], first, None)):
                            column.append(value)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, _STRETCH.types)], schema=_STRETCH)

    return texts.select("key", "text", "shared", "busy").mapInArrow(run, "bucket long, key long, first long, text string")


def _repeated_in(buckets: pa.Table, window: int) -> pa.RecordBatch:
    """(key, first, last) word spans covered by windows that occur more than once in whole ``buckets``."""
    batch = buckets.combine_chunks().to_batches()[0]
    alone = batch.column("text").is_null().to_numpy(zero_copy_only=False)
    firsts, bucket = batch.column("first").to_numpy(), batch.column("bucket").to_numpy()
    ((_, data, offsets),) = text_blocks(batch, "text", max_bytes=1 << 62)
    starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
    words = span_hash(running_hash(data), starts, ends)
    counts = np.where(alone, 1, np.diff(bounds) - window + 1)
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = bucket[row].view(_U)
    if len(words) >= window:
        packed = ~alone[row]
        hashes[packed] = combine(words, window)[(bounds[:-1][row] + step)[packed]]
    order = np.lexsort((hashes, bucket[row]))
    same = (np.diff(hashes[order]) == 0) & (np.diff(bucket[row][order]) == 0)
    repeated = np.zeros(len(row), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    # Neighbouring windows of one stretch become one span.
    opens = repeated & np.concatenate(([True], ~repeated[:-1] | (row[1:] != row[:-1])))
    closes = repeated & np.concatenate((~repeated[1:] | (row[1:] != row[:-1]), [True]))
    begins, finishes = np.flatnonzero(opens), np.flatnonzero(closes)
    of = row[begins]
    spans = [batch.column("key").to_numpy()[of], firsts[of] + step[begins], firsts[of] + step[finishes] + window]
    return pa.RecordBatch.from_arrays([pa.array(s) for s in spans], names=["key", "first", "last"])


def _repeated(packed: DataFrame, window: int) -> DataFrame:
    """(key, first, last) word spans of repeated windows, bucket by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if held and (cut or held[-1].column("bucket")[0].as_py() != bucket[0]):
                yield _repeated_in(pa.Table.from_batches([*held, batch.slice(0, cut)]), window)
                held = []
            elif cut:
                yield _repeated_in(pa.Table.from_batches([batch.slice(0, cut)]), window)
            held.append(batch.slice(cut))
            if len(held) > 1 and not held[0].column("text")[0].is_valid:
                # One window that fills batches: all of them repeat, and one row is enough to go on.
                yield _repeated_in(pa.Table.from_batches(held), window)
                held = [held[-1].slice(0, 1)]
        if held:
            yield _repeated_in(pa.Table.from_batches(held), window)

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "key long, first long, last long")


def repeated_passages(
    docs: DataFrame,
    window: int = 50,
    gram: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    busy: int = 5000,
) -> DataFrame:
    """(id, n_words, n_removed, kept) of every row: its text without repeated passages.

    Words are what stands between white space. A word is removed if a run of
    ``window`` words around it also starts anywhere else, in another row or in the
    same; all copies go, and runs are judged on the input. kept has the other words
    joined by single spaces. A text that is NULL or has fewer than ``window`` words
    keeps all. Rows are returned in their number, repeated ids included; equal
    texts are recognised by a 64-bit hash.

    A minimiser that stands in more than ``busy`` places is handled window by window.
    """
    source = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text"))
    copies = source.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).where("n > 1").select("key", "first_id")
    copies = counted_side(copies)
    texts = source.join(copies, "key", "left").where("first_id is null or first_id = id").select("key", "text")

    stretches = cut_lineage(_minimisers(texts, window, gram))
    repeated = stretches.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        stretches.join(repeated, "minimiser")
        .groupBy("key")
        .agg(F.collect_set(F.when(F.col("n") <= busy, F.col("minimiser"))).alias("shared"), F.collect_set(F.when(F.col("n") > busy, F.col("minimiser"))).alias("busy"))
    )
    packed = _packed(texts.join(counted_side(shared), "key"), window, gram)
    whole = copies.select("key", F.lit(0).cast("long").alias("first"), F.lit(1 << 40).alias("last"))
    spans = _repeated(packed, window).unionByName(whole).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    marked = source.join(counted_side(spans), "key", "left").select("id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, starts, ends, _ in _texts(iter([batch])):
                keep = np.ones(len(starts), bool)
                for span in row["spans"] or () if len(starts) >= window else ():
                    keep[span["first"] : span["last"]] = False
                text = data.tobytes()
                kept = b" ".join([text[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())])
                rows.append((row["id"], len(keep), int((~keep).sum()), kept))
            if rows:
                kinds = (batch.schema.field("id").type, pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["id", "n_words", "n_removed", "kept"])

    kind = source.schema["id"].dataType.simpleString()
    return marked.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
