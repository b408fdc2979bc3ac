"""How text filters interact: what each removes in every order in which they can run.

Five filters look at a document: too few words, too few different words, too many
capitals, marks that clean prose lacks, and a text that a smaller id has already.
Only the last one looks beyond the document. A counting Bloom filter prepares it:
each task counts the texts it sees, the merged sketch shows which texts certainly
stand alone, and only the others are compared in full. Every document then is a
mask of the filters it fails. Counts of masks add up, and all orders follow from them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import NOT_SPACE, byte_table, distinct_by_row, mix, running_hash, span_hash, text_blocks, word_spans
from tablesync.llm.sizes import counted_side
from tablesync.session import cut_lineage

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
_U = np.uint64
SEGMENT = 1 << 16
#: Counters a text touches, counters for each text, and the most counters a sketch may have.
PLACES, SPARE, MOST_COUNTERS = 3, 16, 1 << 27


def _fingerprint(text: Column) -> list[Column]:
    """128 bits of the whole text, as two columns."""
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]


def _own_masks(docs: DataFrame, min_words: int, distinct_percent: int, capital_percent: int, marks: str) -> DataFrame:
    """(id, part, h1, h2, mask) of every row; the mask has the filters that need nothing but the text."""
    is_mark = ~byte_table(marks.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                starts, ends, firsts = word_spans(data, offsets, NOT_SPACE)
                _, bounds = distinct_by_row(span_hash(running_hash(data), starts, ends), firsts)
                words, distinct = np.diff(firsts), np.diff(bounds)
                count = lambda hit: np.diff(np.concatenate(([0], np.cumsum(hit)))[offsets])
                capitals, characters = count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80)
                fails = (words < min_words, 100 * distinct < distinct_percent * words, 100 * capitals > capital_percent * characters, count(is_mark[data]) > 0)
                mask = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
                yield pa.RecordBatch.from_arrays([*rows.drop_columns("text").columns, pa.array(mask)], names=["id", "part", "h1", "h2", "mask"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "part", *_fingerprint(F.col("text")), "text").mapInArrow(run, f"id {kind}, part string, h1 long, h2 long, mask int")


def _counters(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``PLACES`` counters of each text in a sketch of ``size`` counters."""
    return np.stack([(mix(hashes.view(_U) + _U(k)) % _U(size)).astype(np.int64) for k in range(PLACES)])


def _shared_counters(hashes: DataFrame, size: int) -> np.ndarray:
    """One bit for each counter of the merged sketch: whether it counted more than one text.

    ``hashes`` has one column. A task sends its counters in compressed segments; they
    are added up where they meet, and reach the driver as ``size`` / 8 bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            places, times = np.unique(_counters(batch.column(0).to_numpy(), size), return_counts=True)
            counts[places] = np.minimum(counts[places] + np.minimum(times, 2), 2)
        for segment, own in enumerate(counts.reshape(-1, SEGMENT)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"segment": [segment], "counts": [zlib.compress(own.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(zlib.decompress(packed), np.uint8)
                totals[segment] = np.minimum(totals.get(segment, 0) + own, 2).astype(np.uint8)
        for segment, total in totals.items():
            yield pa.RecordBatch.from_pydict({"segment": [segment], "shared": [np.packbits(total > 1).tobytes()]})

    counted = hashes.mapInArrow(count, "segment long, counts binary").repartition("segment")
    shared = np.zeros((size // SEGMENT, SEGMENT // 8), np.uint8)
    for row in counted.mapInArrow(add, "segment long, shared binary").collect():
        shared[row["segment"]] = np.frombuffer(row["shared"], np.uint8)
    return shared.ravel()


def _first_ids(docs: DataFrame, masks: DataFrame) -> DataFrame:
    """(h1, h2, first) of every text that stands on several rows: its fingerprint and smallest id."""
    wanted = SPARE * max(1, masks.count())
    size = min(MOST_COUNTERS, max(SEGMENT, 1 << (wanted - 1).bit_length()))
    shared = _shared_counters(masks.select("h1"), size)

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        places = _counters(hashes.to_numpy(), size)
        return pd.Series(((shared[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0))

    texts = docs.where(may_repeat(F.xxhash64("text"))).groupBy("text").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    return texts.where("n > 1").select(*_fingerprint(F.col("text")), "first")


def _steps() -> str:
    """Every order of the filters with its steps, as JSON: the filter, and the masks of those run before and up to it."""
    out = []
    for order in permutations(range(len(FILTERS))):
        for step, own in enumerate(order, 1):
            before = sum(1 << f for f in order[: step - 1])
            out.append({"o": "".join(FILTERS[f] for f in order), "s": step, "f": own, "b": before, "u": before | 1 << own})
    return json.dumps(out)


def mask_counts(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    distinct_percent: int = 65,
    capital_percent: int = 5,
    marks: str = "#$%&*|",
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """(part, mask, good, toxic, n): documents by part, failed filters (bit 0 is A) and labels.

    Filters: A, fewer than ``min_words`` words; B, different words below
    ``distinct_percent`` of all; C, capitals A-Z above ``capital_percent`` of the
    characters; D, any of ``marks``; E, a row with a smaller id has the same text.
    A NULL text is empty, a NULL part the empty string. Every row counts, repeated
    ones too; a NULL id is smaller than none and has no smaller one. ``labels`` has the id
    column, quality and toxic; an id is good or toxic if any of its labels says so.

    The sketch has ``SPARE`` counters a text up to ``MOST_COUNTERS``. In larger
    tables it clears fewer texts, and more are compared in full; results stay the same.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    masks = cut_lineage(_own_masks(source, min_words, distinct_percent, capital_percent, marks))
    repeated = masks.join(counted_side(_first_ids(source, masks)), ["h1", "h2"], "left")
    mask = F.col("mask") + F.when(F.col("id") > F.col("first"), REPEATED).otherwise(0)
    marked = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    labelled = repeated.select("id", "part", mask.alias("mask")).join(counted_side(marked.where("good or toxic")), "id", "left")
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    return labelled.select("part", "mask", flag("good"), flag("toxic")).groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, from the rows of ``mask_counts``.

    kept: documents left after the step; removed: taken out by it; redundant: fail its
    filter but were gone before; unique_fails: fail this filter alone; good_lost and
    toxic_lost: labelled documents among the removed; shapley: what the filter removes
    in all orders together. No counts give no rows.
    """
    fails_none = lambda of: F.col("mask").bitwiseAND(F.lit(of)) == 0
    passed = lambda kind: F.array(*(F.sum(F.when(fails_none(of) & kind, F.col("n")).otherwise(0)) for of in range(1 << len(FILTERS))))
    alone = F.array(*(F.sum(F.when(F.col("mask") == 1 << f, F.col("n")).otherwise(0)) for f in range(len(FILTERS))))
    # A document that fails k filters falls to each of them first in one of k orders.
    share = F.col("n") * F.lit(factorial(len(FILTERS))) / F.bit_count("mask")
    shapley = F.array(*(F.sum(F.when(~fails_none(1 << f), share.cast("long")).otherwise(0)) for f in range(len(FILTERS))))
    totals = counts.groupBy("part").agg(
        passed(F.lit(True)).alias("all"), passed(F.col("good")).alias("good"), passed(F.col("toxic")).alias("toxic"), alone.alias("alone"), shapley.alias("shapley")
    )
    steps = F.from_json(F.lit(_steps()), "array<struct<o:string,s:int,f:int,b:int,u:int>>")
    at = totals.select("*", F.explode(steps).alias("at"))
    value = lambda column, place: F.get(F.col(column), place)
    lost = lambda column: value(column, F.col("at.b")) - value(column, F.col("at.u"))
    failing = value("all", F.lit(0)) - value("all", F.col("at.u") - F.col("at.b"))
    return at.select(
        "part",
        F.col("at.o").alias("filter_order"),
        F.col("at.s").alias("step"),
        value("all", F.col("at.u")).alias("kept"),
        lost("all").alias("removed"),
        (failing - lost("all")).alias("redundant"),
        value("alone", F.col("at.f")).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        value("shapley", F.col("at.f")).alias("shapley"),
    )
