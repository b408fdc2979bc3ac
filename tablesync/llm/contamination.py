"""Benchmark passages in training text, found by spaced-seed hashing.

Each mask picks some words of a short span and ignores the others. Hashes of the
picked words of benchmark items and of documents are joined; a replaced word that
falls on an ignored place does not spoil the hit. Around every hit the item is laid
over the document word by word, and the share of equal words decides: of the whole
item, or of any run of a few words in it, so that excerpts of long items count too.
All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.sizes import counted_side

#: Places that each mask looks at, within a span of eight words.
MASKS = ((0, 1, 2, 5, 7), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7))
SPAN = 8
#: Words of an item that are enough to recognise it. With two of them replaced, a mask still fits.
EXCERPT = 13


_BETWEEN = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    """Runs of letters and digits in lower case; an empty word may stand at either end."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BETWEEN)


def _seeds(rows: DataFrame, place: str) -> DataFrame:
    """One row for each span and mask of ``rows.words``: the other columns, ``place`` and ``seed``."""
    hashed = rows.withColumn("words", F.transform("words", lambda w: F.xxhash64(w))).where(F.size("words") >= SPAN)
    others = [c for c in rows.columns if c != "words"]
    spans = hashed.select(*others, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias(place))
    picked = [F.xxhash64(F.lit(m), *(F.get("words", F.col(place) + k) for k in mask)) for m, mask in enumerate(MASKS)]
    return spans.select(*others, place, F.explode(F.array(*picked)).alias("seed"))


def _filled_lines(docs: DataFrame, short: DataFrame) -> DataFrame:
    """(id, item, first) where a line has the words of one of the ``short`` items and no others."""
    line = F.posexplode(F.split(F.lower("text"), "\n")).alias("k", "line")
    words = F.filter(F.split("line", _BETWEEN), lambda w: w != "")
    lines = docs.select("id", line).select("id", "k", words.alias("words")).where(F.size("words").between(1, SPAN - 1))
    found = lines.select("id", "k", F.xxhash64("words").alias("seed")).join(counted_side(short.select("item", F.xxhash64("words").alias("seed"))), "seed")
    lines = F.split("text", "\n")
    before = F.concat(F.array_join(F.slice(lines, 1, F.col("k")), "\n"), F.lit("\n"), F.regexp_extract(F.get(lines, F.col("k")), f"^{_BETWEEN}", 0))
    # The first line has no break before it.
    first = F.size(F.split(F.when(F.col("k") == 0, F.substr(before, F.lit(2))).otherwise(before), _BETWEEN)) - 1
    return docs.join(counted_side(found.select("id", "item", "k")), "id").select("id", "item", first.alias("first"))


def _standing(reach: Column) -> Column:
    """For each word of ``expected`` whether it stands in ``words`` at most ``reach`` places beside its own."""

    def stands(word: Column, k: Column) -> Column:
        low, high = F.col("first") + k - reach, F.col("first") + k + reach
        start = F.greatest(low, F.lit(0))
        return F.array_contains(F.slice("words", start + 1, F.greatest(high - start + 1, F.lit(0))), word)

    return F.transform("expected", stands)


def _held_with_gaps(share: float) -> Column:
    """Whether ``share`` of the item, or of some ``EXCERPT`` words of it, stands there with words left out or put in."""
    size = F.size("expected")
    length = F.least(size, F.lit(EXCERPT))
    beside = lambda n: F.floor(n * (1 - share) + 1e-9).cast("int")
    count = lambda flags: F.size(F.filter(flags, lambda x: x))
    runs = F.sequence(F.lit(0), size - length)
    # A lambda's argument is computed once; a column would be computed again for every run.
    excerpt = F.exists(F.array(_standing(beside(length))), lambda x: F.exists(runs, lambda k: count(F.slice(x, k + 1, length)) >= length * share))
    return excerpt | (count(_standing(beside(size))) >= size * share)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(id, item, first_word, n_words, overlap) of every benchmark item that a document holds.

    A document holds an item if, at some place, at least ``share`` of the item's
    words, or of any 13 words in a row of it, stand in it, others being replaced,
    left out or put in. Words behind a gap may be shifted by as many places as
    words may be missing. The place with the largest overlap is given, the first of
    equals: first_word is where the item begins (below 0 if its beginning is cut
    off), overlap the share of its words that stand exactly in line from there, which
    is below ``share`` for excerpts and items with a gap. Items of fewer than eight
    words say too little inside a sentence: they are found where they fill a line or a
    text of their own, word for word. NULL or empty texts and rows with a NULL id
    are not matched. Repeated rows count once each for their id; other columns are
    not looked at.
    """
    tests = items.select(F.col(item_column).alias("item"), _words(item_text_column).alias("words"))
    tests = tests.select("item", F.filter("words", lambda w: w != "").alias("words")).where("item is not null").distinct()
    texts = docs.select(F.col(id_column).alias("id"), _words(text_column).alias("words")).where("id is not null")
    seeds, places = _seeds(tests, "j"), _seeds(texts, "i")
    hits = places.join(counted_side(seeds.distinct()), "seed").select("id", "item", (F.col("i") - F.col("j")).alias("first"))
    short = tests.where(F.size("words").between(1, SPAN - 1))
    if not short.isEmpty():
        raw = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        hits = hits.unionByName(_filled_lines(raw, short))
    hits = hits.distinct()

    laid = (
        texts.join(counted_side(hits), "id")
        .join(tests.withColumnRenamed("words", "expected"), "item")
        .withColumn("own", F.slice("words", F.greatest(F.col("first"), F.lit(0)) + 1, F.size("expected") + F.least(F.col("first"), F.lit(0))))
        .withColumn("skipped", F.greatest(-F.col("first"), F.lit(0)))
    )
    equal = F.size(F.filter(F.arrays_zip("own", F.slice("expected", F.col("skipped") + 1, F.size("expected")).alias("other")), lambda p: p["own"] == p["other"]))
    overlap = equal / F.size("expected")
    held = (overlap >= share) | _held_with_gaps(share)
    scored = laid.select("id", "item", "first", F.size("expected").alias("n"), overlap.alias("overlap"), held.alias("held"))
    best = F.max(F.struct("overlap", (-F.col("first")).alias("place"), "n"))
    return (
        scored.where("held")
        .groupBy("id", "item")
        .agg(best.alias("best"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.place")).alias("first_word"), F.col("best.n").alias("n_words"), "best.overlap")
    )


def without_overlaps(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows whose id holds a benchmark item (see ``find_overlaps``)."""
    found = find_overlaps(docs, items, id_column=id_column, **options).select(id_column).distinct()
    return docs.join(counted_side(found), id_column, "left_anti").select(docs.columns)
