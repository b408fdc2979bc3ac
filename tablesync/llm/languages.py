"""Language identification by compression.

For each language, text of a bounded sample of labelled rows becomes a raw-content
dictionary for Zstandard. A text is cut into blocks, every block is compressed
with each dictionary, and the language whose dictionary leaves the fewest bytes
wins. Blocks keep a long text from becoming its own dictionary. Where the best
two languages lie within a narrow margin, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK = 2048
_letter = regex.compile(r"\p{L}").search


def learn_dictionaries(
    labelled: DataFrame,
    rows_per_language: int = 600,
    dictionary_bytes: int = 1 << 18,
    key_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, bytes]:
    """Raw-content dictionaries by language, from a sample of about ``rows_per_language`` rows each.

    The sample takes the rows whose key hashes below a threshold set from the
    language's row count, so it costs one scan, is the same at every run, and
    reaches the driver with a bounded size however large the table is. Rows with
    a NULL language, or with text that has no letter, teach nothing. Languages
    with more rows come first.
    """
    rows = labelled.select(
        F.col(language_column).alias("lang"), F.col(text_column).alias("text"), F.xxhash64(key_column, F.lit("sample")).alias("h")
    )
    counts = {r["lang"]: r["count"] for r in rows.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return {}
    span = float(1 << 64)
    below: Column = F.lit(None)
    for lang, n in sorted(counts.items()):
        threshold = int(min(1.0, rows_per_language / n) * span) - (1 << 63) - 1
        below = F.when(F.col("lang") == lang, F.col("h") <= F.lit(threshold)).otherwise(below)
    sample = rows.where(below).where(F.col("text").rlike(r"\p{L}")).orderBy("h").limit(2 * rows_per_language * len(counts))
    texts: dict[str, dict[str, None]] = {}
    for row in sample.select("lang", F.substring("text", 1, dictionary_bytes).alias("text")).collect():
        texts.setdefault(row["lang"], {})[row["text"]] = None
    return {lang: _evenly(list(texts[lang]), dictionary_bytes) for lang in sorted(texts, key=lambda x: (-counts[x], x))}


def _evenly(texts: list[str], size: int) -> bytes:
    """At most ``size`` bytes, shared out so that no long text crowds out the others."""
    encoded = sorted((t.lower().encode() for t in texts), key=len)
    parts, left = [], size
    for i, text in enumerate(encoded):
        parts.append(text[: left // (len(encoded) - i)])
        left -= len(parts[-1])
    return b"\n".join(parts)[:size]


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries:
        trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(level=level)
        out.append((lang, zstandard.ZstdCompressor(dict_data=trained, write_content_size=False, write_dict_id=False)))
    return out


def language(text: Column, dictionaries: Mapping[str, bytes], margin: float = 0.02, level: int = 6) -> Column:
    """Struct (lang_pred, score, rejected) for a column of whole texts, taken in lower case.

    lang_pred is the language whose dictionary compresses the text best (the
    first in ``dictionaries`` of equals), ``und`` for a text that is NULL or has
    no letter, or if no language was learned. score (0 to 1) is 0 where the best
    two compress alike and 1 where the runner-up needs half as many bytes again.
    rejected marks ``und`` and texts whose runner-up surely needs less than ``margin``
    (a share) more bytes: sizes are whole bytes, so one byte more is allowed for. A
    few words are therefore never rejected for their margin. A text in two languages, or
    in none of those learned, often lies within two per cent; one in a single language rarely does.
    """
    learned = tuple(dictionaries.items())

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        compressors = _compressors(learned, level)
        return pd.DataFrame([_classify(t, compressors, margin) for t in texts], columns=["lang_pred", "score", "rejected"])

    return classify(F.coalesce(text, F.lit("")))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """(id, lang_pred, score, rejected) for every row's whole text (see ``language``). Other columns are not looked at."""
    found = language(F.col(text_column), dictionaries, **options)
    return docs.select(F.col(id_column), found.alias("found")).select(id_column, "found.*")


def _classify(text: str, compressors: list, margin: float) -> tuple[str, float, bool]:
    if not compressors or not _letter(text):
        return UNKNOWN, 0.0, True
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = sorted((sum(len(c.compress(block)) for block in blocks), i) for i, (_, c) in enumerate(compressors))
    best, lang = sizes[0][0], compressors[sizes[0][1]][0]
    lead = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
    return lang, min(1.0, 2 * lead), lead + 1 / best < margin
