"""The corpus operators as jobs over a folder of tables, with production settings.

Each takes (spark, root), reads its whole table below ``root`` and returns one row
for each document, page or query result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import bpe, contamination, filters, languages, lexical, licenses, lines, near_duplicates, passages, private, token_counts, topk, warc
from tablesync.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 512-token context."""
    return token_counts.count_tokens(_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and license wording in each document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, then read the archives back: one row per page."""
    path = work_dir(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), path)
    page = lambda c: F.try_to_number(F.regexp_extract(c, "([0-9-]*)$", 1), F.lit("S9999999999999999999")).cast("long")
    return warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    learned = languages.learn_dictionaries(docs.where(~held_out))
    return languages.identify_languages(docs, learned).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    spec = vocabulary("byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_table(spark, root, "documents"), spec), spec)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    vectors = topk.quantize(_table(spark, root, "embeddings"), "vec_id", "embedding")
    found = topk.top_k(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent or more."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages of 35 words or more that repeat anywhere."""
    found = passages.repeated_passages(_table(spark, root, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without lines that a similar line elsewhere already gives."""
    return lines.dedup_lines(_table(spark, root, "documents")).select("doc_id", "text", "n_removed")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with their places and overlaps."""
    return contamination.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return filters.filter_orders(filters.mask_counts(_table(spark, root, "documents"), _table(spark, root, "labels")))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the fixed forms, their digest, and all spans."""
    found = private.find_private(_table(spark, root, "documents"))
    fixed = lambda *kinds: F.filter("spans", lambda s: s["seed"] & s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(fixed(kind)).cast("long").alias(f"n_{kind}") for kind in private.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed(*private.FORMS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    found = lexical.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
