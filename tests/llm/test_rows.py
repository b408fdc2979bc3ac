"""Licenses, languages, archives and top-k search on small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tablesync.llm import languages, licenses, topk, warc


def test_license_templates(spark):
    texts = {
        1: "Licensed under CC BY-NC 4.0. All rights reserved.",
        2: "This is the GNU General Public License, version 3",
        3: "copyright (c) 2020 Some Body, all rights reserved",
        4: "general public transport, all rights are reserved",
        5: None,
        6: "",
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert found == {
        1: (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved"),
        2: (9, 1, 4, 4, "gpl", "gpl,gpl-3.0"),
        3: (8, 1, 5, 5, "reserved", "copyright,reserved"),
        4: (7, 0, None, None, "", ""),
        5: (0, 0, None, None, "", ""),
        6: (0, 0, None, None, "", ""),
    }
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    learned = languages.learn_dictionaries(docs.where("doc_id % 5 <> 0"))
    found = languages.identify_languages(docs.where("doc_id % 5 = 0"), learned).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) > 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.rejected) for r in languages.identify_languages(odd, learned).collect()} == {("und", True)}


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c d", ""), (5, "http://e", "é" * 5000), (2, "http://b", "same")]
    path = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    found = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_warc(spark, path).collect())
    refers = {1: "urn:page:2", 3: "urn:page:4"}
    kind = lambda i: ("revisit" if i in refers else "response", refers.get(i))
    assert found == sorted((f"urn:page:{i}", *kind(i), len((t or "").encode()), digest(t)) for i, _, t in pages)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path).glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == len(pages)


def test_reader_joins_members_that_hold_the_magic_number(spark, tmp_path):
    """Stored members keep the payload's bytes, magic numbers included, and small ranges cut them anywhere."""
    rng, archive = random.Random(3), b""
    payloads = [rng.randbytes(rng.randint(1, 400)) + warc.MAGIC + rng.randbytes(300) + warc.MAGIC * 2 for _ in range(60)]
    for i, payload in enumerate(payloads):
        head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n"
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        archive += packer.compress(head.encode() + payload + b"\r\n\r\n") + packer.flush()
    (tmp_path / "one.warc").write_bytes(archive)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        found = {r.record_id: bytes(r.payload) for r in warc.read_warc(spark, str(tmp_path / "one.warc")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {f"urn:page:{i}": p for i, p in enumerate(payloads)}


@pytest.mark.parametrize("blocks", [(256, 4096), (2, 7)])
def test_top_k_equals_all_scores(spark, blocks):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=4), 1)]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None]), (62, [float("nan")]), (63, [float("inf")]), (None, [1.0])]
    rows = topk.quantize(spark.createDataFrame(vectors + odd, "vec_id long, v array<double>"), "vec_id", "v")
    found = topk.top_k(rows.where("id % 20 = 0"), rows, 5, *blocks).collect()
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    expected = {}
    for q in (0, 20, 40):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(60) if i != q)[:5]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {(r.query_id, r["rank"]): (r.id, r.score) for r in found} == expected


def test_a_text_in_two_languages_is_rejected(spark):
    # Made-up words of two made-up languages, and a text that takes turns between them.
    rng = random.Random(1)
    words = {k: ["".join(rng.choice(a) for _ in range(rng.randint(3, 8))) for _ in range(300)] for k, a in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}
    mixed = " ".join(w for pair in zip(rng.sample(words["aa"], 150), rng.sample(words["bb"], 150)) for w in pair)
    docs = spark.createDataFrame([(1, mixed), (2, " ".join(rng.sample(words["aa"], 20)))], "doc_id long, text string")
    found = languages.identify_languages(docs, {k: " ".join(w).encode() for k, w in words.items()}).collect()
    assert {r.doc_id: r.rejected for r in found} == {1: True, 2: False}
