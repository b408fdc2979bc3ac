"""Token counts and BPE against the vocabularies' own libraries."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tablesync.llm import bpe, pretokens, token_counts
from tablesync.llm.queries import vocabulary


def _docs(spark, texts):
    rows = [(i // 2 if i > 2 else None, t, "kept apart") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_counts_equal_the_library(spark, texts, vocabulary_folder):
    own = Tokenizer.from_file(os.path.join(vocabulary_folder, "byte_bpe_50k.json"))
    found = token_counts.count_tokens(_docs(spark, texts), vocabulary("byte_bpe_50k.json", vocabulary_folder)).collect()
    expected = [(len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert sorted((r.n_bytes, r.n_tokens) for r in found) == sorted(expected)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, texts, vocabulary_folder):
    spec = vocabulary("byte_bpe_50k.tiktoken", vocabulary_folder)
    own = tiktoken.Encoding("own", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(spec), special_tokens={})
    rows = bpe.decode(bpe.encode(_docs(spark, texts), spec), spec).collect()
    assert sorted((bytes(r.decoded), list(r.ids)) for r in rows) == sorted(((t or "").encode(), own.encode_ordinary(t or "")) for t in texts)


def test_chunks_keep_the_pieces_of_the_whole_text(texts):
    for text in filter(None, texts):
        parts = [p for key in pretokens.chunks(text) for p in pretokens.split_pieces(pretokens.chunk_text(key))]
        assert parts == pretokens.split_pieces(text)


def test_equal_neighbours_merge_from_the_left():
    assert token_counts._every_other(np.array([1, 2, 3, 7, 8, 10])).tolist() == [1, 3, 7, 10]


def test_blocks_without_any_piece(vocabulary_folder):
    replay = bpe.MergeReplay(bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken", vocabulary_folder)))
    assert replay.encode_chunks([[], []]) == [b"", b""]
    assert token_counts.MergeTable(vocabulary("byte_bpe_50k.json", vocabulary_folder)).count_chunks([[]]) == [0]


def test_long_texts_reach_python_in_small_batches(spark, vocabulary_folder):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs = spark.range(0, 16, 1, 1).selectExpr("id as doc_id", "repeat('word ', 200000) as text")
    bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken", vocabulary_folder))
    assert max(r.size for r in docs.mapInArrow(sizes, "size long").collect()) < 6_000_000


def test_pieces_of_joined_tokens_merge_like_the_library(vocabulary_folder):
    ranks = bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken", vocabulary_folder))
    own = tiktoken.Encoding("own", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = [t.decode() for t in ranks if t.isalpha()]
    pieces = ["", *(a + b + a for a, b in zip(words[::7], words[::-5]))]
    found = bpe.MergeReplay(ranks).encode(pieces)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [own.encode_ordinary(p) for p in pieces]
