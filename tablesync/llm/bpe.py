"""Byte-level BPE encoding and decoding of whole texts.

Encoding replays the vocabulary's merges over the distinct pre-tokens of a block
of texts at once, in arrays: each round merges every pre-token's lowest-ranked pair
(see ``token_counts``), and the symbols left in the end are the token ids.
"""

from __future__ import annotations

import base64
import gc
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import text_blocks
from tablesync.llm.pretokens import ChunkMemory, chunks
from tablesync.llm.token_counts import PairMerges
from tablesync.session import bound_batches


def read_ranks(spec: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in spec.splitlines() if line)}


class MergeReplay(PairMerges):
    """Token ids of many pieces by the merges that a rank file implies: two tokens merge if they are a token together."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys, values = (np.fromiter(part, np.int64, len(pairs)) for part in (pairs.keys(), pairs.values()))
        # A token's rank is its id.
        super().__init__(keys, values, np.arange(max(ranks.values()) + 1), np.array([ranks[bytes([b])] for b in range(256)]))

    def encode_chunks(self, pieces: list[list[str]]) -> list[bytes]:
        """Ids of each list of pieces, end to end as native 32-bit integers."""
        distinct = list(dict.fromkeys(chain.from_iterable(pieces)))
        ids = dict(zip(distinct, self.encode(distinct)))
        return [ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own]) for own in pieces]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as native 32-bit integers."""
        finished = list(self.merge(pieces))
        if not finished:
            return [b""] * len(pieces)
        owner, symbols = map(np.concatenate, zip(*finished))
        packed = symbols[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


@contextmanager
def _no_cycles() -> Iterator[None]:
    """Pause the search for reference cycles: encoding makes none, and the search would walk all remembered chunks."""
    active = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if active:
            gc.enable()


@lru_cache(maxsize=2)
def _encoder(spec: str) -> tuple[MergeReplay, ChunkMemory]:
    return MergeReplay(read_ranks(spec)), ChunkMemory()


@lru_cache(maxsize=2)
def _token_bytes(spec: str) -> pa.BinaryArray:
    """The bytes of every token, in the order of the ranks."""
    ranks = read_ranks(spec)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def encode(docs: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) of every row: the token ids of the whole text, without special tokens.

    ``spec`` is the content of a rank file. A NULL or empty text has an empty
    list. Repeated ids are encoded each for themselves; other columns are not
    looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, known = _encoder(spec)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                whole = data.tobytes()
                with _no_cycles():
                    texts = [chunks(whole[a:b].decode("utf-8", "replace")) for a, b in zip(offsets[:-1], offsets[1:])]
                    known.learn(texts, replay.encode_chunks)
                    look = known.__getitem__
                    encoded = [b"".join(map(look, keys)) for keys in texts]
                bounds = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded]))).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(pa.array(bounds), ids)], names=["id", "ids"])

    bound_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, spec: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, ids, decoded) of every row: the bytes that its token ids stand for.

    The bytes of an encoded text are its UTF-8 form. A NULL list gives NULL, an
    empty one no bytes; an id outside the vocabulary fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(spec)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _joined_tokens(tokens, part.column("ids"))], names=[*part.schema.names, "decoded"]
                )

    source = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>, decoded binary").select(
        F.col("id").alias(id_column), F.col("ids").alias(ids_column), "decoded"
    )


def _joined_tokens(tokens: pa.BinaryArray, lists: pa.ListArray) -> pa.Array:
    """For each list of ids its tokens' bytes end to end; NULL for a NULL list."""
    bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
    found = tokens.take(lists.flatten())
    if found.null_count:
        raise ValueError("a token id is NULL or outside the vocabulary")
    # The tokens taken lie end to end in one buffer, so only the places of the texts in it are new.
    _, places, content = found.buffers()
    ends = np.frombuffer(places, np.int32, len(found) + 1)[bounds] if len(found) else bounds
    valid = pc.is_valid(lists).buffers()[1] if lists.null_count else None
    return pa.Array.from_buffers(pa.binary(), len(lists), [valid, pa.py_buffer(ends.astype(np.int32)), content])
