"""Token counts of whole texts under a byte-level BPE vocabulary.

Rank-synchronous array merging: the distinct pre-tokens of a block of texts lie
end to end in one array of symbols. In each round every pre-token merges all
places of its own lowest-ranked pair at once; a pre-token with nothing left to
merge leaves the array, and its surviving symbols are its token count. The
number of rounds is that of the pre-token with the most different merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import text_blocks
from tablesync.llm.pretokens import ChunkMemory, chunks

_NONE = np.int64(1 << 40)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Bytes that print as themselves in Latin-1 keep their character; the others
    take the code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges:
    """Merges of neighbouring symbols, done in arrays.

    ``pairs`` holds ``left << 32 | right`` of every pair that merges and ``ranks`` its
    rank; ``merged`` gives the new symbol for a rank and ``symbols`` that of each byte.
    """

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray, symbols: np.ndarray):
        order = np.argsort(pairs)
        self.keys, self.order = pairs[order], ranks[order]
        self.merged, self.symbols = merged, symbols

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NONE)

    def merge(self, pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Final symbols of the pieces, a batch of finished pieces after each round.

        Yields the index of the piece that each symbol belongs to, and the symbols. Those of
        one piece come together and in order; a piece without text does not appear.
        """
        encoded = [p.encode() for p in pieces]
        lengths = np.array([len(p) for p in encoded], np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ranks = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NONE
            if done.any():
                stay = np.repeat(~done, sizes)
                yield owner[~stay], symbols[~stay]
                symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
                sizes, lowest = sizes[~done], lowest[~done]
                if not len(symbols):
                    break
            merge = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            merge = _every_other(merge)
            symbols[merge] = self.merged[ranks[merge]]
            stay = np.ones(len(symbols), bool)
            stay[merge + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[merge] = True
            symbols, owner, ranks, touched = symbols[stay], owner[stay], ranks[stay], touched[stay]
            touched[:-1] |= touched[1:]  # the pair to the left of a merge changes too
            again = np.flatnonzero(touched)
            ranks[again] = _NONE
            again = again[again < len(symbols) - 1]
            again = again[owner[again] == owner[again + 1]]
            ranks[again] = self.ranks(symbols[again], symbols[again + 1])


class MergeTable(PairMerges):
    """Ranked merges of a vocabulary, looked up for arrays of symbol pairs."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        symbols = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            symbols[byte] = vocab[character]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        super().__init__(keys, np.arange(len(keys)), np.array([vocab[a + b] for a, b in pairs], np.int64), symbols)
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]

    def count_chunks(self, pieces: list[list[str]]) -> list[int]:
        """Tokens of each list of pieces; a piece that several lists hold is merged once."""
        flat = list(chain.from_iterable(pieces))
        distinct = dict.fromkeys(flat)
        counts = dict(zip(distinct, self.count(list(distinct))))
        totals = np.concatenate(([0], np.cumsum(np.fromiter(map(counts.__getitem__, flat), np.int64, len(flat)))))
        ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))))
        return np.diff(totals[ends]).tolist()

    def count(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        counts = np.zeros(len(pieces), np.int64)
        for owner, _ in self.merge(pieces):
            counts += np.bincount(owner, minlength=len(pieces))
        return counts.tolist()


def _every_other(places: np.ndarray) -> np.ndarray:
    """Of places that follow each other directly (as in ``aaa``), the first, third, ... of each run."""
    if len(places) < 2:
        return places
    opens = np.concatenate(([True], np.diff(places) != 1))
    index = np.arange(len(places))
    since = index - np.maximum.accumulate(np.where(opens, index, 0))
    return places[since % 2 == 0]


@lru_cache(maxsize=2)
def _tokenizer(spec: str):
    table = MergeTable(spec)
    return table, ChunkMemory()


def count_tokens(docs: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, the text taken whole.

    ``spec`` is the content of a ``tokenizer.json`` with a byte-level BPE model.
    Strings of its added tokens count as one token each, as the file's own
    library takes them. A NULL or empty text has 0 bytes and 0 tokens. Rows keep
    their number: repeated ids are counted each for themselves, and other
    columns are not looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = _tokenizer(spec)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                whole, texts, extra = data.tobytes(), [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    parts = _around(whole[a:b].decode("utf-8", "replace"), table.special)
                    texts.append([key for part in parts for key in chunks(part)] if len(parts) > 1 else chunks(parts[0]))
                    extra.append(len(parts) - 1)
                known.learn(texts, table.count_chunks)
                look = known.__getitem__
                tokens = [sum(map(look, keys)) + n for keys, n in zip(texts, extra)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(offsets)), pa.array(tokens, pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _around(text: str, special: list[str]) -> list[str]:
    """The parts of a text between the strings of special tokens."""
    parts = [text]
    for token in special:
        if token in text:
            parts = [p for part in parts for p in part.split(token)]
    return parts
