"""Text columns as numpy arrays: bounded blocks, words and 64-bit hashes.

Everything here works on one Arrow batch inside a task. Blocks bound the memory
of the intermediate arrays (about 30 bytes for each byte of text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (SplitMix64)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * BLOCK_BYTES)
        with np.errstate(over="ignore"):
            for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 1 << 64), "_inverses")):
                run = np.full(size, base, _U)
                run[0] = 1
                globals()[name] = np.cumprod(run, dtype=_U)


def text_blocks(
    batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with at most ``max_bytes`` of text each (a longer text stands alone).

    Yields the slice, its texts' UTF-8 bytes end to end, and the offsets of the
    texts in them (one more than rows). A NULL text is empty.
    """
    texts = pc.fill_null(batch.column(column), "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, content = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(places, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield batch.slice(start, stop - start), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and the index of each text's first word (one more than texts)."""
    inside = is_word[data]
    filled = offsets[:-1] < offsets[1:]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][filled]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[1:][filled] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` derives the hash of any span of ``data``."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(_U))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive values (``len - width + 1`` of them)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= _U(_BASE)
        total += hashes[k : k + n]
    return mix(total)


def byte_table(excluded: bytes) -> np.ndarray:
    """Lookup table that is true for all bytes but ``excluded``."""
    table = np.ones(256, bool)
    table[np.frombuffer(excluded, np.uint8)] = False
    return table


SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_SPACE = byte_table(SPACES)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def ragged(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def distinct_by_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row of a ragged array, end to end, and their bounds."""
    rows = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = np.sort(values[a:b])
        rows.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if b > a else own)
    return np.concatenate(rows or [values[:0]]), np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches sorted by the integer ``column``, cut anew so that none ends within a group of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or (held and held[-1].column(column)[0].as_py() != values[0]):
            if done := [b for b in (*held, batch.slice(0, cut)) if len(b)]:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
