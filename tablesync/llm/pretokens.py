"""Byte-level pre-tokens: the pieces of a text that byte-pair merges never cross.

Texts are cut in two steps. A space after a visible character always begins a
new piece, so a plain split at such spaces gives chunks whose pieces depend on
nothing around them. Only chunks not seen before go through the split pattern.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable
from itertools import islice

import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_REMEMBERED = 700_000

split_pieces = regex.compile(SPLIT_PATTERN).findall
_space_after_space = re.compile(r"\s ").search
_split_before_space = re.compile(r"(?<=\S)(?= )").split


def chunks(text: str) -> list[Hashable]:
    """Keys of the chunks of ``text``: a string stands for itself after a space, a 1-tuple for its bare string."""
    if _space_after_space(text):
        first, *rest = _split_before_space(text)
        return [(first,), *(c[1:] for c in rest)]
    parts: list[Hashable] = text.split(" ")
    parts[0] = (parts[0],)
    return parts


def chunk_text(key: Hashable) -> str:
    return key[0] if isinstance(key, tuple) else f" {key}"


class ChunkMemory(dict):
    """Values of chunks seen before. When it holds too many, the older half goes, so its size is bounded."""

    def learn(self, texts: Iterable[list[Hashable]], compute: Callable[[list[list[str]]], Iterable]) -> None:
        """Make every chunk of ``texts`` known; ``compute`` gets the pieces of each new chunk and returns its values."""
        if len(self) > MAX_REMEMBERED:
            recent = list(islice(self.items(), len(self) // 2, None))
            self.clear()
            self.update(recent)
        new = [key for key in set().union(*texts) if key not in self]
        if new:
            self.update(zip(new, compute([split_pieces(chunk_text(key)) for key in new])))
