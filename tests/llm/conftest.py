"""Fixtures of the corpus tests."""

from __future__ import annotations

import os
import string

import pytest


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts with the cases that break tokenizers and splitters."""
    words = [a + b for a in ("stone", "river", "Été", "日本", "x1") for b in string.ascii_lowercase]
    long = " ".join(words[i * i % len(words)] for i in range(9000))
    return [
        None, "", " ", "\n\n", "a", "Hello, world!  Two  spaces.", "tab\t and \n newline \n\n end ", "don't we'll I'M",
        "aaaaaaaaaaaaaaaaaaaaaaaa", "=" * 700, "é" * 333, "mixed 日本語 text ½ ٣", "a<|endoftext|> b", " nbsp em", long, long,
    ]
