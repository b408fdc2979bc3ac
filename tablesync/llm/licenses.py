"""License scans: template mark-up compiled into token automata.

A template is license wording with two kinds of mark-up: ``[[ ... ]]`` encloses
words that a text may leave out, and ``{{n}}`` stands for one to ``n`` words of the
licensor's own (a year, a name, a version). All other words are mandatory and
must stand in the text exactly and in order. There are templates for titles and typical
sentences, and for whole license texts and notices (``license_texts``). The templates become one automaton
over words; a text is scanned only from words that can begin a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.license_texts import TEXTS

#: Phrases that name a license family wherever their words stand together.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Wording of particular licenses, versions and notices.
TEMPLATES = {
    "apache-2.0": "apache license [[v]] [[version]] 2 [[0]]",
    "agpl": "affero general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "cc by 4 0 [[international]]",
    "cc-by-nc": "cc by nc [[sa]] [[nd]] [[{{2}}]]",
    "cc-by-sa": "cc by sa [[{{2}}]]",
    "copyright": "copyright [[c]] {{8}} all rights reserved",
    "gpl-2.0": "gnu general public license [[as published by the free software foundation either]] version 2",
    "gpl-3.0": "gnu general public license [[as published by the free software foundation either]] version 3",
    "lgpl": "lesser general public license",
    "mit": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " [[and associated documentation files]] [[the {{2}}]] to deal in the software without restriction",
    "mpl-2.0": "mozilla public license [[v]] [[version]] 2 0",
    "public-domain": "dedicated to the public domain [[by {{8}}]]",
    **TEXTS,
}

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"\[\[|\]\]|\{\{(\d+)\}\}|[^\s\[\]{}]+")


class TokenAutomaton:
    """Words to next states; states without a word edge are entered at once."""

    def __init__(self, templates: Mapping[str, str]):
        self.edges: list[dict[bytes | None, set[int]]] = []
        self.skips: list[set[int]] = []
        self.accepts: dict[int, str] = {}
        self.entries: dict[bytes, set[int]] = {}
        for label, template in templates.items():
            start = self._state()
            self.accepts[self._compile(template, start)] = label
            for state in self._closure({start}):
                if None in self.edges[state] or state in self.accepts:
                    raise ValueError(f"{label}: a template has to begin with a mandatory or optional word")
                for word in self.edges[state]:
                    self.entries.setdefault(word, set()).add(start)

    def _state(self) -> int:
        self.edges.append({})
        self.skips.append(set())
        return len(self.edges) - 1

    def _compile(self, template: str, state: int) -> int:
        opened = []
        for part in _MARKUP.finditer(template):
            if part[0] == "[[":
                opened.append(state)
            elif part[0] == "]]":
                self.skips[opened.pop()].add(state)
            elif part[1]:
                ends = []
                for _ in range(int(part[1])):
                    following = self._state()
                    self.edges[state].setdefault(None, set()).add(following)
                    ends.append(state := following)
                for end in ends[:-1]:
                    self.skips[end].add(state)
            else:
                for word in _WORD.findall(part[0].lower().encode()):
                    following = self._state()
                    self.edges[state].setdefault(word, set()).add(following)
                    state = following
        if opened:
            raise ValueError(f"optional words without an end: {template}")
        return state

    def _closure(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips[waiting.pop()] - states:
                states.add(state)
                waiting.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> dict[str, int]:
        """Labels of the templates that match from word ``start``, with the end of their longest match."""
        found: dict[str, int] = {}
        states = self._closure(set(self.entries.get(words[start], ())))
        for place in range(start, len(words)):
            following: set[int] = set()
            for state in states:
                edges = self.edges[state]
                following |= edges.get(words[place], set()) | edges.get(None, set())
            if not following:
                break
            states = self._closure(following)
            for state in states & self.accepts.keys():
                found[self.accepts[state]] = place + 1
        return found


@lru_cache(maxsize=4)
def _automaton(templates: tuple[tuple[str, str], ...]) -> TokenAutomaton:
    return TokenAutomaton(dict(templates))


_RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
) -> DataFrame:
    """License wording of every row's whole text.

    Words are runs of digits, letters a-z (A-Z count as a-z) and non-ASCII
    characters. Per row: the id; n_words; n_base, the places where a phrase's
    words stand together; first_word and last_word, the smallest and largest such
    place (NULL without any); base_labels, the phrases found, and labels, those of
    phrases and templates (distinct, sorted, joined by commas, or empty); score,
    the share of the text's words that lie in any match. A NULL or empty text has
    no words and score 0. Rows are taken each for itself, other columns ignored.
    """
    base = frozenset(phrases)
    spec = (*phrases.items(), *((k, v) for k, v in templates.items() if k not in base))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(spec)
        entries = automaton.entries.keys()
        for batch in batches:
            rows = []
            for text in pc.fill_null(batch.column("text"), "").cast(pa.binary()):
                words = _WORD.findall(text.as_py().lower())
                places, labels, covered, reached = [], set(), 0, 0
                if not entries.isdisjoint(words):
                    for start in [i for i, word in enumerate(words) if word in entries]:
                        found = automaton.match(words, start)
                        places += [start] * len(base & found.keys())
                        labels |= found.keys()
                        end = max(found.values(), default=0)
                        covered += max(0, end - max(start, reached))
                        reached = max(reached, end)
                rows.append((
                    len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(labels & base)), ",".join(sorted(labels)), covered / max(1, len(words)),
                ))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *(c.split()[0] for c in _RESULT.split(", "))])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, {_RESULT}").withColumnRenamed("id", id_column)
