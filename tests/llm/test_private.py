"""Personal data: fixed forms against plain patterns, and what contexts give away."""

from __future__ import annotations

import random
import re

from tablesync.llm.private import find_private

# The forms as plain patterns, without anything that makes them faster.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if fits(k, m.group())]
    return sorted(found, key=lambda s: (list(PLAIN).index(s[0]), s[1]))


def test_fixed_forms_equal_plain_patterns(spark):
    """Made-up addresses and numbers, glued together at random."""
    rng = random.Random(11)
    parts = ["a@b.cd", "x.y+z@q-1.w.v", "@", ".", "_", " ", "-", "+", "(", ")", "1.2.3.4", "255.0.0.256", "4539578763621486", "4539 5787-6362 1486",
             "+1 (555) 010-9999", "+49 30 123456", "0", "12", "7" * 14, "word", "é", "😀", "\n", ",", "%", "a@b", "00001.2.3.255"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 8, 20]))) for _ in range(1500)]
    texts += [None, "", "1" * 9_000, "a" * 9_000, "a." * 5_000 + "@" + "b." * 5_000, "1.2.3.4 " * 4000, texts[0], texts[0]]
    rows = [(i, t, 1, 2, "x") for i, t in enumerate(texts)] + [(None, "me@here.example", 1, 2, "x"), (0, texts[0], 1, 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h1 int, start int, kind string")
    got = sorted((r.doc_id is None, r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.seed]) for r in find_private(docs).collect())
    assert got == sorted((i is None, i, plain_spans(t)) for i, t, *_ in rows)


def test_contexts_give_identifiers_away(spark):
    """Made-up notes: phone numbers follow "me at", so a number without a country code there is one too.

    What is known from there shows that "fax no" is followed by numbers. "At the" mostly
    means nothing, though some numbers follow it.
    """
    seeds = [f"Call me at +1 555 010 {i}000 today" for i in range(12)] + [f"look at the +1 555 011 {i}000 now" for i in range(4)]
    found = [f"please call me at 555-010{i}, thanks" for i in range(3)] + [f"Fax no 555-010{i}" for i in range(3)] + ["fax no 555-7777 now"]
    clean = ["room 555-0123 is free", "they look at 42 things", "me at home", "look at the 3rd house"] + ["look at the sea"] * 20
    texts = seeds + found + clean
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.seed) for s in r.spans] for r in find_private(docs).collect()}
    numbers = ["555-0100", "555-0101", "555-0102"]
    assert [spans.pop(len(seeds) + i) for i in range(len(found))] == [[("phone", n, False)] for n in [*numbers, *numbers, "555-7777"]]
    assert [len(spans[i]) for i in range(len(seeds))] == [1] * len(seeds) and all(s[2] for own in spans.values() for s in own)


def test_no_documents(spark):
    assert find_private(spark.createDataFrame([], "doc_id long, text string")).collect() == []
