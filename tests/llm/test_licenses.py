"""License templates: whole texts with names of their own, and agreement with regular expressions."""

from __future__ import annotations

import random
import re

from tablesync.llm import licenses
from tablesync.llm.license_texts import TEXTS

NAME = "The Example Authors (2021) and Co"  # made up for the test


def filled(template: str, optional: bool) -> str:
    """A copy of a license text with names of its own, with or without the optional words."""
    text = re.sub(r"\{\{(\d+)\}\}", lambda m: " ".join(NAME.split()[: int(m[1])]), template)
    return re.sub(r"\[\[(.*?)\]\]", r"\1" if optional else "", text)


def labels(spark, texts: dict, templates=licenses.TEMPLATES) -> dict:
    # The table has columns named like those of the result.
    rows = [(k, v, "x", 1) for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string, labels string, id int")
    return {r.doc_id: set(r.labels.split(",")) - {""} for r in licenses.scan_licenses(docs, templates=templates).collect()}


def test_whole_texts_with_names_of_their_own(spark):
    copies = {f"{k} {o}": f"Copyright 2020\n\n{filled(t, o)}\nint main" for k, t in TEXTS.items() for o in (True, False)}
    found = labels(spark, copies)
    for key in copies:
        assert {x for x in found[key] if x in TEXTS} == {key.split()[0]}


def test_one_changed_mandatory_word_rejects_the_text(spark):
    changed = {}
    for label, template in TEXTS.items():
        words = filled(template, True).split()
        for place in (3, len(words) * 2 // 3, len(words) - 1):
            if words[place] not in NAME:
                changed[f"{label} {place}"] = " ".join([*words[:place], "banana", *words[place + 1 :]])
    assert len(changed) > 20
    assert all(not found & TEXTS.keys() for found in labels(spark, changed).values())


def test_templates_agree_with_regular_expressions(spark):
    templates = {"one": "a [[b]] c", "two": "b {{2}} a", "three": "a [[b [[c]]]] {{1}} b b", "four": "c, C"}
    patterns = {"one": "a (b )?c ", "two": r"b (\w ){1,2}a ", "three": r"a (b (c )?)?\w b b ", "four": "c c "}
    rng = random.Random(5)
    texts = {str(i): " ".join(rng.choices("abcd", k=rng.randint(0, 9))) for i in range(400)}
    texts["long"] = "d " * 300_000 + "a c"
    expected = {k: {name for name, p in patterns.items() if re.search(rf"\b{p}", f"{t} ")} for k, t in texts.items()}
    assert labels(spark, texts, templates) == expected


def test_empty_table(spark):
    assert labels(spark, {}) == {}
