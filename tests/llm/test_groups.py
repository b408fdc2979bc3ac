"""Near duplicates, lines, passages and benchmark overlaps against brute force on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablesync.llm import contamination, lines, near_duplicates, passages
from tablesync.llm.sizes import counted_side

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Documents with exact copies, edited copies, a shared passage, a periodic text and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    base = [[word() for _ in range(rng.randint(60, 160))] for _ in range(12)]
    shared = [word() for _ in range(45)]
    out = [" ".join(w[:30]) + "\n" + " ".join(w[30:]) for w in base]
    for own in base[:6]:
        for edits in (1, 2, 4, 9):
            copy = list(own)
            for i in rng.sample(range(len(copy)), edits):
                copy[i] = word()
            out.append(" ".join(copy[:30]) + "\n" + " ".join(copy[30:]))
    out += [out[0], out[0], out[3].upper(), " ".join([*base[7][:20], *shared, *base[8][:20]]), " ".join([*shared, *base[9][:9]])]
    out += ["la la " * 60, None, "", "  \n\n ", "two words", "Two Words"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long")


def _lowest(sets: dict, percent: int) -> dict:
    """Smallest key that links lead to, from all pairs."""
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        w = WORDS.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=3, percent=85).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == _lowest(sets, 85)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_one_line_of_each_group_stays(docs, rows):
    sets = {}
    for _, text in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sets.setdefault(line, {line[k : k + 8] for k in range(max(1, len(line) - 7))})
    names = list(sets)
    root = _lowest({k: sets[n] for k, n in enumerate(names)}, 80)
    seen, expected = set(), {}
    for i, text in rows:
        left = []
        for line in (text or "").split("\n"):
            group = root[names.index(line)] if line.strip() else None
            if group is None or group not in seen:
                left.append(line)
            seen.add(group)
        expected[i] = None if text is None else "\n".join(left)
    found = lines.dedup_lines(docs)
    assert found.columns == ["doc_id", "text", "node", "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_short_lines_take_part(spark):
    # Made-up texts.
    texts = ["Menu\n\nHome page\n}", "Home page\n \nMenus\n\n}", "}\nMenu", "Read all 12 comments\nété", "Read all 12 comment\nété\nét"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.dedup_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: (" \nMenus\n", 2), 2: ("", 2), 3: (texts[3], 0), 4: ("ét", 2)}


def test_texts_that_meet_a_large_side_are_not_sorted(spark):
    texts = spark.range(9).selectExpr("id", "repeat('x', 50) AS text")
    joined = texts.join(counted_side(spark.range(5), values=1), "id", "left_semi")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 5 and "ShuffledHashJoin" in plan and "Sort " not in plan


def test_removed_lines_of_a_text_take_little_room(spark):
    # Made-up text of 70 lines that stands there twice.
    text = "\n".join(f"line {k} {'abcdefghijklmnop'[k % 16] * 30} {k * 7919}" for k in range(70))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nanother end")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in lines.dedup_lines(docs).where("doc_id = 2").collect()} == {2: 70}
    removed = spark.range(70).selectExpr("5L AS key", "id AS line")
    assert [(r.key, len(r.removed)) for r in lines._line_masks(removed).collect()] == [(5, 3)]


@pytest.mark.parametrize("busy", [5000, 1])
def test_repeated_passages_equal_window_counts(docs, rows, busy):
    words = {i: WORDS.findall(t or "") for i, t in rows}
    counts = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = passages.repeated_passages(docs, window=35, busy=busy).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_benchmark_items_are_found_in_spite_of_replaced_words(spark, docs):
    item = "which of these made up questions has never been seen by any model before today".split()
    changed = [w if k not in (3, 11) else "other" for k, w in enumerate(item)]
    texts = [" ".join(["some", "text", *item, "goes on"]), ", ".join(changed).upper(), " ".join(item[:7]), None, "", "clean text " * 9]
    more = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.first_word, round(r.overlap, 2)) for r in contamination.find_overlaps(more, items).collect()}
    assert found == {0: (7, 2, 1.0), 1: (7, 0, 0.87)}
    assert sorted(r.doc_id or -1 for r in contamination.without_overlaps(more, items).collect()) == [-1, 2, 3, 4, 5]
    assert contamination.find_overlaps(docs.limit(0), items).count() == 0


def test_excerpts_and_items_with_gaps_are_found(spark):
    # The item and the texts around it are made up for the test.
    item = [f"w{k}" for k in range(50)]
    short = [f"s{k}" for k in range(15)]
    other = [f"x{k}" for k in range(60)]
    texts = {
        0: other[:9] + item[20:33] + other[9:],
        1: item[:24] + item[25:],
        2: item[:20] + item[32:],
        3: other[:5] + short[:7] + short[8:] + other[5:],
        4: other[:5] + short[:5] + ["new"] + short[5:] + other[5:],
        5: other[:30] + item[10:18] + other[30:],
        6: item[40:] + other,
        7: item[37:] + other,
    }
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_overlaps(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 2), (7, 1)}


def test_items_of_a_few_words_fill_a_line_of_their_own(spark):
    # Made-up questions and texts.
    texts = ["So: who painted the blue door? Nobody.", "Quiz\n- who painted the blue door?\nNobody", "zyx ", "a zyx", "blue door", "", None, "\n\n Zyx!\nyes"]
    docs = spark.createDataFrame([*enumerate(texts), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who painted the blue door?"), (2, "zyx"), (3, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.overlap) for r in contamination.find_overlaps(docs, items).collect()}
    assert found == {(1, 1, 1, 5, 1.0), (2, 2, 0, 1, 1.0), (7, 2, 1, 1, 1.0)}


def test_texts_of_one_id_belong_together(spark):
    """Documents 1 and 3 resemble different texts of document 2."""
    a, b = (" ".join(f"{w}{k}" for k in range(60)) for w in "ab")
    docs = spark.createDataFrame([(1, a), (2, a + " end"), (2, b), (3, b + " end"), (4, "something else"), (None, b)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert lines.dedup_lines(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
