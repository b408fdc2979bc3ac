"""The filter audit against a plain loop over all documents and orders."""

from __future__ import annotations

import itertools
import random
import re

from tablesync.llm import filters

SCHEMA = "doc_id long, text string, source string, part string, mask int"


def expected_rows(docs, labels):
    """The audit of made-up rows, one document after the other."""
    rows = [(i, t or "", s or "") for i, t, s, *_ in docs]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    failing = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and other == text for j, other, _ in rows),
        }
        failing.append({f for f, x in fails.items() if x})
    out = {}
    for part in {s for *_, s in rows}:
        own = [(i, f) for (i, _, s), f in zip(rows, failing) if s == part]
        found, shapley = {}, dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                found["".join(order), step] = [
                    len(left), len(gone), sum(f in x[1] for x in own) - len(gone), sum(x[1] == {f} for x in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        out |= {(part, o, s): (*v, shapley[o[s - 1]]) for (o, s), v in found.items()}
    return out


def audit(spark, docs, labels):
    counts = filters.mask_counts(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string"))
    rows = filters.filter_orders(counts).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_orders_equal_a_plain_loop(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(90)] + ["Été", "日本", "NASA", "Two"]
    texts = [None, "", " \n", "SHOUT " * 60, "a|b " * 70, "long " * 50_000]
    texts += [" ".join(rng.choice(words[: rng.choice([20, 94])]) for _ in range(rng.choice([10, 49, 50, 80, 120]))) + rng.choice(["", "", " #"]) for _ in range(40)]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""]), "other", 7) for i in range(150)]
    docs += [docs[0], docs[0], (None, texts[-1], "web", None, None), (None, texts[-1], "web", None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "x") for i in range(0, 200, 2)] + [(None, 1, 1, "x")]
    assert audit(spark, docs, [*labels]) == expected_rows(docs, [row[:3] for row in labels if row[0] is not None])


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], []) == {}


def test_full_sketch_changes_nothing(spark, monkeypatch):
    """With far too few counters every text is compared in full."""
    monkeypatch.setattr(filters, "MOST_COUNTERS", filters.SEGMENT)
    monkeypatch.setattr(filters, "SPARE", 1 << 20)
    docs = [(i, f"text {i % 30}", "web", None, None) for i in range(90)]
    assert audit(spark, docs, [(1, 1, 0, None)]) == expected_rows(docs, [(1, 1, 0)])
