"""Ranked search against a plain loop over all documents."""

from __future__ import annotations

import math
import random
import re

import pytest

from tablesync.llm import lexical


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs if i is not None]
    n_docs, n_words = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for query, text in set(queries):
        if query is None:
            continue
        scored = []
        for doc, words in held:
            score = 0
            for term in terms(text):
                if tf := words.count(term):
                    df = sum(term in w for _, w in held)
                    m = 100 - 75 + (75 * len(words) * n_docs) // n_words
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_rows", [2000, 3])
def test_ranks_equal_a_plain_loop(spark, monkeypatch, query_rows):
    monkeypatch.setattr(lexical, "QUERY_ROWS", query_rows)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["Été", "日本", "NASA", "x-y", "under_score"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 60]))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " .,; "), (None, text(9)), (203, text(60_000)), docs[3], docs[3], (300, docs[4][1]), (301, docs[4][1])]
    queries = [(i, text(12)) for i in range(8)] + [(20, None), (21, "unknown words"), (22, "w39"), (None, "w1")]
    queries += [queries[0], (23, "w0 w0 w0 W1")]
    found = lexical.search(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, query int").repartition(3),
        spark.createDataFrame([(*q, 5) for q in queries], "item_id long, text string, id int"),
        k=7,
    )
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical.search(docs.limit(0), queries).collect() == []
    assert lexical.search(docs, queries.limit(0)).collect() == []
