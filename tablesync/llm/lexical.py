"""Ranked lexical search: the documents that match each query's words best.

Queries are asked a block at a time against all documents. One pass over the texts
keeps how often each query word stands in each document; document frequencies follow
from that. Every batch of documents is then scored one word at a time, the rarest
first, with an accumulator for each document that a word has reached. As soon as the
words left cannot lift a new document to the k-th best score so far, no accumulator
is added, while those that exist are updated to the end, so all scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.arrays import byte_table, lower_ascii, ragged, running_hash, span_hash, text_blocks, word_spans
from tablesync.session import cut_lineage

_WORD = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
QUERY_ROWS = 2000
#: How much a document's length counts, in per cent.
LENGTH_SHARE = 75


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, end to end, and each text's bounds in them."""
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets, _WORD)
    return span_hash(running_hash(data), starts, ends), firsts


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, counts): words of each document, and which of the sorted ``vocabulary`` stand in it how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                hashes, firsts = _terms(data, offsets)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                document = np.repeat(np.arange(len(rows)), np.diff(firsts))
                pairs, counts = np.unique(document[known] * len(vocabulary) + place[known], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(rows) + 1) * len(vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(firsts)), ragged(pairs % len(vocabulary), bounds, pa.int32()), ragged(counts, bounds, pa.int32())],
                    names=["id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, equal ones by smaller id."""
    places = np.flatnonzero(scores > 0)
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class _Postings:
    """The query words of a batch of documents, grouped by word, with what each occurrence adds per unit of weight."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, documents: int, words: int):
        self.ids, lengths = batch.column("id").to_numpy(), batch.column("n").to_numpy()
        terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(words, 1)
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(batch)), sizes)[order]
        self.gains = (1_000_000_000 * counts[order]) // (1000 * counts[order] + 8 * damping[self.rows])
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        filled = np.flatnonzero(np.diff(self.bounds))
        self.most = np.zeros(n_terms, np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gains, self.bounds[filled])

    def scores(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> np.ndarray:
        """Exact scores of all documents that may be among the k best; ``least`` is the k-th score of earlier batches.

        ``terms`` begin with the rarest. Documents that cannot get there may have 0.
        """
        scores = np.zeros(len(self.ids), np.int64)
        reach = np.cumsum((weights * self.most[terms])[::-1])[::-1]
        growing = True
        for term, weight, left in zip(terms.tolist(), weights.tolist(), reach.tolist()):
            if growing and left <= scores.max(initial=0) and len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            growing = growing and left >= least
            own = slice(self.bounds[term], self.bounds[term + 1])
            rows, gains = self.rows[own], self.gains[own]
            if not growing:
                held = scores[rows] > 0
                rows, gains = rows[held], gains[held]
            scores[rows] += weight * gains
        return scores


def _search_block(docs: DataFrame, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    """The k best documents of each task for each of ``queries``, (query, hashes of its words) pairs."""
    vocabulary = np.unique(np.concatenate([*queries.values(), np.zeros(1, np.uint64)]))
    held = cut_lineage(_term_counts(docs, vocabulary))
    documents, words = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    plans = []
    for query, hashes in queries.items():
        terms, repeats = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
        terms, repeats = terms[frequency[terms] > 0], repeats[frequency[terms] > 0]
        order = np.argsort(frequency[terms], kind="stable")
        weights = [floor(1000 * log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequency[terms[order]]]
        plans.append((query, terms[order], np.array(weights, np.int64) * repeats[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: np.zeros((2, 0), np.int64) for query, *_ in plans}
        for batch in batches:
            postings = _Postings(batch, len(vocabulary), documents, words)
            for query, terms, weights in plans:
                known = best[query]
                scores = postings.scores(terms, weights, k, int(known[1, -1]) if known.shape[1] == k else 1)
                new = _best(scores, postings.ids, k)
                both = np.concatenate((known, np.stack((postings.ids[new], scores[new]))), axis=1)
                best[query] = both[:, _best(both[1], both[0], k)]
        for query, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return held.mapInArrow(run, "query long, id long, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """(query, rank, id, score): the ``k`` documents with the highest score above 0 for each query.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. A rare
    word weighs more than a common one, further occurrences in a document add less
    and less, and long documents count their words for less. Equal scores go to the
    smaller id. Repeated words of a query count repeatedly. Rows with a NULL id, on
    either side, take no part; repeated documents are ranked each for themselves;
    rows that repeat a query's id and text are one query, different texts of one id
    are asked together. A query that no document matches gives no row.

    Queries reach the tasks ``QUERY_ROWS`` at a time, with one pass over the texts each.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    asked = queries.select(F.col(query_column).cast("long").alias("query"), F.coalesce(F.col(query_text_column), F.lit("")).alias("text"))
    asked = cut_lineage(asked.where("query is not null").groupBy("query").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        words = {}
        for row in rows:
            data = np.frombuffer(row["text"].encode(), np.uint8)
            words[row["query"]] = _terms(data, np.array([0, len(data)]))[0]
        found.append(_search_block(source, words, k))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")
