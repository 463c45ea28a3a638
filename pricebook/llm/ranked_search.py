"""Ranked search for words: the documents of highest score for each query.

A word's impact in a document grows with its frequency there, falls with the
document's length, and is weighted by how rare the word is in all documents. Each
task keeps an impact list per query word for its own documents and searches them
by best positions. All lists are read downwards together; every new document's
impacts in the other lists are looked up at once, with their places there. A
list's best position is the end of its part that has been seen without a gap,
however it was seen. No unseen document can score more than the impacts that
follow the best positions, so a task stops once that bound is strictly below its
k-th score; equal scores are then settled by the smaller id.

Queries are sent to the tasks in blocks of bounded size. Documents are not shuffled.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm import words
from pricebook.llm.storage import one_by_one

BLOCK_BYTES = 1 << 20
# Entries of impact lists that a task holds at once, unless one text has more.
ENTRIES = 1 << 21
FIRST_DEPTH = 16
# Stands for a missing id, which follows all others.
NO_ID = np.iinfo(np.int64).max


@dataclasses.dataclass(frozen=True)
class Queries:
    """Query words as places in ``vocabulary``, which holds their sorted hashes, and how often each query has them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def read_queries(texts: pa.Array) -> Queries:
    found = words.words(texts, words.NOT_ALPHANUMERIC, lower=True)
    vocabulary, place = np.unique(found.hashes, return_inverse=True)
    own = [np.unique(place[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    return Queries(vocabulary, [t for t, _ in own], [n for _, n in own])


@dataclasses.dataclass(frozen=True)
class Statistics:
    """Documents with a word, all their words, and the weight of each query word."""

    documents: int
    words: int
    weight: np.ndarray


def entries(found: words.Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, query word and frequency, in this order, of the query words in some documents."""
    if not len(vocabulary) or not len(found.hashes):
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == found.hashes
    key, n = np.unique(found.text_of_word()[known] * len(vocabulary) + place[known], return_counts=True)
    return *np.divmod(key, len(vocabulary)), n


class Lists:
    """Impact lists of some documents, with the place of every document in every list."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, n: np.ndarray, size: np.ndarray, stats: Statistics):
        length = 25 + 75 * size * stats.documents // max(1, stats.words)
        impact = stats.weight[term] * (1_000_000_000 * n // (1000 * n + 8 * length[doc]))
        some = impact > 0
        self.doc, self.term, self.impact = doc[some], term[some], impact[some]
        self.of_doc = np.searchsorted(self.doc, np.arange(len(size) + 1))
        self.order = np.lexsort((-self.impact, self.term))
        self.of_term = np.searchsorted(self.term[self.order], np.arange(len(stats.weight) + 1))
        self.place = np.empty(len(self.order), np.int64)
        self.place[self.order] = np.arange(len(self.order))
        self.place -= self.of_term[self.term]

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Add the documents that may be among the best for a query."""
        begin, size = self.of_term[terms], self.of_term[terms + 1] - self.of_term[terms]
        column = np.full(len(self.of_term), -1)
        column[terms] = np.arange(len(terms))
        # Each list's places in one row, with one more at its end that is never seen.
        at = np.cumsum(size + 1) - size - 1
        seen = np.zeros(int((size + 1).sum()), dtype=bool)
        known = np.zeros(len(self.of_doc), dtype=bool)
        position = np.zeros(len(terms), np.int64)
        depth, step = 0, FIRST_DEPTH
        while True:
            left = position < size
            bound = int((self.impact[self.order[(begin + position)[left]]] * times[left]).sum())
            if bound == 0 or bound < best.least():
                return
            n = np.clip(size - depth, 0, step)
            read = self.order[np.repeat(begin + depth - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
            new = np.unique(self.doc[read])
            new = new[~known[new]]
            known[new] = True
            # Direct access: the new documents' entries in all lists of the query.
            n = self.of_doc[new + 1] - self.of_doc[new]
            rows = np.repeat(self.of_doc[new] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            own = column[self.term[rows]]
            rows, own = rows[own >= 0], own[own >= 0]
            seen[at[own] + self.place[rows]] = True
            if len(new):
                first = np.searchsorted(self.doc[rows], new)
                best.add(new, np.add.reduceat(self.impact[rows] * times[own], first))
            position = np.array([p + int(seen[a + p:a + s + 1].argmin()) for a, p, s in
                                 zip(at.tolist(), position.tolist(), size.tolist(), strict=True)])
            depth, step = depth + step, 2 * step


class Best:
    """The k best documents of a query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = self.scores = np.zeros(0, np.int64)
        self.names = self.ids

    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else -1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(1, self.least())
        ids, scores = np.append(self.ids, self.names[docs[good]]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def _statistics(docs: DataFrame, queries: Queries, shared: Broadcast) -> Statistics:
    """Counts over all documents. Per query word one number reaches the driver."""
    n_terms = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.vocabulary
        total = np.zeros(n_terms + 2, np.int64)
        for whole in batches:
            for batch in words.slices(whole):
                found = words.words(batch.column("text"), words.NOT_ALPHANUMERIC, lower=True)
                total[:n_terms] += np.bincount(entries(found, vocabulary)[1], minlength=n_terms)
                total[n_terms:] += np.count_nonzero(np.diff(found.first)), len(found.hashes)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_terms + 2, np.int64)
    total[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    documents, all_words = total[n_terms:].tolist()
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in total[:n_terms].tolist()]
    return Statistics(documents, all_words, np.array(weight, np.int64))


def _search(shared: Broadcast, stats: Statistics, numbers: range, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [Best(k) for _ in numbers]

        def run(held: list[tuple[np.ndarray, ...]]) -> None:
            ids, size, doc, term, n = (np.concatenate(x) for x in zip(*held, strict=True))
            lists = Lists(doc, term, n, size, stats)
            for terms, times, own in zip(queries.terms, queries.times, best, strict=True):
                own.names = ids
                if len(terms):
                    lists.search(terms, times, own)

        held, n_docs, n_entries = [], 0, 0
        for whole in batches:
            for batch in words.slices(whole):
                found = words.words(batch.column("text"), words.NOT_ALPHANUMERIC, lower=True)
                doc, term, n = entries(found, queries.vocabulary)
                if held and n_entries + len(doc) > ENTRIES:
                    run(held)
                    held, n_docs, n_entries = [], 0, 0
                ids = batch.column("id").fill_null(NO_ID).to_numpy()
                held.append((ids, np.diff(found.first), doc + n_docs, term, n))
                n_docs, n_entries = n_docs + len(ids), n_entries + len(doc)
        if held:
            run(held)
        ids = np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(numbers, np.int64), [len(b.ids) for b in best])), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best)]))], names=["query", "id", "score"])

    return search


def _blocks(queries: DataFrame) -> Iterator[list]:
    """Rows of queries, fetched one partition at a time, in lists of bounded size."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += 4 * len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score above 0 for each row of ``queries``; equal scores by ascending id.

    Returns the query's id, ``rank`` (from 1), the document's id and ``score``.
    Words are runs of letters, digits and characters beyond ASCII, in lower case;
    null and empty texts have none. A word that a query repeats counts each time.
    Every row of ``queries`` is ranked on its own, and every row of ``docs`` is a
    document, also where ids are repeated; a missing id stands last among equal
    scores.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    queries = queries.select(F.col(item_column).alias("item"), F.col(item_text).alias("text"))
    kind = queries.schema["item"].dataType.simpleString()
    spark = docs.sparkSession

    def parts():
        number = 0
        for block in _blocks(queries):
            own = read_queries(pa.array([r["text"] for r in block], pa.string()))
            shared = spark.sparkContext.broadcast(own)
            numbers = range(number, number + len(block))
            number += len(block)
            found = docs.mapInArrow(_search(shared, _statistics(docs, own, shared), numbers, k), "query long, id long, score long")
            names = spark.createDataFrame([(n, r["item"]) for n, r in zip(numbers, block, strict=True)], f"query long, item {kind}")
            order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
            best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            yield best.join(F.broadcast(names), "query").select("item", "rank", "id", "score"), shared

    return one_by_one(parts()).withColumnsRenamed({"item": item_column, "id": id_column})
