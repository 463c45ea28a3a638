"""Verbatim overlap of training documents with benchmark items, by suffix arrays.

Every task builds suffix arrays over the words of its own documents and searches
them for every suffix of the test items: the interval of matching training
suffixes is narrowed word by word, which yields the longest verbatim match of
each test suffix and all places of it. An array holds the suffixes whose first
three words also follow one another in a test item; no other suffix can match.

Test items are few and short beside the documents. They are sent to the tasks in
blocks of bounded size, so a larger test set means more passes and never a larger
message. Documents are not shuffled.

Words are runs of letters, digits and characters beyond ASCII, in lower case. An
item shorter than a window is one window; null and empty texts have no words.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm import words

BLOCK_BYTES = 16 << 20
HEAD = 3


@dataclasses.dataclass(frozen=True)
class Tests:
    """Suffixes of test items: their words, and the length from which a match counts."""

    ids: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    item: np.ndarray
    least: np.ndarray
    heads: dict[int, np.ndarray]


def index_tests(ids: np.ndarray, texts: pa.Array, window: int) -> Tests:
    found = words.words(texts, words.NOT_ALPHANUMERIC, lower=True)
    size = np.diff(found.first)
    item, place = found.text_of_word(), found.places()
    least = np.minimum(window, size)[item]
    begin = np.flatnonzero(place + least <= size[item])
    heads = {k: np.unique(words.runs(found.hashes, k)[s]) for k in range(1, HEAD + 1)
             if len(s := begin[np.minimum(least[begin], HEAD) == k])}
    return Tests(ids, found.hashes, begin, found.first[item[begin] + 1], item[begin], least[begin], heads)


def suffix_array(text: np.ndarray, at: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``text`` that begin ``at`` and stop at ``end`` by their words.

    Suffixes that agree in ``depth`` words may stand in any order.
    """
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for k in range(depth):
        if len(tied) < 2:
            break
        rows = order[tied]
        word = np.where(at[rows] + k < end[rows], text[np.minimum(at[rows] + k, len(text) - 1)], 0)
        by = np.lexsort((word, group[tied]))
        order[tied], word = rows[by], word[by]
        own = group[tied]
        new = np.append(True, (own[1:] != own[:-1]) | (word[1:] != word[:-1]))
        # A group is named by the place of its first suffix.
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone & (at[order[tied]] + k < end[order[tied]])]
    return order


def narrow(word_at, low: np.ndarray, high: np.ndarray, word: np.ndarray, right: bool) -> np.ndarray:
    """Binary search in each interval for the first suffix whose next word is not below (or is above) ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        there = word_at(middle)
        up = there <= word[open_] if right else there < word[open_]
        low[open_[up]], high[open_[~up]] = middle[up] + 1, middle[~up]
    return low


def matches(found: words.Words, tests: Tests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verbatim matches long enough to count: the test suffix, where it begins in the documents, its length."""
    text, n = found.hashes, len(found.hashes)
    stop = np.repeat(found.first[1:], np.diff(found.first))
    head = np.zeros(n, dtype=bool)
    for k, known in tests.heads.items():
        run = words.runs(text, k)
        if len(run):
            small = np.zeros(1 << 18, dtype=bool)
            small[known & np.uint64((1 << 18) - 1)] = True
            likely = np.flatnonzero(small[run & np.uint64((1 << 18) - 1)])
            head[likely[np.isin(run[likely], known)]] = True
    at = np.flatnonzero(head)
    none = np.zeros(0, np.int64)
    if not len(at) or not len(tests.begin):
        return none, none, none
    order = suffix_array(text, at, stop[at], int((tests.end - tests.begin).max()))
    at = at[order]
    end = stop[at]
    active = np.arange(len(tests.begin))
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(at))
    out = []
    depth = 0
    while len(active):
        # Test suffixes that end here have matched as a whole.
        over = tests.begin[active] + depth == tests.end[active]
        word = tests.hashes[np.minimum(tests.begin[active] + depth, len(tests.hashes) - 1)]

        def word_at(i, depth=depth):
            return np.where(at[i] + depth < end[i], text[np.minimum(at[i] + depth, n - 1)], np.uint64(0))

        next_low = np.where(over, low, narrow(word_at, low, high, word, False))
        next_high = np.where(over, low, narrow(word_at, next_low, high, word, True))
        # What leaves the interval now has its longest match at this depth.
        if depth:
            long = depth >= tests.least[active]
            for a, b in ((low, next_low), (next_high, high)):
                size = np.where(long, b - a, 0)
                rows = np.repeat(a - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
                out.append((np.repeat(active, size), at[rows], np.full(len(rows), depth)))
        stays = next_low < next_high
        active, low, high = active[stays], next_low[stays], next_high[stays]
        depth += 1
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (none, none, none)


SPAN = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("item_start", T.LongType()),
                                 T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))


def find_overlaps(docs: DataFrame, tests: DataFrame, window: int = 10, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Longest verbatim matches of at least ``window`` words between documents and test items.

    Returns a row per document: ``n_words``, ``n_hit`` (words inside a match),
    ``items`` (distinct ids of the items matched, in ascending order) and
    ``matches`` (item, place in the item, place in the document and length, in
    words). Rows of ``tests`` with a null id or text match nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.LongType())),
                           T.StructField("matches", SPAN)])
    parts = [rows.mapInArrow(_search(index), schema) for index in _blocks(tests, window, item_column, item_text)]
    return (parts[0] if len(parts) == 1 else _join_blocks(parts)).withColumnRenamed("id", id_column)


def drop_contaminated(docs: DataFrame, tests: DataFrame, window: int = 10, text_column: str = "text",
                      item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows whose text shares no run of ``window`` words with a test item, with all their columns."""
    for index in _blocks(tests, window, item_column, item_text):
        docs = docs.mapInArrow(_clean(index, text_column), docs.schema)
    return docs


def _blocks(tests: DataFrame, window: int, item_column: str, item_text: str) -> list[Broadcast]:
    """The indexed test items, in broadcasts of bounded size."""
    tests = tests.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).dropna()
    n_blocks = -(-(tests.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES) or 1
    out = []
    for block in range(n_blocks):
        own = tests.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        texts = own.column("text").combine_chunks() if own.num_rows else pa.array([], pa.string())
        index = index_tests(own.column("item").to_numpy(), texts, window)
        out.append(tests.sparkSession.sparkContext.broadcast(index))
    return out


def _join_blocks(parts: list[DataFrame]) -> DataFrame:
    """One row per document from one row per document and block of tests."""
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)

    def covered(spans):
        """Words inside any of the spans: each adds what lies beyond the end reached before it."""
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))
        ends = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), (s["start"] + s["length"]).alias("b")))
        return F.aggregate(F.array_sort(ends), zero, lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], acc["reached"]))).alias("n"),
            F.greatest(acc["reached"], s["b"]).alias("reached")))["n"]

    spans = F.flatten(F.collect_list("matches"))
    return (every.groupBy("id").agg(F.first("n_words").alias("n_words"), spans.alias("matches"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .select("id", "n_words", covered(F.col("matches")).alias("n_hit"), "items", "matches"))


def _clean(shared: Broadcast, text_column: str):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, text_column):
                found = words.words(batch.column(text_column), words.NOT_ALPHANUMERIC, lower=True)
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[np.searchsorted(found.first, matches(found, shared.value)[1], side="right") - 1] = False
                yield batch.filter(pa.array(kept))

    return clean


def _search(shared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for whole in batches:
            for batch in words.slices(whole):
                found = words.words(batch.column("text"), words.NOT_ALPHANUMERIC, lower=True)
                suffix, at, length = matches(found, tests)
                edge = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + length, -1)
                hit = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))
                doc = np.searchsorted(found.first, at, side="right") - 1
                order = np.lexsort((tests.begin[suffix], at, doc))
                suffix, at, length, doc = suffix[order], at[order], length[order], doc[order]
                item = tests.item[suffix]
                bounds = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
                first = np.searchsorted(tests.item, item)
                spans = pa.StructArray.from_arrays(
                    [pa.array(tests.ids[item], pa.int64()), pa.array(tests.begin[suffix] - tests.begin[first]),
                     pa.array(at - found.first[doc]), pa.array(length, pa.int64())],
                    names=["item_id", "item_start", "start", "length"])
                pairs = np.unique(np.stack([doc, tests.ids[item]]), axis=1) if len(doc) else np.zeros((2, 0), np.int64)
                items = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pairs[0], np.arange(batch.num_rows + 1)), pa.int32()),
                    pa.array(pairs[1], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(found.first), pa.int64()),
                     pa.array(hit[found.first[1:]] - hit[found.first[:-1]], pa.int64()), items,
                     pa.ListArray.from_arrays(bounds, spans)],
                    names=["id", "n_words", "n_hit", "items", "matches"])

    return search
