"""Removal of passages that repeat earlier text, found with compressed full-text indexes.

Documents are cut into windows of consecutive words. A window belongs to the
smallest hash among its short word runs, its anchor; equal windows have equal
anchors, and neighbouring windows of one anchor form one segment. Segments whose
anchor occurs nowhere else are left out. Of equal segments all but the first are
repeats as a whole, so only the first goes on, however many copies there are.

The rest is dealt by anchor to shards of a bounded number of words. A shard indexes
its segments: their Burrows-Wheeler transform in a wavelet matrix of packed bits, and
the places of every eighth suffix. Backward search computes how far the text at each
place matches elsewhere, up to the length of a window, for all places at once: it
narrows the interval of matching suffixes word by word, and places that match
nothing but themselves drop out. Matches of full length that begin earlier are
reported as intervals of words. An anchor with more words than a shard may hold has
its windows grouped by their hashes instead, which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm import words
from pricebook.llm.storage import stored

ANCHOR = 8
# The index of so many words fits a core's cache.
SHARD_WORDS = 1 << 18
# Of the suffixes' places, an index keeps one in so many.
SAMPLED = 8
# Segments are told apart by polynomials of their word runs with this base, in 64-bit arithmetic.
BASE = 0x9E3779B97F4A7C15


def digests(run: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the word runs ``first:end``, for many such spans at once."""
    powers = np.full(len(run) + 1, BASE, np.uint64)
    inverse = np.full(len(run) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    before = np.append(np.uint64(0), np.cumsum(run * np.cumprod(powers)[:-1], dtype=np.uint64))
    return words.mixed((before[end] - before[first]) * np.cumprod(inverse)[first])


def anchors(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of consecutive windows with one anchor.

    Returns the anchor, the first window's first word, the number of windows, a hash
    of the content, and whether windows of the segment may equal each other.
    """
    short = min(ANCHOR, window)
    run = words.runs(found.hashes, short)
    n = len(found.hashes) - window + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none.astype(np.uint64), none, none, none.astype(np.uint64), none.astype(bool)
    span, least = window - short + 1, run
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    whole = words.complete(found.first, window, n)
    place = np.flatnonzero(whole)
    if not len(place):
        return none.astype(np.uint64), none, none, none.astype(np.uint64), none.astype(bool)
    new = np.append(True, (place[1:] != place[:-1] + 1) | (least[place[1:]] != least[place[:-1]]))
    # Consecutive windows on both sides of a text's end can't both be whole, so a segment never crosses it.
    start = np.flatnonzero(new)
    first, count = place[start], np.diff(np.append(start, len(place)))
    # Equal windows hold equal runs, as far apart as the windows are; an anchor that comes once covers ``span`` windows.
    same = np.zeros(len(run) + 1, np.int64)
    for apart in range(1, span):
        same[1:-apart] |= run[:-apart] == run[apart:]
    same = np.cumsum(same)
    end = first + count + span - 1
    return least[first], first, count, digests(run, first, end), (count > span) | (same[end] > same[first])


class Bits:
    """A row of bits, packed, with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(np.uint64)
        self.packed = packed
        self.before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.packed[block] & low)

    def has(self, place: np.ndarray) -> np.ndarray:
        return (self.packed[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class Index:
    """FM-index of a text of small integers. Symbol 0 ends segments."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        # A suffix is ranked by its first symbols, ties by twice as many in each round. Equal suffixes share the rank of their first.
        suffixes, rank, length = np.arange(n), np.zeros(n, np.int64), 0
        tied = suffixes.copy()
        while len(tied):
            rows = suffixes[tied]
            if length:
                after = np.where(rows + length < n, rank[np.minimum(rows + length, n - 1)] + 1, 0)
            else:
                after = text[rows]
            key = rank[rows] * (n + 1) + after
            by = np.argsort(key)
            suffixes[tied], key = rows[by], key[by]
            new = np.append(True, key[1:] != key[:-1])
            rank[suffixes[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            tied = tied[~(new & np.append(new[1:], True))]
            length = max(1, 2 * length)
        # The first place of each segment is kept too, so no walk back leaves its segment.
        place = np.arange(n)
        begin = np.maximum.accumulate(np.where(np.append(0, text[:-1]) == 0, place, 0))
        kept = ((place - begin) % SAMPLED == 0)[suffixes]
        self.kept, self.sample = Bits(kept), suffixes[kept]
        symbols = text[suffixes - 1]
        self.less = np.append(0, np.cumsum(np.bincount(text)))
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            high = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(high), int(len(high) - high.sum())))
            symbols = np.append(symbols[~high], symbols[high])

        # Where the last level keeps each symbol's rows, against where the suffixes that begin with it are.
        self.shift = np.zeros(len(self.less) - 1, np.int64)
        self.shift = self.less[:-1] - self.down(np.arange(len(self.shift)), self.shift)

    def down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Follow rows through the levels as if they held these symbols."""
        for bit, bits, zeros in self.levels:
            ones = bits.ones(row)
            row = row - ones
            # All bits set where the symbol has this one: a mask is faster than a choice.
            row += (zeros + ones - row) & -(symbol >> bit & 1)
        return row

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with ``symbol`` and go on as those of the given intervals."""
        shift = self.shift[symbol]
        return shift + self.down(symbol, low), shift + self.down(symbol, high)

    def back(self, row: np.ndarray) -> np.ndarray:
        """For suffixes given by their rank, the ranks of those that begin one symbol earlier."""
        symbol = np.zeros(len(row), np.int64)
        for bit, bits, zeros in self.levels:
            up, ones = bits.has(row), bits.ones(row)
            symbol |= up.astype(np.int64) << bit
            row = np.where(up, zeros + ones, row - ones)
        return self.shift[symbol] + row

    def places(self, row: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these ranks begin."""
        out, open_, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(open_):
            known = self.kept.has(row)
            out[open_[known]] = self.sample[self.kept.ones(row[known])] + steps
            open_, row = open_[~known], self.back(row[~known])
            steps += 1
        return out

    def first(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place in the text of each interval's suffixes."""
        distinct, which = np.unique(low, return_inverse=True)
        size = np.zeros(len(distinct), np.int64)
        size[which] = high - low
        start = np.cumsum(size) - size
        rows = np.repeat(distinct - start, size) + np.arange(int(size.sum()))
        return np.minimum.reduceat(self.places(rows), start)[which]


def repeated(segments: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of segments that also start earlier in them: the segment, the window's place in it."""
    size = np.array([len(s) // 8 for s in segments])
    start = np.cumsum(size + 1) - size - 1
    inside = np.ones(int(size.sum()) + len(size), dtype=bool)
    inside[start + size] = False
    # Words that occur once match nothing, so they share a symbol that is never searched.
    _, word, often = np.unique(np.frombuffer(b"".join(segments), dtype=np.uint64), return_inverse=True, return_counts=True)
    text = np.zeros(len(inside), np.int64)
    text[inside] = np.where(often > 1, np.cumsum(often > 1) + 1, 1)[word]
    index = Index(text)
    count = size - window + 1
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = start[owner] + place
    single = np.append(0, np.cumsum(text == 1))
    known = single[at + window] == single[at]
    at, owner, place = at[known], owner[known], place[known]
    last = text[at + window - 1]
    low, high = index.less[last], index.less[last + 1]
    for step in reversed(range(window - 1)):
        more = high - low > 1
        at, owner, place, low, high = at[more], owner[more], place[more], low[more], high[more]
        low, high = index.extend(text[at + step], low, high)
    more = high - low > 1
    at, owner, place, low, high = at[more], owner[more], place[more], low[more], high[more]
    if not len(at):
        return owner, place
    earlier = index.first(low, high) < at
    return owner[earlier], place[earlier]


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole):
            found = words.words(batch.column("text"))
            anchor, start, n, digest, again = anchors(found, window)
            text = np.searchsorted(found.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), batch.column("key").take(pa.array(text)),
                 pa.array(start - found.first[text], pa.int32()), pa.array(n, pa.int32()), pa.array(again)],
                names=["anchor", "digest", "key", "start", "n", "again"])


def _listed(batch: pa.RecordBatch) -> tuple[words.Words, pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch, its listed segments, and each one's text, first word and number of windows."""
    found, listed = words.words(batch.column("text")), batch.column("segments")
    flat = listed.flatten()
    text = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
    return found, flat, text, found.first[text] + flat.field("start").to_numpy(), flat.field("n").to_numpy()


def _contents(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each document's listed segments, as hashes."""
    for whole in batches:
        for batch in words.slices(whole):
            found, flat, text, begin, n = _listed(batch)
            data = found.hashes.tobytes()
            contents = [data[8 * b:8 * (b + k + window - 1)] for b, k in zip(begin.tolist(), n.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor"), batch.column("key").take(pa.array(text)), flat.field("start"),
                 pa.array(contents, pa.binary())], names=["anchor", "key", "start", "words"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of each document's listed segments, as a segment of its own."""
    for whole in batches:
        for batch in words.slices(whole):
            found, flat, text, begin, n = _listed(batch)
            row = np.repeat(np.arange(len(n)), n)
            at = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor").take(pa.array(row)), pa.array(words.runs(found.hashes, window)[at].view(np.int64)),
                 batch.column("key").take(pa.array(text[row])), pa.array(at - found.first[text[row]], pa.int32()),
                 pa.array(np.ones(len(row)), pa.int32())], names=["anchor", "digest", "key", "start", "n"])


def _search(shard: pa.Table, window: int) -> pa.Table:
    key = shard.column("key").combine_chunks()
    order = pa.table([*key.flatten(), shard.column("start")], names=["no_id", "id", "text", "start"])
    rows = pc.sort_indices(order, [(name, "ascending") for name in order.column_names]).to_numpy()
    # Only one of several equal texts has segments here, so what begins at one place of one text is a repeated row.
    text, start = (order.column(name).to_numpy()[rows] for name in ("text", "start"))
    shard = shard.take(pa.array(rows[np.append(True, (text[1:] != text[:-1]) | (start[1:] != start[:-1]))]))
    segment, place = repeated(shard.column("words").to_pylist(), window)
    # Windows that follow one another make one interval.
    begin = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1))[:len(segment)])
    length = np.diff(np.append(begin, len(segment))) + window - 1
    rows = segment[begin]
    return pa.table({"key": shard.column("key").take(pa.array(rows)),
                     "start": pa.array(shard.column("start").to_numpy()[rows] + place[begin], pa.int64()),
                     "length": pa.array(length[:len(rows)], pa.int64())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            own = (text or "").encode("utf-8").split()
            total.append(len(own))
            if spans:
                left, at = [], 0
                for s in sorted(spans, key=lambda s: s["start"]):
                    left += own[at:s["start"]]
                    at = max(at, s["start"] + s["length"])
                own = left + own[at:]
            removed.append(total[-1] - len(own))
            kept.append(b" ".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), batch.column("spans")],
            names=["id", "n_words", "n_removed", "kept", "spans"])


def _distinct(segments: DataFrame, *more: Column) -> DataFrame:
    """Equal segments as one row: the first of them and the number of ``rows``."""
    return segments.groupBy("anchor", "digest", "n").agg(
        F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("rows"), *more)


def _later_copies(segments: DataFrame, distinct: DataFrame, window: int) -> DataFrame:
    """The words of all segments that equal an earlier one."""
    first = distinct.where("rows > 1").select("anchor", "digest", "n", "first")
    return (segments.join(first, ["anchor", "digest", "n"]).where(F.struct("key", "start") != F.col("first"))
            .select("key", F.col("start").cast("long").alias("start"), (F.col("n") + window - 1).cast("long").alias("length")))


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   shard_words: int = SHARD_WORDS) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one; windows
    are judged on the input. Returns a row per document: the id, ``n_words``,
    ``n_removed``, the ``kept`` words joined by one space, and the removed ``spans``
    (first word and length; they may overlap). Words are separated by ASCII white
    space; null texts have none and keep an empty text.

    Rows of equal id and text are one document, so each gets that document's result.
    Different texts of one id are different documents in a fixed order. Documents
    without an id come after all others.
    """
    text = F.col(text_column)
    # Both joins below need the texts by key; as long as both read the same rows, Spark shuffles them once.
    docs = docs.select(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                                F.xxhash64(text).alias("text")).alias("key"), text.alias("text"))
    key = f"key {docs.schema['key'].dataType.simpleString()}"
    every = docs.mapInArrow(lambda b: _segments(b, window), f"anchor long, digest long, {key}, start int, n int, again boolean")
    common = every.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("common"))
    segments = stored(every.join(common, "anchor", "left").where("common OR again").drop("common"))

    # Written once, as four steps read it.
    distinct = stored(_distinct(segments, F.max("again").alias("again")))
    anchor = (distinct.groupBy("anchor").agg(F.sum(F.col("n") + window - 1).alias("words"), F.count("*").alias("segments"),
                                             F.max("again").alias("again"))
              .where("segments > 1 OR again").select("anchor", "words"))
    total, most = anchor.agg(F.sum("words"), F.max("words")).first()
    n_shards = -(-(total or 0) // shard_words) or 1

    def with_segments(of_anchors: str) -> DataFrame:
        listed = (distinct.join(anchor.where(of_anchors), "anchor").groupBy("first.key")
                  .agg(F.collect_list(F.struct("anchor", "first.start", "n")).alias("segments")))
        return docs.join(listed, "key")

    contents = with_segments(f"words <= {shard_words}").mapInArrow(
        lambda b: _contents(b, window), f"anchor long, {key}, start int, words binary")
    spans = (contents.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"))
             .applyInArrow(lambda t: _search(t, window), f"{key}, start long, length long"))
    spans = spans.union(_later_copies(segments, distinct, window))
    if (most or 0) > shard_words:
        windows = with_segments(f"words > {shard_words}").mapInArrow(
            lambda b: _windows(b, window), f"anchor long, digest long, {key}, start int, n int")
        # Not written out, so that these windows come from the texts that are shuffled already.
        spans = spans.union(_later_copies(windows, _distinct(windows), window))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return (docs.join(spans, "key", "left").select(F.col("key.id").alias("id"), "text", "spans")
            .mapInArrow(_remove, f"id {docs.schema['key'].dataType['id'].dataType.simpleString()}, n_words long, "
                                 "n_removed long, kept string, spans array<struct<start:long,length:long>>")
            .withColumnRenamed("id", id_column))
