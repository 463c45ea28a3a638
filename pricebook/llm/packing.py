"""Harmonic packing of tokenized documents into sequences of one length.

A document's ids are cut into pieces, and a piece of length n belongs to the
class k = capacity // n: k such pieces fit into a sequence. Every class fills its
own sequences with exactly k pieces, so a piece needs nothing but its length to
find its place, and each task packs its own documents without asking another.
Cuts are made at whole fractions of the capacity, which leaves almost no padding.
Pieces too short for a class of their own fill sequences in the order they come.

A null or empty text consists of its end token only.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm import words

# The split pattern that belongs to the byte-level rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# Pieces of at most capacity / SMALL ids have no class of their own.
SMALL = 16


def _starts(data: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Spaces at which a token starts whatever stands around: those before a character that is no white space.

    C2, E1, E2 and E3 begin all multi-byte white space; a space before one of them starts nothing.
    """
    return (data == 32) & (after > 32) & (after != 127) & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])


class Tokenizer:
    """Byte-level BPE of batches of texts; each distinct chunk of text is tokenized once."""

    REMEMBERED = 1_000_000

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.width = np.zeros(len(ranks) + 1, dtype=np.int64)
        self.width[list(ranks.values())] = [len(b) for b in ranks]
        self.width[-1] = len(END_OF_TEXT)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, text: bytes) -> list[int]:
        return self.encoding.encode(text.decode("utf-8", "replace"), allowed_special="all")

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Remember the ids of new chunks: those that start at a space are tokenized as one text."""
        inner = np.array([p[:1] == b" " for p in pieces], dtype=bool)
        ids = np.array(self._encode(b"".join(p for p, i in zip(pieces, inner, strict=True) if i)), dtype=np.uint32)
        ends = np.cumsum([len(p) for p, i in zip(pieces, inner, strict=True) if i])
        stop = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        alone = [self._encode(p) for p, i in zip(pieces, inner, strict=True) if not i]
        start, length = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        length[inner] = np.diff(stop, prepend=0)
        start[inner] = stop - length[inner]
        length[~inner] = [len(a) for a in alone]
        start[~inner] = len(ids) + np.cumsum(length[~inner]) - length[~inner]
        ids = np.concatenate([ids, *(np.array(a, dtype=np.uint32) for a in alone)])
        if len(self.known) + len(keys) > self.REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, keys)
        self.start = np.insert(self.start, at, start + len(self.ids))
        self.length = np.insert(self.length, at, length)
        self.known = np.insert(self.known, at, keys)
        self.ids = np.append(self.ids, ids)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column, and where each text's ids begin and end."""
        chunks = words.chunks(column, _starts)
        distinct, where, which = np.unique(chunks.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.REMEMBERED:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), dtype=bool)
        if new.any():
            data = chunks.data.tobytes()
            self._learn(distinct[new], [data[b:e] for b, e in zip(
                chunks.begin[where[new]].tolist(), chunks.end[where[new]].tolist(), strict=True)])
        at = np.searchsorted(self.known, distinct)[which]
        length = self.length[at]
        ends = np.cumsum(length)
        index = np.arange(int(length.sum())) + np.repeat(self.start[at] - ends + length, length)
        return self.ids[index], np.append(0, ends)[chunks.first]


def cuts(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of n ids: whole fractions of the capacity, then a short rest."""
    pieces, rest = [capacity] * (n // capacity), n % capacity
    while rest > capacity // SMALL:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return [*pieces, rest] if rest else pieces


class Packer:
    """Places pieces into sequences. A piece is any tuple that begins with its length."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.sequence, offset)
            offset += piece[0]
        self.sequence += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Yield the pieces of every sequence that this piece completes."""
        kind = min(self.capacity // piece[0], SMALL)
        bin_ = self.open.setdefault(kind, [])
        if kind == SMALL and sum(p[0] for p in bin_) + piece[0] > self.capacity:
            yield from self._close(bin_)
            bin_.clear()
        bin_.append(piece)
        if kind < SMALL and len(bin_) == kind:
            yield from self._close(bin_)
            bin_.clear()

    def finish(self) -> Iterator[tuple]:
        """Put what the unfinished sequences of all classes hold together, longest first."""
        bins: list[list] = []
        for piece in sorted((p for b in self.open.values() for p in b), key=lambda p: -p[0]):
            fits = next((b for b in bins if b[0] + piece[0] <= self.capacity), None)
            if fits is None:
                bins.append(fits := [0, []])
            fits[0] += piece[0]
            fits[1].append(piece)
        self.open = {}
        for _, pieces in bins:
            yield from self._close(pieces)


def pack(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 0, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Tokenize every text and pack all ids into sequences of at most ``capacity``.

    Returns a row per piece: the document, the piece's ``start`` and ``length``
    in it, its ``ids`` (32-bit little-endian), the document's number of ids, and
    the ``sequence_id`` and ``offset`` it is placed at. Each id lies in one piece;
    offsets have no gaps. Other columns of ``docs`` are not read.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks_path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            length, start, doc, ids, total, sequence, offset = zip(*placed, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, id_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()),
                 pa.array(offset, pa.int64())],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for whole in batches:
            id_type = whole.schema.field("id").type
            for batch in words.slices(whole):
                ids, at = tokenizer(batch.column("text"))
                data, at, placed = ids.astype("<u4").tobytes(), at.tolist(), []
                for i, doc in enumerate(batch.column("id").to_pylist()):
                    begin, end, start = at[i], at[i + 1], 0
                    total = end - begin + 1
                    for length in cuts(total, capacity):
                        piece = data[4 * (begin + start) : 4 * min(begin + start + length, end)]
                        if start + length == total:
                            piece += end_id.to_bytes(4, "little")
                        placed.extend(packer.add((length, start, doc, piece, total)))
                        start += length
                if placed:
                    yield rows(placed)
        if last := list(packer.finish()):
            yield rows(last)

    rows_in = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows_in.schema["id"].dataType.simpleString()
    return rows_in.mapInArrow(place, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                     "sequence_id long, offset long").withColumnRenamed("id", id_column)
