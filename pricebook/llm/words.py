"""Words of whole Arrow text columns as numpy arrays, without a Python loop over words.

The text column's UTF-8 buffer is read in place. A word is a run of bytes that
are not separators; it is represented by a 64-bit hash that depends on its bytes
only, so equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Separators are ASCII bytes, so bytes of multi-byte characters always belong to words.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts of a batch are cut into slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _random(n: int, seed: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_OF_BYTE = _random(256, 1)
_OF_PLACE = _random(1 << 12, 2) | np.uint64(1)


@dataclasses.dataclass(frozen=True)
class Words:
    """Words of several texts. Text i has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def places(self) -> np.ndarray:
        """Each word's place in its own text, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach SLICE_BYTES; one text is never cut."""
    ends = utf8(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    lengths = end - begin
    starts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    value = _OF_BYTE[data if len(place) == len(data) else data[place + np.repeat(begin, lengths)]]
    value *= _OF_PLACE[place & 4095]
    if lengths.max() > 4096:
        value *= mixed((place >> 12).astype(np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(value, starts) + lengths.astype(np.uint64))


def words(column: pa.Array, separator: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split every text of a column into words and hash them."""
    data, at = utf8(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_hash_spans(data, begin, end), np.searchsorted(begin, at), begin, end, data)


def chunks(column: pa.Array, starts: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Words:
    """Cut every text, without a rest, at its start and where ``starts`` says so.

    ``starts`` gets each byte, the one before it and the one after it in its text (0 where there is none).
    """
    data, at = utf8(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64), data, data, data)
    before, after = np.append(np.uint8(0), data[:-1]), np.append(data[1:], np.uint8(0))
    opening = at[:-1][np.diff(at) > 0]
    before[opening], after[opening[1:] - 1] = 0, 0
    new = starts(data, before, after)
    new[opening] = True
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(data))
    return Words(_hash_spans(data, begin, end), np.searchsorted(begin, at), begin, end, data)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; its order matters.

    Runs may cross from one text into the next; ``complete`` tells which don't.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(_OF_PLACE[:length]):
        out += hashes[k : k + n] * factor
    return mixed(out)


def complete(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` runs of ``length`` words lie within one text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(n) + length <= ends[:n]
