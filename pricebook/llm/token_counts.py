"""Token counts of whole texts under a byte-fallback BPE piece model.

Pre-tokens of a whole batch are held as one ragged array of symbols. Every round
finds each sequence's lowest-rank adjacent pair and merges it in all sequences at
once; a sequence is finished when none of its pairs is a piece. What is left of
the symbols are the tokens. Equal pre-tokens of a batch are merged once.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm import words

SPACE = "▁"
NO_PAIR = np.int64(1 << 40)


class PieceModel:
    """Vocabulary of a BPE piece model as arrays: symbols, and which pairs of them merge at which rank."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        score = {}
        for i in range(model.get_piece_size()):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                score[model.id_to_piece(i)] = model.get_score(i)
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*score, *(c for piece in score for c in piece)]))}
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        tied, seen = set(), set()
        for piece, s in score.items():
            if len(piece) > 1:
                (tied if s in seen else seen).add(s)
        self.n = len(symbols) + 1
        self.unknown = len(symbols)
        self.tied = np.zeros(len(ranks) + 1, dtype=bool)
        self.tied[[ranks[s] for s in tied]] = True
        pairs = {}
        inner = set()
        for piece, s in score.items():
            inner.update(zip(piece, piece[1:], strict=False))
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.n + right] = (ranks[s], symbols[piece])
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.rank = np.array([pairs[k][0] for k in sorted(pairs)], dtype=np.int64)
        self.merged = np.array([pairs[k][1] for k in sorted(pairs)], dtype=np.int64)
        # Two characters that no piece holds side by side never meet in a token.
        self.inner = np.array(sorted(symbols[a] * self.n + symbols[b] for a, b in inner), dtype=np.int64)
        self.in_vocabulary = np.array([s in score for s in symbols] + [False])
        chars = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self.chars = np.array([c for c, _ in chars], dtype=np.int64)
        self.of_char = np.array([i for _, i in chars], dtype=np.int64)

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.chars, code_points), len(self.chars) - 1)
        return np.where(self.chars[at] == code_points, self.of_char[at], self.unknown)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NO_PAIR where the pair is no piece."""
        key = left * self.n + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_PAIR), self.merged[at]

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        if not pre_tokens:
            return np.zeros(0, np.int64)
        text = "".join(pre_tokens).replace(" ", SPACE)
        code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(pre_tokens)), [len(p) for p in pre_tokens])
        symbol = self.symbols_of(code)
        width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        key = symbol[:-1] * self.n + symbol[1:]
        at = np.minimum(np.searchsorted(self.inner, key), len(self.inner) - 1)
        new = np.ones(len(code), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (self.inner[at] != key)
        sequence = np.cumsum(new) - 1
        left = self.merge(symbol, sequence, np.where(self.in_vocabulary[symbol], 1, width))
        return np.bincount(owner[new], weights=left, minlength=len(pre_tokens)).astype(np.int64)

    def merge(self, symbol: np.ndarray, sequence: np.ndarray, cost: np.ndarray) -> np.ndarray:
        """Merge every sequence to its end; returns each one's number of tokens.

        ``cost`` is what a symbol counts if it stays: 1, or its bytes if it is no piece.
        """
        done = np.zeros(sequence[-1] + 1, dtype=np.int64)
        rank = np.full(len(symbol), NO_PAIR)
        merged = np.zeros(len(symbol), dtype=np.int64)
        stale = np.flatnonzero(np.append(sequence[1:] == sequence[:-1], False))
        while len(symbol):
            if len(stale):
                rank[stale], merged[stale] = self.look_up(symbol[stale], symbol[stale + 1])
            starts = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
            lengths = np.diff(np.append(starts, len(symbol)))
            least = np.minimum.reduceat(rank, starts)
            over = least == NO_PAIR
            if over.any():
                done[sequence[starts[over]]] = np.add.reduceat(cost, starts)[over]
                keep = np.repeat(~over, lengths)
                symbol, sequence, cost, rank, merged = (x[keep] for x in (symbol, sequence, cost, rank, merged))
                starts, lengths, least = None, lengths[~over], least[~over]
                if not len(symbol):
                    break
            chosen = rank == np.repeat(least, lengths)
            # Of pairs that overlap, every second one merges. Pieces of equal rank merge one by one, from the left.
            place = np.flatnonzero(chosen)
            fresh = np.append(True, place[1:] != place[:-1] + 1)
            run_start = place[np.maximum.accumulate(np.where(fresh, np.arange(len(place)), 0))]
            first = np.append(True, sequence[place[1:]] != sequence[place[:-1]])
            place = place[np.where(self.tied[rank[place]], first, (place - run_start) % 2 == 0)]
            symbol[place], cost[place] = merged[place], 1
            keep = np.ones(len(symbol), dtype=bool)
            keep[place + 1] = False
            changed = np.zeros(len(symbol), dtype=bool)
            changed[place] = True
            symbol, sequence, cost, rank, merged, changed = (
                x[keep] for x in (symbol, sequence, cost, rank, merged, changed))
            # A merge changes the pair that starts at it and the one that ends at it.
            changed[:-1] |= changed[1:]
            same = np.append(sequence[1:] == sequence[:-1], False)
            rank[changed & ~same] = NO_PAIR
            stale = np.flatnonzero(changed & same)
        return done


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _starts(data: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Where a pre-token may start: at a space after something else than a space."""
    return (data == 32) & (before != 32) & (before != 0x81)


class Counter:
    """Counts the tokens of batches of texts and remembers what pre-tokens it has seen."""

    REMEMBERED = 2_000_000

    def __init__(self, path: str):
        self.model = piece_model(path)
        self.known, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __call__(self, column: pa.Array) -> np.ndarray:
        # A text that isn't empty gets one space in front.
        pieces = words.chunks(column, _starts)
        key = pieces.hashes.copy()
        opening = pieces.first[:-1][np.diff(pieces.first) > 0]
        key[opening] = words.mixed(key[opening] + np.uint64(1))
        distinct, where, which = np.unique(key, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        seen = self.known[at] == distinct if len(self.known) else np.zeros(len(distinct), dtype=bool)
        count = np.zeros(len(distinct), np.int64)
        count[seen] = self.tokens[at[seen]]
        new = np.flatnonzero(~seen)
        is_opening = np.zeros(len(key), dtype=bool)
        is_opening[opening] = True
        data = pieces.data.tobytes()
        count[new] = self.model.count([
            (" " if o else "") + data[b:e].decode("utf-8")
            for b, e, o in zip(pieces.begin[where[new]].tolist(), pieces.end[where[new]].tolist(),
                               is_opening[where[new]].tolist(), strict=True)])
        self.remember(distinct[new], count[new])
        total = np.append(0, np.cumsum(count[which]))
        return total[pieces.first[1:]] - total[pieces.first[:-1]]

    def remember(self, keys: np.ndarray, tokens: np.ndarray) -> None:
        if len(self.known) + len(keys) > self.REMEMBERED:
            self.known, self.tokens = keys, tokens
        elif len(keys):
            at = np.searchsorted(self.known, keys)
            self.known, self.tokens = np.insert(self.known, at, keys), np.insert(self.tokens, at, tokens)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    No begin, end or other special tokens are added. Columns of ``docs`` other
    than the id and the text are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(model_path)
        for whole in batches:
            for batch in words.slices(whole):
                _, at = words.utf8(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(at)), pa.array(counter(batch.column("text")))],
                    names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
