"""Nearest neighbours by cosine from randomly rotated one-bit codes.

A unit vector is rotated at random and only the signs of its components are kept,
packed into 64-bit words, with one correction scalar: the inner product of the
rotated vector with its own code. Bits and scalar give an unbiased estimate of the
inner product with any query and a bound on its error. Only vectors whose upper
bound reaches the k-th best score found so far are compared exactly.

Queries are sent to the tasks in blocks of bounded size, each searched over all
vectors; a task returns k rows per query, and Spark ranks those.

Vectors that are null, empty, zero or hold null or non-finite components take no
part. A vector is compared with queries of its own length only. Equal scores rank
by the smaller id; a repeated id counts as another vector unless it is the query's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.storage import one_by_one

QUERY_BYTES = 32 << 20
# Bits for each component of a query; the vectors have one.
PLANES = 6
# Width of the error bound in standard deviations of the estimate.
EPSILON = 4.0
ROWS, QUERIES = 2048, 256
# Pairs compared exactly at once.
PAIRS = 1 << 15


def matrices(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column by length: their rows, and the vectors in double precision."""
    length = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    start = np.cumsum(length) - length
    out = {}
    for d in np.unique(length[length > 0]).tolist():
        rows = np.flatnonzero(length == d)
        vectors = values[start[rows][:, None] + np.arange(d)]
        good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        if good.any():
            out[d] = rows[good], vectors[good]
    return out


def rotation(d: int) -> np.ndarray:
    """A random rotation of d components into the next multiple of 64; the same in every task."""
    wide = -(-d // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(d).standard_normal((wide, wide)))
    return (q * np.sign(np.diag(r)))[:d]


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-bit codes and correction scalars of unit vectors."""
    turned = unit @ turn
    codes = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
    return codes, np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


class Queries:
    """Rotated queries as bit planes, with each one's k best vectors so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.turn = rotation(vectors.shape[1])
        turned = (vectors / self.norms[:, None]) @ self.turn
        self.low = turned.min(axis=1)
        self.step = (turned.max(axis=1) - self.low) / (2**PLANES - 1)
        level = np.rint((turned - self.low[:, None]) / np.maximum(self.step, 1e-300)[:, None]).astype(np.uint8)
        self.planes = [np.packbits(level >> p & 1, axis=1, bitorder="little").view(np.uint64) for p in range(PLANES)]
        self.total = self.low * turned.shape[1] + self.step * level.sum(axis=1)
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), ids.dtype)

    def estimate(self, own: slice, codes: np.ndarray, correction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosine of queries and codes, and the error bound of each code."""
        wide = self.turn.shape[1]
        dot = np.multiply.outer(self.low[own], np.bitwise_count(codes).sum(axis=1).astype(np.float64))
        for p, plane in enumerate(self.planes):
            both = sum(np.bitwise_count(plane[own, None, w] & codes[None, :, w]).astype(np.int32)
                       for w in range(codes.shape[1]))
            dot += self.step[own, None] * 2.0**p * both
        signed = (2 * dot - self.total[own, None]) / np.sqrt(wide)
        error = np.sqrt(np.maximum(1 - correction**2, 0) / (wide - 1)) * EPSILON
        # Rounding the queries' components adds its own small error.
        return signed / correction, (error + EPSILON * self.step[own].max() / np.sqrt(12)) / correction

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        codes, correction = encode(vectors / norms[:, None], self.turn)
        for begin in range(0, len(self.ids), QUERIES):
            own = slice(begin, begin + QUERIES)
            near, error = self.estimate(own, codes, correction)
            least = self.score[own, -1]
            if len(ids) > self.k + 1:
                # One more than k, as the query itself may be among them.
                sure = np.partition(near - error, -self.k - 1, axis=1)[:, -self.k - 1]
                least = np.maximum(least, sure)
            query, row = np.nonzero(near + error >= least[:, None])
            query += begin
            other = self.ids[query] != ids[row]
            query, row = query[other], row[other]
            exact = np.concatenate([np.zeros(0), *(
                np.einsum("ij,ij->i", self.vectors[query[p:p + PAIRS]], vectors[row[p:p + PAIRS]])
                for p in range(0, len(query), PAIRS))]) / (self.norms[query] * norms[row])
            self.keep(query, ids[row], exact)

    def keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(query)
        old = self.score[touched] > -np.inf
        query = np.append(query, np.repeat(touched, self.k)[old.ravel()])
        ids = np.append(ids, self.found[touched][old])
        scores = np.append(scores, self.score[touched][old])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.score[touched] = -np.inf
        self.score[query[best], place[best]] = scores[best]
        self.found[query[best], place[best]] = ids[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The k vectors of largest cosine for each query, from all rows of ``vectors`` but the query's own.

    Returns ``query_id``, ``rank`` (from 1), the vector's id and the exact
    ``score`` on the original vectors. Other columns are not read.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")]
    vectors = vectors.select(*columns).dropna()
    queries = queries.select(*columns).dropna()
    total = queries.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
    n_blocks = -(-total // QUERY_BYTES) or 1

    def part(block: int):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        lists = own.column("vector").combine_chunks()
        ids = own.column("id").to_numpy()
        shared = vectors.sparkSession.sparkContext.broadcast(
            {d: (ids[rows], matrix) for d, (rows, matrix) in matrices(lists).items()} if own.num_rows else {})
        return vectors.mapInArrow(_search(shared, k), "query_id long, id long, score double"), shared

    found = one_by_one(part(block) for block in range(n_blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {d: Queries(ids, matrix, k) for d, (ids, matrix) in shared.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = part.column("id").to_numpy()
                for d, (rows, matrix) in matrices(part.column("vector")).items():
                    if d in queries:
                        queries[d].search(ids[rows], matrix)
        for q in queries.values():
            there = q.score > -np.inf
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(q.ids, k)[there.ravel()]), pa.array(q.found[there]), pa.array(q.score[there])],
                names=["query_id", "id", "score"])

    return search
