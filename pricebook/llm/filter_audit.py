"""How text filters work together: what each one removes, in every order, per part of a corpus.

Every document becomes a pattern of failed filters. The patterns are counted per
part; the counts of a part form a tensor with one axis of length two per filter.
Each figure is a contraction of it that takes, along each axis, the documents that
pass the filter, those that fail it, or all. So the texts are read once, however
many orders are compared, and a part of any size costs a small tensor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm import words
from pricebook.llm.storage import stored

# Few words, repeated words, capitals, signs of markup or code, copies of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
CAPITAL = np.isin(np.arange(256), range(65, 91))
SIGN = np.isin(np.arange(256), list(b"#$%&*|"))
# Bytes that begin a character.
CHARACTER = (np.arange(256) & 0xC0) != 0x80

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("n", "good", "toxic")


def failures(column: pa.Array) -> np.ndarray:
    """The filters on single texts that each text fails: a number with one bit per filter, the first one highest."""
    found = words.words(column)
    n = np.diff(found.first)
    text = found.text_of_word()
    order = np.lexsort((found.hashes, text))
    h, t = found.hashes[order], text[order]
    new = np.append(True, (h[1:] != h[:-1]) | (t[1:] != t[:-1]))[:len(t)]
    distinct = np.bincount(t[new], minlength=len(n))
    data, at = words.utf8(column)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(kind[data]))[at])

    out = np.zeros(len(n), np.int32)
    for failed in (n < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * n,
                   100 * count(CAPITAL) > MOST_CAPITALS_PERCENT * count(CHARACTER), count(SIGN) > 0):
        out = 2 * out + failed
    return out


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "part", "digest")), pa.array(failures(batch.column("text")), pa.int32())],
                names=["id", "part", "digest", "fails"])


def patterns(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             part_column: str = "source", good_column: str = "quality", toxic_column: str = "toxic") -> DataFrame:
    """How many documents of each part fail which filters: ``part``, ``fails`` and the ``MEASURES``.

    ``fails`` has a bit per filter of ``FILTERS``, the first one highest. A null
    text is empty and a null part is the empty string. Of equal texts the row with
    the smallest id passes the last filter; a missing id counts as the largest,
    and of rows that are equal in id too, one passes.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    marks = (labels.where((F.col(good_column) == 1) | (F.col(toxic_column) == 1)).groupBy(F.col(id_column).alias("id"))
             .agg(F.max(F.coalesce(F.col(good_column) == 1, F.lit(False)).cast("long")).alias("good"),
                  F.max(F.coalesce(F.col(toxic_column) == 1, F.lit(False)).cast("long")).alias("toxic")))
    judged = rows.mapInArrow(_judge, f"id {kind}, part string, digest binary, fails int").join(marks, "id", "left")
    one = F.struct("part", "fails", F.lit(1).cast("long").alias("n"), *(F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in MEASURES[1:]))
    judged = stored(judged.select("digest", F.struct(F.col("id").isNull().alias("missing"), "id", one.alias("row")).alias("doc")))
    # All copies of a text count as failing; the first one of each text then moves to those that pass.
    # Both are sums that tasks begin on their own rows, so no group of copies comes together.
    first = judged.groupBy("digest").agg(F.min("doc").alias("doc")).select("doc.row.*")
    failing = F.col("fails") * 2 + 1
    moved = first.select("part", F.explode(F.array(*(
        F.struct(place.alias("fails"), *((F.col(m) * sign).alias(m) for m in MEASURES))
        for place, sign in ((failing, -1), (failing - 1, 1))))).alias("x")).select("part", "x.*")
    return (judged.select("doc.row.*").withColumn("fails", failing).unionByName(moved)
            .groupBy("part", "fails").agg(*(F.sum(m).alias(m) for m in MEASURES)))


def contract(counts: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """Figures for every order of the filters and every step in it, from counts of shape (2, ..., 2, measures)."""
    orders = list(permutations(range(len(filters))))
    axes = ascii_lowercase[:len(filters)]
    equation = f"{axes}z,{','.join('y' + a for a in axes)}->yz"

    def take(before: Sequence[int], own: Sequence[int], after: Sequence[int]) -> np.ndarray:
        """Counts per order and step, with one choice for the filters before the step's own, for that one and for later ones."""
        chosen = np.array([[(before if order.index(f) < step else after if order.index(f) > step else own)
                            for f in range(len(filters))] for order in orders for step in range(len(filters))])
        return np.einsum(equation, counts, *np.moveaxis(chosen, 1, 0), optimize="greedy")

    removed = take(PASS, FAIL, ALL)
    own = np.array(orders).ravel()
    in_all = np.array([removed[own == f, 0].sum() for f in range(len(filters))])
    return {"filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)), "kept": take(PASS, PASS, ALL)[:, 0],
            "removed": removed[:, 0], "redundant": take(ALL, FAIL, ALL)[:, 0] - removed[:, 0],
            "unique_fails": take(PASS, FAIL, PASS)[:, 0], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
            "shapley": in_all[own]}


COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def interactions(found: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step in it: documents kept and removed, and what they overlap with.

    ``found`` is the result of ``patterns``. ``redundant`` documents fail the
    step's filter but were removed before it; ``unique_fails`` fail no other one;
    ``shapley`` is what the filter removes in all orders together.
    """

    def audit(part: pa.Table) -> pa.Table:
        counts = np.zeros((2 ** len(filters), len(MEASURES)), np.int64)
        counts[part.column("fails").to_numpy()] = np.stack([part.column(m).to_numpy() for m in MEASURES], axis=1)
        out = contract(counts.reshape(*(2,) * len(filters), len(MEASURES)), filters)
        out["step"] = out["step"].astype(np.int32)
        names = pa.array(np.repeat(part.column("part")[0].as_py(), len(out["step"])).tolist(), pa.string())
        return pa.table({"part": names} | {k: pa.array(v.tolist(), pa.string()) if v.dtype.kind == "U" else pa.array(v)
                                           for k, v in out.items()})

    # A part has at most one row per pattern.
    return found.groupBy("part").applyInArrow(audit, COLUMNS)
