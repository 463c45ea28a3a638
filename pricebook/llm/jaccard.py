"""Groups of documents linked by the Jaccard similarity of their word n-grams.

Texts with equal sets of n-grams are one point. A set's tokens are hashed into
groups, and the group counts are its coordinates: two sets share at most the sum
of the smaller counts. R-trees over these count vectors find the pairs that may
share enough, and only those are compared token by token.

What brings two sets into the same tree is exact too. Similar sets differ in few
tokens; hashed into so many groups that more are filled, they agree in a whole
group. So the groups' contents serve as keys, and sets that share a key share a
tree. Sets within a tree that are linked already are not compared again, so a
group of near copies costs one link per member and not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook import config
from pricebook.llm import words
from pricebook.llm.components import connected_components
from pricebook.llm.storage import stored

# Size classes grow by this factor; each has its own number of groups.
GROWTH = 1.35
COORDINATES = 32
LEAF = 32
# Tokens of all sets in one tree; larger trees are dealt out in pairs of parts.
TREE_TOKENS = 1 << 20


def group_count(differences: int, least: int) -> int:
    """Groups to hash sets of ``least`` tokens or more into, so that more than ``differences`` are filled.

    A set filled by chance leaves some groups empty; four standard deviations are allowed for.
    """
    groups = differences + 1.0
    while groups < 4 * differences + 8:
        empty = groups * math.exp(-least / groups)
        if groups - empty - 4 * math.sqrt(empty) > differences:
            break
        groups = max(groups + 1, groups * 1.01)
    return int(groups)


class SizeClasses:
    """Lower bounds of the size classes, and into how many groups each class hashes its tokens."""

    def __init__(self, percent: int):
        if not 70 <= percent < 100:
            raise ValueError("sets can be linked at a similarity of 70 to 99 percent")
        bounds = [max(1, -(-percent // (100 - percent)))]
        while bounds[-1] < 1 << 40:
            bounds.append(int(bounds[-1] * max(GROWTH, 100 / percent)) + 1)
        self.percent = percent
        self.lower = np.array(bounds, dtype=np.int64)
        # Sets of sizes a and b that are similar enough differ in at most this share of a + b tokens.
        self.differences = 2 * (self.lower[1:] - 1) * (100 - percent) // (100 + percent)
        self.groups = np.array([group_count(d, n * percent // 100) for d, n in zip(
            self.differences.tolist(), self.lower.tolist(), strict=False)], dtype=np.int64)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each set's own class, and the next one where the set may have a partner there: the set, the class."""
        own = np.searchsorted(self.lower, sizes, side="right") - 1
        sets = np.flatnonzero(own >= 0)
        near = sets[sizes[sets] * 100 >= self.lower[own[sets] + 1] * self.percent]
        # The smallest sets only meet larger ones.
        below = np.flatnonzero((own < 0) & (sizes > 0) & (sizes * 100 >= self.lower[0] * self.percent))
        return np.concatenate([sets, near, below]), np.concatenate([own[sets], own[near] + 1, own[below] + 1])


def token_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text, sorted, and where each text's begin and end.

    A text of fewer words has all of them as one; a text without words has none.
    """
    found = words.words(column, lower=True)
    grams = words.runs(found.hashes, n)
    text = found.text_of_word()
    whole = np.flatnonzero(words.complete(found.first, n, len(grams))) if len(grams) else np.zeros(0, np.int64)
    size = np.diff(found.first)
    owner, gram = text[whole], grams[whole]
    for i in np.flatnonzero((size > 0) & (size < n)):
        short = found.hashes[found.first[i]:found.first[i + 1]]
        owner, gram = np.append(owner, i), np.append(gram, words.runs(short, len(short)) + np.uint64(len(short)))
    order = np.lexsort((gram, owner))
    owner, gram = owner[order], gram[order]
    new = np.ones(len(gram), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1])
    return gram[new], np.searchsorted(owner[new], np.arange(len(size) + 1))


def group_keys(tokens: np.ndarray, first: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar sets share one: the set and the key."""
    which, kind = classes.of(np.diff(first))
    if not len(which):
        return which, np.zeros(0, np.uint64)
    size, groups = np.diff(first)[which], classes.groups[kind]
    start = np.cumsum(groups) - groups
    index = np.repeat(first[which] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    token = words.mixed(tokens[index])
    group = np.repeat(start, size) + ((token >> np.uint64(32)) * np.repeat(groups, size).astype(np.uint64)
                                      >> np.uint64(32)).astype(np.int64)
    content = np.zeros(int(groups.sum()), np.uint64)
    np.add.at(content, group, token)
    filled = np.zeros(len(content), dtype=bool)
    filled[group] = True
    owner = np.repeat(np.arange(len(which)), groups)
    name = (kind[owner] << 40) + np.arange(len(content)) - start[owner]
    keys = words.mixed(content + words.mixed(name.astype(np.uint64)))[filled]
    owners = which[owner[filled]]
    # Sets that fill too few groups may agree in empty ones only; they all share one key.
    few = np.flatnonzero(np.add.reduceat(filled.astype(np.int64), start) <= classes.differences[kind])
    return np.append(owners, which[few]), np.append(keys, words.mixed(~kind[few].astype(np.uint64)))


class CountTree:
    """R-tree over count vectors, packed bottom up from points sorted by size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.counts, self.sizes, self.percent = counts, sizes, percent
        self.levels = [(counts, sizes)]
        while len(self.levels[-1][1]) > 1:
            high, least = self.levels[-1]
            cuts = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(least, cuts)))

    def candidates(self, i: int) -> np.ndarray:
        """Points after the i-th that may share enough tokens with it."""
        nodes = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            high, least = self.levels[depth]
            if depth < len(self.levels) - 1:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[(nodes < len(least)) & (nodes >= (i + 1) // LEAF**depth)]
            shared = np.minimum(high[nodes], self.counts[i]).sum(axis=1)
            nodes = nodes[(100 + self.percent) * shared >= self.percent * (self.sizes[i] + least[nodes])]
        return nodes[nodes > i]


def link_sets(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough similar pairs to connect all sets that similar pairs connect.

    ``parts`` tells sets apart whose pairs are compared elsewhere: where there are
    two parts, only pairs across them count.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(s) for s in sets], dtype=np.int64)[order]
    first = np.append(0, np.cumsum(sizes))
    _, dense = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    counts = np.bincount(owner * COORDINATES + np.concatenate([sets[i] for i in order]).astype(np.int64) % COORDINATES,
                         minlength=len(sets) * COORDINATES).reshape(len(sets), COORDINATES)
    tree = CountTree(counts, sizes, percent)
    part, across = parts[order], len(np.unique(parts)) > 1
    label = np.arange(len(sets))
    held = np.zeros(int(dense.max()) + 1, dtype=bool)
    links = []
    for i in range(len(sets)):
        near = tree.candidates(i)
        near = near[label[near] != label[i]]
        if across:
            near = near[part[near] != part[i]]
        if not len(near):
            continue
        own = dense[first[i]:first[i + 1]]
        held[own] = True
        n = sizes[near]
        index = np.repeat(first[near] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        shared = np.add.reduceat(held[dense[index]].astype(np.int64), np.cumsum(n) - n)
        held[own] = False
        for j in near[100 * shared >= percent * (sizes[i] + n - shared)]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((int(order[i]), int(order[j])))
    return links


def set_hashes(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal ones."""
    total = np.append(np.uint64(0), np.cumsum(words.mixed(tokens), dtype=np.uint64))
    return words.mixed(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _sketch(n: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole):
                tokens, first = token_sets(batch.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(first), pa.int64()),
                     pa.array(set_hashes(tokens, first).view(np.int64))], names=["id", "n", "point"])

    return sketch


def _keys(n: int, percent: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        seen = np.zeros(0, np.uint64)
        for whole in batches:
            for batch in words.slices(whole):
                tokens, first = token_sets(batch.column("text"), n)
                # Of equal sets in a task, one sends keys, so many copies don't crowd a key.
                distinct, where = np.unique(set_hashes(tokens, first), return_index=True)
                speaks = np.zeros(batch.num_rows, dtype=bool)
                speaks[where[~np.isin(distinct, seen)]] = True
                seen = np.union1d(seen, distinct)
                owner, key = group_keys(tokens, first, classes)
                owner, key = owner[speaks[owner]], key[speaks[owner]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner)), pa.array(key.view(np.int64))], names=["id", "key"])

    return keys


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts. They are far smaller than their token sets, and than texts in a shuffle."""
    compress = zstandard.ZstdCompressor().compress
    for whole in batches:
        for batch in words.slices(whole):
            packed = [compress((text or "").encode()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "packed"])


def _link(n: int, percent: int):
    def link(tree: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        texts = pa.array([unpack(t).decode() for t in tree.column("packed").to_pylist()], pa.large_string())
        sets = []
        for batch in words.slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            tokens, first = token_sets(batch.column("text"), n)
            sets += np.split(tokens, first[1:-1])
        ids = tree.column("id").to_numpy()
        links = link_sets(sets, tree.column("part").to_numpy(), percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return link


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Components of the graph that links texts whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns the id, ``n_shingles`` (the set's size) and ``component_id``, the
    smallest id that links reach, the row's own included. Words are separated by
    ASCII white space, A to Z count as lower case. Null texts and those without
    words are linked with nothing. Ids must be unique integers; rows with a null id
    are left out.
    """
    config.scratch_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    sketch = docs.mapInArrow(_sketch(n), "id long, n long, point long").checkpoint()
    points = sketch.where("n > 0").groupBy("point").agg(F.min("id").alias("id"), F.first("n").alias("n"))

    # Most keys belong to one text only. They are shuffled once and end here.
    same_key = Window.partitionBy("key")
    shared = (docs.mapInArrow(_keys(n, percent), "id long, key long")
              .select("id", F.min("id").over(same_key).alias("tree"), F.max("id").over(same_key).alias("last"))
              .where("tree != last").select("tree", "id").distinct())
    members = stored(shared.join(sketch.select("id", "point"), "id").select("tree", "point").distinct()
                     .join(points, "point").select("tree", "id", "n"))
    # A tree of several parts is searched once for each pair of parts.
    parts = (members.groupBy("tree").agg(F.count("*").alias("sets"), F.ceil(F.sum("n") / TREE_TOKENS).alias("parts"))
             .where("sets > 1"))
    trees = (members.join(parts, "tree").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("id").agg(F.collect_list(F.struct("tree", F.least("part", "other").alias("low"),
                                                        F.greatest("part", "other").alias("high"), "part")).alias("trees"))
             .checkpoint())
    # What is listed grows with the texts, so both sides are shuffled at every size.
    links = (docs.mapInArrow(_pack, "id long, packed binary").join(trees.hint("merge"), "id")
             .select("id", "packed", F.inline("trees"))
             .groupBy("tree", "low", "high").applyInArrow(_link(n, percent), "a long, b long"))
    found = connected_components(links)

    groups = (points.join(found, points["id"] == found["node"], "left")
              .select("point", F.coalesce("component", "id").alias("component")))
    return (sketch.join(groups, (sketch["point"] == groups["point"]) & (sketch["n"] > 0), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
