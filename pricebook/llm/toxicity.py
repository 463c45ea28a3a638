"""Toxicity of whole texts by a small recurrent network over overlapping windows.

Each word enters as a vector of its own, if training knows the word, plus the mean
of its characters' vectors. Gated recurrent units read a window in both
directions, attention weighs their states, and the pooled state gives the window's
score. All windows of a text are scored. The highest one, with the number of
windows, gives the text's probability, as fitted on the training texts.

The network is trained in numpy on the Spark driver, on a bounded sample of
labelled texts, and then sent to the tasks; it has a fixed size.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm import words

WINDOW, STRIDE = 64, 48
WIDTH, STATE = 12, 8
# Characters enter as hashed pairs of bytes.
PAIRS = 512
BATCH = 2048
MOST_WORDS = 30_000
# Steps of training, and how much the weights shrink in each.
STEPS, DECAY = 144, 0.01


@dataclasses.dataclass
class Network:
    """``known`` are the hashes of the words with a vector of their own; ``p`` holds all trained arrays."""

    known: np.ndarray
    p: dict[str, np.ndarray]
    # Weights of the highest window score, of the logarithm of the number of windows, and the offset.
    final: np.ndarray = dataclasses.field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclasses.dataclass
class Inputs:
    """Distinct words of some texts, and the words of each text as places in them. Word 0 is padding."""

    word: np.ndarray
    pair: np.ndarray
    pair_start: np.ndarray
    sequence: np.ndarray
    first: np.ndarray


def read(column: pa.Array, known: np.ndarray | None) -> Inputs:
    found = words.words(column, words.NOT_ALPHANUMERIC, lower=True)
    distinct, where, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    begin, size = found.begin[where], found.end[where] - found.begin[where]
    start = np.cumsum(size) - size
    index = np.repeat(begin - start, size) + np.arange(int(size.sum()))
    byte = found.data[index].astype(np.int64)
    before = np.append(0, byte[:-1])
    before[start] = 0
    word = np.zeros(len(distinct) + 1, np.int64)
    if known is not None and len(known):
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        word[1:] = np.where(known[at] == distinct, at + 1, 0)
    return Inputs(word, (before * 31 + byte) % PAIRS, start, which + 1, found.first)


def vectors(p: dict, x: Inputs) -> np.ndarray:
    out = p["word"][x.word]
    if len(x.pair_start):
        size = np.diff(np.append(x.pair_start, len(x.pair)))
        out[1:] += np.add.reduceat(p["pair"][x.pair], x.pair_start, axis=0) / size[:, None]
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin and length of all windows; the last window of a text ends with it."""
    size = np.diff(first)
    n = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(size)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    begin = np.minimum(place * STRIDE, np.maximum(0, size[text] - WINDOW))
    return text, first[text] + begin, np.minimum(size[text], WINDOW)


def _steps(begin: np.ndarray, length: np.ndarray, x: Inputs) -> np.ndarray:
    """The windows' words, a row per step, with padding after short ones."""
    place = begin + np.arange(WINDOW)[:, None]
    return np.where(np.arange(WINDOW)[:, None] < length, x.sequence[np.minimum(place, len(x.sequence) - 1)], 0)


def forward(p: dict, gates: np.ndarray, steps: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """Scores of windows. ``gates`` holds each word's input to the gates of both directions."""
    n = steps.shape[1]
    states = np.zeros((WINDOW, n, 2 * STATE), np.float32)
    there = (steps > 0)[:, :, None]
    padded = not there.all()
    for d in (0, 1):
        h = np.zeros((n, STATE), np.float32)
        own, u, b = gates[:, 3 * STATE * d:3 * STATE * (d + 1)], p[f"u{d}"], p[f"c{d}"]
        for t in (range(WINDOW) if d == 0 else reversed(range(WINDOW))):
            a = own[steps[t]]
            r = h @ u + b
            z = 1 / (1 + np.exp(-(a[:, :2 * STATE] + r[:, :2 * STATE])))
            new = np.tanh(a[:, 2 * STATE:] + z[:, STATE:] * r[:, 2 * STATE:])
            if trace is not None:
                trace[d, t] = (h, z, r[:, 2 * STATE:], new)
            h = new + z[:, :STATE] * (h - new)
            if padded:
                h = h * there[t]
            states[t, :, STATE * d:STATE * (d + 1)] = h
    weight = states @ p["attend"]
    weight = np.exp(np.where(there[:, :, 0], weight - weight.max(axis=0), -30))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tns->ns", weight, states)
    if trace is not None:
        trace["pool"] = (states, weight, pooled, there)
    return pooled @ p["out"] + p["bias"]


def gradients(p: dict, x: Inputs, vec: np.ndarray, steps: np.ndarray, label: np.ndarray) -> dict:
    """Gradients of the mean log loss over windows."""
    trace: dict = {}
    gates = vec @ p["in"] + p["b"]
    score = forward(p, gates, steps, trace)
    states, weight, pooled, there = trace["pool"]
    e = ((_sigmoid(score) - label) / len(label)).astype(np.float32)
    g = {"out": pooled.T @ e, "bias": np.array([e.sum()], np.float32)}
    d_pooled = np.outer(e, p["out"])
    d_weight = np.einsum("ns,tns->tn", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    g["attend"] = np.einsum("tn,tns->s", d_score, states)
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
    d_inputs = np.zeros((*steps.shape, 6 * STATE), gates.dtype)
    for d in (0, 1):
        u = p[f"u{d}"]
        g[f"u{d}"], g[f"c{d}"] = np.zeros_like(u), np.zeros_like(p[f"c{d}"])
        d_h = np.zeros((steps.shape[1], STATE), np.float32)
        for t in (reversed(range(WINDOW)) if d == 0 else range(WINDOW)):
            h, z, r, new = trace[d, t]
            d_h = (d_h + d_states[t, :, STATE * d:STATE * (d + 1)]) * there[t]
            keep, reset = z[:, :STATE], z[:, STATE:]
            d_new = d_h * (1 - keep) * (1 - new * new)
            d_a = np.concatenate([d_h * (h - new) * keep * (1 - keep), d_new * r * reset * (1 - reset), d_new], axis=1)
            d_r = d_a.copy()
            d_r[:, 2 * STATE:] *= reset
            d_inputs[t, :, 3 * STATE * d:3 * STATE * (d + 1)] = d_a
            g[f"u{d}"] += h.T @ d_r
            g[f"c{d}"] += d_r.sum(axis=0)
            d_h = d_h * keep + d_r @ u.T
    order = np.argsort(steps, axis=None)
    used, start = np.unique(steps.ravel()[order], return_index=True)
    d_gates = np.zeros_like(gates)
    d_gates[used] = np.add.reduceat(d_inputs.reshape(-1, 6 * STATE)[order], start, axis=0)
    d_gates[0] = 0
    g["in"], g["b"] = vec.T @ d_gates, d_gates.sum(axis=0)
    d_vec = d_gates @ p["in"].T
    g["word"] = np.zeros_like(p["word"])
    np.add.at(g["word"], x.word[used], d_vec[used])
    g["word"][0] = 0
    used = used[used > 0] - 1
    size = np.diff(np.append(x.pair_start, len(x.pair)))[used]
    index = np.repeat(x.pair_start[used] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    g["pair"] = np.zeros_like(p["pair"])
    np.add.at(g["pair"], x.pair[index], np.repeat(d_vec[used + 1] / size[:, None], size, axis=0))
    return g


def _new(n_words: int, rng: np.random.Generator) -> dict:
    shapes = {"word": (n_words + 1, WIDTH), "pair": (PAIRS, WIDTH), "in": (WIDTH, 6 * STATE), "u0": (STATE, 3 * STATE),
              "u1": (STATE, 3 * STATE), "attend": (2 * STATE,), "out": (2 * STATE,)}
    scale = {"word": 0.1, "pair": 0.1}
    p = {k: (rng.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}
    p["word"][0] = 0
    return p | {k: np.zeros(n, np.float32) for k, n in (("b", 6 * STATE), ("c0", 3 * STATE), ("c1", 3 * STATE), ("bias", 1))}


def train(texts: pa.Array, labels: np.ndarray, steps: int = STEPS, batch: int = 256, rate: float = 0.01) -> Network:
    """Fit the network in a fixed number of steps. In turn every text gives one of its windows, which carries the text's label.

    Without labels of both kinds there is nothing to tell apart: all texts then get one score below 0.5, not toxic.
    """
    rng = np.random.default_rng(0)
    if len(labels) == 0 or labels.min() == labels.max():
        share = 1 / (len(labels) + 3)
        return Network(np.zeros(0, np.uint64), _new(0, rng), np.array([0.0, 0.0, np.log(share / (1 - share))]))
    # Words of several texts get vectors of their own, the most frequent first.
    found = words.words(texts, words.NOT_ALPHANUMERIC, lower=True)
    text_of = found.text_of_word()
    order = np.lexsort((text_of, found.hashes))
    h, t = found.hashes[order], text_of[order]
    new = np.append(True, (h[1:] != h[:-1]) | (t[1:] != t[:-1]))
    distinct, n = np.unique(h[new], return_counts=True)
    known = distinct[n >= 5]
    known = np.sort(known[np.argsort(-n[n >= 5], kind="stable")][:MOST_WORDS])
    x = read(texts, known)
    text, begin, length = windows(x.first)
    network = Network(known, _new(len(known), rng))
    p, m, v = network.p, {}, {}
    start = np.searchsorted(text, np.arange(len(labels)))
    count = np.bincount(text, minlength=len(labels))
    full = np.flatnonzero(count)
    turns = -(-steps * batch // max(1, len(full)))
    text_of_turn = np.concatenate([rng.permutation(full) for _ in range(turns)])[:steps * batch]
    chosen = start[text_of_turn] + (rng.random(len(text_of_turn)) * count[text_of_turn]).astype(np.int64)
    for step, own in enumerate(chosen.reshape(-1, batch) if len(full) else (), 1):
        # Only the words of this batch are needed.
        used, local = np.unique(_steps(begin[own], length[own], x), return_inverse=True)
        g = gradients(p, *_part(p, x, used), local.reshape(WINDOW, -1) + (used[0] != 0), labels[text[own]])
        for name, grad in g.items():
            m[name] = 0.9 * m.get(name, 0) + 0.1 * grad
            v[name] = 0.99 * v.get(name, 0) + 0.01 * grad * grad
            change = (m[name] / (1 - 0.9**step)) / (np.sqrt(v[name] / (1 - 0.99**step)) + 1e-6)
            p[name] -= (rate * (1 - 0.9 * step / steps) * (change + DECAY * p[name])).astype(np.float32)
    best, windows_of = score_windows(network, x, len(labels))
    network.final = _logistic(best[full], np.log(windows_of[full]), labels[full])
    return network


def _part(p: dict, x: Inputs, used: np.ndarray) -> tuple[Inputs, np.ndarray]:
    """The inputs reduced to some words, padding first, with their vectors."""
    used = used[used > 0]
    size = np.diff(np.append(x.pair_start, len(x.pair)))[used - 1]
    start = np.cumsum(size) - size
    index = np.repeat(x.pair_start[used - 1] - start, size) + np.arange(int(size.sum()))
    part = Inputs(np.append(0, x.word[used]), x.pair[index], start, x.sequence, x.first)
    return part, vectors(p, part)


def _logistic(best: np.ndarray, log_n: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a little shrinkage."""
    x, w = np.stack([best, log_n, np.ones(len(best))], axis=1), np.zeros(3)
    for _ in range(30):
        y = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (y * (1 - y))[:, None]).T @ x + np.eye(3) * 0.1, x.T @ (y - label) + 0.1 * w)
    return w


def score_windows(network: Network, x: Inputs, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest window score of each text, and its number of windows."""
    text, begin, length = windows(x.first)
    gates = vectors(network.p, x) @ network.p["in"] + network.p["b"]
    best = np.full(n_texts, -np.inf)
    # Short windows are kept apart, as padding costs time.
    for own in (np.flatnonzero(length == WINDOW), np.flatnonzero(length < WINDOW)):
        for k in range(0, len(own), BATCH):
            rows = own[k:k + BATCH]
            np.maximum.at(best, text[rows], forward(network.p, gates, _steps(begin[rows], length[rows], x)))
    return best, np.bincount(text, minlength=n_texts)


def score(network: Network, column: pa.Array) -> np.ndarray:
    """The probability that each text is toxic; texts without words get the one of a neutral window."""
    x = read(column, network.known)
    best, n = score_windows(network, x, len(column)) if len(x.sequence) else (np.zeros(len(column)), np.zeros(len(column)))
    neutral = float(network.p["bias"][0])
    a, b, c = network.final
    return _sigmoid(a * np.where(n > 0, best, neutral) + b * np.log(np.maximum(n, 1)) + c)


def fit(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 3000, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> Network:
    """Train on at most ``sample_rows`` labelled documents, picked by a hash of their ids.

    ``usable`` is a condition on the id column that training rows must meet.
    """
    picked = (labels.where(usable & F.col(label_column).isin(0, 1)).select(id_column, label_column)
              .orderBy(F.xxhash64(id_column), id_column).limit(sample_rows))
    rows = (docs.select(F.col(id_column), F.col(text_column).alias("text"))
            # At most sample_rows pairs of numbers.
            .join(F.broadcast(picked), id_column).where("text IS NOT NULL")
            .select(id_column, "text", F.col(label_column).alias("label")).toArrow()
            .sort_by(id_column).combine_chunks())
    texts = rows.column("text").combine_chunks()
    return train(texts, rows.column("label").to_numpy().astype(np.float32))


def score_texts(docs: DataFrame, network: Network, text_column: str = "text", name: str = "score") -> DataFrame:
    """Add each text's probability of being toxic as column ``name``, in place of one that has this name. Null is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, text_column):
                scores = pa.array(score(shared.value, batch.column(text_column)), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)
