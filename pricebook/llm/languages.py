"""Language of whole texts by a small recurrent network over their bytes.

Gated recurrent units read windows of bytes in both directions, and the two
states at a byte give it a probability for each language. A text's probabilities
are the means over all its bytes, so a passage in another language counts by its
length only.

The network is trained in numpy on the Spark driver by backpropagation through
time, on short passages of a bounded number of texts, and then sent to the tasks.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm import words

WINDOW, STATE = 64, 8
# The input that stands for no byte: it keeps the state as it is.
NONE = 256
KEEP = 30.0
# Windows scored at once.
BATCH = 2048
STEPS, BATCH_TRAINED, RATE = 400, 128, 0.03

UNKNOWN = "und"


@dataclasses.dataclass
class Network:
    """Arrays by name. ``in`` holds, per direction, each byte's input to the gates keep, reset and new."""

    languages: list[str]
    p: dict[str, np.ndarray]


def _new(n_languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"in": (2, 3 * STATE, NONE + 1), "u": (2, 3 * STATE, STATE), "c": (2, 3 * STATE, 1),
              "out": (n_languages, 2 * STATE), "bias": (n_languages, 1)}
    p = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}
    p["c"][:], p["bias"][:] = 0, 0
    p["in"][:, :, NONE] = 0
    p["in"][:, :STATE, NONE] = KEEP
    return p


def _sigmoid(x: np.ndarray) -> None:
    """In place. One hyperbolic tangent is faster than an exponential and a division."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def states(p: dict[str, np.ndarray], steps: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """The states of both directions at every byte. ``steps`` has a row per place and a column per window."""
    n_steps, n = steps.shape
    out = np.empty((2 * STATE, n_steps, n), np.float32)
    for d in (0, 1):
        h = np.zeros((STATE, n), np.float32)
        for t in (range(n_steps) if d == 0 else reversed(range(n_steps))):
            own = np.take(p["in"][d], steps[t], axis=1, mode="clip")
            past = p["u"][d] @ h
            past += p["c"][d]
            gates = own[:2 * STATE]
            gates += past[:2 * STATE]
            _sigmoid(gates)
            new = gates[STATE:] * past[2 * STATE:]
            new += own[2 * STATE:]
            np.tanh(new, out=new)
            if trace is not None:
                trace[d, t] = (h, gates, past[2 * STATE:], new)
            h = h - new
            h *= gates[:STATE]
            h += new
            out[STATE * d:STATE * (d + 1), t] = h
    return out


def probabilities(p: dict[str, np.ndarray], found: np.ndarray) -> np.ndarray:
    """The languages' probabilities at every byte: languages, places, windows."""
    score = p["out"] @ found.reshape(2 * STATE, -1) + p["bias"]
    np.exp(score - score.max(axis=0), out=score)
    score /= score.sum(axis=0)
    return score.reshape(-1, *found.shape[1:])


def gradients(p: dict[str, np.ndarray], steps: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over all bytes, each of which has its window's language."""
    trace: dict = {}
    found = states(p, steps, trace)
    there = steps != NONE
    error = probabilities(p, found)
    error[label, :, np.arange(len(label))] -= 1
    error *= there / max(1, there.sum())
    flat = error.reshape(len(error), -1)
    g = {"out": flat @ found.reshape(2 * STATE, -1).T, "bias": flat.sum(axis=1, keepdims=True)}
    back = (p["out"].T @ flat).reshape(found.shape)
    g |= {name: np.zeros_like(p[name]) for name in ("in", "u", "c")}
    order = np.argsort(steps, axis=None, kind="stable")
    used, start = np.unique(steps.ravel()[order], return_index=True)
    for d in (0, 1):
        u = p["u"][d]
        d_h = np.zeros(found[:STATE, 0].shape, np.float32)
        inputs = np.empty((3 * STATE, *steps.shape), np.float32)
        for t in (reversed(range(len(steps))) if d == 0 else range(len(steps))):
            h, gates, past, new = trace[d, t]
            keep, reset = gates[:STATE], gates[STATE:]
            d_h = d_h + back[STATE * d:STATE * (d + 1), t]
            d_new = d_h * (1 - keep) * (1 - new * new)
            inputs[:, t] = own = np.concatenate([d_h * (h - new) * keep * (1 - keep), d_new * past * reset * (1 - reset),
                                                 d_new])
            d_past = own.copy()
            d_past[2 * STATE:] *= reset
            g["u"][d] += d_past @ h.T
            g["c"][d] += d_past.sum(axis=1, keepdims=True)
            d_h = d_h * keep + u.T @ d_past
        g["in"][d][:, used] = np.add.reduceat(inputs.reshape(3 * STATE, -1)[:, order], start, axis=1)
    g["in"][:, :, NONE] = 0
    return g


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin and length of the windows that cut every text without a rest; ``at`` holds the texts' offsets."""
    n = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(n)), n)
    begin = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    return text, begin, np.minimum(at[text + 1] - begin, WINDOW)


def _steps(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    place = np.arange(int(length.max()))[:, None]
    return np.where(place < length, data[np.minimum(begin + place, len(data) - 1)].astype(np.intp), NONE)


def train(texts: pa.Array, languages: list[str]) -> Network:
    """Fit the network to texts of known languages, drawing windows of all languages equally often."""
    rng = np.random.default_rng(0)
    names, label = np.unique(np.array(languages, dtype=object), return_inverse=True)
    data, at = words.utf8(texts)
    text, begin, length = windows(at)
    network = Network([str(x) for x in names], _new(len(names), rng))
    if len(names) < 2 or not len(text):
        return network
    label = label[text]
    share = 1 / np.bincount(label, minlength=len(names))[label]
    chosen = rng.choice(len(text), size=(STEPS, BATCH_TRAINED), p=share / share.sum())
    p, mean, square = network.p, {}, {}
    for step, own in enumerate(chosen, 1):
        for name, g in gradients(p, _steps(data, begin[own], length[own]), label[own]).items():
            mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
            square[name] = 0.99 * square.get(name, 0) + 0.01 * g * g
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
            p[name] -= (RATE * (1 - 0.95 * step / STEPS) * change).astype(np.float32)
    return network


def predict(network: Network, column: pa.Array) -> np.ndarray:
    """The probability of each language for every text; all are 0 for texts without a byte."""
    data, at = words.utf8(column)
    text, begin, length = windows(at)
    total = np.zeros((len(network.languages), len(column)))
    # Windows of like length go together, so that few steps are spent on nothing.
    order = np.argsort(-length, kind="stable")
    for k in range(0, len(order), BATCH):
        own = order[k:k + BATCH]
        steps = _steps(data, begin[own], length[own])
        found = probabilities(network.p, states(network.p, steps))
        if length[own[-1]] < len(steps):
            found *= steps != NONE
        for one, sums in zip(total, found.sum(axis=1), strict=True):
            one += np.bincount(text[own], weights=sums, minlength=len(column))
    return total / np.maximum(np.diff(at), 1)


def fit(docs: DataFrame, usable: Column, sample_rows: int = 3000, per_language: int = 1000, most_languages: int = 200,
        passage: int = 512, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> Network:
    """Train on one passage of at most ``passage`` characters from each of at most ``sample_rows`` documents.

    ``usable`` is a condition on the documents. The ``most_languages`` most frequent
    languages are learned. Every one gives its first document before any gives its
    second, and ``per_language`` at most, in the order of a hash of the ids, which
    also places the passage in its text. Rows without a text or a language teach nothing.
    """
    docs = docs.where(usable & F.col(language_column).isNotNull())
    language = F.col(language_column).cast("string").alias("language")
    known = docs.groupBy(language).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "language").limit(most_languages).collect()
    # A lot below the language's share is drawn before rows are compared; it lets enough rows through.
    shares = docs.sparkSession.createDataFrame([(r["language"], 4 * per_language / r["n"]) for r in known], "language string, share double")
    lot = F.xxhash64(id_column)
    text = F.col(text_column)
    place = F.pmod(lot, F.greatest(F.length(text) - passage, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.where(F.length(text) > 0)
            .select(language, lot.alias("lot"), F.substring(text, place, F.lit(passage)).alias("passage"))
            .join(F.broadcast(shares), "language")
            .where(F.pmod("lot", F.lit(1 << 30)) < F.col("share") * (1 << 30)))
    turn = F.row_number().over(Window.partitionBy("language").orderBy("lot", "passage"))
    picked = (rows.withColumn("turn", turn).where(F.col("turn") <= per_language)
              .orderBy("turn", "lot", "language").limit(sample_rows).toArrow().combine_chunks())
    texts = picked.column("passage").combine_chunks() if picked.num_rows else pa.array([], pa.string())
    return train(texts, picked.column("language").to_pylist())


def identify(docs: DataFrame, network: Network, text_column: str = "text", name: str = "language",
             score_name: str = "language_score") -> DataFrame:
    """Add each text's likeliest language and its probability, in place of columns that have these names.

    A text that is null or has no letter is of language ``und``, with score 0; so
    are all texts if the network knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop(name, score_name).withColumn("_letters", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    kept = [c for c in docs.columns if c != "_letters"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([*shared.value.languages, UNKNOWN], pa.string())
        for whole in batches:
            for batch in words.slices(whole, text_column):
                there = batch.column("_letters").to_numpy(zero_copy_only=False)
                found = predict(shared.value, batch.column(text_column)) if len(known) > 1 else np.zeros((1, len(there)))
                best = np.where(there, found.argmax(axis=0), len(known) - 1) if len(known) > 1 else np.zeros(len(there), int)
                score = np.where(best < len(known) - 1, np.minimum(found.max(axis=0), 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), known.take(pa.array(best)), pa.array(score, pa.float64())],
                    names=[*kept, name, score_name])

    schema = docs.drop("_letters").withColumn(name, F.lit("")).withColumn(score_name, F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)
