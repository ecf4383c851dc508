"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Training runs one pass or more over a bounded labelled sample. Each
coordinate has its own learning rate, and the L1 term keeps most weights at
exactly zero, so the few that remain are sent to every task and whole texts
are scored there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.llm import scoring, words

BITS = 20


class Weights(NamedTuple):
    """The non-zero coordinates and the bias."""
    at: np.ndarray
    value: np.ndarray
    bias: float


def features(column: pa.Array):
    """Yield slices of texts with the row and hashed coordinate of each word, word pair and skip pair."""
    for part in words.slices(words.plain_text(column)):
        found = words.words(part, words.PLAIN)
        h, row = found.hashes, found.row
        keys, rows = [h], [row]
        for gap, seed in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
            same = row[:-gap] == row[gap:]
            keys.append(words.mix(h[:-gap] * np.uint64(seed) + h[gap:])[same])
            rows.append(row[:-gap][same])
        yield part, np.concatenate(rows), (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64)


def coordinates(column: pa.Array) -> pa.Array:
    """The distinct coordinates of each whole text."""
    found, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for part, row, at in features(column):
        key = np.unique(row * (1 << BITS) + at)
        found.append(key & ((1 << BITS) - 1))
        sizes.append(np.bincount(key >> BITS, minlength=part.rows))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                    pa.array(np.concatenate(found), pa.int32()))


def train(rows: list[np.ndarray], toxic: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0,
          l2: float = 0.1, passes: int = 4) -> Weights:
    """Fit on the distinct coordinates of each sample text."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last one is the bias
    order = np.random.default_rng(7)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where((np.abs(z[at]) > l1) | (at == 1 << BITS), w, 0)

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], 1 << BITS)
            w = weights(at)
            g = scoring.logistic(w.sum()) - toxic[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(len(z)))
    at = np.flatnonzero(w[:-1])
    return Weights(at, w[at].astype(np.float32), float(w[-1]))


def score(column: pa.Array, model: Weights) -> np.ndarray:
    """Probability of each whole text to be toxic; a text without words has the bias alone."""
    table = np.zeros(1 << BITS, np.float32)
    table[model.at] = model.value
    out = np.full(len(column), model.bias)
    for part, row, at in features(column):
        hit = np.flatnonzero(table[at])
        key = np.unique(row[hit] * (1 << BITS) + at[hit])
        out[part.begin:part.begin + part.rows] += np.bincount(
            key >> BITS, table[key & ((1 << BITS) - 1)], part.rows)
    return scoring.logistic(out)


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = 8000, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` of every document; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Null and empty texts get the score of a text without evidence. Without
    both labels in the sample every score is the share of label 1 (0 if
    there is none). Rows with equal ids are scored one by one. The weights
    are learned from about ``sample`` labelled texts, each from end to end.
    """
    known = scoring.labelled_features(docs, labels, "toxic", sample, coordinates, "array<int>")
    toxic = np.array(known["label"].to_pylist(), float)
    if len(set(toxic)) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        model = Weights(np.zeros(0, np.int64), np.zeros(0, np.float32), np.log((share + 1e-9) / (1 - share + 1e-9)))
    else:
        model = train([r.values.to_numpy() for r in known["features"]], toxic)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scored = scoring.score_texts(docs, lambda texts: {"score": score(texts, sent.value)}, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
