"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed-length windows of bytes. Filters of several widths
slide over each window, the largest response of each filter is kept, and a
softmax over the languages follows. The network is trained in numpy on a
bounded labelled sample; whole texts are scored in batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxdata.llm import scoring, words
from boxdata.session import ship_package

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16
BATCH = 64
UNDETERMINED = "und"
#: Windows that one text gives the training sample, from all over it.
MOST_WINDOWS = 8

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[97:123] = True


class Network(NamedTuple):
    """Filters by width and place, their biases, and the softmax layer."""
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    languages: list[str]


def cut(part: words.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts in a slice, zero-filled at their ends, and the row of each."""
    sizes = np.diff(part.offsets)
    counts = -(-sizes // WINDOW)
    first = np.concatenate(([0], np.cumsum(counts)))
    data = _FOLD[part.data]
    flat = np.zeros(first[-1] * WINDOW, np.uint8)
    for row in np.flatnonzero(sizes):
        flat[first[row] * WINDOW:first[row] * WINDOW + sizes[row]] = data[part.offsets[row]:part.offsets[row + 1]]
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(part.rows), counts)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, target: np.ndarray, languages: list[str], steps: int = 500,
          rate: float = 0.01) -> Network:
    """Fit by Adam; only the place of each filter's largest response gets a gradient."""
    order = np.random.default_rng(11)
    weights = [order.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS]
    n = FILTERS * len(WIDTHS)
    weights += [np.zeros(n), order.normal(0, 0.3, (n, len(languages))), np.zeros(len(languages))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = order.integers(0, len(windows), BATCH)
        x, y = windows[chosen], target[chosen]
        best, top = [], []
        for width, w in zip(WIDTHS, weights, strict=False):
            places = WINDOW - width + 1
            response = sum(w[k][x[:, k:k + places]] for k in range(width))
            best.append(response.argmax(1))
            top.append(response.max(1))
        pooled = np.concatenate(top, 1) + weights[-3]
        hidden = np.maximum(pooled, 0)
        error = _softmax(hidden @ weights[-2] + weights[-1])
        error[np.arange(BATCH), y] -= 1
        error /= BATCH
        back = (error @ weights[-2].T) * (pooled > 0)
        slopes = [np.zeros_like(w) for w in weights]
        slopes[-3:] = [back.sum(0), hidden.T @ error, error.sum(0)]
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(width):
                np.add.at(slopes[i][k], (np.take_along_axis(x, best[i] + k, 1), np.arange(FILTERS)), part)
        for w, s, m, q in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (s - m)
            q += 0.001 * (s * s - q)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(q / (1 - 0.999 ** step)) + 1e-8)
    return Network([w.astype(np.float32) for w in weights[:-3]], *[w.astype(np.float32) for w in weights[-3:]],
                   languages)


def byte_pairs(filters: np.ndarray) -> np.ndarray:
    """Responses of neighbouring filter columns to every pair of bytes: (width / 2, 65536, FILTERS)."""
    return np.stack([(a[:, None] + b[None]).reshape(-1, a.shape[1]) for a, b in zip(filters[::2], filters[1::2],
                                                                                    strict=True)])


def probabilities(windows: np.ndarray, net: Network, pairs: list[np.ndarray]) -> np.ndarray:
    """Language probabilities of each window."""
    out = np.empty((len(windows), len(net.languages)), np.float32)
    for at in range(0, len(windows), BATCH):
        x = windows[at:at + BATCH].astype(np.uint16)
        pair = x[:, :-1] * np.uint16(256) + x[:, 1:]
        top = []
        for width, table in zip(WIDTHS, pairs, strict=True):
            places = WINDOW - width + 1
            response = table[0].take(pair[:, :places], 0)
            for k in range(1, width // 2):
                response += table[k].take(pair[:, 2 * k:2 * k + places], 0)
            while places > 1:
                half = places // 2
                response = np.concatenate([np.maximum(response[:, :half], response[:, half:2 * half]),
                                           response[:, 2 * half:]], 1) if places % 2 else \
                    np.maximum(response[:, :half], response[:, half:])
                places = half + places % 2
            top.append(response[:, 0])
        out[at:at + BATCH] = _softmax(np.maximum(np.concatenate(top, 1) + net.bias, 0) @ net.out + net.out_bias)
    return out


def predict(column: pa.Array, net: Network, pairs: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Language and score of each whole text, the mean over its windows, and the ``clearest`` window's probability.

    A text without letters is undetermined and has no clear window. If the
    network knows no language, every other text counts as clear.
    """
    names, scores, clearest = np.full(len(column), UNDETERMINED, object), np.zeros(len(column)), np.zeros(len(column))
    for part in words.slices(column):
        windows, row = cut(part)
        lettered = np.zeros(part.rows, bool)
        lettered[row[_ASCII_LETTER[windows].any(1)]] = True
        for i in np.flatnonzero(~lettered & (np.diff(part.offsets) > 0)):
            lettered[i] = any(map(str.isalpha, column[part.begin + int(i)].as_py()))
        at = part.begin + np.flatnonzero(lettered)
        clearest[at] = 1
        if not len(at) or not net.languages:
            continue
        p = probabilities(windows, net, pairs).astype(float)
        first = np.searchsorted(row, np.flatnonzero(lettered))
        clearest[at] = np.maximum.reduceat(np.where(lettered[row], p.max(1), 0), first)
        share = np.column_stack([np.bincount(row, p[:, k], part.rows) for k in range(p.shape[1])])
        share /= np.maximum(np.bincount(row, minlength=part.rows), 1)[:, None]
        names[at] = np.array(net.languages, object)[share[lettered].argmax(1)]
        scores[at] = np.clip(share[lettered].max(1), 0, 1)
    return {"lang_pred": names, "score": scores, "clearest": clearest}


def sample_windows(column: pa.Array) -> pa.Array:
    """Of each text up to ``MOST_WINDOWS`` windows from all over it, joined."""
    made = []
    for part in words.slices(column):
        windows, row = cut(part)
        first = np.searchsorted(row, np.arange(part.rows + 1))
        made += [windows[a + scoring.spread(b - a, MOST_WINDOWS)].tobytes() for a, b in zip(first, first[1:], strict=False)]
    return pa.array(made, pa.binary())


def fit(labelled: DataFrame, sample: int = 6000) -> Network:
    """Train on about ``sample`` texts of ``labelled`` (``doc_id, text, lang``), as many of each language.

    Null languages teach nothing. Without any labelled text the network
    knows no language.
    """
    known = scoring.labelled_features(labelled, labelled, "lang", sample, sample_windows, "binary")
    names, windows = known["label"].to_pylist(), [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in known["features"].to_pylist()]
    languages = sorted(set(names))
    if not sum(map(len, windows)):
        return Network([np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS], *[np.zeros(0)] * 3, [])
    target = np.repeat([languages.index(x) for x in names], [len(w) for w in windows])
    return train(np.concatenate(windows), target, languages)


def _predictor(docs: DataFrame, labelled: DataFrame, **limits):
    """A function for tasks that predicts a column of texts."""
    sent, tables = docs.sparkSession.sparkContext.broadcast(fit(labelled, **limits)), []

    def run(texts: pa.Array) -> dict[str, np.ndarray]:
        if not tables:
            tables.extend(byte_pairs(f) for f in sent.value.filters)
        return predict(texts, sent.value, tables)
    return run


def identify(docs: DataFrame, labelled: DataFrame, **limits) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document; ``labelled`` and ``limits`` as for :func:`fit`.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text if nothing is labelled. Rows with equal ids are scored one by
    one.
    """
    scored = scoring.score_texts(docs, _predictor(docs, labelled, **limits), "lang_pred string, score double, clearest double")
    return scored.drop("clearest")


def keep_identified(docs: DataFrame, labelled: DataFrame, least: float = 0.5, **limits) -> DataFrame:
    """The rows of ``docs`` with a window whose language is told with a probability of ``least`` or more.

    A text in several languages stays, as each of its parts is told clearly.
    Null texts and those without a letter go. If nothing is labelled, all
    others stay.
    """
    predicted = _predictor(docs, labelled, **limits)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(predicted(batch.column("text"))["clearest"] >= least))
    return docs.mapInArrow(run, docs.schema)
