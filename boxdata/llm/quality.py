"""Quality scores from compression: which of two zstandard dictionaries, good or bad, suits a text.

Each dictionary is built from labelled texts of one kind. A text is
compressed in pieces with both; the difference of the sizes over their sum,
beside how far the text shrinks at all, is calibrated to a probability on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.llm import scoring

PIECE = 4096
#: Bytes of a sample piece, and most pieces that one text gives a dictionary.
SAMPLE_PIECE, MOST_PIECES = 1024, 20


class Model(NamedTuple):
    good: bytes
    bad: bytes
    calibration: np.ndarray


def pieces(column: pa.Array) -> pa.Array:
    """Of each text up to ``MOST_PIECES`` pieces from all over it, joined."""
    def chosen(data: bytes) -> bytes:
        places = scoring.spread(-(-len(data) // SAMPLE_PIECE), MOST_PIECES)
        return b"".join(data[p * SAMPLE_PIECE:(p + 1) * SAMPLE_PIECE] for p in places)
    return pa.array([chosen(t.as_py().encode()) for t in column], pa.binary())


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary from texts; too few texts to train on are used as they are."""
    pieces = [t[i:i + SAMPLE_PIECE] for t in texts for i in range(0, len(t), SAMPLE_PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-size:] or b"\n" * 8


def differences(column: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size with the bad dictionary less size with the good one, over their sum, and how
    far the text shrinks at all (log, and its square); zeros for empty texts."""
    tools = [zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                      write_dict_id=False) for d in (good, bad)]
    out = np.zeros((len(column), 3))
    for i, text in enumerate(column):
        data = (text.as_py() or "").encode()
        if data:
            a, b = (sum(len(tool.compress(data[k:k + PIECE])) for k in range(0, len(data), PIECE)) for tool in tools)
            shrunk = np.log(min(a, b) / len(data))
            out[i] = 100 * (b - a) / (a + b), shrunk, shrunk ** 2
    return out


def train(docs: DataFrame, labels: DataFrame, sample: int, size: int = 1 << 16) -> Model | float:
    """Half of about ``sample`` labelled texts build the dictionaries, the others, whole, the calibration.

    Where a half does not have both labels, the share of label 1 comes instead.
    """
    half = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2))
    known = scoring.labelled_features(docs.where(half == 0), labels, "quality", sample, pieces, "binary")
    good = np.array(known["label"].to_pylist(), float)
    data = known["features"].to_pylist()
    kinds = [dictionary([d for d, g in zip(data, good, strict=True) if g == k], size) for k in (1, 0)]
    sent = docs.sparkSession.sparkContext.broadcast(kinds)

    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array(differences(texts, *sent.value).tolist(), pa.list_(pa.float64()))

    rest = scoring.labelled_features(docs.where(half == 1), labels, "quality", sample, compressed, "array<double>")
    proved = np.array(rest["label"].to_pylist(), float)
    if len(set(good)) < 2 or len(set(proved)) < 2:
        every = np.append(good, proved)
        return float(every.mean()) if len(every) else 0.0
    return Model(*kinds, scoring.fit_calibration(np.array(rest["features"].to_pylist()), proved))


def score(column: pa.Array, model: Model) -> np.ndarray:
    """Probability of each whole text to be good."""
    x = differences(column, model.good, model.bad)
    return scoring.logistic(model.calibration[0] + x @ model.calibration[1:])


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = 6000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted`` of every document; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    Null and empty texts get the score of a text that suits both
    dictionaries alike. Where too few labels are known to train on, every
    score is the share of label 1 (0 if there is none). Rows with equal ids
    are scored one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))

    def scores(texts: pa.Array) -> dict[str, np.ndarray]:
        model = sent.value
        return {"score": score(texts, model) if isinstance(model, Model) else np.full(len(texts), model)}

    return scoring.score_texts(docs, scores, "score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
