"""What the trained text classifiers share: labelled samples, folds, and scoring whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxdata.session import ship_package

#: Parts into which the documents of a label are dealt to choose a sample.
PARTS = 64


def fold(doc_id: str, folds: int) -> Column:
    """Remainder that assigns a document to a fold: crc32 of the id as text modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                      make: Callable[[pa.Array], pa.Array], kind: str) -> pa.Table:
    """``label`` and ``features`` of about ``rows`` labelled documents, shared equally by the values of ``label``.

    ``make`` turns whole texts into one value of the SQL type ``kind`` each.
    It runs in the tasks, so the driver gets features of a bounded number of
    documents and never their texts. ``labels`` has ``doc_id`` and ``label``,
    one row per document at least; null labels, ids and texts are left out and
    the largest of several labels counts. Documents come in hash order.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    share = max(1, rows // max(1, known.select("label").distinct().count()))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.withColumn("part", F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.lit(PARTS)))
    for group in (("label", "part"), ("label",)):  # first within parts, so that no task gets a whole label
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= share)
    chosen = chosen.select("doc_id", "label")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), make(batch.column("text"))],
                                             ["doc_id", "label", "features"])

    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    types = dict(texts.dtypes)
    made = texts.select("doc_id", "label", "text").mapInArrow(
        run, f"doc_id {types['doc_id']}, label {types['label']}, features {kind}")
    return made.orderBy(*order).limit(2 * rows).select("label", "features").toArrow()


def spread(count: int, most: int) -> np.ndarray:
    """Up to ``most`` of the places 0 to ``count`` - 1, evenly over all of them."""
    return np.unique(np.linspace(0, count - 1, min(count, most)).astype(np.int64)) if count else np.zeros(0, np.int64)


def score_texts(docs: DataFrame, score: Callable[[pa.Array], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``score`` makes from each batch of whole texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, made.values())],
                                             ["doc_id", *made])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {columns}")


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_calibration(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights (bias first) of a small logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * len(y) * np.eye(len(w)) / 10
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * len(y) * w / 10)
    return w
