"""Whitening and hard-negative mining of embeddings against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxdata.llm import hard_negatives, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, whitened string"


def invented(count: int, width: int, seed: int = 3) -> np.ndarray:
    """Vectors with a few strong directions, made up for the tests."""
    pick = np.random.default_rng(seed)
    return (pick.standard_normal((count, width)) * np.linspace(1, 0.2, width)).astype(np.float32)


@pytest.fixture()
def odd_vectors(spark):
    """Nulls, NaN, infinite entries, another length, repeated rows and ids, a zero vector, clashing column names."""
    found = invented(400, 12)
    rows = [(i, v.tolist(), i % 4, "x", "y") for i, v in enumerate(found)]
    rows += [(500 + i, found[7].tolist(), 3, "x", None) for i in range(60)]
    rows += [(300, found[300].tolist(), 0, "x", "y"), (900, [0.0] * 12, 1, None, None), (901, None, 1, "x", "y"),
             (902, [float("nan")] + [0.0] * 11, 1, "x", "y"), (903, [float("inf")] * 12, 1, "x", "y"),
             (904, [None] + [0.5] * 11, 1, "x", "y"), (905, [1.0] * 5, 1, "x", "y"), (906, [], 1, "x", "y"),
             (907, [0.5] * 12, None, "x", "y"), (None, [0.5] * 12, 2, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_whitening(odd_vectors):
    rows = vectors.whole_numbers(odd_vectors, "embedding", 1024, 100000)
    fitted = whitening.fit(rows, components=5, guard=3)
    got = whitening.whiten(rows, fitted).withColumn("deviation", whitening.deviation(fitted)).toPandas()
    x = np.stack(got.x).astype(np.int64)
    assert len(x) == fitted.n == 400 + 60 + 4 and fitted.sums == x.sum(0).tolist()
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ turn[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    made = np.stack(got.whitened)
    assert np.abs(np.abs(made) - np.abs(want)).max() < 1e-9
    assert np.allclose(fitted.variances, values[::-1][:5]) and fitted.total_variance == pytest.approx(values.sum())
    assert np.abs(np.cov(made.T, bias=True) - np.eye(5)).max() < 1e-9 and fitted.identity_error < 1e-9
    assert got.deviation.tolist() == [sum((len(x) * int(c) - s) ** 2 for c, s in zip(v, fitted.sums, strict=True)) for v in x]


def test_whitening_without_variance(spark):
    def fit(rows: list[list[float]]):
        docs = spark.createDataFrame([(r,) for r in rows], "v array<double>")
        numbers = vectors.whole_numbers(docs, "v", 1)
        return numbers, whitening.fit(numbers)
    assert fit([])[1] is None
    rows, same = fit([[3.0, 4.0]] * 5)
    assert not len(same.variances) and [r.whitened for r in whitening.whiten(rows, same).collect()] == [[]] * 5
    _, line = fit([[float(i), 2.0 * i] for i in range(9)])
    assert len(line.variances) == 1 and line.identity_error < 1e-9


def mined(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    """Plain version: score every row against each anchor."""
    out = []
    for a, label, x in sorted({r[0]: r for r in sorted(rows, reverse=True)}.values()):
        if a % 10:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            out += [(a, p, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives(odd_vectors, spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SAMPLE", 50)
    monkeypatch.setattr(hard_negatives, "LOT_BYTES", 12 * 8 * 9)  # several lots of anchors
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 16)
    rows = vectors.whole_numbers(odd_vectors, "embedding", 256)
    plain = [(r.vec_id, r.label, r.x) for r in rows.collect() if r.vec_id is not None and r.label is not None]
    got = hard_negatives.mine(rows, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    want = mined(plain, 3, 4)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100
    assert hard_negatives.mine(rows.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(rows, F.lit(False)).count() == 0


def test_score_bounds_hold():
    x = np.floor(256 * invented(900, 6)).astype(np.int64)
    x[5] = 0
    refs = hard_negatives.choose_references(x[:200], 8)
    for at in range(0, 900, 30):
        tile = hard_negatives.make_tile(np.arange(30), np.zeros(30), x[at:at + 30], refs)
        low, high = hard_negatives.score_bounds(np.sqrt((x ** 2).sum(1)), hard_negatives.angles(x, refs), tile)
        scores = x @ x[at:at + 30].T
        assert (scores.min(1) >= low).all() and (scores.max(1) <= high).all()


def test_long_vectors_are_scored_in_whole_numbers():
    x = np.array([[2**30, 1], [2**30, 3], [2**30, 2]])
    refs = hard_negatives.choose_references(x)
    search = hard_negatives.Search(np.array([9]), np.array([0]), x[:1], np.array([[hard_negatives.NONE]]), np.array([[hard_negatives.ALL]]))
    tile = hard_negatives.make_tile(np.arange(3), np.zeros(3, np.int64), x, refs)
    _, scores, ids = hard_negatives.scan([tile], search, refs, True, 2)
    assert ids.tolist() == [1, 2] and scores.tolist() == [2**60 + 3, 2**60 + 2]
