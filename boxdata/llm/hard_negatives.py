"""Hard negatives for contrastive training: the nearest vectors of other labels below each positive's score.

Scores are inner products of whole-number vectors. Every row's angles to a
few reference directions are stored with its tile, a run of rows that lie
close together. By the triangle inequality they bound the angle between an
anchor and all rows of a tile; its cosines times the norms, with room for
rounding, bound their scores. Only tiles whose bounds overlap a wanted score
window are scored, exactly. Anchors go to the tasks in lots of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxdata.llm.vectors import as_matrix
from boxdata.session import materialize, ship_package

#: Rows of a tile, anchors scored against it at a time, and bytes of anchor vectors per lot.
TILE_ROWS, STEP, LOT_BYTES = 1024, 512, 32 << 20
#: Reference directions, and the most vectors of which they are chosen.
REFERENCES, SAMPLE = 32, 4096
#: What rounding may take from an angle or a share of a score.
SLACK = 1e-7
NONE, ALL = -(1 << 62), 1 << 62


class Tile(NamedTuple):
    """Rows that lie close together, and the ranges of their norms and of their angles to each reference."""
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    norms: tuple[float, float]
    nearest: np.ndarray
    farthest: np.ndarray


class Search(NamedTuple):
    """Vectors to search for, and the score windows (several each) whose best rows are wanted."""
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(float) ** 2).sum(1))


def angles(x: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference direction; a right angle for a zero vector."""
    return np.arccos(np.clip(x @ references.T / np.maximum(_norms(x), 1e-300)[:, None], -1, 1))


def choose_references(x: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Directions of ``count`` of the vectors, each far from those before."""
    x = x[_norms(x) > 0]
    if not len(x):
        return np.zeros((0, x.shape[1]))
    x = x / _norms(x)[:, None]
    chosen, near = [0], x @ x[0]
    while len(chosen) < min(count, len(x)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, x @ x[chosen[-1]])
    return x[chosen]


def make_tile(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, references: np.ndarray) -> Tile:
    norms, to = _norms(x), angles(x, references)
    return Tile(ids, labels, x, (norms.min(), norms.max()), to.min(0), to.max(0))


def score_bounds(norm: np.ndarray, to: np.ndarray, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that any row of ``tile`` can have with vectors of these norms and angles."""
    least = np.maximum(np.maximum(tile.nearest - to, to - tile.farthest).max(1, initial=0) - SLACK, 0)
    most = np.minimum(np.minimum(to + tile.farthest, 2 * np.pi - to - tile.nearest).min(1, initial=np.pi) + SLACK, np.pi)
    shortest, longest = tile.norms
    low, high = np.cos(most), np.cos(least)
    low, high = norm * low * np.where(low < 0, longest, shortest), norm * high * np.where(high < 0, shortest, longest)
    room = SLACK * norm * longest + 1
    return low - room, high + room


def best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """Of ``(window, score, id)`` the first ``k`` per window: higher scores first, then smaller ids."""
    window, score, ids = found
    order = np.lexsort((ids, -score, window))
    window, score, ids = window[order], score[order], ids[order]
    first = np.flatnonzero(np.r_[True, window[1:] != window[:-1]]) if len(window) else np.zeros(0, np.int64)
    place = np.arange(len(window)) - np.repeat(first, np.diff(np.r_[first, len(window)]))
    return window[place < k], score[place < k], ids[place < k]


def scan(tiles: Iterable[Tile], search: Search, references: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
    """``(window, score, id)`` of the ``k`` best rows in each window, of the same label or of others.

    Windows are numbered row by row. A row with the id of the vector searched
    for is not counted. Full windows rise to their last score, so later
    tiles are passed over more often.
    """
    low, width = search.low.copy(), search.low.shape[1]
    norm, to = _norms(search.x), angles(search.x, references)
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for tile in tiles:
        least, most = score_bounds(norm, to, tile)
        near = np.flatnonzero(((most[:, None] >= low) & (least[:, None] <= search.high)).any(1))
        for at in range(0, len(near), STEP):
            some = near[at:at + STEP]
            largest = norm[some].max() * tile.norms[1]
            if largest >= 2.0**62:
                raise OverflowError("vectors are too long: a score does not fit 64 bits")
            kind = np.float64 if largest < 2.0**52 else np.int64  # both exact; products of doubles are faster
            scores = search.x[some].astype(kind) @ tile.x.T.astype(kind)
            fits = (search.labels[some][:, None] == tile.labels) == same
            fits &= search.ids[some][:, None] != tile.ids
            new = []
            for j in range(width):
                a, b = np.nonzero(fits & (scores >= low[some, j][:, None]) & (scores <= search.high[some, j][:, None]))
                new.append((some[a] * width + j, scores[a, b].astype(np.int64), tile.ids[b]))
            if any(len(n[0]) for n in new):
                found = best(tuple(map(np.concatenate, zip(found, *new, strict=True))), k)
                last = np.flatnonzero(np.r_[found[0][1:] != found[0][:-1], True])
                full = last[np.bincount(found[0])[found[0][last]] == k]
                low.reshape(-1)[found[0][full]] = found[1][full]
    return found


def _read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for batch in batches:
        for r in batch.to_pylist():
            ids = np.frombuffer(r["ids"], np.int64)
            yield Tile(ids, np.frombuffer(r["labels"], np.int64), np.frombuffer(r["x"], np.int64).reshape(len(ids), -1),
                       tuple(r["norms"]), np.array(r["nearest"]), np.array(r["farthest"]))


def _tiled(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """``rows`` in tiles: dealt out and sorted by nearest reference and the angle to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                to = angles(as_matrix(batch.column("x")), references)
                near = to.argmin(1) if len(references) else np.zeros(len(to), np.int64)
                angle = to.min(1, initial=np.pi)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(angle)],
                                                 [*batch.schema.names, "cell", "angle"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                t = make_tile(part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                              as_matrix(part.column("x")), references)
                yield pa.RecordBatch.from_pylist([{
                    "ids": t.ids.tobytes(), "labels": t.labels.tobytes(), "x": t.x.tobytes(), "norms": list(t.norms),
                    "nearest": t.nearest.tolist(), "farthest": t.farthest.tolist()}], schema=pa.schema([
                        ("ids", pa.binary()), ("labels", pa.binary()), ("x", pa.binary()), *[
                            (c, pa.list_(pa.float64())) for c in ("norms", "nearest", "farthest")]]))

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "cell", "angle", "vec_id"
    return (rows.mapInArrow(place, "vec_id long, label long, x array<long>, cell long, angle double")
            .repartitionByRange(parts, *order).sortWithinPartitions(*order).select("vec_id", "label", "x")
            .mapInArrow(pack, "ids binary, labels binary, x binary, norms array<double>, nearest array<double>, "
                              "farthest array<double>"))


def _best_rows(tiles: DataFrame, search: Search, seed: Tile, references: np.ndarray, same: bool, k: int) -> DataFrame:
    """``window, score, id, rank`` of the ``k`` best rows of all tiles in each window of ``search``."""
    known = scan([seed], search, references, same, k)  # a window that the sample fills starts at its last score
    last = np.flatnonzero(np.r_[known[0][1:] != known[0][:-1], True]) if len(known[0]) else []
    low = search.low.copy()
    for i in last:
        if i >= k - 1 and known[0][i - k + 1] == known[0][i]:
            low.reshape(-1)[known[0][i]] = known[1][i]
    sent = tiles.sparkSession.sparkContext.broadcast((search._replace(low=low), references))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in scan(_read_tiles(batches), *sent.value, same, k)],
                                         ["window", "score", "id"])

    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return (tiles.mapInArrow(run, "window long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.combine_chunks()
    lists = rows["x"].combine_chunks() if rows.num_rows else None
    return (rows["vec_id"].to_numpy(), rows["label"].to_numpy(),
            as_matrix(lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists) if rows.num_rows
            else np.zeros((0, 1), np.int64))


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    ``rows`` has ``vec_id, label`` and ``x``, whole-number vectors of one
    length. An anchor's positives are the ``positives`` best-scored other
    rows of its label; a negative scores between ``window`` percent of the
    positive's score. Higher scores come first, ties by smaller id. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows without id or label take no part. Repeated rows count as often as
    they appear, but a row with the anchor's id is never its positive, and of
    anchors with one id the one with the smallest label and vector counts.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = (rows.where("vec_id is not null and label is not null and x is not null")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "x"))
    sample = _columns(rows.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "x").limit(SAMPLE).toArrow())
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not len(sample[0]):
        return spark.createDataFrame([], schema)
    references = choose_references(sample[2])
    seed = make_tile(*sample, references)
    tiles = materialize(_tiled(rows, references))
    anchors = materialize(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("r"))
                          .select("vec_id", "r.*"))
    lots = max(1, -(-anchors.count() * sample[2].shape[1] * 8 // LOT_BYTES))
    found = []
    for lot in range(lots):
        ids, labels, x = _columns(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(lots)) == lot).toArrow())
        if not len(ids):
            continue
        search = Search(ids, labels, x, np.full((len(ids), 1), NONE), np.full((len(ids), 1), ALL))
        near = _best_rows(tiles, search, seed, references, True, positives).toArrow()
        anchor, place, score, positive = (near[c].to_numpy().astype(np.int64) for c in ("window", "rank", "score", "id"))
        low, high = np.full((len(ids), positives), ALL), np.full((len(ids), positives), NONE)
        low[anchor, place - 1] = -(-score * window[0] // 100)
        high[anchor, place - 1] = score * window[1] // 100
        pairs = spark.createDataFrame(pa.table({
            "window": anchor * positives + place - 1, "anchor_id": ids[anchor], "positive_id": positive,
            "positive_score": score}))
        found.append(_best_rows(tiles, search._replace(low=low, high=high), seed, references, False, negatives)
                     .join(pairs, "window").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                   "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
