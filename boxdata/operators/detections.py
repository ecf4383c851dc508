"""Post-processing of model detections: de-duplication, score filter, suppression and caps.

All steps group by image: ``(run, path)`` for the caps and ``(run, path,
label_id)`` for suppression. :func:`by_image` hash-partitions once on
``(run, path)``; the de-duplication, the suppression groups and both cap
windows are clustered on supersets of those keys, so they reuse that single
shuffle. An image's detections are bounded by what a detector emits for one
image, so each group is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from boxdata.functions.geometry import BOX_FIELDS
from boxdata.functions.matching import iou_of, keep_best, pairs_within, slices
from boxdata.session import partitions_for, ship_package

DET_COLS = ("run", "version_id", "path", "det_id", "label_id", "score",
            "xmin", "ymin", "xmax", "ymax")
NMS_IOU = 0.6
PER_CLASS_CAP = 100
PER_IMAGE_CAP = 100


def by_image(det: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition detections by image so the per-image steps share one shuffle.

    The number of partitions grows with the table, so that a task's memory does not.
    """
    return det.repartition(partitions or partitions_for(det), "run", "path")


def unique(det: DataFrame) -> DataFrame:
    """One row per (run, path, det_id): repeated rows are copies of one detection."""
    return det.dropDuplicates(["run", "path", "det_id"])


def above(det: DataFrame, threshold: float) -> DataFrame:
    """Detections scoring strictly above ``threshold`` (repeated rows stay repeated)."""
    return det.where(F.col("score") > F.lit(threshold))


def _order_struct() -> Column:
    """Visiting order inside an image: score descending, then det_id ascending."""
    return F.struct((-F.col("score")).alias("ns"), F.col("det_id").alias("d"))


def suppress(det: DataFrame, iou_limit: float = NMS_IOU) -> DataFrame:
    """Greedy non-maximum suppression per (run, path, label_id).

    Detections are visited by descending score (ties by ``det_id``); one is
    kept unless it overlaps an already kept one with IoU above ``iou_limit``.
    A suppressed detection suppresses nothing. Many groups are judged
    together, in NumPy.
    """
    fields = [c for c in DET_COLS if c not in ("run", "path", "label_id")]
    groups = det.groupBy("run", "path", "label_id").agg(
        F.array_sort(F.collect_list(F.struct(_order_struct().alias("o"), *fields))).alias("ds"))
    schema = det.select(*DET_COLS).schema
    arrow = to_arrow_schema(schema)
    ship_package(det.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, at = batch.column("ds").flatten(), batch.column("ds").offsets.to_numpy()
            at = at - at[0]
            boxes = np.column_stack([flat.field(c).to_numpy(zero_copy_only=False) for c in BOX_FIELDS])
            kept = []
            for a, b in slices(np.diff(at) ** 2):
                later, earlier = pairs_within(at[a:b + 1], at[a:b + 1])
                before = earlier < later
                later, earlier = later[before], earlier[before]
                over = iou_of(boxes[later], boxes[earlier]) > iou_limit
                kept.append(at[a] + np.flatnonzero(keep_best(later[over] - at[a], earlier[over] - at[a], at[b] - at[a])))
            if kept:
                rows = np.concatenate(kept)
                group = pa.array(np.searchsorted(at, rows, "right") - 1)
                yield pa.RecordBatch.from_arrays([
                    (flat.field(c).take(pa.array(rows)) if c in fields else batch.column(c).take(group)).cast(arrow.field(c).type)
                    for c in DET_COLS], schema=arrow)

    return groups.mapInArrow(judge, schema)


def cap(det: DataFrame, per_class: int = PER_CLASS_CAP, per_image: int = PER_IMAGE_CAP) -> DataFrame:
    """Keep the ``per_class`` best per (run, path, label_id), then the ``per_image`` best per image."""
    order = [F.col("score").desc(), F.col("det_id").asc()]
    w_class = Window.partitionBy("run", "path", "label_id").orderBy(*order)
    w_image = Window.partitionBy("run", "path").orderBy(*order)
    first = det.withColumn("_r", F.row_number().over(w_class)).where(F.col("_r") <= per_class)
    return (first.withColumn("_r", F.row_number().over(w_image)).where(F.col("_r") <= per_image)
            .drop("_r"))


def top_per_class(det: DataFrame, k: int = PER_CLASS_CAP) -> DataFrame:
    """The ``k`` best detections of each (run, path, label_id)."""
    w = Window.partitionBy("run", "path", "label_id").orderBy(F.col("score").desc(), "det_id")
    return det.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def post_process(det: DataFrame, drop_background: bool = False) -> DataFrame:
    """Exported-model post-processing: unique rows, suppression at IoU 0.6, then both caps.

    Spark cannot tell how the rows that suppression returns are partitioned, so both caps share a second shuffle.
    """
    partitions = partitions_for(det)
    d = unique(by_image(det.select(*DET_COLS), partitions))
    if drop_background:
        d = d.where(F.col("label_id") != 0)
    return cap(by_image(suppress(d), partitions))
