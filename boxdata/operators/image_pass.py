"""One pass over images that sees all detections and all boxes of an image together.

Some questions cross classes: which object a detection took for another, or
which export settings keep it. An image's detections and boxes meet in one
row, and a NumPy function answers for the whole image. A detector emits a
bounded number of detections per image, so each row stays small; grouping,
joins and everything after stay in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxdata.functions.geometry import BOX_FIELDS
from boxdata.functions.matching import slices
from boxdata.session import ship_package

#: Stands for a missing class or position in the arrays of a pass.
NONE = -1

Columns = dict[str, np.ndarray]
IMAGE_KEYS = ("run", "version_id", "path")


def boxes_of(columns: Columns) -> np.ndarray:
    """The n x 4 matrix of the boxes of one image."""
    return np.column_stack([columns[c] for c in BOX_FIELDS])


def _lists(column: pa.ListArray, names: list[str]) -> tuple[np.ndarray, Columns]:
    """Where each row's list begins, and the fields of all lists as flat arrays."""
    flat = column.flatten()
    ends = np.append(0, np.cumsum(np.diff(column.offsets.to_numpy()) * column.is_valid().to_numpy(zero_copy_only=False)))
    return ends, {n: flat.field(n).fill_null(NONE).to_numpy(zero_copy_only=False) for n in names}


def over_batches(dets: DataFrame, boxes: DataFrame, work: Callable[[Columns, Columns, np.ndarray, np.ndarray], Columns],
                 schema: str, partitions: int | None = None) -> DataFrame:
    """Rows that ``work`` makes of many images at once, after ``run, version_id, path``.

    ``work(detections, boxes, d_at, b_at)`` gets the other columns of both
    tables as arrays; image ``k`` has the detections from ``d_at[k]`` to
    ``d_at[k + 1]``, by descending score (ties by ``det_id``), and its boxes
    likewise, in the order of their columns; null numbers are ``NONE``. It
    returns arrays of equal length for the columns of ``schema`` and
    ``image``, the number of each row's image. Both tables must hold numbers
    only, next to their keys (``run``) ``version_id, path``. ``partitions`` is
    how many tasks share both tables (by default the session's number).
    """
    fields = [c for c in dets.columns if c not in IMAGE_KEYS]
    box_fields = [c for c in boxes.columns if c not in IMAGE_KEYS]
    ordered = F.struct((-F.col("score")).alias("_s"), F.col("det_id").alias("_d"), *fields)
    grouped = dets.groupBy(*IMAGE_KEYS).agg(F.array_sort(F.collect_list(ordered)).alias("ds"))
    if partitions:
        grouped, boxes = (t.repartition(partitions, "version_id", "path") for t in (grouped, boxes))
    known = boxes.groupBy("version_id", "path").agg(F.array_sort(F.collect_list(F.struct(*box_fields))).alias("gs"))
    images = grouped.join(known, ["version_id", "path"], "left").select(*IMAGE_KEYS, "ds", "gs")
    result = StructType([images.schema[c] for c in IMAGE_KEYS] + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(result)
    names = [f.name for f in result.fields[len(IMAGE_KEYS):]]
    ship_package(dets.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d_at, d = _lists(batch.column("ds"), fields)
            b_at, b = _lists(batch.column("gs"), box_fields)
            n_d, n_b = np.diff(d_at), np.diff(b_at)
            for i, j in slices(n_d * (n_d + n_b)):
                made = work({c: v[d_at[i]:d_at[j]] for c, v in d.items()}, {c: v[b_at[i]:b_at[j]] for c, v in b.items()},
                            d_at[i:j + 1] - d_at[i], b_at[i:j + 1] - b_at[i])
                row = pa.array(made["image"] + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).take(row).cast(arrow.field(k).type) for k in IMAGE_KEYS]
                    + [pa.array(made[n]).cast(arrow.field(n).type) for n in names], schema=arrow)

    return images.mapInArrow(run, result)


def over_images(dets: DataFrame, boxes: DataFrame, work: Callable[[Columns, Columns], Columns], schema: str) -> DataFrame:
    """Rows that ``work(detections, boxes)`` makes of each (run, path) with detections, as in :func:`over_batches`."""
    names = StructType.fromDDL(schema).names

    def each(d: Columns, b: Columns, d_at: np.ndarray, b_at: np.ndarray) -> Columns:
        made = [work({c: v[d_at[r]:d_at[r + 1]] for c, v in d.items()},
                     {c: v[b_at[r]:b_at[r + 1]] for c, v in b.items()}) for r in range(len(d_at) - 1)]
        image = np.repeat(np.arange(len(made)), [len(m[names[0]]) for m in made])
        return {"image": image, **{n: np.concatenate([m[n] for m in made]) for n in names}}

    return over_batches(dets, boxes, each, schema)
