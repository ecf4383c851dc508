"""Training examples: an image's boxes, bytes and header as the twelve example features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxdata.functions import images as im
from boxdata.functions.common import basename
from boxdata.operators.boxes import box_kind


def with_image(images: DataFrame, blobs: DataFrame) -> DataFrame:
    """Join image rows to their file bytes and header by path.

    Returns the image rows plus ``encoded``, ``format``, ``height``, ``width``
    and ``reason``: null, or why there is no image (``missing``, ``empty`` or
    ``unreadable``). This is the last join of a record job: everything before
    it works on narrow metadata rows. Headers that ``blobs`` already has
    (:func:`boxdata.operators.images.with_headers`) are taken as they are.
    """
    known = ("format", "height", "width", "problem")
    h = F.struct(*known) if set(known) <= set(blobs.columns) else im.header(F.col("content"))
    files = blobs.select(F.col("path").alias("_p"), h.alias("_h"),
                         F.when(h["problem"].isNull(), F.col("content")).alias("encoded"))
    return (images.join(files, images["path"] == files["_p"], "left")
            .select(images["*"], "encoded", F.col("_h.format").alias("format"),
                    F.col("_h.height").alias("height"), F.col("_h.width").alias("width"),
                    F.when(F.col("_p").isNull(), "missing").otherwise(F.col("_h.problem")).alias("reason")))


def feature_columns(path: Column, objects: Column) -> list[Column]:
    """The twelve features from the path, an ``objects`` array and the joined header columns."""
    def coords(f: str) -> Column:
        return F.transform(objects, lambda o: o[f].cast("float")).alias(f)
    return [F.col("height").cast("long").alias("height"), F.col("width").cast("long").alias("width"),
            basename(path).alias("filename"), basename(path).alias("source_id"),
            F.col("encoded"), F.col("format"),
            coords("xmin"), coords("xmax"), coords("ymin"), coords("ymax"),
            F.transform(objects, lambda o: o["label"]).alias("text"),
            F.transform(objects, lambda o: o["label_id"].cast("long")).alias("label")]


def box_table_images(boxes: DataFrame, label_map: DataFrame, types: list[str]) -> DataFrame:
    """Per (path, type) of the listed types: ``objects`` sorted by (xmin, ymin, xmax, ymax, label).

    Labels match label-map names exactly; rows with other labels and partly
    null rows add no object, and an all-null row marks an image with no boxes.
    """
    lm = label_map.select(F.col("name").alias("label"), F.col("id").alias("label_id"))
    rows = box_kind(boxes.where(F.col("type").isin(*types))).join(lm, "label", "left")
    obj = F.when((F.col("kind") == "box") & F.col("label_id").isNotNull(),
                 F.struct("xmin", "ymin", "xmax", "ymax", "label", "label_id"))
    return rows.groupBy("path", "type").agg(F.array_sort(F.collect_list(obj)).alias("objects"))


def box_table_quarantine(boxes: DataFrame, label_map: DataFrame, types: list[str]) -> DataFrame:
    """Box rows of the listed types left out of examples: labels missing from the map, partly null rows."""
    lm = label_map.select(F.col("name").alias("label"), F.lit(True).alias("_known"))
    rows = box_kind(boxes.where(F.col("type").isin(*types))).join(lm, "label", "left")
    reason = (F.when(F.col("kind") == "partial", F.lit("partly_null_box"))
              .when((F.col("kind") == "box") & F.col("_known").isNull(), F.lit("unknown_label")))
    return rows.select(*boxes.columns, reason.alias("reason")).where(F.col("reason").isNotNull())
