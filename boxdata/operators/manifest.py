"""Manifest rows: a file's boxes packed into six aligned ';'-joined text lists.

Packing works on each file row's nested tags with higher-order functions, so
a file's boxes never leave its row. The classes of a file's own tags are looked
up by tag id and come back to it as one small map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxdata.functions import geometry
from boxdata.operators.tags import current_tags

LIST_FIELDS = ("labels", "labelIds", "xmins", "xmaxs", "ymins", "ymaxs")


def file_tag_maps(files: DataFrame, version_tags: DataFrame) -> DataFrame:
    """One row per file with known tags: ``tag_map`` from its tag ids to class ids (null class kept)."""
    used = files.select("version_id", "url", F.explode(F.array_distinct(
        F.transform("tags", lambda t: t["id"]))).alias("tag_id"))
    return (used.join(current_tags(version_tags).select("version_id", "tag_id", "label_map_id"),
                      ["version_id", "tag_id"])
            .groupBy("version_id", "url")
            .agg(F.map_from_entries(F.collect_set(F.struct("tag_id", "label_map_id"))).alias("tag_map")))


def file_boxes(files: DataFrame, version_tags: DataFrame) -> DataFrame:
    """Add ``boxes``: every annotation of the file in tag-then-annotation order.

    Each element has the file's tag name, the class, whether the tag is known,
    the point count and the bounding box.
    """
    joined = files.join(file_tag_maps(files, version_tags), ["version_id", "url"], "left")

    def per_tag(t: Column, tag_pos: Column) -> Column:
        known = F.coalesce(F.map_contains_key(F.col("tag_map"), t["id"]), F.lit(False))
        label_id = F.when(known, F.element_at(F.col("tag_map"), t["id"]))

        def per_ann(a: Column, ann_pos: Column) -> Column:
            poly = a["boundingPoly"]
            box = geometry.polygon_box(poly)
            return F.struct(tag_pos.alias("tag_pos"), ann_pos.alias("ann_pos"),
                            t["name"].alias("label"), label_id.alias("label_id"),
                            known.alias("known_tag"), geometry.n_points(poly).alias("n_points"),
                            *[box[c].alias(c) for c in geometry.BOX_FIELDS])
        return F.transform(F.coalesce(t["annotations"], F.array()), per_ann)

    boxes = F.flatten(F.transform(F.coalesce("tags", F.array()), per_tag))
    return joined.withColumn("boxes", boxes).drop("tag_map")


def packable(b: Column) -> Column:
    """A box that enters a manifest: non-empty polygon, a class, and no ';' in its label."""
    return ((b["n_points"] > 0) & b["label_id"].isNotNull()
            & ~F.coalesce(b["label"].contains(";"), F.lit(False)))


def pack(files_with_boxes: DataFrame) -> DataFrame:
    """Pack kept boxes into six ';'-joined lists; a file with none gets six empty strings."""
    kept = F.filter("boxes", packable)

    def joined(field: str) -> Column:
        return F.array_join(F.transform(kept, lambda b: b[field].cast("string")), ";", "")
    return files_with_boxes.select(
        "*", joined("label").alias("labels"), joined("label_id").alias("labelIds"),
        joined("xmin").alias("xmins"), joined("xmax").alias("xmaxs"),
        joined("ymin").alias("ymins"), joined("ymax").alias("ymaxs"))


def _split_list(c: Column) -> Column:
    """Split a packed list on ';'; empty text and null give an empty array."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(c, ";"))


def unpack(manifest: DataFrame) -> DataFrame:
    """Unpack the six lists into typed arrays and flag rows whose lists differ in length."""
    labels = _split_list(F.col("labels"))
    ids = F.transform(_split_list(F.col("labelIds")), lambda s: s.try_cast("bigint"))

    def coords(name: str) -> Column:
        return F.transform(_split_list(F.col(name)), lambda s: s.try_cast("double"))
    out = manifest.select(
        "*", labels.alias("_labels"), ids.alias("label_ids"),
        coords("xmins").alias("_xmins"), coords("xmaxs").alias("_xmaxs"),
        coords("ymins").alias("_ymins"), coords("ymaxs").alias("_ymaxs"))
    sizes = [F.size(c) for c in ("_labels", "label_ids", "_xmins", "_xmaxs", "_ymins", "_ymaxs")]
    aligned = F.greatest(*sizes) == F.least(*sizes)
    return (out.withColumn("aligned", aligned)
            .drop(*LIST_FIELDS)
            .withColumnsRenamed({"_labels": "labels", "_xmins": "xmins", "_xmaxs": "xmaxs",
                                 "_ymins": "ymins", "_ymaxs": "ymaxs"}))
