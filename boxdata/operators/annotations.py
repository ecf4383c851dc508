"""Annotated files: page elements, the current copy of each file, annotations and boxes.

Pages come from an annotation server and are stored as fetched: a retried
fetch repeats a whole page and a file added during paging shifts another file
onto two pages. Every job works on *current files*: one copy per
``(version_id, url)``, taken from the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.functions import geometry
from boxdata.operators.tags import current_tags
from boxdata.session import partitions_for

PAGE_KEYS = ("request_id", "namespace", "version_id", "page_offset", "page_limit", "fetched_at")


def file_elements(pages: DataFrame) -> DataFrame:
    """One row per element of ``data.files`` of every page, with its 0-based position."""
    return pages.select(*PAGE_KEYS, F.posexplode("data.files").alias("pos", "file"))


def current_files(pages: DataFrame) -> DataFrame:
    """One row per (version_id, url): the copy from the latest fetch.

    Latest means the greatest ``fetched_at``, then the greatest
    ``request_id``, then the first position in the page. More pages get more
    tasks, so that a task's memory does not grow.
    """
    elems = file_elements(pages).repartition(partitions_for(pages, 250), "version_id", F.col("file.url"))
    pick = F.max_by(
        F.struct("namespace", "request_id", "page_offset", "page_limit", "fetched_at",
                 F.col("file.name").alias("name"), F.col("file.tags").alias("tags")),
        F.struct("fetched_at", "request_id", (-F.col("pos")).alias("npos")))
    return (elems.groupBy("version_id", F.col("file.url").alias("url"))
            .agg(pick.alias("c"))
            .select(F.col("c.namespace"), "version_id", "url", F.col("c.name"), F.col("c.tags"),
                    F.col("c.request_id"), F.col("c.page_offset"), F.col("c.page_limit"),
                    F.col("c.fetched_at")))


def tagged(files: DataFrame) -> DataFrame:
    """Files carrying at least one tag."""
    return files.where(F.size(F.coalesce("tags", F.array())) > 0)


def flatten(files: DataFrame) -> DataFrame:
    """One row per annotation: file, tag position and annotation position, in order.

    A file without tags and a tag without annotations add no rows.
    """
    t = files.select("namespace", "version_id", "url", F.posexplode("tags").alias("tag_pos", "tag"))
    a = t.select("namespace", "version_id", "url", "tag_pos",
                 F.col("tag.id").alias("tag_id"), F.col("tag.name").alias("tag_name"),
                 F.posexplode("tag.annotations").alias("ann_pos", "ann"))
    poly = F.col("ann.boundingPoly")
    return a.select("namespace", "version_id", "url", "tag_pos", "ann_pos", "tag_id", "tag_name",
                    poly.alias("poly"), geometry.n_points(poly).alias("n_points"))


def with_boxes(annotations: DataFrame) -> DataFrame:
    """Add the polygon's bounding box; null for an empty polygon."""
    box = geometry.polygon_box(F.col("poly"))
    nonempty = F.col("n_points") > 0
    return annotations.select(
        "*", *[F.when(nonempty, box[c]).alias(c) for c in geometry.BOX_FIELDS])


def with_classes(annotations: DataFrame, version_tags: DataFrame) -> DataFrame:
    """Add ``label_id`` (class of the newest dictionary row) and ``known_tag``.

    The dictionary is joined on (version_id, tag_id). It is one row per tag of
    a version, so adaptive execution turns the join into a broadcast once its
    measured size is small, and keeps a shuffle join when it is not.
    """
    tags = current_tags(version_tags).select(
        "version_id", "tag_id", F.col("label_map_id").alias("label_id"),
        F.lit(True).alias("known_tag"))
    return (annotations.join(tags, ["version_id", "tag_id"], "left")
            .withColumn("known_tag", F.coalesce("known_tag", F.lit(False))))


def annotation_boxes(files: DataFrame, version_tags: DataFrame) -> DataFrame:
    """Every annotation with its box (null if empty) and class (null if unknown)."""
    return with_classes(with_boxes(flatten(files)), version_tags)


def valid_boxes(files: DataFrame, version_tags: DataFrame) -> DataFrame:
    """Annotations that become training boxes: non-empty polygon and a known class."""
    return (annotation_boxes(files, version_tags)
            .where((F.col("n_points") > 0) & F.col("label_id").isNotNull()))


QUARANTINE_REASONS = ("untagged_file", "empty_polygon", "unknown_tag", "null_class",
                      "semicolon_in_label")


def quarantine(files: DataFrame, version_tags: DataFrame) -> DataFrame:
    """One row per problem that keeps an annotation record out of the dataset jobs."""
    untagged = (files.where(F.size(F.coalesce("tags", F.array())) == 0)
                .select("version_id", "url", F.lit(None).cast("int").alias("tag_pos"),
                        F.lit(None).cast("int").alias("ann_pos"),
                        F.lit("untagged_file").alias("reason")))
    ann = annotation_boxes(files, version_tags)
    reasons = F.array_compact(F.array(
        F.when(F.col("n_points") == 0, F.lit("empty_polygon")),
        F.when(~F.col("known_tag"), F.lit("unknown_tag")),
        F.when(F.col("known_tag") & F.col("label_id").isNull(), F.lit("null_class")),
        F.when(F.col("tag_name").contains(";"), F.lit("semicolon_in_label")),
    ))
    per_ann = ann.select("version_id", "url", "tag_pos", "ann_pos",
                         F.explode(reasons).alias("reason"))
    return untagged.unionByName(per_ann)


def dedupe_report(pages: DataFrame) -> DataFrame:
    """Per (version_id, url): copies, distinct pages, whether copies conflict, and the kept fetch."""
    elems = file_elements(pages)
    content = F.struct(F.col("file.name").alias("name"), F.col("file.tags").alias("tags"))
    h = F.xxhash64(F.to_json(content))
    return (elems.groupBy("version_id", F.col("file.url").alias("url"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("page_offset").alias("pages"),
                 (F.min(h) != F.max(h)).alias("conflicting"),
                 F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("kept_request_id")))


def select_dataset(files: DataFrame, namespace: str, version_id: int) -> DataFrame:
    """Tagged files of one model version (the filter reaches the Parquet scan)."""
    one = files.where((F.col("namespace") == F.lit(namespace))
                      & (F.col("version_id") == F.lit(version_id)))
    return tagged(one).select("url", "name", F.size("tags").alias("n_tags"))


def box_quality(files: DataFrame) -> DataFrame:
    """Per version: annotations, empty polygons, boxes, out-of-range and zero-size boxes."""
    ann = with_boxes(flatten(files))
    is_box = F.col("n_points") > 0
    out = is_box & ((F.least("xmin", "ymin", "xmax", "ymax") < 0)
                    | (F.greatest("xmin", "ymin", "xmax", "ymax") > 1))
    degenerate = is_box & ((F.col("xmin") == F.col("xmax")) | (F.col("ymin") == F.col("ymax")))
    per_version = ann.groupBy("version_id").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.count_if(~is_box).alias("n_empty"),
        F.count_if(is_box).alias("n_boxes"),
        F.count_if(out).alias("n_out_of_range"),
        F.count_if(degenerate).alias("n_degenerate"))
    versions = files.select("version_id").distinct()
    zero = F.lit(0).cast("long")
    return (versions.join(per_version, "version_id", "left")
            .select("version_id", *[F.coalesce(c, zero).alias(c) for c in
                                    ("n_annotations", "n_empty", "n_boxes",
                                     "n_out_of_range", "n_degenerate")]))


def basename_collisions(files: DataFrame) -> DataFrame:
    """Basenames held by two or more distinct urls of one version."""
    return (files.select("version_id", "url", F.substring_index("url", "/", -1).alias("basename"))
            .groupBy("version_id", "basename").agg(F.countDistinct("url").alias("n_urls"))
            .where(F.col("n_urls") >= 2))
