"""Dataset jobs over annotated files: selection, flattening, classes, splits and manifests.

Every function named after a job takes ``(spark, tables_dir)`` and returns
the job's result DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the input tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxdata import tables
from boxdata.operators import annotations as ann
from boxdata.operators import manifest, split, tags
from boxdata.session import write_quarantine
from boxdata.plans.sql_common import (ANNOTATIONS_CTE, CLASSED_BOXES_CTE, CURRENT_FILES_CTE,
                                      CURRENT_TAGS_CTE, SPLIT_CTE)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.current_files(tables.load(spark, tables_dir, "annotation_pages"))


def _tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "version_tags")


# --- selection and flattening -------------------------------------------------

SELECT_NAMESPACE = "harbor-inspection"
SELECT_VERSION = 7


def select_dataset(spark: SparkSession, tables_dir: str, namespace: str = SELECT_NAMESPACE,
                   version_id: int = SELECT_VERSION) -> DataFrame:
    """Tagged current files of one model version."""
    pages = tables.load(spark, tables_dir, "annotation_pages").where(
        (F.col("namespace") == namespace) & (F.col("version_id") == version_id))
    return ann.select_dataset(ann.current_files(pages), namespace, version_id)


SELECT_DATASET_SQL = "WITH " + CURRENT_FILES_CTE + f"""
SELECT url, name, CAST(len(tags) AS INTEGER) AS n_tags FROM files
WHERE namespace = '{SELECT_NAMESPACE}' AND version_id = {SELECT_VERSION}
  AND coalesce(len(tags), 0) > 0"""


def flatten_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per annotation of the current files, keeping tag and annotation order."""
    return ann.flatten(_files(spark, tables_dir)).select(
        "namespace", "version_id", "url", F.col("tag_pos").cast("int"),
        F.col("ann_pos").cast("int"), "tag_id", "tag_name", F.col("n_points").cast("int"))


FLATTEN_ANNOTATIONS_SQL = "WITH " + ANNOTATIONS_CTE + """
SELECT namespace, version_id, url, CAST(tag_pos AS INTEGER) AS tag_pos,
       CAST(ann_pos AS INTEGER) AS ann_pos, tag_id, tag_name, CAST(n_points AS INTEGER) AS n_points
FROM boxes"""


def polygon_to_box(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Bounding box of every non-empty polygon; empty polygons are written to a quarantine."""
    boxes = ann.with_boxes(ann.flatten(_files(spark, tables_dir)))
    write_quarantine(boxes.where(F.col("n_points") == 0).select(
        "version_id", "url", "tag_pos", "ann_pos", F.lit("empty_polygon").alias("reason")),
        "polygons", quarantine)
    return boxes.where(F.col("n_points") > 0).select(
        "version_id", "url", F.col("tag_pos").cast("int"), F.col("ann_pos").cast("int"),
        "xmin", "ymin", "xmax", "ymax")


POLYGON_TO_BOX_SQL = "WITH " + ANNOTATIONS_CTE + """
SELECT version_id, url, CAST(tag_pos AS INTEGER) AS tag_pos, CAST(ann_pos AS INTEGER) AS ann_pos,
       xmin, ymin, xmax, ymax
FROM boxes WHERE n_points > 0"""


def resolve_tag_ids(spark: SparkSession, tables_dir: str, on_unknown: str = "null") -> DataFrame:
    """Class id of every annotation from the newest dictionary row of its tag.

    ``on_unknown`` ("null", "drop" or "error") decides what a tag without a
    class does.
    """
    from boxdata.operators.boxes import on_unknown_rows
    flat = ann.flatten(_files(spark, tables_dir))
    cur = tags.current_tags(_tags(spark, tables_dir)).select(
        "version_id", "tag_id", F.col("label_map_id").alias("label_id"))
    rows = flat.join(cur, ["version_id", "tag_id"], "left").select(
        "version_id", "url", F.col("tag_pos").cast("int"), F.col("ann_pos").cast("int"),
        "tag_id", F.col("tag_name").alias("label"), "label_id")
    return on_unknown_rows(rows, "label_id", F.col("tag_id"), on_unknown)


RESOLVE_TAG_IDS_SQL = "WITH " + CLASSED_BOXES_CTE + """
SELECT version_id, url, CAST(tag_pos AS INTEGER) AS tag_pos, CAST(ann_pos AS INTEGER) AS ann_pos,
       tag_id, tag_name AS label, label_id
FROM cboxes"""


def dedupe_annotation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (version_id, url): copies, pages, conflicting copies and the kept fetch."""
    return ann.dedupe_report(tables.load(spark, tables_dir, "annotation_pages"))


DEDUPE_ANNOTATION_FILES_SQL = """
WITH elems AS (
  SELECT p.request_id, p.version_id, p.page_offset, p.fetched_at,
         unnest(p.data.files) AS f
  FROM annotation_pages p)
SELECT version_id, f.url AS url, count(*) AS copies, count(DISTINCT page_offset) AS pages,
       count(DISTINCT to_json({'name': f.name, 'tags': f.tags})) > 1 AS conflicting,
       arg_max(request_id, (fetched_at, request_id)) AS kept_request_id
FROM elems GROUP BY version_id, f.url"""


def quarantine_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation records the dataset jobs cannot use, one row per reason."""
    return ann.quarantine(_files(spark, tables_dir), _tags(spark, tables_dir)).select(
        "version_id", "url", F.col("tag_pos").cast("int"), F.col("ann_pos").cast("int"), "reason")


QUARANTINE_ANNOTATIONS_SQL = "WITH " + CLASSED_BOXES_CTE + """
SELECT version_id, url, NULL::INTEGER AS tag_pos, NULL::INTEGER AS ann_pos, 'untagged_file' AS reason
FROM files WHERE coalesce(len(tags), 0) = 0
UNION ALL
SELECT version_id, url, tag_pos::INTEGER, ann_pos::INTEGER, 'empty_polygon' FROM cboxes WHERE n_points = 0
UNION ALL
SELECT version_id, url, tag_pos::INTEGER, ann_pos::INTEGER, 'unknown_tag' FROM cboxes WHERE NOT known_tag
UNION ALL
SELECT version_id, url, tag_pos::INTEGER, ann_pos::INTEGER, 'null_class' FROM cboxes
WHERE known_tag AND label_id IS NULL
UNION ALL
SELECT version_id, url, tag_pos::INTEGER, ann_pos::INTEGER, 'semicolon_in_label' FROM cboxes
WHERE contains(tag_name, ';')"""


def box_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: empty polygons, out-of-range and zero-size boxes."""
    return ann.box_quality(_files(spark, tables_dir))


BOX_QUALITY_REPORT_SQL = "WITH " + ANNOTATIONS_CTE + """,
versions AS (SELECT DISTINCT version_id FROM files),
agg AS (
  SELECT version_id, count(*) AS n_annotations,
         count(*) FILTER (WHERE n_points = 0) AS n_empty,
         count(*) FILTER (WHERE n_points > 0) AS n_boxes,
         count(*) FILTER (WHERE n_points > 0 AND (least(xmin, ymin, xmax, ymax) < 0
                                                OR greatest(xmin, ymin, xmax, ymax) > 1)) AS n_out_of_range,
         count(*) FILTER (WHERE n_points > 0 AND (xmin = xmax OR ymin = ymax)) AS n_degenerate
  FROM boxes GROUP BY version_id)
SELECT v.version_id, coalesce(n_annotations, 0) AS n_annotations, coalesce(n_empty, 0) AS n_empty,
       coalesce(n_boxes, 0) AS n_boxes, coalesce(n_out_of_range, 0) AS n_out_of_range,
       coalesce(n_degenerate, 0) AS n_degenerate
FROM versions v LEFT JOIN agg USING (version_id)"""


def basename_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basenames shared by different urls of a version (they collide as record source ids)."""
    return ann.basename_collisions(_files(spark, tables_dir))


BASENAME_COLLISIONS_SQL = "WITH " + CURRENT_FILES_CTE + """
SELECT version_id, split_part(url, '/', -1) AS basename, count(DISTINCT url) AS n_urls
FROM files GROUP BY 1, 2 HAVING count(DISTINCT url) >= 2"""


# --- tag dictionaries ---------------------------------------------------------------

def class_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of each version's tag dictionary for the trainer configuration."""
    return tags.class_count(_tags(spark, tables_dir))


CLASS_COUNT_SQL = """
SELECT namespace, version_id, count(DISTINCT tag_id) AS num_classes
FROM version_tags GROUP BY namespace, version_id"""


def merge_tag_dictionary(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the tag exports into a dictionary table, one (version_id, tag_id) row each.

    The merge writes a new generation of the table; the newest is the current dictionary.
    """
    from boxdata.session import output_dir
    target = table or output_dir(spark, "tag-dictionary")
    tags.merge_into(spark, target, _tags(spark, tables_dir))
    return tags.read_current(spark, target)


MERGE_TAG_DICTIONARY_SQL = "WITH " + CURRENT_TAGS_CTE + """
SELECT namespace, version_id, tag_id, label_map_id, name, updated_at FROM cur_tags"""


def label_map_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-map items of every version: class id and newest name per tag with a class."""
    return tags.label_map_items(_tags(spark, tables_dir))


EXPORT_LABEL_MAPS_SQL = "WITH " + CURRENT_TAGS_CTE + """
SELECT namespace, version_id, tag_id, label_map_id AS id, name FROM cur_tags
WHERE label_map_id IS NOT NULL"""


# --- splits and pages ---------------------------------------------------------

def split_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 70/15/15 split of each version's tagged files, seeded by md5('101:' || url)."""
    files = ann.tagged(_files(spark, tables_dir)).select("namespace", "version_id", "url")
    return split.assign_split(files, ["version_id"], "url").select(
        "namespace", "version_id", "url", "split")


SPLIT_DATASET_SQL = "WITH " + CURRENT_FILES_CTE + "," + SPLIT_CTE + """
SELECT namespace, version_id, url, split FROM splits"""


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per version in train, val and test; val's count is the evaluation count."""
    counts = (ann.tagged(_files(spark, tables_dir))
              .groupBy("namespace", "version_id").agg(F.count(F.lit(1)).alias("n")))
    return split.sizes_table(counts, ["namespace", "version_id"])


SPLIT_SIZES_SQL = "WITH " + CURRENT_FILES_CTE + """,
counts AS (SELECT namespace, version_id, count(*) AS n FROM files
           WHERE coalesce(len(tags), 0) > 0 GROUP BY 1, 2),
h AS (SELECT *, (3 * n + 9) // 10 AS hold FROM counts)
SELECT namespace, version_id, 'train' AS split, n - hold AS n FROM h
UNION ALL SELECT namespace, version_id, 'val', hold - (hold + 1) // 2 FROM h
UNION ALL SELECT namespace, version_id, 'test', (hold + 1) // 2 FROM h"""


def paginate(spark: SparkSession, tables_dir: str, page_size: int = 200) -> DataFrame:
    """Number each version's tagged files into pages of ``page_size`` by url order."""
    files = ann.tagged(_files(spark, tables_dir)).select("version_id", "url")
    return split.paginate(files, ["version_id"], "url", page_size).select(
        "version_id", "url", "rank", "page")


PAGINATE_SQL = "WITH " + CURRENT_FILES_CTE + """,
r AS (SELECT version_id, url, row_number() OVER (PARTITION BY version_id ORDER BY url) AS rank
      FROM files WHERE coalesce(len(tags), 0) > 0)
SELECT version_id, url, rank, CAST((rank - 1) // 200 + 1 AS INTEGER) AS page FROM r"""


def class_split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and boxes of each class in train, val and test for every version."""
    files = _files(spark, tables_dir)
    splits = split.assign_split(ann.tagged(files).select("version_id", "url"),
                                ["version_id"], "url")
    boxes = ann.valid_boxes(files, _tags(spark, tables_dir))
    return (boxes.join(splits, ["version_id", "url"])
            .groupBy("namespace", "version_id", "split", "label_id")
            .agg(F.countDistinct("url").alias("n_images"), F.count(F.lit(1)).alias("n_boxes")))


CLASS_SPLIT_BALANCE_SQL = "WITH " + CLASSED_BOXES_CTE + "," + SPLIT_CTE + """
SELECT s.namespace, s.version_id, s.split, b.label_id, count(DISTINCT b.url) AS n_images,
       count(*) AS n_boxes
FROM cboxes b JOIN splits s ON b.version_id = s.version_id AND b.url = s.url
WHERE b.n_points > 0 AND b.label_id IS NOT NULL
GROUP BY 1, 2, 3, 4"""


# --- manifests ----------------------------------------------------------------

def manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed manifest rows of every tagged current file."""
    files = ann.tagged(_files(spark, tables_dir))
    return manifest.pack(manifest.file_boxes(files, _tags(spark, tables_dir)))


def pack_manifest(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """One manifest row per tagged file with six aligned ';'-joined lists.

    Boxes left out (no class, or ';' in the label) are written to a quarantine.
    """
    rows = manifest_rows(spark, tables_dir)
    b = rows.select("version_id", F.col("url").alias("path"), F.posexplode("boxes").alias("pos", "b"))
    left_out = b.where((F.col("b.n_points") > 0) & ~manifest.packable(F.col("b"))).select(
        "version_id", "path", "pos", F.col("b.label").alias("label"),
        F.when(F.col("b.label_id").isNull(), F.lit("no_class"))
        .otherwise(F.lit("semicolon_in_label")).alias("reason"))
    write_quarantine(left_out, "manifest-boxes", quarantine)
    return rows.select(
        "version_id", F.col("url").alias("path"), "name", *manifest.LIST_FIELDS)


PACK_MANIFEST_SQL = "WITH " + CLASSED_BOXES_CTE + """,
kept AS (SELECT * FROM cboxes
         WHERE n_points > 0 AND label_id IS NOT NULL AND NOT coalesce(contains(tag_name, ';'), false)),
lists AS (
  SELECT version_id, url,
         string_agg(coalesce(tag_name, ''), ';' ORDER BY tag_pos, ann_pos) AS labels,
         string_agg(CAST(label_id AS VARCHAR), ';' ORDER BY tag_pos, ann_pos) AS labelIds,
         string_agg(CAST(xmin AS VARCHAR), ';' ORDER BY tag_pos, ann_pos) AS xmins,
         string_agg(CAST(xmax AS VARCHAR), ';' ORDER BY tag_pos, ann_pos) AS xmaxs,
         string_agg(CAST(ymin AS VARCHAR), ';' ORDER BY tag_pos, ann_pos) AS ymins,
         string_agg(CAST(ymax AS VARCHAR), ';' ORDER BY tag_pos, ann_pos) AS ymaxs
  FROM kept GROUP BY version_id, url)
SELECT f.version_id, f.url AS path, f.name, coalesce(labels, '') AS labels,
       coalesce(labelIds, '') AS labelIds, coalesce(xmins, '') AS xmins, coalesce(xmaxs, '') AS xmaxs,
       coalesce(ymins, '') AS ymins, coalesce(ymaxs, '') AS ymaxs
FROM files f LEFT JOIN lists l ON f.version_id = l.version_id AND f.url = l.url
WHERE coalesce(len(f.tags), 0) > 0"""


def unpack_manifest(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed, aligned arrays from packed manifest rows; unaligned rows go to a quarantine."""
    rows = manifest.unpack(manifest_rows(spark, tables_dir).select(
        "version_id", F.col("url").alias("path"), "name", *manifest.LIST_FIELDS))
    write_quarantine(rows.where(~F.col("aligned")).select(
        "version_id", "path", F.lit("unequal_lists").alias("reason")), "manifest-rows", quarantine)
    return rows.where("aligned").select(
        "version_id", "path", "labels", "label_ids", "xmins", "xmaxs", "ymins", "ymaxs")


def unpack_quarantine(manifest_df: DataFrame) -> DataFrame:
    """Manifest rows whose lists differ in length."""
    return manifest.unpack(manifest_df).where(~F.col("aligned"))


# --- summaries ----------------------------------------------------------------

def version_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, tagged files, boxes, classes used and dirty records per version."""
    files = _files(spark, tables_dir)
    boxes = ann.annotation_boxes(files, _tags(spark, tables_dir)).where(F.col("n_points") > 0)
    blobs = tables.load(spark, tables_dir, "image_blobs").select(
        F.col("path").alias("url"), F.lit(True).alias("has_blob"))
    per_file = (files.join(blobs, "url", "left")
                .groupBy("namespace", "version_id")
                .agg(F.count(F.lit(1)).alias("n_files"),
                     F.count_if(F.size(F.coalesce("tags", F.array())) > 0).alias("n_tagged"),
                     F.count_if(F.col("has_blob").isNull()).alias("n_missing_images")))
    per_box = boxes.groupBy("version_id").agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.countDistinct("label_id").alias("n_classes"),
        F.count_if(~F.col("known_tag")).alias("n_unknown"))
    zero = F.lit(0).cast("long")
    return (per_file.join(per_box, "version_id", "left")
            .select("namespace", "version_id", "n_files", "n_tagged",
                    F.coalesce("n_boxes", zero).alias("n_boxes"),
                    F.coalesce("n_classes", zero).alias("n_classes"),
                    F.coalesce("n_unknown", zero).alias("n_unknown"), "n_missing_images"))


VERSION_DATASET_SUMMARY_SQL = "WITH " + CLASSED_BOXES_CTE + """,
pf AS (SELECT f.namespace, f.version_id, count(*) AS n_files,
              count(*) FILTER (WHERE coalesce(len(f.tags), 0) > 0) AS n_tagged,
              count(*) FILTER (WHERE b.path IS NULL) AS n_missing_images
       FROM files f LEFT JOIN (SELECT DISTINCT path FROM image_blobs) b ON b.path = f.url
       GROUP BY 1, 2),
pb AS (SELECT version_id, count(*) AS n_boxes, count(DISTINCT label_id) AS n_classes,
              count(*) FILTER (WHERE NOT known_tag) AS n_unknown
       FROM cboxes WHERE n_points > 0 GROUP BY 1)
SELECT pf.namespace, pf.version_id, n_files, n_tagged, coalesce(n_boxes, 0) AS n_boxes,
       coalesce(n_classes, 0) AS n_classes, coalesce(n_unknown, 0) AS n_unknown, n_missing_images
FROM pf LEFT JOIN pb USING (version_id)"""


def current_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes with class ids of every non-empty polygon of the current files (the ingest table)."""
    boxes = ann.annotation_boxes(_files(spark, tables_dir), _tags(spark, tables_dir))
    return boxes.where(F.col("n_points") > 0).select(
        "version_id", "url", F.col("tag_pos").cast("int"), F.col("ann_pos").cast("int"),
        "label_id", "xmin", "ymin", "xmax", "ymax")


CURRENT_BOXES_SQL = "WITH " + CLASSED_BOXES_CTE + """
SELECT version_id, url, CAST(tag_pos AS INTEGER) AS tag_pos, CAST(ann_pos AS INTEGER) AS ann_pos,
       label_id, xmin, ymin, xmax, ymax
FROM cboxes WHERE n_points > 0"""
