"""Tag dictionaries: the newest row per tag, class counts and label-map text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_KEYS = ("startedAt", "endedAt")


def current_tags(version_tags: DataFrame) -> DataFrame:
    """One row per (version_id, tag_id): the newest dictionary row.

    The newest row has the latest ``updated_at``; ties go to the higher
    ``label_map_id`` (null lowest), then the greater name, so the result does
    not depend on how rows were batched or ordered. ``max_by`` aggregates
    partially before the shuffle, so a tag repeated in many rows costs one row
    per input partition.
    """
    best = F.max_by(
        F.struct("namespace", "label_map_id", "name", "updated_at"),
        F.struct("updated_at", "label_map_id", "name"))
    return (version_tags.groupBy("version_id", "tag_id").agg(best.alias("r"))
            .select(F.col("r.namespace"), "version_id", "tag_id",
                    F.col("r.label_map_id"), F.col("r.name"), F.col("r.updated_at")))


def class_count(version_tags: DataFrame) -> DataFrame:
    """Classes per version for the trainer: distinct tag ids of its dictionary."""
    return (version_tags.groupBy("namespace", "version_id")
            .agg(F.countDistinct("tag_id").alias("num_classes")))


def label_map_items(version_tags: DataFrame) -> DataFrame:
    """One label-map item per (version, tag) whose newest row has a class."""
    return (current_tags(version_tags).where(F.col("label_map_id").isNotNull())
            .select("namespace", "version_id", "tag_id",
                    F.col("label_map_id").alias("id"), "name"))


def label_map_text(items: DataFrame) -> DataFrame:
    """Render each version's items as label-map text, in ascending class id.

    Names are escaped for single-quoted text: backslashes first, then quotes.
    Rows are ordered per version with ``array_sort`` of a collected list: a
    label map has one entry per class of one version.
    """
    escaped = F.replace(F.replace(F.col("name"), F.lit("\\"), F.lit("\\\\")),
                        F.lit("'"), F.lit("\\'"))
    item = F.format_string("item {\n  id: %d\n  name: '%s'\n}", F.col("id"), escaped)
    return (items.groupBy("namespace", "version_id")
            .agg(F.array_sort(F.collect_list(F.struct("id", "tag_id", item.alias("text"))))
                 .alias("items"))
            .select("namespace", "version_id",
                    F.array_join(F.transform("items", lambda i: i["text"]), "\n").alias("text")))


def merge_dictionary(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert dictionary rows into a current dictionary keyed by (version_id, tag_id).

    The merge is the same newest-row rule as :func:`current_tags`, applied to
    the union, so it is associative and ignores repeated rows.
    """
    cols = ["tag_id", "namespace", "version_id", "label_map_id", "name", "updated_at"]
    merged = updates.select(*cols)
    if current is not None:
        merged = current.select(*cols).unionByName(merged)
    return current_tags(merged).select(
        "namespace", "version_id", "tag_id", "label_map_id", "name", "updated_at")


def _generations(spark, table: str, complete: bool = True) -> list[int]:
    from boxdata.sources.files import filesystem
    import pyarrow.fs as pafs
    fs, base = filesystem(table)
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return []
    found = []
    for info in fs.get_file_info(pafs.FileSelector(base)):
        name = info.base_name
        if info.type == pafs.FileType.Directory and name.startswith("generation="):
            if not complete or fs.get_file_info(f"{info.path}/_SUCCESS").type != pafs.FileType.NotFound:
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_current(spark, table: str) -> DataFrame:
    """The newest complete generation of a dictionary table."""
    gens = _generations(spark, table)
    if not gens:
        raise FileNotFoundError(f"no dictionary generation under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/generation={gens[-1]}")


def merge_into(spark, table: str, updates: DataFrame) -> None:
    """Merge dictionary rows into the table as a new generation (the old one stays readable).

    A generation counts once its ``_SUCCESS`` marker exists, so a failed merge
    leaves the previous generation current.
    """
    current = read_current(spark, table) if _generations(spark, table) else None
    number = max(_generations(spark, table, complete=False), default=-1) + 1
    merge_dictionary(current, updates).write.parquet(f"{table.rstrip('/')}/generation={number}")
