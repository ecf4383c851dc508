"""Annotation pages ingested as they land, into a table of each version's current boxes.

Every micro-batch picks, per (version_id, url), its newest copy (latest
``fetched_at``, then highest ``request_id``, then first position) and appends
that copy with its ordering key and boxes to a change log. The table view
keeps, per file, the copy with the greatest key, so a page fetched again later
replaces its files' boxes, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxdata.operators import annotations as ann
from boxdata.operators import manifest
from boxdata.streaming import changelog

KEY = ["version_id", "url"]


def _copies(pages: DataFrame, version_tags: DataFrame) -> DataFrame:
    fb = manifest.file_boxes(ann.current_files(pages), version_tags)
    boxes = F.filter("boxes", lambda b: b["n_points"] > 0)
    return fb.select("version_id", "url", "fetched_at", "request_id",
                     boxes.alias("boxes"), F.col("boxes").alias("all_boxes"))


def run(spark: SparkSession, source: DataFrame, version_tags: DataFrame, table: str,
        checkpoint: str, available_now: bool = True):
    """Start (or resume) the ingest stream; returns the query."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        copies = _copies(batch, version_tags)
        changelog.write_batch(copies.drop("all_boxes"), table, batch_id, _newest_copies)
        empty = copies.select("version_id", "url", F.posexplode("all_boxes").alias("pos", "b")).where(
            F.col("b.n_points") == 0)
        changelog.write_batch(empty.select("version_id", "url", "pos", F.lit("empty_polygon").alias("reason")),
                              table + "_quarantine", batch_id)
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _newest_copies(log: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "request_id")
    return (log.withColumn("_k", F.max(order).over(Window.partitionBy(*KEY))).where(order == F.col("_k"))
            .drop("_k").dropDuplicates(KEY))


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per annotation with a non-empty polygon of every file's newest copy."""
    newest = _newest_copies(changelog.history(spark, table))
    rows = newest.select("version_id", "url", F.explode("boxes").alias("b"))
    return rows.select("version_id", "url", F.col("b.tag_pos").cast("int").alias("tag_pos"),
                       F.col("b.ann_pos").cast("int").alias("ann_pos"),
                       F.col("b.label_id").alias("label_id"),
                       *[F.col(f"b.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
