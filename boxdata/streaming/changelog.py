"""An upsert table kept as an append-only change log, for Structured Streaming sinks.

Each micro-batch writes its rows to ``<table>/batch_id=<n>`` (overwriting that
folder, so a replayed batch after a restart writes the same files). Every
``SNAPSHOT_EVERY`` batches the rows still current are also written to
``<table>_snapshots/upto=<n>``; reading takes the newest snapshot and the
batches after it, so it does not grow with the stream's age. Older folders are
no longer read and may be removed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxdata.sources.files import filesystem

SNAPSHOT_EVERY = 50


def newest_folder(folder: str, kind: str, complete: bool = False) -> int:
    """The highest number of the folders ``<kind>=<n>``, or -1."""
    fs, base = filesystem(folder)
    found = [f for f in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
             if f.base_name.startswith(f"{kind}=")]
    if complete:
        done = fs.get_file_info([f"{f.path}/_SUCCESS" for f in found])
        found = [f for f, mark in zip(found, done, strict=True) if mark.type != pafs.FileType.NotFound]
    return max((int(f.base_name.split("=")[1]) for f in found), default=-1)


def next_batch(table: str) -> int:
    """The number after the newest batch, for writers that are not streams."""
    return newest_folder(table, "batch_id") + 1


def history(spark: SparkSession, table: str) -> DataFrame:
    """Every row that may be current, with its ``batch_id``."""
    upto = newest_folder(f"{table}_snapshots", "upto", complete=True)
    later = spark.read.parquet(table).where(F.col("batch_id") > upto)
    if upto < 0:
        return later
    return spark.read.parquet(posixpath.join(f"{table}_snapshots", f"upto={upto}")).unionByName(later)


def write_batch(rows: DataFrame, table: str, batch_id: int,
                newest: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write a batch; ``newest`` picks the current rows of a history, for the snapshots."""
    rows.write.mode("overwrite").parquet(posixpath.join(table, f"batch_id={batch_id}"))
    if newest and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        if newest_folder(f"{table}_snapshots", "upto", complete=True) < batch_id:
            newest(history(rows.sparkSession, table)).write.mode("overwrite").parquet(
                posixpath.join(f"{table}_snapshots", f"upto={batch_id}"))


def last_written(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Picks the rows of the newest batch per key."""
    def newest(log: DataFrame) -> DataFrame:
        return (log.withColumn("_newest", F.max("batch_id").over(Window.partitionBy(*keys)))
                .where(F.col("batch_id") == F.col("_newest")).drop("_newest"))
    return newest


def current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Rows of the newest batch per key."""
    return last_written(keys)(history(spark, table)).drop("batch_id")
