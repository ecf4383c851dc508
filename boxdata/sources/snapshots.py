"""Small keyed tables that are replaced as a whole, in one atomic step.

Every change writes all rows to a new folder ``<table>/generation=<n>``. It
counts from the moment its ``_SUCCESS`` marker exists, which is the last
thing Spark writes: readers see the old rows or the new ones, never a mix,
and a failed write changes nothing. Rows that equal the current ones are not
written again. Older generations stay readable and may be removed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxdata.session import materialize
from boxdata.streaming.changelog import newest_folder


def _path(table: str, generation: int) -> str:
    return posixpath.join(table, f"generation={generation}")


def current(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest complete generation."""
    newest = newest_folder(table, "generation", complete=True)
    if newest < 0:
        raise FileNotFoundError(f"{table} has no complete generation")
    return spark.read.parquet(_path(table, newest))


def same_rows(a: DataFrame, b: DataFrame, keys: list[str]) -> bool:
    """Whether two tables with unique keys hold the same columns and rows, in any order."""
    if [(f.name, f.dataType) for f in a.schema] != [(f.name, f.dataType) for f in b.schema]:
        return False
    left, right = (t.select(F.struct(*keys).alias(f"{s}_key"), F.struct("*").alias(s)) for t, s in ((a, "a"), (b, "b")))
    both = left.join(right, F.col("a_key").eqNullSafe(F.col("b_key")), "full")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).isEmpty()


def replace(rows: DataFrame, table: str, keys: list[str]) -> bool:
    """Make ``rows`` the content of ``table``; returns whether that changed anything.

    ``keys`` must be unique in ``rows``. Of two writers at once, one fails.
    """
    rows = materialize(rows)
    twice = rows.groupBy(*keys).count().where("count > 1").first()
    if twice:
        raise ValueError(f"several rows for {twice.asDict()}")
    newest = newest_folder(table, "generation", complete=True)
    if newest >= 0 and same_rows(rows, current(rows.sparkSession, table), keys):
        return False
    rows.write.parquet(_path(table, newest_folder(table, "generation") + 1))
    return True
