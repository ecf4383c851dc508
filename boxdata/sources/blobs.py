"""Image blobs laid out for joins by path.

Record jobs join image rows to their bytes by path as their last step. With
the blob table stored bucketed (and sorted) by path, that join reads the
blobs in place: only the narrow image rows are shuffled to the blob buckets,
and image bytes never cross a shuffle. Without it, the needed blobs are
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxdata import tables


def bucket_blobs(blobs: DataFrame, table_name: str, n_buckets: int) -> None:
    """Write the blob table once as a catalog table bucketed and sorted by path."""
    (blobs.write.mode("overwrite").bucketBy(n_buckets, "path").sortBy("path")
     .saveAsTable(table_name))


def load_blobs(spark: SparkSession, tables_dir: str, bucketed_table: str | None = None) -> DataFrame:
    """The blob table: the bucketed catalog table when named, else the Parquet file."""
    if bucketed_table:
        return spark.table(bucketed_table)
    return tables.load(spark, tables_dir, "image_blobs")
