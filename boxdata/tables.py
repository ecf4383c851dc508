"""Explicit schemas of the input tables and a loader for a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
ANNOTATION = T.StructType([T.StructField("boundingPoly", T.ArrayType(POINT))])
TAG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("annotations", T.ArrayType(ANNOTATION)),
])
FILE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.ArrayType(TAG)),
])
PAGE_DATA = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("files", T.ArrayType(FILE)),
])

SUMMARY = T.StructType([T.StructField("value", T.ArrayType(T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("simple_value", T.FloatType()),
])))])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "annotation_pages": _schema(
        ("request_id", T.LongType()), ("namespace", T.StringType()),
        ("version_id", T.LongType()), ("page_offset", T.LongType()),
        ("page_limit", T.IntegerType()), ("fetched_at", T.TimestampType()),
        ("data", PAGE_DATA)),
    "version_tags": _schema(
        ("tag_id", T.LongType()), ("namespace", T.StringType()), ("version_id", T.LongType()),
        ("label_map_id", T.IntegerType()), ("name", T.StringType()),
        ("updated_at", T.TimestampType())),
    "label_map": _schema(("id", T.IntegerType()), ("name", T.StringType())),
    "labelled_boxes": _schema(
        ("path", T.StringType()), ("type", T.StringType()), ("label", T.StringType()),
        ("xmin", T.DoubleType()), ("ymin", T.DoubleType()),
        ("xmax", T.DoubleType()), ("ymax", T.DoubleType())),
    "image_blobs": _schema(
        ("path", T.StringType()), ("modification_time", T.TimestampType()),
        ("length", T.LongType()), ("content", T.BinaryType())),
    "detections": _schema(
        ("version_id", T.LongType()), ("run", T.StringType()), ("path", T.StringType()),
        ("det_id", T.IntegerType()), ("label_id", T.IntegerType()), ("score", T.DoubleType()),
        ("xmin", T.DoubleType()), ("ymin", T.DoubleType()),
        ("xmax", T.DoubleType()), ("ymax", T.DoubleType())),
    "training_requests": _schema(
        ("train_request_id", T.LongType()), ("namespace", T.StringType()),
        ("version_id", T.LongType()), ("run", T.StringType()), ("prev_run", T.StringType()),
        ("num_steps", T.LongType()), ("optimization", T.StringType()),
        ("requested_at", T.TimestampType())),
    "checkpoints": _schema(("run", T.StringType()), ("ckpt_path", T.StringType())),
    "metric_events": _schema(
        ("run", T.StringType()), ("file", T.StringType()), ("seq", T.LongType()),
        ("wall_time", T.DoubleType()), ("step", T.LongType()), ("summary", SUMMARY)),
    "status_updates": _schema(
        ("update_id", T.LongType()), ("namespace", T.StringType()), ("version_id", T.LongType()),
        ("ts", T.TimestampNTZType()), ("seq", T.LongType()), ("step", T.StringType()),
        ("new_step", T.StringType()), ("args", T.ArrayType(T.StringType())),
        ("received_at", T.TimestampType())),
    "deployments": _schema(
        ("deployment_id", T.LongType()), ("namespace", T.StringType()),
        ("version_id", T.LongType()), ("tf_url", T.StringType()),
        ("tflite_url", T.StringType()), ("requested_at", T.TimestampType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its explicit schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
