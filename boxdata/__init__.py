"""boxdata: Spark jobs for the data work around object detection.

The package turns annotated images and warehouse box tables into reproducible
dataset splits, label maps and sharded training-record files; evaluates model
detections with non-maximum suppression, mean average precision and recall
over score thresholds; and tracks training runs and model-version status, in
batch or as Structured Streaming queries.

Layout:

* ``functions``  - column expressions and small per-value helpers (geometry,
  packing, protobuf and CRC32C codecs, image headers).
* ``sources``    - Spark data sources and sinks (TFRecord shards, event logs,
  manifests, stored page documents).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - whole jobs over a folder of tables; one function per job,
  each taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming versions of the stateful jobs.
"""

__all__ = ["session", "tables"]
