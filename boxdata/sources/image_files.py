"""Image files opened by the tasks that need them, at the paths that rows name."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.functions.common import basename
from boxdata.operators.images import with_headers
from boxdata.session import ship_package
from boxdata.sources.files import filesystem

#: Files are handed on when they reach this many bytes together.
BATCH_BYTES = 32 << 20


def location(path: str, scheme: str) -> str | None:
    """Where a named file lies below the root: its path without the scheme, nothing decoded.

    None for a path that would lead out of the root.
    """
    below = path.removeprefix(scheme).lstrip("/")
    return None if not below or ".." in below.split("/") else below


def open_files(paths: DataFrame, root: str, scheme: str = "objstore://") -> DataFrame:
    """``path, content`` of every row of ``paths``, read from below the folder ``root``; null content if there is no file.

    A task holds ``BATCH_BYTES`` of small files or one large file at a time.
    """
    ship_package(paths.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        names, contents, size = [], [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                below = location(path, scheme)
                info = fs.get_file_info(posixpath.join(base, below)) if below else None
                found = info is not None and info.type == pafs.FileType.File
                if names and size + (info.size if found else 0) > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], ["path", "content"])
                    names, contents, size = [], [], 0
                names.append(path)
                if found:
                    with fs.open_input_file(info.path) as f:
                        contents.append(f.read())
                    size += info.size
                else:
                    contents.append(None)
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], ["path", "content"])

    return paths.select("path").mapInArrow(read, "path string, content binary")


def fetch(paths: DataFrame, root: str, out: str, scheme: str = "objstore://") -> tuple[DataFrame, DataFrame]:
    """Open every distinct named file once and keep it, with its header, in the new table ``out``.

    Returns the readable images (``path, filename, format, height, width,
    length, content``) and the quarantine (``path, reason``: missing, empty or
    unreadable), both read from that table. Null paths name nothing.
    """
    found = open_files(paths.where("path is not null").select("path").distinct(), root, scheme)
    with_headers(found).select(
        "path", basename(F.col("path")).alias("filename"), "format", F.col("height").cast("long").alias("height"),
        F.col("width").cast("long").alias("width"), F.length("content").cast("long").alias("length"), "content",
        "problem").write.parquet(out)
    table = paths.sparkSession.read.parquet(out)
    return table.where("problem is null").drop("problem"), table.where("problem is not null").select(
        "path", F.col("problem").alias("reason"))
