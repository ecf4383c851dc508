"""File-system access shared by the Python data sources (local paths or any pyarrow URI)."""

from __future__ import annotations

import fnmatch
import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def list_files(root: str, pattern: str, recursive: bool = False) -> list[str]:
    """Files under ``root`` whose name matches ``pattern``; an absent root gives none."""
    fs, base = filesystem(root)
    info = fs.get_file_info(base)
    if info.type == pafs.FileType.NotFound:
        return []
    sel = pafs.FileSelector(base, recursive=recursive, allow_not_found=True)
    found = [f.path for f in fs.get_file_info(sel)
             if f.type == pafs.FileType.File and fnmatch.fnmatch(f.base_name, pattern)]
    prefix = root[: len(root) - len(base)] if root.endswith(base) else ""
    return sorted(prefix + p for p in found)


def files_below(spark: SparkSession, root: str, pattern: str, target_of: Callable[[str], str]) -> DataFrame:
    """``source, target``: files in the folders of ``root`` whose name matches ``pattern``, each folder listed by a task.

    ``source`` is the path below ``root``, and ``target`` what ``target_of`` makes of it.
    """
    fs, base = filesystem(root)
    folders = [(f.base_name,) for f in fs.get_file_info(pafs.FileSelector(base)) if f.type == pafs.FileType.Directory]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                below = filesystem(root)[1]
                found = [posixpath.relpath(filesystem(f)[1], below)
                         for f in list_files(posixpath.join(root, folder), pattern, recursive=True)]
                yield pa.RecordBatch.from_pydict({"source": pa.array(found, pa.string()),
                                                  "target": pa.array(map(target_of, found), pa.string())})

    return (spark.createDataFrame(folders, "folder string").repartition(spark.sparkContext.defaultParallelism, "folder")
            .mapInArrow(look, "source string, target string"))


def move_files(moves: DataFrame, source: str, target: str) -> None:
    """Move files from the folder ``source`` to ``target`` in Spark tasks.

    ``moves`` has their paths below both folders, as ``source`` and ``target``.
    A move that an earlier attempt of the task has made is passed over.
    """
    def move(rows) -> None:
        fs, old = filesystem(source)
        new = filesystem(target)[1]
        for row in rows:
            at, to = posixpath.join(old, row["source"]), posixpath.join(new, row["target"])
            if fs.get_file_info(at).type != pafs.FileType.NotFound:
                fs.create_dir(posixpath.dirname(to), recursive=True)
                fs.move(at, to)
    spread = moves.sparkSession.sparkContext.defaultParallelism
    moves.repartition(spread, "source").foreachPartition(move)
