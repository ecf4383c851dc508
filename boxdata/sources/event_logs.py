"""Evaluation event logs as a Spark data source (format ``boxdata.eventlogs``).

Layout: ``<root>/<run>/events.out.tfevents.*``; every file is a record file
of serialized events. One input partition per file, so many runs are read in
parallel; a missing root gives no rows and no error.
"""

from __future__ import annotations

import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from boxdata.functions import protobuf as pb
from boxdata.session import ship_package
from boxdata.sources.files import filesystem, list_files
from boxdata.sources.records import frame, unframe
from boxdata.tables import SUMMARY

FORMAT = "boxdata.eventlogs"
FILE_PATTERN = "events.out.tfevents.*"
EVENT_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("wall_time", T.DoubleType()),
    T.StructField("step", T.LongType()), T.StructField("summary", SUMMARY)])


class _File(InputPartition):
    def __init__(self, path):
        super().__init__(path)
        self.path = path


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.root = options["path"].rstrip("/")

    def partitions(self):
        files = list_files(self.root, FILE_PATTERN, recursive=True)
        return [_File(p) for p in files] or []

    def read(self, partition):
        if partition is None:
            return
        run = posixpath.basename(posixpath.dirname(partition.path))
        name = posixpath.basename(partition.path)
        fs, path = filesystem(partition.path)
        with fs.open_input_stream(path) as log:
            for seq, payload in enumerate(unframe(log, name)):
                wall, step, values = pb.parse_event(payload)
                summary = None if values is None else {"value": [
                    {"tag": t, "simple_value": v} for t, v in values]}
                yield (run, name, seq, wall, step, summary)


class EventLogs(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return EVENT_SCHEMA

    def reader(self, schema):
        return _Reader(self.options)


def read_event_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per event of every log file under ``root``'s run folders."""
    ship_package(spark)
    spark.dataSource.register(EventLogs)
    return spark.read.format(FORMAT).load(root)


def write_event_logs(events: DataFrame, root: str) -> DataFrame:
    """Write events as log files ``<root>/<run>/<file>`` in ``seq`` order; one task per file.

    Returns (run, file, n_events).
    """
    def write_file(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        run, name = pdf["run"].iloc[0], pdf["file"].iloc[0]
        fs, base = filesystem(posixpath.join(root, run))
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(posixpath.join(base, name)) as out:
            for wall, step, summary in zip(pdf["wall_time"], pdf["step"], pdf["summary"]):
                out.write(frame(pb.event(float(wall), int(step), _summary_values(summary))))
        return pd.DataFrame({"run": [run], "file": [name], "n_events": [len(pdf)]})
    ship_package(events.sparkSession)
    return (events.groupBy("run", "file")
            .applyInPandas(write_file, "run string, file string, n_events long"))


def _summary_values(summary):
    """(tag, simple_value or None) pairs of a summary struct, or None for no summary."""
    if summary is None:
        return None
    values = summary["value"]
    out = []
    for v in (values if values is not None else []):
        if v is None:
            out.append((None, None))
        else:
            out.append((v["tag"], None if v["simple_value"] is None else float(v["simple_value"])))
    return out
