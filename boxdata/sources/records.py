"""Training-record shards as a Spark data source (format ``boxdata.records``).

A record is a little-endian uint64 length, the masked CRC32C of those eight
bytes, the payload, and the masked CRC32C of the payload. Payloads here are
serialized ``Example`` messages with the twelve image features.

Writing: every task writes its rows, sorted by split, into one file after
another in a staging folder of this write, and starts a new file at a given
size. Once all tasks have succeeded, the files of the successful attempts get
their numbers, and Spark tasks move them to
``<split>-NNNNN-of-NNNNN.tfrecords``; the listing of the shards comes last. A
retried task thus never leaves a second copy. Reading: one input partition
per shard, record by record; a checksum mismatch or a truncated record fails
the read and names the file.
"""

from __future__ import annotations

import io
import json
import posixpath
import struct
import uuid
from dataclasses import dataclass

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from boxdata.functions import crc32c as crc
from boxdata.functions import protobuf as pb
from boxdata.session import ship_package
from boxdata.sources.files import filesystem, list_files, move_files

FORMAT = "boxdata.records"
SHARD_PATTERN = "*.tfrecords"
MANIFEST = "shard-listing.json"  # split, file, n_records, n_objects per shard
MOVES = "moves.json"
OUTCOMES = "_outcomes"
SHARD_BYTES = 256 << 20
ROWS_AT_ONCE = 64

# Column name, feature key and kind of the twelve example features, in order.
EXAMPLE_FEATURES = [
    ("height", "image/height", "int64"),
    ("width", "image/width", "int64"),
    ("filename", "image/filename", "text"),
    ("source_id", "image/source_id", "text"),
    ("encoded", "image/encoded", "bytes"),
    ("format", "image/format", "text"),
    ("xmin", "image/object/bbox/xmin", "floats"),
    ("xmax", "image/object/bbox/xmax", "floats"),
    ("ymin", "image/object/bbox/ymin", "floats"),
    ("ymax", "image/object/bbox/ymax", "floats"),
    ("text", "image/object/class/text", "texts"),
    ("label", "image/object/class/label", "int64s"),
]
_SPARK_TYPES = {"int64": T.LongType(), "text": T.StringType(), "bytes": T.BinaryType(),
                "floats": T.ArrayType(T.FloatType()), "texts": T.ArrayType(T.StringType()),
                "int64s": T.ArrayType(T.LongType())}
EXAMPLE_SCHEMA = T.StructType([T.StructField(c, _SPARK_TYPES[k]) for c, _, k in EXAMPLE_FEATURES])
_OBJECT_COLUMNS = [c for c, _, k in EXAMPLE_FEATURES if k in ("floats", "texts", "int64s")]
READ_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
                            *EXAMPLE_SCHEMA.fields])


def frame(payload: bytes) -> bytes:
    """One framed record."""
    head = struct.pack("<Q", len(payload))
    return (head + struct.pack("<I", crc.masked(crc.crc32c(head))) + payload
            + struct.pack("<I", crc.masked(crc.crc32c(payload))))


def unframe(source, name: str, first_only: bool = False):
    """Yield the payloads of a record file (bytes or an open file), checking both checksums.

    With ``first_only``, the payloads after the first are skipped unread and given as None.
    """
    stream = io.BytesIO(source) if isinstance(source, bytes) else source
    i = 0
    while head := stream.read(12):
        if len(head) < 12:
            raise ValueError(f"{name}: truncated record header at byte {i}")
        length, checksum = struct.unpack("<QI", head)
        if checksum != crc.masked(crc.crc32c(head[:8])):
            raise ValueError(f"{name}: length checksum mismatch at byte {i}")
        skipped = first_only and i > 0
        if skipped:
            stream.seek(i + 12 + length)
        payload = None if skipped else stream.read(length)
        tail = stream.read(4)
        if len(tail) < 4:
            raise ValueError(f"{name}: truncated record at byte {i}")
        if not skipped and tail != struct.pack("<I", crc.masked(crc.crc32c(payload))):
            raise ValueError(f"{name}: payload checksum mismatch at byte {i}")
        yield payload
        i += length + 16


def encode_example(row) -> bytes:
    """Serialize the twelve example columns of a row."""
    feats = {}
    for col, key, kind in EXAMPLE_FEATURES:
        v = row[col]
        if kind == "int64":
            feats[key] = pb.feature_ints([v])
        elif kind == "text":
            feats[key] = pb.feature_bytes([(v or "").encode("utf-8")])
        elif kind == "bytes":
            feats[key] = pb.feature_bytes([bytes(v or b"")])
        elif kind == "floats":
            feats[key] = pb.feature_floats(list(v or []))
        elif kind == "texts":
            feats[key] = pb.feature_bytes([(s or "").encode("utf-8") for s in (v or [])])
        else:
            feats[key] = pb.feature_ints(list(v or []))
    return pb.example(feats)


def decode_example(payload: bytes) -> tuple:
    """The twelve example columns of a serialized example."""
    parsed = pb.parse_example(payload)
    out = []
    for _col, key, kind in EXAMPLE_FEATURES:
        _k, vals = parsed.get(key, ("empty", []))
        if kind == "int64":
            out.append(vals[0] if vals else None)
        elif kind == "text":
            out.append(vals[0].decode("utf-8") if vals else None)
        elif kind == "bytes":
            out.append(bytes(vals[0]) if vals else None)
        elif kind == "texts":
            out.append([v.decode("utf-8") for v in vals])
        else:
            out.append(list(vals))
    return tuple(out)


@dataclass
class _Parts(WriterCommitMessage):
    shards: list  # (split, file in the staging folder, records, objects)
    outcomes: str | None


class _Writer(DataSourceArrowWriter):
    """Writes sorted rows to the staging folder ``path``, with a Parquet file of outcomes per task."""

    def __init__(self, options):
        self.path = options["path"]
        self.split_col = options["splitColumn"]
        self.shard_bytes = int(options["shardBytes"])

    def write(self, iterator):
        fs, folder = filesystem(self.path)
        fs.create_dir(folder, recursive=True)
        shards, stream, outcomes = [], None, None
        name = f"{uuid.uuid4().hex}.parquet"
        try:
            for batch in iterator:
                narrow = batch.select([c for c in batch.schema.names if c not in ("encoded", *_OBJECT_COLUMNS)])
                narrow = narrow.append_column("n_objects", pc.list_value_length(batch["label"]))
                if outcomes is None:
                    outcomes = pq.ParquetWriter(posixpath.join(folder, name), narrow.schema, filesystem=fs)
                outcomes.write_batch(narrow)
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                        if row["reason"] is not None:
                            continue
                        if stream is None or shards[-1][0] != row[self.split_col] or stream.tell() >= self.shard_bytes:
                            if stream:
                                stream.close()
                            shards.append([row[self.split_col], uuid.uuid4().hex, 0, 0])
                            stream = fs.open_output_stream(posixpath.join(folder, shards[-1][1]))
                        stream.write(frame(encode_example(row)))
                        shards[-1][2] += 1
                        shards[-1][3] += len(row["label"])
        finally:
            for opened in (stream, outcomes):
                if opened:
                    opened.close()
        return _Parts(shards, name if outcomes else None)

    def commit(self, messages):
        """Number the shards of each split, and list them and the moves that name them so."""
        done = [m for m in messages if m is not None]
        by_split: dict[str, list] = {}
        for split, *rest in (shard for m in done for shard in m.shards):
            by_split.setdefault(split, []).append(rest)
        moves = [{"source": m.outcomes, "target": f"{OUTCOMES}/{m.outcomes}"} for m in done if m.outcomes]
        listing = []
        for split, parts in sorted(by_split.items()):
            for i, (name, n, k) in enumerate(parts):
                shard = f"{split}-{i:05d}-of-{len(parts):05d}.tfrecords"
                moves.append({"source": name, "target": shard})
                listing.append({"split": split, "file": shard, "n_records": n, "n_objects": k})
        fs, folder = filesystem(self.path)
        fs.create_dir(folder, recursive=True)
        for name, lines in ((MOVES, moves), (MANIFEST, listing)):
            with fs.open_output_stream(posixpath.join(folder, name)) as out:
                out.write("\n".join(map(json.dumps, lines)).encode())

    def abort(self, messages):
        fs, folder = filesystem(self.path)
        fs.create_dir(folder, recursive=True)
        fs.delete_dir(folder)


_SKIPPED = (None,) * len(EXAMPLE_FEATURES)


class _File(InputPartition):
    def __init__(self, path):
        super().__init__(path)
        self.path = path


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.pattern = options.get("pattern", SHARD_PATTERN)
        self.records = options.get("records", "all")

    def partitions(self):
        return [_File(p) for p in list_files(self.path, self.pattern)]

    def read(self, partition):
        if partition is None:
            return
        name = posixpath.basename(partition.path)
        fs, path = filesystem(partition.path)
        with fs.open_input_file(path) as shard:
            for pos, payload in enumerate(unframe(shard, name, self.records != "all")):
                yield (name, pos) + (decode_example(payload) if payload is not None else _SKIPPED)
                if self.records == "first":
                    return


class RecordShards(DataSource):
    """Shards read with ``spark.read.format('boxdata.records').load(dir)``; :func:`write_shards` writes them."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return READ_SCHEMA

    def reader(self, schema):
        return _Reader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(RecordShards)


def write_shards(examples: DataFrame, path: str, split_col: str = "split",
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write example rows as shards under ``path``, straight from the partitions they are in.

    Rows have the twelve feature columns, ``split_col`` (the start of the
    shard's name, which may hold folders) and ``reason``: null, or why the row
    is left out. A shard ends once it holds ``shard_bytes``. Returns one narrow
    row per given row: all columns but the bytes and objects, and ``n_objects``.
    A folder that holds shards already is refused.
    """
    spark = examples.sparkSession
    register(spark)
    if list_files(path, SHARD_PATTERN, recursive=True):
        raise FileExistsError(f"{path} already holds record shards")
    staging = posixpath.join(path, f"_temporary-{uuid.uuid4().hex}")
    (examples.sortWithinPartitions(split_col).write.format(FORMAT).mode("append")
     .option("splitColumn", split_col).option("shardBytes", shard_bytes).save(staging))
    fs, folder = filesystem(staging)
    root = posixpath.dirname(folder)
    fs.create_dir(posixpath.join(root, OUTCOMES), recursive=True)
    move_files(spark.read.schema("source string, target string").json(posixpath.join(staging, MOVES)),
               staging, path)
    fs.move(posixpath.join(folder, MANIFEST), posixpath.join(root, MANIFEST))
    fs.delete_dir(folder)
    narrow = [f for f in examples.schema if f.name not in ("encoded", *_OBJECT_COLUMNS)]
    return spark.read.schema(T.StructType([*narrow, T.StructField("n_objects", T.IntegerType())])).parquet(
        posixpath.join(path, OUTCOMES))


def read_shards(spark: SparkSession, path: str, pattern: str = SHARD_PATTERN, records: str = "all") -> DataFrame:
    """One row per record of the shards under ``path``: file, pos and the twelve features.

    ``records`` is ``all``; ``outline``, which reads only the first record of
    each shard and gives the others without features; or ``first``, which
    gives only the first.
    """
    register(spark)
    return spark.read.format(FORMAT).option("pattern", pattern).option("records", records).load(path)


def read_manifest(spark: SparkSession, path: str):
    """The commit's listing of the shards under ``path``."""
    return spark.read.schema(
        "split string, file string, n_records long, n_objects long").json(posixpath.join(path, MANIFEST))
