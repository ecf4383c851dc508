"""Tokenised documents in compact binary files.

Token ids are ranked by how often the corpus uses them, so that common ones
are small numbers, and written with as many bytes as their rank needs. The
lengths stand apart, in control bytes that describe four ids each; a reader
looks them up in a table and decodes a whole block at once with NumPy.

A folder holds ``ranks.bin`` (the ids, most frequent first, 4 bytes each),
the data files, and ``files``, a Parquet table that names those that count.
All numbers are little-endian. A data file is a row of blocks:

    documents, ids, data bytes                       3 x 8 bytes
    id of each document                              8 bytes each
    tokens of each document; the top bit marks a document without id
                                                     8 bytes each
    control bytes: 2 bits per id, its length less 1  1 byte per 4 ids
    data bytes                                       1 to 4 bytes per id
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxdata.llm.words import Slice, slices
from boxdata.session import materialize, ship_package
from boxdata.sources.files import filesystem

#: Bytes of text whose distinct words are encoded together, most words remembered, and bytes of token ids in a block.
TEXT_BYTES, KNOWN_WORDS, BLOCK_BYTES = 8 << 20, 1 << 20, 2 << 20

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_MARK = (_BYTES < 128) & ~_LETTER & ~_SPACE

# For each control byte: the lengths of its four ids, where each starts, and their sum.
_LENGTHS = (_BYTES[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, 1) - _LENGTHS
_TOTALS = _LENGTHS.sum(1)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_NO_ID = 1 << 63


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    more = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = more.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), padded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`encode_ranks` wrote."""
    groups = np.cumsum(_TOTALS[control]) - _TOTALS[control]
    at = (groups[:, None] + _STARTS[control]).ravel()[:count]
    padded = np.append(data, np.zeros(3, np.uint8))
    words = np.ndarray(len(data), "<u4", padded, strides=(1,))  # the four bytes from every place on
    return words[at] & _MASKS[_LENGTHS[control].ravel()[:count]]


def id_type(tokenizer: Tokenizer, end_id: int = 0) -> str:
    """NumPy type that holds every id of a vocabulary: 2 bytes if they do, else 4."""
    return "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


class TextEncoder:
    """Token ids of whole texts, equal to the tokenizer's own.

    ``by_word`` is for vocabularies that drop white space and case, so that
    each word is encoded by itself: then each distinct word is encoded once,
    and up to ``KNOWN_WORDS`` are remembered for the texts that follow.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self.tokenizer, self.by_word = Tokenizer.from_str(definition), by_word
        self.tokenizer.no_truncation()
        self.kind = id_type(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = self.tokenizer.encode("wordinlowercase", add_special_tokens=False).ids
        self.direct = [t.id for t in self.tokenizer.model.tokenize("wordinlowercase")] == probe
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, self.kind), np.zeros(1, np.int32)

    def _collect(self, found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter(chain.from_iterable(found), self.kind, sizes.sum()), sizes

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._collect([e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of consecutive texts, the ids of all and how many each text has. Null counts as empty."""
        for part in slices(texts, TEXT_BYTES):
            column = pc.fill_null(texts.slice(part.begin, part.rows), "")
            special = [pc.match_substring(column, s).to_numpy(zero_copy_only=False) for s in self.special]
            if not self.by_word or np.any(special):
                for at in range(0, part.rows, 64):
                    yield self._encode(column.slice(at, 64))
            else:
                yield self._by_word(column)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Remember new words and return their places.

        Those of a-z alone need no normalising and go to the model at once.
        """
        plain = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(zero_copy_only=False) & self.direct
        easy, rest = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
        places = np.empty(len(words), np.int64)
        places[plain] = len(self.words) + np.arange(len(easy))
        places[~plain] = len(self.words) + len(easy) + np.arange(len(rest))
        tokenize = self.tokenizer.model.tokenize
        made = self._collect([[t.id for t in tokenize(w)] for w in easy.to_pylist()]), self._encode(rest)
        self.words = pa.concat_arrays([self.words, easy, rest])
        self.ids = np.concatenate([self.ids, made[0][0], made[1][0]])
        sizes = np.concatenate([made[0][1], made[1][1]])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int32))
        return places

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = zip(*map(_words, slices(texts)), strict=True)
        used = pa.concat_arrays(words).dictionary_encode()
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        known = pc.index_in(used.dictionary, self.words)
        new = known.is_null().to_numpy(zero_copy_only=False)
        place = known.fill_null(0).to_numpy().astype(np.int64)
        place[new] = self._learn(used.dictionary.filter(pa.array(new)))
        place = place[used.indices.to_numpy()]
        begin = self.ends[place]
        each = self.ends[place + 1] - begin
        ends = np.append(np.int32(0), np.cumsum(each, dtype=np.int32))
        taken = np.repeat(begin - ends[:-1], each)
        taken += np.arange(ends[-1], dtype=np.int32)
        return self.ids[taken], np.diff(ends[np.append(0, np.cumsum(np.concatenate(counts)))])


def _words(part: Slice) -> tuple[pa.Array, np.ndarray]:
    """The words of a slice with A-Z in lower case, and how many each text has.

    They are parted at white space, and after an ASCII letter before an ASCII digit or mark.
    """
    data = _FOLDED[part.data]
    inside = ~_SPACE[data]
    cut = np.zeros(len(part.data) + 1, bool)
    cut[part.offsets] = True
    cut[1:-1] |= ~inside[:-1] | (_LETTER[data[:-1]] & _MARK[data[1:]])
    start = np.flatnonzero(cut[:-1] & inside)
    place = np.append(0, np.cumsum(inside))
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(np.append(place[start], place[-1])),
                                             pa.py_buffer(data[inside]))
    return words, np.diff(np.searchsorted(start, part.offsets))


@lru_cache(1)
def text_encoder(definition: str, by_word: bool) -> TextEncoder:
    """The encoder of this Python worker, so that its tasks share the known words."""
    return TextEncoder(definition, by_word)


class Tokens(NamedTuple):
    """Documents as ``doc_id, ids``: little-endian token ids of the NumPy type ``kind``."""
    table: DataFrame
    kind: str


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, by_word: bool = False) -> Tokens:
    """The token ids of every whole text, ``end_id`` after each.

    ``tokenizer`` is the path of the tokenizers library's JSON file, which
    the driver reads and sends to the tasks. Null texts are empty.
    """
    fs, path = filesystem(tokenizer)
    with fs.open_input_stream(path) as f:
        definition = f.read().decode()
    kind = id_type(Tokenizer.from_str(definition), end_id)
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(sent.value, by_word)
        for batch in batches:
            at = 0
            for ids, sizes in encode(batch.column("text")):
                ends = np.cumsum(sizes, dtype=np.int64)
                made = _as_binary(np.insert(ids.astype(kind), ends, end_id), np.append(0, ends + np.arange(1, len(ends) + 1)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(sizes)), made], ["doc_id", "ids"])
                at += len(sizes)

    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")
    return Tokens(table, kind)


def _as_binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ids as one binary value for each stretch between two ``ends``."""
    buffers = [None, pa.py_buffer((ends * ids.itemsize).astype(np.int64)), pa.py_buffer(ids)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())


def _by_frequency(tokens: DataFrame, kind: str) -> np.ndarray:
    """The token ids in use, most frequent first, ties by id. At most as many as the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                more = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                more[:len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return found.orderBy(F.desc("n"), "id").toArrow()["id"].to_numpy().astype("<u4")


def write(tokens: Tokens, path: str) -> None:
    """Write tokenised documents to the new folder ``path``, in ascending order of id.

    Documents without an id come first, and repeated ids in the order of
    their tokens. A task that runs twice leaves a second file, which the
    table of files does not name.
    """
    kind, table = tokens.kind, materialize(tokens.table)
    spark = table.sparkSession
    by_rank = _by_frequency(table, kind)
    fs, folder = filesystem(path)
    if fs.get_file_info(folder).type.value:
        raise FileExistsError(f"{path} exists")
    fs.create_dir(folder, recursive=True)
    with fs.open_output_stream(posixpath.join(folder, "ranks.bin")) as out:
        out.write(by_rank.tobytes())
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(ranks)

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, documents, total, out, first = f"{uuid.uuid4().hex}.ids", 0, 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                first = batch.column("part")[0].as_py()
                to, at = filesystem(path)
                out = to.open_output_stream(posixpath.join(at, name))
            for ids, lists in _blocks(batch):
                sizes = np.array([len(i) for i in lists], np.int64) // np.dtype(kind).itemsize
                control, data = encode_ranks(ranks.value[np.frombuffer(b"".join(lists), kind)])
                marked = sizes.astype(np.uint64) | np.where(ids.is_null().to_numpy(zero_copy_only=False),
                                                            np.uint64(_NO_ID), np.uint64(0))
                out.write(np.array([len(ids), sizes.sum(), len(data)], "<i8").tobytes())
                out.write(ids.fill_null(0).to_numpy().astype("<i8").tobytes() + marked.astype("<u8").tobytes())
                out.write(control)
                out.write(data)
                documents, total = documents + len(ids), total + int(sizes.sum())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": first, "name": name, "documents": documents, "ids": total}])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = table.withColumn("tie", F.xxhash64("ids"))
    placed = keyed.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie", "ids")
    files = placed.select("doc_id", "ids", F.spark_partition_id().alias("part")).mapInArrow(
        write_file, "part long, name string, documents long, ids long")
    files.write.parquet(f"{path}/files")


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Runs of whole documents of about ``BLOCK_BYTES`` of token ids."""
    ends = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield batch.column("doc_id").slice(at, to - at), batch.column("ids").slice(at, to - at).to_pylist()
        at = to


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a folder that :func:`write` made.

    ``ids`` are the token ids as 32-bit little-endian numbers, and ``start``
    is how many come before them in all files.
    """
    ship_package(spark)
    fs, folder = filesystem(path)
    with fs.open_input_stream(posixpath.join(folder, "ranks.bin")) as f:
        by_rank = spark.sparkContext.broadcast(np.frombuffer(f.read(), "<u4"))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("name", "start")), strict=True):
                source, at = filesystem(path)
                with source.open_input_stream(posixpath.join(at, name)) as f:
                    while head := f.read(24):
                        documents, count, size = np.frombuffer(head, "<i8").tolist()
                        doc_ids = np.frombuffer(f.read(8 * documents), "<i8")
                        marked = np.frombuffer(f.read(8 * documents), "<u8")
                        control = np.frombuffer(f.read(-(-count // 4)), np.uint8)
                        ids = by_rank.value[decode_ranks(control, np.frombuffer(f.read(size), np.uint8), count)]
                        ends = np.append(0, np.cumsum((marked & np.uint64(_NO_ID - 1)).astype(np.int64)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=marked >= _NO_ID), pa.array(start + ends[:-1]), _as_binary(ids, ends)],
                            ["doc_id", "start", "ids"])
                        start += count

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = (spark.read.schema("part long, name string, documents long, ids long").parquet(f"{path}/files")
             .withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "name").select("name", "start").mapInArrow(
        read_files, "doc_id long, start long, ids binary")
