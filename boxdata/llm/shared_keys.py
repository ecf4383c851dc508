"""Which hashed keys (word windows or shingles) occur in more than one block of documents.

Documents are dealt into blocks of a few megabytes. Each block makes a sparse
count-min sketch of its keys: the cells that they hit, sorted, in a row of
``ranges * 2**32`` cells. Sketches are merged range by range, and every block
learns which of its cells other blocks hit too. Cells can only overestimate:
a key that is shared is always found, and few others are.

A block names each cell once however often it occurs there, so no key, however
common, brings more entries to a task than there are blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.session import ship_package

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 12 << 20


class Blocks(NamedTuple):
    """Rows with a ``block`` number, and the bits that number the key ranges."""
    rows: DataFrame  # block, doc_id, text
    bits: int


def in_blocks(docs: DataFrame) -> Blocks:
    """Deal documents (``doc_id``, ``text``) into blocks by hash; null text becomes empty."""
    ship_package(docs.sparkSession)
    at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    n = max(2 * at_least, size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")
    rows = docs.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return Blocks(rows, max(at_least, size // RANGE_BYTES, 2).bit_length())


def pack(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane: the high bytes of sorted numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def by_range(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Range numbers present in sorted ``keys`` and where each begins (and the last ends)."""
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int32)
    first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return ranges[first], np.append(first, len(keys))


def shared(blocks: Blocks, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``block, range, cells, n``: cells of a block that other blocks hit too, and how many blocks do.

    ``keys_of`` makes the 64-bit keys of a block's rows. Read the result with
    :func:`known_cells`.
    """
    bits = blocks.bits

    def sketch(table: pa.Table) -> pa.Table:
        keys = np.unique(keys_of(table))
        ranges, first = by_range(keys, bits)
        cells = (keys >> np.uint64(32 - bits)).astype(np.uint32)
        return pa.table({"range": pa.array(ranges, pa.int32()),
                         "block": pa.array(np.full(len(ranges), table["block"][0].as_py()), pa.int32()),
                         "cells": pa.array([pack(np.unique(cells[a:b])) for a, b in zip(first, first[1:], strict=False)],
                                           pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack(x, np.uint32) for x in table["cells"].to_pylist()]
        cells, counts = np.unique(np.concatenate(parts), return_counts=True)
        cells, counts = cells[counts > 1], np.minimum(counts[counts > 1], 65535).astype(np.uint16)
        out = []
        for part, block in zip(parts, table["block"].to_pylist(), strict=True):
            if len(cells):
                at = np.minimum(np.searchsorted(cells, part), len(cells) - 1)
                at = at[cells[at] == part]
                if len(at):
                    out.append((block, table["range"][0].as_py(), pack(cells[at]), pack(counts[at])))
        return pa.Table.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema)

    schema = pa.schema([("block", pa.int32()), ("range", pa.int32()), ("cells", pa.binary()), ("n", pa.binary())])
    sketches = blocks.rows.groupBy("block").applyInArrow(sketch, "range int, block int, cells binary")
    return sketches.groupBy("range").applyInArrow(merge, "block int, range int, cells binary, n binary")


class Known(NamedTuple):
    """Shared cells of a block in order, and the number of blocks that hit each."""
    cells: np.ndarray
    blocks: np.ndarray
    shift: int

    def count(self, keys: np.ndarray) -> np.ndarray:
        """For each key the number of blocks that hit its cell; 0 if no other block does."""
        if not len(self.cells):
            return np.zeros(len(keys), np.uint16)
        cell = keys >> np.uint64(self.shift)
        at = np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)
        return np.where(self.cells[at] == cell, self.blocks[at], np.uint16(0))


def known_cells(table: pa.Table, bits: int) -> Known:
    """Join a block's rows of :func:`shared` into one lookup."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("range", "cells", "n")), strict=True))
    cells = [unpack(c, np.uint32).astype(np.uint64) | np.uint64(r << 32) for r, c, _ in rows]
    counts = [unpack(n, np.uint16) for *_, n in rows]
    return Known(np.concatenate([np.zeros(0, np.uint64), *cells]), np.concatenate([np.zeros(0, np.uint16), *counts]),
                 32 - bits)
