"""Embedding vectors as whole numbers, and matrix blocks of them that tasks can sum over."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from boxdata.session import materialize, ship_package

BLOCK_ROWS = 4096


def whole_numbers(rows: DataFrame, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """``rows`` with ``x array<bigint>``: ``floor(scale * c) + shift`` of every entry ``c`` of ``vector``.

    Rows are left out whose vector is null or empty or holds a null, NaN,
    infinite entry, or one so large that a double does not hold it to the unit. Where vectors differ
    in length, only those of the most frequent length stay (the shorter of
    two as frequent). A column named ``x`` is replaced.
    """
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < 2.0**53, F.lit(False)))
    usable = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & fits)
    usual = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (usable.where(F.size(vector) == F.lit(usual.n if usual else 0))
            .withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls and with lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Blocks:
    """The column ``x`` of a table as packed matrix blocks, written once to the checkpoint folder."""

    def __init__(self, rows: DataFrame) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    x = as_matrix(batch.column("x").slice(at, BLOCK_ROWS)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]], pa.int32()), pa.array([x.tobytes()])],
                                                     ["width", "block"])

        ship_package(rows.sparkSession)
        self.table = materialize(rows.select("x").mapInArrow(pack, "width int, block binary"))

    def total(self, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
        """Sum of ``make(matrix)`` over all blocks; None without any.

        Each task sends one partial sum, and tasks merge those of many, so
        what the driver adds up grows with the root of their number.
        """
        def both(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
            return b if a is None else a if b is None else a + b

        def add(so_far: np.ndarray | None, row: Row) -> np.ndarray:
            return both(so_far, make(np.frombuffer(row.block, np.int64).reshape(-1, row.width)))

        return self.table.rdd.treeAggregate(None, add, both)
