"""Ranks and running counts along an order without one task per group.

Average precision needs, for every detection of a (run, class), its position
in the order ``score desc, path, det_id`` and the running number of true
positives; page numbers need a rank by url. A plain window would sort a
whole group in one task, and one group can hold a large share of all rows.
Instead Spark's sampled range partitioner cuts the full order into balanced,
contiguous ranges; the range number is fixed by writing the rows once to
the checkpoint folder. Range totals are aggregated, prefix-summed over the
small per-range table, joined back, and each row is ranked inside its range.
The join and the in-range window share one shuffle on ``(group, range)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Key = tuple  # values of the group columns


def _cuts(batch: pa.RecordBatch, group_cols: list[str]) -> list[int]:
    """Where runs of rows with equal group columns begin, and the number of rows."""
    n = batch.num_rows
    new = np.zeros(max(n - 1, 0), dtype=bool)
    for name in group_cols:
        col = batch.column(name)
        a, b = col.slice(1), col.slice(0, max(n - 1, 0))
        differs = pc.fill_null(pc.not_equal(a, b), True).to_numpy(zero_copy_only=False)
        both_null = pc.and_(pc.is_null(a), pc.is_null(b)).to_numpy(zero_copy_only=False)
        new |= differs & ~both_null
    return [0, *(np.flatnonzero(new) + 1).tolist(), n]


def _key(batch: pa.RecordBatch, group_cols: list[str], row: int) -> Key:
    return tuple(batch.column(c)[row].as_py() for c in group_cols)


def over_groups(df: DataFrame, group_cols: list[str], tie_cols: list[str], count: Callable[[pa.RecordBatch], np.ndarray],
                start: Callable[[], object], work: Callable, finish: Callable, schema: str,
                n_ranges: int | None = None) -> DataFrame:
    """One pass over each group's rows in the order ``score desc``, then ``tie_cols``, that knows all counts so far.

    The whole order is cut into sampled, balanced ranges, so a large group is
    shared by many tasks. ``count(rows)`` gives whole numbers to add up, a line
    per row. ``work(state, rows, sums)`` gets rows of one group with the
    inclusive running sums over the whole group; ``start()`` makes its state.
    ``finish(group, state, cut)`` turns the state into a tuple for ``schema``,
    or None for no row; ``cut`` says that other ranges hold more rows of the
    group, and then each of them gives a tuple. Only the sums of the last group
    of each range pass through the driver. ``df`` is read three times, so its
    rows should be stored already.
    """
    from boxdata.session import materialize, partitions_for, ship_package
    ship_package(df.sparkSession)
    keyed = df.withColumn("_ns", -F.col("score"))
    order = [*group_cols, "_ns", *tie_cols]
    n = n_ranges or partitions_for(keyed, 500_000)
    ranged = materialize(keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_r", F.spark_partition_id()))
    ends_schema = T.StructType([T.StructField("_r", T.IntegerType()), *[
        T.StructField(f"{end}_{c}", df.schema[c].dataType) for end in ("first", "last") for c in group_cols],
        T.StructField("sums", T.ArrayType(T.LongType()))])
    ends_arrow, arrow = to_arrow_schema(ends_schema), to_arrow_schema(T.StructType.fromDDL(schema))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = sums = place = None
        for batch in (b for b in batches if b.num_rows):
            first, place = first or _key(batch, group_cols, 0), batch.column("_r")[0].as_py()
            begin = _cuts(batch, group_cols)[-2]
            key, added = _key(batch, group_cols, begin), count(batch.slice(begin)).sum(0)
            last, sums = key, (sums + added if key == last else added)
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                [place, *first, *last, sums.tolist()], ends_arrow.types)], schema=ends_arrow)

    before, after, key, sums, previous = {}, {}, None, 0, None
    for r in sorted(ranged.mapInArrow(ends, ends_schema).collect(), key=lambda r: r[0]):
        first, last = tuple(r[1:1 + len(group_cols)]), tuple(r[1 + len(group_cols):-1])
        if first == key:
            before[r[0]], after[previous] = np.array(sums), True
        sums = np.array(r[-1]) + (sums if last == key else 0)
        key, previous = last, r[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = place = None
        sums, cut, made = 0, False, []
        for batch in (b for b in batches if b.num_rows):
            cuts, counts = _cuts(batch, group_cols), count(batch)
            for a, b in zip(cuts, cuts[1:]):
                key, rows = _key(batch, group_cols, a), batch.slice(a, b - a)
                if key != last:
                    if last is not None:
                        made.extend(filter(None, [finish(last, state, cut)]))
                    place = rows.column("_r")[0].as_py()
                    cut = last is None and place in before
                    last, state, sums = key, start(), before[place] if cut else 0
                running = np.cumsum(counts[a:b], 0) + sums
                work(state, rows, running)
                sums = running[-1]
            if len(made) >= 100:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made), arrow.types)], schema=arrow)
                made = []
        if last is not None:
            made.extend(filter(None, [finish(last, state, cut or place in after)]))
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made), arrow.types)], schema=arrow)

    return ranged.mapInArrow(run, schema)


def running_counts(df: DataFrame, group_cols: list[str], tie_cols: list[str],
                   flag_cols: list[str], n_ranges: int | None = None) -> DataFrame:
    """Add ``pos`` (1-based place by score desc, then ``tie_cols``) and inclusive running sums.

    For every column ``c`` of ``flag_cols`` (0/1 integers) adds ``cum_c``.
    The whole order ``(group, -score, ties)`` is cut into sampled, balanced
    ranges, so even a mass of equal scores in one class is split across
    tasks. Cutting reads the rows twice, so they are computed and written
    before; larger tables get more ranges.
    """
    from boxdata.session import materialize, partitions_for
    keyed = materialize(df.withColumn("_ns", -F.col("score")))
    tasks = partitions_for(keyed)
    n = n_ranges or tasks * 4
    ranged = materialize(keyed.repartitionByRange(n, *group_cols, "_ns", *tie_cols)
                         .withColumn("_r", F.spark_partition_id()))
    totals = ranged.groupBy(*group_cols, "_r").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in flag_cols])
    before = Window.partitionBy(*group_cols).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_r",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in flag_cols])
    ordered = Window.partitionBy(*group_cols, "_r").orderBy("_ns", *tie_cols)
    inside = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.repartition(tasks, *group_cols, "_r").join(offsets, [*group_cols, "_r"])
    out = joined.select(
        "*", (F.col("_off") + F.row_number().over(ordered)).alias("pos"),
        *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in flag_cols])
    return out.drop("_r", "_ns", "_off", *[f"_o_{c}" for c in flag_cols])


def range_rank(df: DataFrame, group_cols: list[str], key: str, n_ranges: int | None = None,
               rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``key`` (ascending, byte order for text) within each group, from 1.

    Spark's sampled range partitioner cuts the ``(group, key)`` order into
    ``n_ranges`` balanced, contiguous ranges, so a large group is spread over
    many tasks. The range number is fixed by writing the rows once to the
    checkpoint folder; range sizes give each range's offset within its group
    (a window over the small table of range sizes), and rows are numbered
    inside their range.
    """
    from boxdata.session import materialize
    spark = df.sparkSession
    n = n_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, 1)
    ranged = materialize(df.repartitionByRange(n, *group_cols, key)
                         .withColumn("_r", F.spark_partition_id()))
    sizes = ranged.groupBy(*group_cols, "_r").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group_cols, "_r").orderBy(key)
    return (ranged.join(offsets, [*group_cols, "_r"])
            .withColumn(rank_col, (F.col("_off") + F.row_number().over(inside)).cast("long"))
            .drop("_r", "_off"))


def previous_non_null(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      value_col: str, out_col: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` strictly before each row in its group's order.

    The (group, order) sequence is cut into sampled ranges; inside a range the
    value is carried forward by a window, and the last value of all earlier
    ranges of the group comes from a window over the small per-range table.
    """
    from boxdata.session import materialize
    spark = df.sparkSession
    n = n_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, 1)
    ranged = materialize(df.repartitionByRange(n, *group_cols, *order_cols)
                         .withColumn("_r", F.spark_partition_id()))
    order = F.struct(*order_cols)
    last_in_range = (ranged.where(F.col(value_col).isNotNull())
                     .groupBy(*group_cols, "_r")
                     .agg(F.max_by(value_col, order).alias("_v")))
    earlier = Window.partitionBy(*group_cols).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.select(*group_cols, "_r").distinct().join(last_in_range, [*group_cols, "_r"], "left")
    carried = ranges.select(*group_cols, "_r",
                            F.last("_v", ignorenulls=True).over(earlier).alias("_carry"))
    inside = (Window.partitionBy(*group_cols, "_r").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = ranged.join(carried, [*group_cols, "_r"]).withColumn(
        out_col, F.coalesce(F.last(value_col, ignorenulls=True).over(inside), F.col("_carry")))
    return out.drop("_r", "_carry")
