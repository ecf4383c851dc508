"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. The expected copies are summed along the source, one random offset is
added, and a document is emitted once for every integer that its stretch of
the sum crosses. Documents are lined up by size, so short and long ones are
taken in proportion and each source's words come close to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxdata.functions.common import free_name
from boxdata.operators.ranking import range_rank
from boxdata.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source, source_no, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share all words. A target stops at ``most`` times its source's size; the
    excess is shared out again among the others, which comes to one level
    ``words per weight`` below which every source lies or is at its limit.
    The windows here run over one row per source.
    """
    w = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))).cast("int") + 1)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("w"), "source_no")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("w").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("w", w).withColumn("limit", F.col("source_size") * most)
            .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") / F.col("w"), F.col("level")))
                        .over(everything))
            .select("source", "source_no", "source_size",
                    F.least(F.col("limit").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("w"))
                    .alias("target")))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """``doc_id, text_hash, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` is the number of words (null text: 0) and ``taken`` is ``copies``
    times that. Repeated rows are drawn one by one. The same rows and
    ``seed`` give the same mix, however they are partitioned.
    """
    sizes = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, most)
    lined = range_rank(
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source").withColumn("place", F.struct("size", "doc_id", "text_hash")), ["source_no"], "place")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(F.col("rank") * each + offset) - F.floor((F.col("rank") - 1) * each + offset)
    return (lined.withColumn("copies", F.least(crossed, F.lit(most)).cast("int"))
            .select("doc_id", "text_hash", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Rows that repeat an id and text share one decision, the largest of theirs.
    Null and empty texts have no words; they are drawn like others.
    """
    key, text, times, copy = (free_name(docs.columns, c) for c in ("_id", "_text", "_copies", "_copy"))
    copies = (plan_mix(docs, weights, most, seed).where("copies > 0").groupBy("doc_id", "text_hash")
              .agg(F.max("copies").alias(times))
              .select(F.col("doc_id").alias(key), F.col("text_hash").alias(text), times))
    same = docs["doc_id"].eqNullSafe(F.col(key)) & (F.xxhash64(docs["text"]) == F.col(text))
    return (docs.join(copies, same).withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
            .select(*[docs[c] for c in docs.columns]))
