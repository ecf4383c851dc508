"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``id, root`` of every vertex of ``edges`` (``a``, ``b``): the smallest id that it is linked with.

    Each round hangs every vertex's larger neighbours, then its smaller ones,
    on the smallest of them, until only stars are left. That takes a few
    rounds even for long chains, and a row never grows beyond one edge, so a
    vertex with very many neighbours is no burden.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    ids = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    now = edges.where("a <> b")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = materialize(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                          .union(least.select("a", "m")).distinct())
    return ids.join(now.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select(
        "id", F.coalesce("root", "id").alias("root"))
