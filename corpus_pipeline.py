"""From raw documents to placed training documents, in stages that each write a table.

Every stage takes the documents that the one before kept. The near-copy and
benchmark stages tell rows apart by id and text together, so repeated and
missing ids are no exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxdata.functions.common import free_name
from boxdata.llm import decontamination, language, mixing, near_copies, sharding
from boxdata.llm.queries import SHARDS
from boxdata.session import materialize, output_dir
from boxdata.tables import load


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, load(spark, sf_dir, "documents"))


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: a key that only rows of equal id and text share."""
    key = free_name(docs.columns, "_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies, and one of rows equal in id and text."""
    keyed, key = _with_key(docs)
    rows = materialize(keyed.groupBy(F.col(key).alias("key")).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")))
    linked = materialize(near_copies.join_near_copies(keyed.select(F.col(key).alias("doc_id"), "text"))
                         .where("component_id <> doc_id").select(F.col("doc_id").alias("key"), "component_id").distinct())
    members = linked.union(linked.select("component_id", "component_id").distinct())
    first = (members.join(rows, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first"))
             .select("first.key"))
    copies = materialize(members.select("key").join(first, "key", "left_anti"))
    repeated = materialize(rows.where("n > 1").select("key").join(copies, "key", "left_anti"))
    gone = copies.union(repeated).withColumnRenamed("key", key)
    kept = keyed.join(gone, key, "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    row = F.struct(*docs.columns)
    reduced = (keyed.join(repeated.withColumnRenamed("key", key), key, "left_semi").groupBy("doc_id", "text")
               .agg(F.min_by(row, F.to_json(row)).alias("row")))  # text can be ordered whatever the columns hold
    return kept.union(reduced.select("row.*"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, key = _with_key(docs)
    leaks = decontamination.find_items(keyed.select(F.col(key).alias("doc_id"), "text"), load(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of sources by weight takes them."""
    return mixing.mix(docs)


def placed_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", identified_languages),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("mix", mixed_sources),
    ("shards", placed_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result is read from the last stage's table."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output_dir(spark, name) + "/table"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
