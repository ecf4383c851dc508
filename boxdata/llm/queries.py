"""The corpus operators applied to whole tables: each function takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxdata.llm import (decontamination, fingerprints, language, lines, mixing, near_copies, passages,
                         quality, scoring, sharding, token_files, toxicity, vectors, whitening)
from boxdata.session import output_dir
from boxdata.tables import load

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _known(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels that may teach: those of two folds in three."""
    return labels.where(scoring.fold("doc_id", 3) != 1)


def place_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the shard that each is placed on."""
    return sharding.assign_shards(load(spark, tables_dir, "documents"), SHARDS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of one fold in three are held out."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    scored = toxicity.score_documents(docs, _known(docs, labels))
    return scored.select("doc_id", (scoring.fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of one fold in three are held out."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    scored = quality.score_documents(docs, _known(docs, labels))
    return scored.select("doc_id", (scoring.fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of training."""
    docs = load(spark, tables_dir, "documents")
    found = language.identify(docs, docs.where(scoring.fold("doc_id", 4) != 2))
    return found.select("doc_id", (scoring.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.plan_mix(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long"), "copies")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, of its half-edited copy, and their likeness."""
    return fingerprints.compare_edited(load(spark, tables_dir, "documents"))


def pages_without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return lines.remove_site_lines(load(spark, tables_dir, "pages"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier document has."""
    kept = passages.remove_repeated_passages(load(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    return decontamination.find_items(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 90% alike."""
    return near_copies.join_near_copies(load(spark, tables_dir, "documents"), size=3, percent=90)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight strongest components, at variance 1, with figures on the fit.

    Entries are taken in steps of 1/1024 and kept positive by an offset, as
    they are stored in whole numbers.
    """
    rows = vectors.whole_numbers(load(spark, tables_dir, "embeddings"), "embedding", 1024, 100000).select("vec_id", "x")
    fitted = whitening.fit(rows, components=8)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return (whitening.whiten(rows, fitted)
            .select("vec_id", whitening.deviation(fitted).alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, "place").alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def token_positions(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the written token files, how many they are, and their checksum.

    ``tokenizer`` defaults to the word vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = output_dir(spark, "tokens")
    token_files.write(token_files.tokenize(load(spark, tables_dir, "documents"), tokenizer, end_id=2, by_word=True), path)
    return token_files.read(spark, path).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
