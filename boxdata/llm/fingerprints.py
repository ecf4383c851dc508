"""Document fingerprints: bottom-k sketches of shingle hashes, as column expressions.

A sketch is the sorted array of the k smallest distinct hashes of a text's
word shingles. Sketches of parts merge into the sketch of the whole, and two
of them estimate resemblance, containment and numbers of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
SHINGLE = 5
SPACE = r"[\x20\x09-\x0D]+"


def with_sketch(df: DataFrame, text: str, into: str, k: int = K, n: int = SHINGLE) -> DataFrame:
    """Add the sketch of ``text`` as ``into``.

    A text with fewer than ``n`` words is one shingle; null or blank text has
    an empty sketch.
    """
    hashes = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""), lambda w: F.xxhash64(w))
    h = F.col("_hashes")
    runs = F.transform(F.sequence(F.lit(0), F.size(h) - n), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(n)]))
    sets = F.when(F.size(h) >= n, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
        F.array().cast("array<bigint>"))
    return (df.withColumn("_hashes", hashes).withColumn(into, F.slice(F.sort_array(F.array_distinct(sets)), 1, k))
            .drop("_hashes"))


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of the union of two sketched sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity; exact for sets of up to ``k`` in all, 1 for two empty sets."""
    union = merged(a, b, k)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the k-th smallest hash."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first set's shingles that the second has; 1 if the first is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def merge_by(sketches: DataFrame, group: str, sketch: str, k: int = K) -> DataFrame:
    """Sketch of each group's union: only its k smallest distinct hashes meet, as each task sends no more."""
    hashes = sketches.select(group, F.explode(sketch).alias("h")).distinct()
    first = F.row_number().over(Window.partitionBy(group).orderBy("h"))
    return (hashes.withColumn("_n", first).where(F.col("_n") <= k).groupBy(group)
            .agg(F.sort_array(F.collect_list("h")).alias(sketch)))


def as_text(sketch: Column) -> Column:
    """A sketch as base64 of its hashes, 8 bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def with_next_text(docs: DataFrame, ranges: int | None = None, k: int = K) -> DataFrame:
    """``doc_id, text, sketch, next_text, next_sketch``: each document beside the next by ascending id.

    The last is followed by the first. Null text is empty; rows without an id
    come last and rows with equal ids lie in the order of their text's hash.
    Texts are shuffled once, by id range; the first document of a range also
    goes to the range before.
    """
    n = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10000).alias("c")).head().c \
        if n > 1 else None
    cuts = F.array(*map(F.lit, sorted(set(cuts or []))))
    place = F.when(F.col("doc_id").isNull(), F.lit(n)).otherwise(
        F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))) if cuts is not None else F.lit(0))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("range"))
    by_range = Window.orderBy("range")  # one row per range
    firsts = (placed.groupBy("range").agg(F.min("doc_id").alias("first"))
              .select("first", F.lag("range").over(by_range).alias("before"),
                      F.max("range").over(Window.partitionBy()).alias("last")))
    guests = F.when(F.col("last").isNull(), F.array(F.struct(F.col("range"), F.lit(0).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range"), F.lit(0).alias("guest")),
                F.struct(F.coalesce("before", "last").alias("range"), F.lit(1).alias("guest"))))
    spread = (placed.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first")), "left")
              .select("doc_id", "text", F.explode(guests).alias("g")).select("doc_id", "text", "g.*")
              .repartition("range"))
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return (with_sketch(spread, "text", "sketch", k)
            .withColumn("next_text", F.lead("text").over(order)).withColumn("next_sketch", F.lead("sketch").over(order))
            .where("guest = 0").select("doc_id", "text", "sketch", "next_text", "next_sketch"))


def compare_edited(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    Shows how the likeness of fingerprints follows an edit: ``near_edited``
    compares a text with its edited copy and ``near_next`` with the next
    document.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (with_next_text(docs, k=k).withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                             F.substring("next_text", F.lit(1), half))))
    return with_sketch(edited, "edited", "edited_sketch", k).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
        distinct_shingles(F.col("sketch"), k).alias("n_shingles"))
