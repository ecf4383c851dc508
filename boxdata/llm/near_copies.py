"""N-gram Jaccard join: documents whose shingle sets are alike, by token-combination prefixes.

Shingles are the tokens. All documents order them alike, those that few
blocks of documents share first. If two sets are similar enough, only so many
tokens of one may be missing in the other, so a prefix that is a little
longer must hold common ones. Rare tokens are indexed one by one. In short
documents, which frequent phrases can make up, frequent tokens are indexed in
pairs, for which the prefix is extended by one. Documents that share an index
entry, directly or through others, form groups. Inside a group every pair is
verified by exact counts, tile by tile. A large group that chance phrases hold
together is taken apart instead: each document is held against one that it
shares an entry with, and then the members of each entry that are not all
linked yet against each other. The counts of a group's entries and members
tell which way moves its documents less often; both find the same links. Only
a spanning set of links leaves a task.

Equal sets are one set from the start, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.llm import graph, shared_keys, words
from boxdata.session import materialize

SHORT = 64
FREQUENT = 16
TILE = 1000


def overlap_needed(n, percent: int):
    """Least number of common tokens that a set of ``n`` tokens and a similar one have."""
    return -(-n * percent // 100)


def entries(tokens: np.ndarray, blocks: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Index entries of a set: ``tokens`` are those that others may have, in the common order.

    ``n`` is the size of the whole set; its other tokens come first in the
    order and are missing in every other set. Sets near the limit ``SHORT``
    are indexed both ways, as similar ones may lie on either side.
    """
    missing = n - overlap_needed(n, percent) - (n - len(tokens))
    if missing < 0:
        return np.zeros(0, np.uint64)
    made = []
    if n >= overlap_needed(SHORT, percent):
        made.append(tokens[:missing + 1])
    if n * percent <= SHORT * 100:
        rare = int((blocks < FREQUENT).sum())
        made.append(tokens[:min(rare, missing + 1)] + np.uint64(1))
        if rare <= missing:
            often = tokens[rare:missing + 2]
            made.append(np.array([int(a) ^ (int(b) << 1 & (1 << 64) - 1) for a, b in combinations(often, 2)], np.uint64))
    return np.unique(words.mix(np.concatenate(made)))


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, tokens, blocks`` of every document.

    ``set_id`` is equal for equal sets and null for empty ones. ``tokens``
    holds the shingles that other documents may have, in the common order,
    and is null if they are too few for any similar document.
    """
    blocks = shared_keys.in_blocks(docs)
    bits = blocks.bits

    def sets(table: pa.Table):
        for part in words.slices(table["text"]):
            s = words.shingles(words.words(part, words.SPACED_LOWER), size)
            order = np.lexsort((s.hashes, s.row))
            keys, row = s.hashes[order], s.row[order]
            new = np.r_[True, (np.diff(keys) != 0) | (np.diff(row) != 0)][:len(keys)]
            yield part, keys[new], row[new]

    def all_keys(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(keys for _, keys, _ in sets(table))])

    def describe(table: pa.Table, cells: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        known, parts = shared_keys.known_cells(cells, bits), list(sets(table))
        keys = np.concatenate([keys for _, keys, _ in parts])
        _, place, here = np.unique(keys, return_inverse=True, return_counts=True)
        count = np.maximum(known.count(keys), here[place] > 1)
        n_all, ids, tokens, numbers, at = [], [], [], [], 0
        for part, keys, row in parts:
            own = count[at:at + len(keys)]
            at += len(keys)
            first = np.searchsorted(row, np.arange(part.rows + 1))
            n = np.diff(first)
            sums = [np.diff(np.concatenate(([np.uint64(0)], np.cumsum(h, dtype=np.uint64)))[first]) for h in
                    (keys, words.mix(keys ^ np.uint64(0x5851F42D4C957F2D)))]
            names = np.column_stack([*sums, n.astype(np.uint64)]).tobytes()
            likely = np.diff(np.concatenate(([0], np.cumsum(own > 0)))[first]) >= np.maximum(overlap_needed(n, percent), 1)
            for i in range(part.rows):
                a, b = first[i], first[i + 1]
                ids.append(names[24 * i:24 * i + 24] if a < b else None)
                if likely[i]:
                    k, c = keys[a:b][own[a:b] > 0], own[a:b][own[a:b] > 0]
                    order = np.lexsort((k, c))
                    tokens.append(k[order].tobytes())
                    numbers.append(c[order].astype(np.uint16).tobytes())
                else:
                    tokens.append(None)
                    numbers.append(None)
            n_all.append(n)
        return pa.table([table["doc_id"], pa.array(np.concatenate(n_all), pa.int64()), pa.array(ids, pa.binary()),
                         pa.array(tokens, pa.binary()), pa.array(numbers, pa.binary())], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("tokens", pa.binary()), ("blocks", pa.binary())])
    cells = shared_keys.shared(blocks, all_keys)
    return blocks.rows.groupBy("block").cogroup(cells.groupBy("block")).applyInArrow(
        describe, "doc_id long, n_shingles long, set_id binary, tokens binary, blocks binary")


def links_within(sets: list[np.ndarray], n: np.ndarray, split: int, percent: int) -> np.ndarray:
    """Root of each set among those that it is linked with, as an index.

    Sets before ``split`` are held against those from it on, or all against
    all if it is 0. Common tokens are counted by multiplying incidence
    matrices, a slice of the tokens at a time.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    row, keep = np.repeat(np.arange(m), sizes), counts[column] > 1
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = (slice(0, split), slice(split, m)) if split else (slice(0, m), slice(0, m))
    common = np.zeros((left.stop, m - right.start), np.float32)
    width = 4096
    for first in range(0, int(number[-1]) + 1, width):
        a, b = np.searchsorted(column, [first, first + width])
        x = np.zeros((m, min(width, int(number[-1]) + 1 - first)), np.float32)
        x[row[a:b], column[a:b] - first] = 1
        common += x[left] @ x[right].T
    near = 100 * common >= percent * (n[left, None] + n[None, right] - common)
    root = np.arange(m)
    while True:
        before = root.copy()
        for one, other, linked in ((left, right, near), (right, left, near.T)):
            root[one] = np.minimum(root[one], np.where(linked, root[other][None], m).min(1))
        root = np.minimum(root, root[root])
        if (root == before).all():
            return root


def join_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if their sets of distinct ``size``-word shingles
    (A-Z in lower case, words parted by white space) have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id
    that links lead to. With fewer words the whole sequence is one shingle.
    Null and wordless texts have no shingles and no links, and a row without
    an id is linked with nothing. Rows with equal ids are one vertex.
    """
    described = materialize(shingle_sets(docs, size, percent))
    sets = described.where("tokens is not null and doc_id is not null")
    classes = sets.groupBy("set_id").agg(F.min("doc_id").alias("a"))
    copies = sets.select("set_id", F.col("doc_id").alias("b")).join(classes, "set_id").select("a", "b")
    first = materialize(sets.groupBy("set_id").agg(
        F.min_by(F.struct("n_shingles", "tokens", "blocks"), "doc_id").alias("s"), F.min("doc_id").alias("id"))
        .select("id", F.col("s.n_shingles").alias("n"), "s.tokens", "s.blocks"))

    def index(batches):
        for batch in batches:
            made = [entries(np.frombuffer(t, np.uint64), np.frombuffer(b, np.uint16), n, percent)
                    for n, t, b in zip(*(batch.column(c).to_pylist() for c in ("n", "tokens", "blocks")), strict=True)]
            rows = np.repeat(np.arange(len(made)), [len(x) for x in made])
            keys = np.concatenate([np.zeros(0, np.uint64), *made]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("id").take(pa.array(rows, pa.int64()))],
                                             ["entry", "b"])

    found = first.mapInArrow(index, "entry long, b long")
    least = found.groupBy("entry").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = found.join(least, "entry")
    groups = graph.components(shared.where("a <> b").select("a", "b").distinct())
    loose = materialize(_loose(groups, shared))
    links = _verified(first, groups.join(loose, "root", "left_anti"), percent)
    if not loose.isEmpty():
        members = groups.join(loose, "root").select(F.col("id").alias("b"))
        links = links.union(_linked_by_entry(first, shared.join(members, "b").select("entry", "b"), percent))
    roots = graph.components(links.union(copies.where("a <> b")))
    return (described.join(roots, described["doc_id"] == roots["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def _loose(groups: DataFrame, shared: DataFrame) -> DataFrame:
    """``root`` of each group whose sets move less often by index entry than by pairs of tiles."""
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > TILE)
    members = groups.join(sizes, "root").select(F.col("id").alias("b"), "root", "members")
    return (shared.join(members, "b").groupBy("root", "members").count()
            .where(F.col("count") < F.col("members") * F.ceil(F.col("members") / F.lit(TILE))).select("root"))


def _linked_by_entry(sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Spanning links ``a, b`` between similar ``sets`` that share an index entry (``found``: ``entry, b``).

    The work grows with the sets and with the entries that unlike sets share,
    not with the square of what chains of shared entries lead to.
    """
    found = materialize(found.distinct())
    least = found.groupBy("entry").agg(F.min("b").alias("a"))
    nearest = found.join(least, "entry").where("a < b").groupBy("b").agg(F.min("a").alias("a"))
    links = materialize(_similar(nearest, sets, percent))
    roots = graph.components(links).select(F.col("id").alias("b"), "root")
    member = F.xxhash64("b")
    unlinked = (found.join(roots, "b", "left").withColumn("root", F.coalesce("root", "b")).groupBy("entry")
                .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"),
                     F.bit_xor(member).alias("members")).where("low < high")
                .groupBy("n", "members", "low", "high").agg(F.min("entry").alias("entry")).select("entry"))
    groups = found.join(unlinked, "entry").select(F.col("b").alias("id"), F.col("entry").alias("root"))
    return links.union(_verified(sets, groups, percent))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar."""
    def verify(batches):
        for batch in batches:
            n, m, x, y = (batch.column(c).to_pylist() for c in ("n_a", "n_b", "tokens_a", "tokens_b"))
            common = np.array([len(np.intersect1d(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64), True))
                               for p, q in zip(x, y, strict=True)], np.int64)
            near = 100 * common >= percent * (np.array(n, np.int64) + np.array(m, np.int64) - common)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    for side in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("tokens").alias(f"tokens_{side}")), side)
    return pairs.mapInArrow(verify, "a long, b long")


def _verified(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Spanning links ``a, b`` between similar sets of the same group.

    Small groups share tasks. A group of more than ``TILE`` sets is dealt
    into tiles, and each pair of tiles is a task of its own.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    bins = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups.count() // TILE)
    tiles = F.ceil(F.col("members") / F.lit(TILE)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tasks = F.when(F.col("tiles") == 1, F.array(F.struct(
        (-1 - F.pmod(F.xxhash64("root"), F.lit(bins))).alias("task"), F.lit(0).alias("x"), F.lit(0).alias("y")))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
            F.col("root").alias("task"), F.least(t, "own").alias("x"), F.greatest(t, "own").alias("y"))))
    dealt = (groups.join(sizes, "root").join(sets, "id").withColumn("tiles", tiles).withColumn("own", own)
             .select("id", "root", "own", "n", "tokens", F.explode(tasks).alias("t"))
             .select("id", "root", "own", "n", "tokens", "t.*"))

    def verify(table: pa.Table) -> pa.Table:
        root, tile, ids, n = (table[c].to_numpy() for c in ("root", "own", "id", "n"))
        tokens = table["tokens"].to_pylist()
        order = np.lexsort((ids, tile, root))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for members in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
            split = int((tile[members] == tile[members[0]]).sum())
            found = links_within([np.frombuffer(tokens[i], np.uint64) for i in members], n[members],
                                 split if split < len(members) else 0, percent)
            linked = np.flatnonzero(found != np.arange(len(members)))
            a.append(ids[members[found[linked]]])
            b.append(ids[members[linked]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.groupBy("task", "x", "y").applyInArrow(verify, "a long, b long")
