"""Finding benchmark items in documents by SimHash over item-sized windows.

A window has as many words as the item it is held against; a shorter text is
one window as a whole. Each window's SimHash is looked up among those of the
items by four blocks of 16 bits: two hashes that differ in at most 19 bits
differ in at most four bits of some block, so none within that radius is
missed. What is found is verified by the exact weighted similarity of the word
shingles. Windows in which the shingles of all items together weigh too little
for any match are passed over before they are hashed.

A shingle of an item weighs one over the number of different item texts that
have it, so phrases that many items share count little. What a window holds
besides weighs as much as the item's own shingles on average. The verdict thus
depends on all items together, not on which of them are searched for at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.llm import words
from boxdata.session import materialize, ship_package

SHINGLE = 5
RADIUS = 19
LOT_BYTES = 4 << 20
#: Differences of up to two bits in a block. Two of them, one on either side of a lookup, reach four bits.
FLIPS = np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= 2).astype(np.uint32)
BLOCKS = np.arange(4, dtype=np.uint32) << np.uint32(16)


class Item(NamedTuple):
    """An item's shingles, sorted and with repeats, and the weight of each different one."""
    id: object
    shingles: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    total: float  # weight of all shingles
    hash: np.uint64


class Group(NamedTuple):
    """Items of one length whose shingles weigh about the same on average, found by blocks of their hashes."""
    size: int  # shingles of each item
    least: float  # smallest mean weight of an item's shingles
    other: float  # what shingles of no item weigh in a window's hash
    items: list[Item]
    hashes: np.ndarray
    cells: np.ndarray  # every block of every hash with up to two bits flipped, once, sorted
    first: np.ndarray  # where a cell's items begin; one more than there are cells
    members: np.ndarray


class Index(NamedTuple):
    """Items of one shingle length ``n``, with the weight of every item shingle."""
    n: int
    keys: np.ndarray
    weights: np.ndarray
    groups: list[Group]


def weigh(shingles: np.ndarray, keys: np.ndarray, weights: np.ndarray, otherwise: float) -> np.ndarray:
    """Weight of each shingle: that of the item shingle, or ``otherwise``."""
    at = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
    return np.where(keys[at] == shingles, weights[at], otherwise)


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each row of weighted shingles."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8), axis=1).reshape(*shingles.shape, 64)
    ones = (weights.astype(np.float32)[:, None] @ bits.astype(np.float32))[:, 0]
    return np.packbits(ones * 2 > weights.sum(1, keepdims=True), axis=1).view(np.uint64)[:, 0]


def item_shingles(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, shingle length and sorted shingles of each text; one with fewer than five words is a single shingle."""
    for part in words.slices(words.plain_text(pc.utf8_lower(texts))):
        found = words.words(part, words.PLAIN)
        for row in range(part.rows):
            h = found.hashes[found.first[row]:found.first[row + 1]]
            if len(h):
                n = min(SHINGLE, len(h))
                yield part.begin + row, n, np.sort(words.windows(h, n))


def shared_shingles(items: DataFrame) -> DataFrame:
    """``lot, shingle, texts``: in how many different texts a shingle is, if several, for each lot that has it.

    ``items`` has ``lot`` and ``text``. Texts with the same shingles count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, found in item_shingles(batch.column("text")):
                keys = np.unique(found)
                text = words.mix(found).sum(dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lot").take(pa.array(np.full(len(keys), row))), pa.array(keys.view(np.int64)),
                     pa.array(np.full(len(keys), text).view(np.int64))], ["lot", "shingle", "text"])

    return (items.select("lot", "text").mapInArrow(run, "lot long, shingle long, text long").groupBy("shingle")
            .agg(F.collect_set("lot").alias("lots"), F.count_distinct("text").alias("texts")).where("texts > 1")
            .select(F.explode("lots").alias("lot"), "shingle", "texts"))


def index(items: pa.Table, shared: pa.Table) -> list[Index]:
    """Indexes of items (``item_id``, ``text``); ``shared`` has ``texts`` of each ``shingle`` that several texts have."""
    common = shared["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    common, rarity = np.append(common[order], np.uint64(2**64 - 1)), np.append(1 / shared["texts"].to_numpy()[order], 1.0)
    by_n: dict[int, list[Item]] = {}
    for row, n, found in item_shingles(items["text"]):
        keys = np.unique(found)
        each = weigh(found, common, rarity, 1.0)
        by_n.setdefault(n, []).append(Item(items["item_id"][row].as_py(), found, keys, weigh(keys, common, rarity, 1.0),
                                           float(each.sum()), simhash(found[None], each[None])[0]))
    made = []
    for n, those in sorted(by_n.items()):
        alike: dict[tuple, list[Item]] = {}
        for item in those:
            size = len(item.shingles)
            alike.setdefault((size, int(np.log2(item.total / size))), []).append(item)
        keys = np.unique(np.concatenate([i.keys for i in those]))
        made.append(Index(n, keys, weigh(keys, common, rarity, 1.0), [group(x) for _, x in sorted(alike.items())]))
    return made


def cells_of(hashes: np.ndarray) -> np.ndarray:
    """The four blocks of each hash, each with up to two bits flipped; a cell tells its block too."""
    blocks = hashes.view(np.uint16).reshape(-1, 4) | BLOCKS
    return (blocks[:, :, None] ^ FLIPS).reshape(len(hashes), -1)


def group(items: list[Item]) -> Group:
    """Index items of equal length by the blocks of their hashes."""
    size, means = len(items[0].shingles), [i.total / len(i.shingles) for i in items]
    hashes = np.array([i.hash for i in items], np.uint64)
    every = cells_of(hashes)
    order = np.argsort(every, axis=None, kind="stable")
    cells, first = np.unique(every.ravel()[order], return_index=True)
    return Group(size, min(means), float(np.mean(means)), items, hashes, cells, np.append(first, every.size),
                 (order // every.shape[1]).astype(np.int32))


def within_radius(hashes: np.ndarray, items: Group) -> Iterator[tuple[int, int]]:
    """Positions of each hash and each item whose hashes differ in at most ``RADIUS`` bits."""
    different, place = np.unique(hashes, return_inverse=True)
    cells = cells_of(different)
    at = np.minimum(np.searchsorted(items.cells, cells), len(items.cells) - 1)
    one, probe = np.nonzero(items.cells[at] == cells)
    at = at[one, probe]
    n = items.first[at + 1] - items.first[at]
    entry = np.arange(n.sum()) + np.repeat(items.first[at] - (np.cumsum(n) - n), n)
    near = np.zeros((len(different), len(items.items)), bool)
    near[np.repeat(one, n), items.members[entry]] = True
    one, item = np.nonzero(near)
    close = np.bitwise_count(different[one] ^ items.hashes[item]) <= RADIUS
    near[one[~close], item[~close]] = False
    return zip(*(x.tolist() for x in np.nonzero(near[place])), strict=True)


def similarity(a: np.ndarray, item: Item) -> float:
    """Weighted Jaccard similarity of a bag of shingles and an item's."""
    b = item.shingles
    every, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = (np.bincount(p, minlength=len(every)) for p in (place[:len(a)], place[len(a):]))
    w = weigh(every, item.keys, item.weights, item.total / len(b))
    return float((w * np.minimum(left, right)).sum() / (w * np.maximum(left, right)).sum())


def matches(part: words.Slice, found: words.Words, items: Index, least: float) -> list[tuple]:
    """Best ``(row, item_id, similarity, first_word, n_words)`` of each text of a slice and item."""
    w = words.shingles(found, items.n, whole_if_short=False)
    key = np.minimum(np.searchsorted(items.keys, w.hashes), len(items.keys) - 1)
    known = items.keys[key] == w.hashes
    weight = np.where(known, items.weights[key], 0.0)
    made = []
    for row in np.unique(w.row[known]).tolist():
        a, b = np.searchsorted(w.row, [row, row + 1])
        held, new = (np.append(0, np.cumsum(x[a:b])) for x in (weight, ~known))
        best: dict[tuple[int, int], tuple] = {}
        for number, those in enumerate(items.groups):
            size = min(those.size, b - a)
            needed = least * those.least * (those.size + new[size:] - new[:-size])
            at = np.flatnonzero(held[size:] - held[:-size] >= needed - 1e-9)
            for k in range(0, len(at), 256):
                place = a + at[k:k + 256, None] + np.arange(size)
                window = w.hashes[place]
                hashes = simhash(window, np.where(known[place], weight[place], those.other))
                for i, member in within_radius(hashes, those):
                    s = similarity(window[i], those.items[member])
                    if s >= least and s > best.get((number, member), (0,))[0]:
                        best[number, member] = s, int(w.at[place[i, 0]] - found.first[row]), int(size) + items.n - 1
        made += [(part.begin + row, items.groups[number].items[member].id, *x) for (number, member), x in best.items()]
    return made


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, lot_bytes: int = LOT_BYTES) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: benchmark items that documents hold.

    ``items`` has ``item_id`` and ``text``. Words are runs of letters and
    digits in any case. A document has one row for each item that a
    window of it matches with a weighted similarity of ``least`` or more,
    with the best window, the first of equals. Null or wordless texts match
    nothing; repeated documents and items match one by one; long texts are
    searched whole. Items are sent to the tasks in lots of about ``lot_bytes``
    of text, and documents are read once for each lot.
    """
    ship_package(docs.sparkSession)
    kinds = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words int"
    lots = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // lot_bytes))
    dealt = items.where("text is not null").select(
        "item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)).cast("long").alias("lot"))
    shared = materialize(shared_shingles(dealt))
    result = None
    for number in range(lots):
        sent = docs.sparkSession.sparkContext.broadcast(
            index(*(table.where(F.col("lot") == number).toArrow() for table in (dealt, shared))))
        part = docs.select("doc_id", "text").mapInArrow(_searcher(sent, least, items.schema["item_id"].dataType), schema)
        result = part if result is None else result.unionAll(part)
    return result


def _searcher(sent, least: float, item_type):
    from pyspark.sql.pandas.types import to_arrow_type
    kind = to_arrow_type(item_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = words.plain_text(pc.utf8_lower(batch.column("text"))), []
            for part in words.slices(texts):
                of = words.words(part, words.PLAIN)
                for items in sent.value:
                    found += matches(part, of, items, least)
            row, item, similar, first, n = zip(*found, strict=True) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, kind),
                 pa.array(similar, pa.float64()), pa.array(first, pa.int64()), pa.array(n, pa.int32())],
                ["doc_id", "item_id", "similarity", "first_word", "n_words"])
    return run
