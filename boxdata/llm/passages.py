"""Removal of word passages that an earlier document already has.

A window is a run of consecutive words. Every word goes that is covered by a
window whose words also start somewhere in a document with a smaller id. A
count-min prefilter leaves the windows that may occur in several blocks of
documents; a second pass groups exactly those by their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxdata.llm import shared_keys, words

WINDOW = 13
LAST = np.iinfo(np.int64).max
SECOND = 0xD6E8FEB86659FD93


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(LAST).to_numpy()


def _windows(table: pa.Table, size: int):
    """Each slice of a block with its words and their windows."""
    for part in words.slices(table["text"]):
        found = words.words(part, words.SPACED)
        yield part, found, words.shingles(found, size, whole_if_short=False)


def _joined(part: words.Slice, found: words.Words, keep: np.ndarray) -> pa.Array:
    """Texts of the kept words, one space between them."""
    start, end, row = found.start[keep], found.end[keep], found.row[keep]
    sizes = end - start
    new_row = np.r_[True, row[1:] != row[:-1]] if len(row) else np.zeros(0, bool)
    spaces = np.arange(len(row)) - np.cumsum(new_row) + 1
    n = int(sizes.sum())
    source = np.arange(n) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
    out = np.full(n + (int(spaces[-1]) if len(row) else 0), 32, np.uint8)
    out[np.arange(n) + np.repeat(spaces, sizes)] = part.data[source]
    lengths = np.bincount(row, sizes, part.rows) + np.maximum(np.bincount(row, minlength=part.rows) - 1, 0)
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.StringArray.from_buffers(part.rows, pa.py_buffer(offsets), pa.py_buffer(out))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every document without passages of earlier ones.

    Windows are judged on the input, not on what is left. Null text has no
    words. Rows without an id count as later than all others; rows with
    equal ids (or without one) take nothing from each other.
    """
    blocks = shared_keys.in_blocks(docs)
    bits = blocks.bits

    def all_keys(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(w.hashes for *_, w in _windows(table, size))])

    def candidates(table: pa.Table, cells: pa.Table) -> pa.Table:
        """Windows that other blocks may have: 128-bit key and the smallest id here, packed by range."""
        known, ids = shared_keys.known_cells(cells, bits), _ids(table) if len(table) else np.zeros(0, np.int64)
        first, second, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part, found, w in _windows(table, size) if len(cells) else ():
            at = np.flatnonzero(known.count(w.hashes))
            if len(at):
                first.append(w.hashes[at])
                second.append(words.windows(found.hashes, size, SECOND)[w.at[at]])
                owner.append(ids[part.begin + w.row[at]])
        first, second, owner = map(np.concatenate, (first, second, owner))
        order = np.lexsort((owner, second, first))
        first, second, owner = first[order], second[order], owner[order]
        new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(first)]
        first, second, owner = first[new], second[new], owner[new]
        ranges, at = shared_keys.by_range(first, bits)
        rows = {name: pa.array([shared_keys.pack(x[a:b]) for a, b in zip(at, at[1:], strict=False)], pa.binary())
                for name, x in (("first", first), ("second", second), ("owner", owner))}
        block = table["block"][0].as_py() if len(table) else 0
        return pa.table({"range": pa.array(ranges, pa.int32()),
                         "block": pa.array(np.full(len(ranges), block), pa.int32()), **rows})

    def earlier(table: pa.Table) -> pa.Table:
        """Per block, the keys that a document of another block with a smaller id has."""
        parts = {name: [shared_keys.unpack(x, kind) for x in table[name].to_pylist()]
                 for name, kind in (("first", np.uint64), ("second", np.uint64), ("owner", np.int64))}
        first, second, owner = (np.concatenate(parts[name]) for name in ("first", "second", "owner"))
        block = np.repeat(table["block"].to_numpy(), [len(x) for x in parts["first"]])
        order = np.lexsort((owner, second, first))
        new = np.r_[True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)]
        least = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        late = order[least < owner[order]]
        found = [(int(b), shared_keys.pack(np.sort(first[late[block[late] == b]]))) for b in np.unique(block[late])]
        return pa.table({"block": pa.array([b for b, _ in found], pa.int32()),
                         "keys": pa.array([k for _, k in found], pa.binary())})

    def cut(table: pa.Table, late: pa.Table) -> pa.Table:
        """Remove the words of windows that an earlier document of this or another block has."""
        if not len(table):
            return out_schema.empty_table()
        elsewhere = np.unique(np.concatenate([np.zeros(0, np.uint64),
                                              *(shared_keys.unpack(x, np.uint64) for x in late["keys"].to_pylist())]))
        ids, parts = _ids(table), list(_windows(table, size))
        keys = np.concatenate([w.hashes for *_, w in parts])
        owner = np.concatenate([ids[part.begin + w.row] for part, _, w in parts])
        order = np.argsort(keys, kind="stable")
        new = np.r_[True, np.diff(keys[order]) != 0][:len(keys)]
        gone = np.zeros(len(keys), bool)
        if len(keys):
            least = np.minimum.reduceat(owner[order], np.flatnonzero(new))
            gone[order] = least[np.cumsum(new) - 1] < owner[order]
        if len(elsewhere):
            gone |= elsewhere[np.minimum(np.searchsorted(elsewhere, keys), len(elsewhere) - 1)] == keys
        texts, n_words, n_removed, at = [], [], [], 0
        for part, found, w in parts:
            starts = w.at[gone[at:at + len(w.hashes)]]
            at += len(w.hashes)
            change = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + size, -1)
            covered = np.cumsum(change)[:-1] > 0
            texts.append(_joined(part, found, ~covered))
            n_words.append(np.diff(found.first))
            n_removed.append(np.bincount(found.row[covered], minlength=part.rows))
        return pa.table([table["doc_id"], pa.array(np.concatenate(n_words), pa.int64()),
                         pa.array(np.concatenate(n_removed), pa.int64()), pa.chunked_array(texts)], schema=out_schema)

    out_schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                            ("kept", pa.string())])
    by_block = blocks.rows.groupBy("block")
    cells = shared_keys.shared(blocks, all_keys)
    exact = (by_block.cogroup(cells.groupBy("block"))
             .applyInArrow(candidates, "range int, block int, first binary, second binary, owner binary"))
    late = exact.groupBy("range").applyInArrow(earlier, "block int, keys binary")
    return by_block.cogroup(late.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
