"""Words and word windows of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

A word's hash depends on its bytes alone, so equal words have equal hashes in
every task. A text column is taken in slices of whole texts; no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_ALNUM = (_BYTES >= 128) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
_UNSEEN = r"[\x{AD}\x{200C}\x{200D}\x{2060}\x{FEFF}]+"
_NO_LETTER = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _VALUES[np.where(_UPPER, _BYTES + 32, _BYTES)]
_BASE = 0x9E3779B97F4A7C15
_powers = _inverse = np.ones(1, np.uint64)


class Rule(NamedTuple):
    """Which bytes belong to words, and the value of each byte in a hash."""
    inside: np.ndarray
    values: np.ndarray


#: Words are what stands between white space, as written.
SPACED = Rule(~_SPACE, _VALUES)
#: The same with A-Z in lower case.
SPACED_LOWER = Rule(~_SPACE, _FOLDED)
#: Runs of letters and digits with A-Z in lower case; punctuation separates. For texts from :func:`plain_text`.
PLAIN = Rule(_ALNUM, _FOLDED)


class Words(NamedTuple):
    """The words of a slice: hash, row and byte range of each, and each row's first word."""
    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more than there are rows


class Slice(NamedTuple):
    begin: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def plain_text(column: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Texts whose only non-ASCII characters are letters, digits and their marks.

    Others become spaces, as typographic quotes, dashes and no-break spaces;
    soft hyphens and joiners, which stand inside words unseen, are left out.
    """
    return pc.replace_substring_regex(pc.replace_substring_regex(column, _UNSEEN, ""), _NO_LETTER, " ")


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Consecutive rows of a text column, about ``size`` bytes at a time; null counts as empty."""
    begin = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = pc.fill_null(part.cast(pa.large_string()), "")
        if not len(part):
            continue
        _, places, data = part.buffers()
        places = np.frombuffer(places, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(places, places[at] + size, "right")) - 1)
            yield Slice(begin + at, to - at, data[places[at]:places[to]], places[at:to + 1] - places[at])
            at = to
        begin += len(part)


def _grow_powers(n: int) -> None:
    """Hold the powers of the base, and of its inverse modulo 2**64, up to ``n``."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers, _inverse = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                             for base in (_BASE, pow(_BASE, -1, 2**64)))


def words(part: Slice, rule: Rule) -> Words:
    """Find and hash the words of a slice."""
    n = len(part.data)
    inside = rule.inside[part.data]
    begins = np.empty(n, bool)
    ends = np.empty(n, bool)
    if n:
        begins[0], ends[-1] = True, True
        np.logical_not(inside[:-1], out=begins[1:])
        np.logical_not(inside[1:], out=ends[:-1])
        bounds = part.offsets[1:-1]
        begins[bounds[bounds < n]] = True
        ends[bounds[bounds > 0] - 1] = True
    start, end = np.flatnonzero(begins & inside), np.flatnonzero(ends & inside) + 1
    _grow_powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(rule.values[part.data] * _powers[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _inverse[start])
    first = np.searchsorted(start, part.offsets)
    return Words(hashes, np.repeat(np.arange(part.rows), np.diff(first)), start, end, first)


def windows(hashes: np.ndarray, size: int, seed: int = 0x100000001B3) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (runs across texts included)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(seed) + hashes[k:k + n]
    return mix(out)


class Shingles(NamedTuple):
    hashes: np.ndarray
    row: np.ndarray
    at: np.ndarray  # index of the first word within the slice


def shingles(found: Words, size: int, whole_if_short: bool = True) -> Shingles:
    """Windows of ``size`` words that lie in one text.

    A text with fewer words gives its whole word sequence as one shingle
    (or nothing); a text without words gives nothing.
    """
    counts = np.diff(found.first)
    keys = windows(found.hashes, size)
    at = np.flatnonzero(found.row[:len(keys)] == found.row[size - 1:]) if len(keys) else np.zeros(0, np.int64)
    keys, row = keys[at], found.row[at]
    short = np.flatnonzero((counts > 0) & (counts < size)) if whole_if_short else []
    if len(short):
        whole = np.array([windows(found.hashes[a:b], b - a)[0] + np.uint64(b - a) for a, b in
                          zip(found.first[short], found.first[short + 1], strict=True)], np.uint64)
        keys, row, at = (np.concatenate(x) for x in ((keys, mix(whole)), (row, short), (at, found.first[short])))
    return Shingles(keys, row, at)
