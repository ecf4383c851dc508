"""Passage removal, near-copy groups and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from boxdata.llm import graph, near_copies, passages, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 2 ** 63 - 1


def found_words(text, lower=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text)


def cut(rows, size=13):
    docs = [(LAST if i is None else i, found_words(t)) for i, t, *_ in rows]
    first: dict = {}
    for i, w in docs:
        for a in range(len(w) - size + 1):
            first[tuple(w[a:a + size])] = min(first.get(tuple(w[a:a + size]), LAST), i)
    out = []
    for (i, w), row in zip(docs, rows, strict=True):
        gone = {x for a in range(len(w) - size + 1) if first[tuple(w[a:a + size])] < i for x in range(a, a + size)}
        out.append((row[0], len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def test_passages_equal_brute_force(odd_docs, odd_rows):
    got = passages.remove_repeated_passages(odd_docs).collect()
    assert sorted(map(tuple, got), key=repr) == cut(odd_rows)
    assert any(r.n_removed for r in got)


def groups(rows, size, percent):
    sets = {}
    for i, t, *_ in rows:
        w = found_words(t, lower=True)
        sets.setdefault(i, {tuple(w[a:a + size]) for a in range(max(1, len(w) - size + 1))} if w else set())
    root = {i: i for i in sets}
    while True:
        before = dict(root)
        for a, x in sets.items():
            for b, y in sets.items():
                if None not in (a, b) and x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return sets, root


@pytest.mark.parametrize(("size", "percent", "tile"), [(3, 90, 1000), (5, 80, 1000), (3, 90, 4), (5, 80, 4)])
def test_near_copies_equal_brute_force(odd_docs, odd_rows, monkeypatch, size, percent, tile):
    monkeypatch.setattr(near_copies, "TILE", tile)
    sets, root = groups(odd_rows, size, percent)
    got = near_copies.join_near_copies(odd_docs, size, percent).collect()
    assert len(got) == len(odd_rows)
    assert {r.doc_id: r.component_id for r in got} == root
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)


def test_groups_taken_apart_equal_brute_force(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 3)
    monkeypatch.setattr(near_copies, "_loose", lambda found, shared: found.select("root").distinct())
    _, root = groups(odd_rows, 3, 90)
    got = near_copies.join_near_copies(odd_docs, 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_only_loosely_held_groups_are_taken_apart(spark, monkeypatch):
    """A long chain of entries shared by two members each, and a group whose members share many entries."""
    monkeypatch.setattr(near_copies, "TILE", 3)
    chain = [(i, i + k) for i in range(30) for k in (0, 1)]
    dense = [(1000 + e, 100 + i) for e in range(20) for i in range(6)]
    members = [(b, 0) for b in range(31)] + [(100 + i, 100) for i in range(6)]
    found = near_copies._loose(spark.createDataFrame(members, "id long, root long"),
                               spark.createDataFrame(chain + dense, "entry long, b long"))
    assert [r.root for r in found.collect()] == [0]


def test_empty_tables(no_docs):
    assert passages.remove_repeated_passages(no_docs).collect() == []
    assert near_copies.join_near_copies(no_docs).collect() == []


def test_similar_sets_share_an_entry():
    """Every pair at or above the limit meets, whatever the mix of rare and frequent tokens."""
    pick = random.Random(5)
    blocks = {t: pick.choice([1, 2, 3, 20, 40, 40]) for t in range(1, 400)}
    for percent in (80, 90):
        for _ in range(300):
            n = pick.randint(2, 90)
            x = set(pick.sample(range(1, 400), n))
            y = (x - set(pick.sample(sorted(x), pick.randint(0, n // 5)))) | set(pick.sample(range(1, 400), pick.randint(0, n // 10)))
            if 100 * len(x & y) < percent * len(x | y) or x == y:
                continue
            made = []
            for s in (x, y):
                order = sorted(s, key=lambda t: (blocks[t], t))
                made.append(near_copies.entries(np.array(order, np.uint64), np.array([blocks[t] for t in order]), len(s), percent))
            assert np.intersect1d(*made).size, (percent, sorted(x), sorted(y))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (60, 50), (60, 50)]
    got = {r.id: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(7, 40), 7), 3: 3, 50: 50, 60: 50}


def test_equal_words_have_equal_hashes():
    import pyarrow as pa
    texts = ["a bc", None, "", "bc\ta", "x" * 5000 + " bc", " bc "]
    seen: dict = {}
    for size in (1, 8, 1 << 18):
        for part in words.slices(pa.chunked_array([texts[:2], texts[2:]], pa.string()), size):
            found = words.words(part, words.SPACED)
            for row in range(part.rows):
                own = found_words(texts[part.begin + row])
                hashes = found.hashes[found.first[row]:found.first[row + 1]]
                assert len(own) == len(hashes)
                assert all(seen.setdefault(w, h) == h for w, h in zip(own, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)
