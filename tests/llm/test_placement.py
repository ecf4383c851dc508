"""Mixing, sharding, fingerprints, site lines and benchmark items."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxdata.llm import decontamination, fingerprints, lines, mixing, sharding
from tests.llm.conftest import invent


def shared_out(sizes: list[int], most: int = 3) -> list[float]:
    """Targets by sharing the excess out again and again."""
    weights, total = [i % 3 + 1 for i in range(len(sizes))], sum(sizes)
    full: set = set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        target = [most * s if i in full else rest * weights[i] / free for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and target[i] > most * s}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), s) for k, (s, n) in enumerate((("a", 4000), ("b", 60), ("c", 900), (None, 500)))
            for i in range(k * 10000, k * 10000 + n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.plan_mix(docs).collect()
    names = {r[0]: r[2] for r in rows}
    sizes = Counter()
    for r in got:
        sizes[names[r.doc_id]] += r.size
    want = dict(zip(("a", "b", "c", None), shared_out([sizes[s] for s in ("a", "b", "c", None)]), strict=True))
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(want[names[r.doc_id]]) and r.source_size == sizes[names[r.doc_id]]
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[names[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 100 for s in want)
    again = mixing.plan_mix(docs.repartition(7)).collect()
    assert sorted(again) == sorted(got)
    assert mixing.mix(docs).count() == sum(r.copies for r in got)


def test_documents_lie_where_the_table_says(spark):
    """Every shard of the lookup table gets its share, and a row's shard is that of its slot."""
    shards, slots = ["a", "b", "c"], 101
    owner = sharding.fill_slots(shards, slots)
    placed = sharding.assign_shards(spark.range(3000).selectExpr("id as doc_id", "'x' as text"), shards, slots=slots)
    rows = placed.withColumn("slot", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(slots))).collect()
    assert len(rows) == 3000 and all(r.shard == shards[owner[r.slot]] for r in rows)
    assert max(Counter(owner).values()) - min(Counter(owner).values()) <= 1 and min(Counter(r.shard for r in rows).values()) > 800


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.plan_mix(odd_docs).count() == odd_docs.count()
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.distinct().exceptAll(odd_docs.distinct()).count() == 0
    assert mixing.plan_mix(no_docs).collect() == [] == mixing.mix(no_docs).collect()


def test_shards_are_even_and_stable(spark, odd_docs, no_docs, tmp_path):
    names = [f"n{i}" for i in range(10)]
    owner = sharding.fill_slots(names)
    assert max(Counter(owner).values()) - min(Counter(owner).values()) <= 1
    fewer = sharding.fill_slots(names[:-1])
    assert sum(a != b for a, b in zip(owner, fewer, strict=True) if a != 9) < 0.1 * len(owner)
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_slots(names, 100)
    placed = sharding.assign_shards(odd_docs, names)
    assert placed.count() == odd_docs.count()
    assert placed.where("doc_id is not null").groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sharding.write_shards(placed, str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs, names).collect() == []


def shingle_set(text):
    w = (text or "").split()
    return {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()


def test_fingerprints(spark, no_docs):
    texts = {1: invent(1, 60), 2: None, 3: invent(1, 60), 5: " ".join(invent(1, 60).split()[:50]), 9: "a b", 12: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert got[1].fingerprint == got[3].fingerprint != got[5].fingerprint and got[2].fingerprint == got[12].fingerprint == ""
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        a, b = shingle_set(texts[i]), shingle_set(texts[after])
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        c = shingle_set(text[:len(text) - half] + other[:half])
        assert got[i].near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert got[i].near_edited == pytest.approx(len(a & c) / len(a | c) if a | c else 1)
    assert fingerprints.compare_edited(no_docs).collect() == []


def test_sketches_merge_and_estimate(spark):
    docs = spark.createDataFrame([("g", invent(1, 3000)), ("g", invent(2, 3000)), ("h", invent(1, 3000))], "g string, text string")
    parts = fingerprints.with_sketch(docs, "text", "s")
    merged = {r.g: r.s for r in fingerprints.merge_by(parts, "g", "s").collect()}
    row = spark.createDataFrame([(merged["g"], merged["h"])], "g array<long>, h array<long>").select(
        fingerprints.distinct_shingles(F.col("g")), fingerprints.resemblance(F.col("g"), F.col("h")),
        fingerprints.containment(F.col("h"), F.col("g"))).head()
    assert row[0] == pytest.approx(5992, rel=0.3) and row[1] == pytest.approx(0.5, abs=0.15) and row[2] > 0.7


def test_odd_documents_have_fingerprints(odd_docs):
    assert fingerprints.compare_edited(odd_docs).count() == odd_docs.count()


def test_site_lines(spark):
    rows = [(i, f"https://User@A.example:80/{i}", f"<p>Menu</p><script>x</script><div>page {i}<br>text &amp; more</div>") for i in range(10)]
    rows += [(20, "http://b.example/", "<p>Menu</p>"), (21, None, None), (22, "", "<li>one<li>two"), (20, "http://b.example/", "<p>Menu</p>")]
    got = lines.remove_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    assert {(r.host, r.n_lines, r.n_removed, r.text) for r in got if r.page_id == 3} == {("a.example", 3, 2, "page 3")}
    assert [r.text for r in got if r.page_id == 20] == ["Menu", "Menu"]
    assert {r.page_id: r.text for r in got if r.page_id > 20} == {21: "", 22: "one\ntwo"}


def test_benchmark_items(spark, odd_docs):
    items = {1: invent(70, 30), 2: invent(71, 14), 3: "three words only", 4: None, 5: " "}
    words = items[1].split()
    texts = {1: invent(5, 50) + "\n" + items[1].upper().replace(" ", ", ") + " " + invent(6, 50), 2: items[2], 3: "these are three words, only",
             4: " ".join(words[:15] + invent(7, 40).split() + words[15:]), 5: None, 6: "", 7: " ".join(words[:29]), 8: " ".join([*words[:29], "new", "words"])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for lot_bytes in (1 << 20, 200):
        got = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, bench, lot_bytes=lot_bytes).collect()}
        assert set(got) == {(1, 1), (2, 2), (3, 3), (7, 1), (8, 1)}
        assert got[7, 1].similarity == pytest.approx(25 / 26) and got[7, 1].n_words == 29
        assert got[1, 1].similarity == 1 and got[1, 1].first_word == 50 and got[1, 1].n_words == 30
    assert decontamination.find_items(odd_docs, bench.limit(0)).collect() == []
    assert decontamination.find_items(odd_docs, bench).where("item_id > 3").collect() == []


def likeness(texts: dict, items: dict) -> dict:
    """Best weighted similarity of each text's windows with each item, by plain counting."""
    def shingles(text):
        found = text.lower().split()
        return [tuple(found[i:i + 5]) for i in range(len(found) - 4)]

    bags = {i: shingles(text) for i, text in items.items()}
    having = Counter(s for bag in {tuple(b) for b in bags.values()} for s in set(bag))
    best = {}
    for item, bag in bags.items():
        mine, mean = Counter(bag), sum(1 / having[s] for s in bag) / len(bag)
        for doc, text in texts.items():
            every = shingles(text)
            for at in range(max(1, len(every) - len(bag) + 1)):
                window = Counter(every[at:at + len(bag)])
                weight = {s: 1 / having[s] if s in mine else mean for s in mine | window}
                s = sum(weight[x] * n for x, n in (mine & window).items()) / sum(weight[x] * n for x, n in (mine | window).items())
                best[doc, item] = max(s, best.get((doc, item), 0))
    return best


def test_changed_items_equal_plain_search(spark):
    pick, phrase = random.Random(5), invent(90, 12)
    items = {i: invent(200 + i, pick.randint(12, 40)) + (" " + phrase if i % 3 == 0 else "") for i in range(30)}
    texts = {}
    for doc in range(150):
        words = items[doc % 30].split()
        if doc >= 30:
            words[doc // 30 - 1] = "changed" + str(doc)
        texts[doc] = " ".join([invent(300 + doc, pick.randint(0, 30)), *words, invent(500 + doc, pick.randint(0, 30))])
    want = {pair: s for pair, s in likeness(texts, items).items() if s >= 0.8}
    got = decontamination.find_items(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                     spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == pytest.approx(want)
    assert sum(s < 0.95 for s in want.values()) > 20


def test_lookup_finds_all_hashes_within_the_radius():
    pick = np.random.default_rng(3)
    hashes = pick.integers(0, 2**64, 40, np.uint64)
    items = decontamination.group([decontamination.Item(i, np.zeros(9, np.uint64), None, None, 9.0, h) for i, h in enumerate(hashes)])
    asked = np.concatenate([hashes ^ np.bitwise_or.reduce(np.uint64(1) << pick.choice(64, n, False).astype(np.uint64))
                            for n in (1, 8, 15, 19, 20)])
    near = np.bitwise_count(asked[:, None] ^ hashes) <= decontamination.RADIUS
    assert set(decontamination.within_radius(asked, items)) == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


def test_items_that_share_phrases(spark):
    twice, phrase = invent(80, 59), invent(81, 50)
    items = [(1, twice), (2, twice.upper()), (3, phrase + " " + invent(82, 9)), (4, phrase + " " + invent(83, 9))]
    changed = [text.split() for _, text in (items[0], items[2])]
    for text in changed:
        text[25] = "changed"
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(changed)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [sorted(decontamination.find_items(docs, bench, lot_bytes=n).collect()) for n in (1 << 20, 200)]
    assert got[0] == got[1] and [(r.doc_id, r.item_id) for r in got[0]] == [(0, 1), (0, 2), (1, 3)]
    assert got[0][0].similarity == pytest.approx(50 / 60)


def test_items_in_typographic_text(spark):
    words = invent(84, 39).split()
    words[10], words[20] = "'" + words[10] + "'", words[20] + " - it's"
    item = " ".join(words)
    page = item.replace(" '", " \u2018").replace("'", "\u2019").replace(" - ", "\u00a0\u2014 ").replace(words[30], words[30][:1] + "\u00ad" + words[30][1:])
    docs = spark.createDataFrame([(1, page)], "doc_id long, text string")
    got = decontamination.find_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [r.similarity for r in got] == [1]
