"""Language, toxicity and quality on invented texts, and the whole pipeline on a small table."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from boxdata.llm import language, quality, toxicity
from tests.llm.conftest import SCHEMA, invent

SWEAR = ["blorgface", "snarkwit"]  # stand-ins for insults


def test_language(spark, odd_docs, no_docs):
    rows = [(i, invent(i, 40, lang), lang) for i in range(300) for lang in (["en", "xx"][i % 2],)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(docs, docs.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert sum(r.lang_pred == ["en", "xx"][r.doc_id % 2] for r in got) >= 98
    odd = {r.doc_id: r for r in language.identify(odd_docs, docs).collect()}
    assert odd[60].lang_pred == odd[61].lang_pred == odd[62].lang_pred == "und" and odd[65].lang_pred != "und"
    assert {r.lang_pred for r in language.identify(odd_docs, no_docs).collect()} == {"und"}
    kept = language.keep_identified(odd_docs, docs)
    assert kept.columns == odd_docs.columns and 0 < kept.count() < odd_docs.count()


def test_letters_and_mixed_languages(spark, no_docs):
    """Number signs are no letters; a text in two languages is clean; without labels lettered texts stay."""
    rows = [(i, invent(i, 40, lang), lang) for i in range(300) for lang in (["en", "xx"][i % 2],)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½ ² ①"), (2, "漢字"), (3, invent(7, 200) + " " + invent(8, 200, "xx")), (4, "12 34"), (5, None)],
                                "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, docs).collect()}
    assert got[1] == got[4] == got[5] == "und" and "und" not in (got[2], got[3])
    assert 3 in {r.doc_id for r in language.keep_identified(odd, docs).collect()}
    assert {r.doc_id for r in language.keep_identified(odd, no_docs).collect()} == {2, 3}


def test_long_texts_teach_from_end_to_end(spark):
    """The only sign of a label stands at the end of very long texts."""
    rows = [(i, invent(i, 4000) + (" blorgface" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    short = spark.createDataFrame([(1, "you blorgface"), (2, "you there")], "doc_id long, text string")
    known = {r.doc_id: r.score for r in toxicity.score_documents(short.unionByName(docs.drop("toxic")), docs.where("doc_id > 2")).collect()
             if r.doc_id < 3}
    assert known[1] > 3 * known[2]  # a word never seen would leave both alike
    piece = quality.pieces(pa.array(["a" * 100_000 + "b" * 1000]))[0].as_py()
    assert len(piece) <= 20 * 1024 and piece.endswith(b"b")
    windows = language.sample_windows(pa.array(["a" * 100_000 + "b" * 256, ""])).to_pylist()
    assert windows[0].rstrip(b"\0").endswith(b"b") and len(windows[0]) == 8 * 256 and windows[1] == b""


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, toxic int, quality int")
    assert toxicity.score_documents(no_docs, labels).count() == quality.score_documents(no_docs, labels).count() == 0
    assert language.identify(no_docs, no_docs).count() == 0


def test_toxicity(spark, odd_docs, no_docs):
    pick = random.Random(3)
    rows = []
    for i in range(900):
        words = invent(i, 60).split()
        if i % 3 == 0:
            words[pick.randrange(60)] = pick.choice(SWEAR)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(docs, docs.where("doc_id < 600")).where("doc_id >= 600").collect()
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in got) >= 290
    assert toxicity.score_documents(odd_docs, docs).where("score is null").count() == 0
    assert {r.score for r in toxicity.score_documents(odd_docs, no_docs.selectExpr("doc_id", "1 as toxic")).collect()} != {None}


def test_quality(spark, odd_docs, no_docs):
    rows = [(i, invent(i, 80) if i % 2 else invent(i, 80).replace(" ", "%%% ").upper(), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_documents(docs, docs.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 195
    assert quality.score_documents(odd_docs, docs).where("score is null").count() == 0
    assert quality.score_documents(odd_docs, no_docs.selectExpr("doc_id", "1 as quality")).count() == odd_docs.count()


def test_pipeline(spark, odd_rows, tmp_path):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, odd_rows[3][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in out.collect()}
    assert out.columns == [*docs.columns, "shard"]
    assert not ids & {*range(21, 34), 40, 41, 42, 60, 61, 62} and odd_rows[3][0] not in ids and ids & set(range(12))


def test_columns_of_any_name(spark, tmp_path):
    """Columns that the stages could take for their own come back as they were; repeated rows may hold maps."""
    names = ("_key", "_id", "_text", "_copies", "_copy", "_slot", "key", "row")
    rows = [(i % 7, invent(i % 7, 40), "s", *[f"{n}{i % 7}" for n in names], {"a": i % 7}) for i in range(14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
                                 + ", tags map<string,int>")
    spark.createDataFrame([(1, "nothing of the kind stands in any text")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, str(tmp_path))
        got = docs.drop("shard").collect()
        assert {r.doc_id for r in got} == set(range(7)) and all(tuple(r) == rows[r.doc_id] for r in got), name


def test_repeated_and_missing_ids(spark, tmp_path):
    text = {i: invent(900 + i, 60) for i in range(6)}
    rows = [(1, text[0], "a"), (1, text[0], "b"), (2, text[1], "a"), (None, text[1], "a"), (3, text[1], "a"), (3, text[2], "a"),
            (None, text[3], "a"), (None, text[3], "a"), (None, text[4], "a"), (4, text[4] + " " + text[5], "a"), (4, text[5], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = {rows[i] for i in (0, 2, 5, 6, 8, 9, 10)}
    assert kept.count() == len(want) and {tuple(r) for r in kept.collect()} == want
    spark.createDataFrame([(1, text[4])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.without_benchmark_items(spark, kept, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == want - {rows[8], rows[9]}
