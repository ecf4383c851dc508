"""The queries over whole folders: folds are held out, and labels of held-out documents teach nothing."""

from __future__ import annotations

import zlib

from boxdata.llm import queries
from tests.llm.conftest import invent


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_held_out_labels_teach_nothing(spark, tmp_path):
    docs = [(i, invent(i, 60, ("en", "xx")[i % 2]) + (" blorgface" if i % 3 == 0 else ""), ("en", "xx")[i % 2]) for i in range(240)]
    scores = []
    for wrong in (False, True):
        folder = tmp_path / str(wrong)
        labels = [(i, int((i % 2 == 0) != (wrong and held_out(i, 3, 1))), int((i % 3 == 0) != (wrong and held_out(i, 3, 1)))) for i, *_ in docs]
        langs = [(i, t, "zz" if wrong and held_out(i, 4, 2) else lang) for i, t, lang in docs]
        spark.createDataFrame(langs, "doc_id long, text string, lang string").coalesce(1).write.parquet(str(folder / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(str(folder / "labels.parquet"))
        found = [f(spark, str(folder)).orderBy("doc_id").collect() for f in (queries.toxicity_scores, queries.quality_scores, queries.languages)]
        assert [[r.held_out for r in rows] for rows in found] == [
            [held_out(i, folds, fold) for i, *_ in docs] for folds, fold in ((3, 1), (3, 1), (4, 2))]
        scores.append([[(r.doc_id, round(r.score, 6)) for r in rows] for rows in found])
    assert scores[0] == scores[1]
