"""Image files opened by path, stored tag responses, and the registry of versions."""

from __future__ import annotations

import os

import pytest

from boxdata.plans import registry, status
from boxdata.sources import image_files, snapshots, tag_responses
from tests.test_images import png_bytes


def test_named_files_are_opened(spark, tmp_path, monkeypatch):
    """File names with signs that some readers decode, made up for the test."""
    monkeypatch.setattr(image_files, "BATCH_BYTES", 300)
    picture = png_bytes(20, 30, (9, 9, 9))
    files = {"a/plain.png": picture, "a/50%25 off +1.png": picture, "a/ spaced é.PNG": picture, "a/large.png": png_bytes(900, 400, (1, 2, 3)),
             "a/empty.png": b"", "a/cut.png": picture[:40], "nobody.png": picture}
    for name, content in files.items():
        os.makedirs(os.path.dirname(tmp_path / "root" / name), exist_ok=True)
        (tmp_path / "root" / name).write_bytes(content)
    (tmp_path / "secret.png").write_bytes(picture)
    named = [*files][:-1] + ["a/50% off +1.png", "a", "a/gone.png", "../secret.png"]
    rows = [("objstore://" + n,) for n in named] + [(None,), ("objstore://a/plain.png",)]
    found, lost = image_files.fetch(spark.createDataFrame(rows, "path string"), str(tmp_path / "root"), str(tmp_path / "out"))
    got = {r.path.removeprefix("objstore://"): r for r in found.collect()}
    assert {n: bytes(r.content) for n, r in got.items()} == {n: files[n] for n in [*files][:4]}
    assert (got["a/large.png"].height, got["a/large.png"].width, got["a/large.png"].length) == (400, 900, len(files["a/large.png"]))
    assert {r.path.removeprefix("objstore://"): r.reason for r in lost.collect()} == {
        "a/empty.png": "empty", "a/cut.png": "unreadable", "a/50% off +1.png": "missing", "a": "missing",
        "a/gone.png": "missing", "../secret.png": "missing"}


def test_tag_responses(spark, tmp_path):
    """Names that need quoting are made up for the test."""
    entries = [(5, 1, 'seal "broken"; a, b'), (6, None, " É 漢字 "), (5, 2, "seal"), (5, 2, "seal"), (None, 3, None)]
    tags = spark.createDataFrame([("ns 1/2", 7, entries), ("8", 8, [])],
                                 "namespace string, version_id long, tags array<struct<id:long,labelMapId:int,name:string>>")
    tag_responses.write(tags, str(tmp_path / "stored"))
    got = [tuple(r) for r in tag_responses.read(spark, str(tmp_path / "stored")).orderBy("pos").collect()]
    assert got == [("ns 1/2", 7, i, *e, i in (1, 3, 4)) for i, e in enumerate(entries)]


@pytest.mark.parametrize("response", ['{"data": {"files": []}}', '{"data": null}', "<html>busy</html>", "", None])
def test_a_response_without_tags_fails(spark, response):
    good = '{ "data" :\n{"tags": [{"name": "x", "id": 1}] } }'
    rows = spark.createDataFrame([("ns", 1, good), ("ns", 42, response)], "namespace string, version_id long, value string")
    assert tag_responses.parse(rows.where("version_id = 1")).collect()[0][2:] == (0, 1, None, "x", True)
    with pytest.raises(Exception, match="ns version 42"):
        tag_responses.parse(rows).collect()


def test_tables_are_replaced_in_one_step(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a", None), (None, "b", 2.0)], "k long, name string, v double")
    with pytest.raises(FileNotFoundError):
        snapshots.current(spark, table)
    assert snapshots.replace(rows, table, ["k"]) and not snapshots.replace(rows.orderBy("name"), table, ["k"])
    os.makedirs(tmp_path / "table/generation=1")  # what a failed write leaves
    assert not snapshots.replace(rows, table, ["k"]) and snapshots.current(spark, table).count() == 2
    assert snapshots.replace(rows.where("k = 1"), table, ["k"])
    assert [r.name for r in snapshots.current(spark, table).collect()] == ["a"]
    with pytest.raises(ValueError, match="several rows"):
        snapshots.replace(rows.unionAll(rows), table, ["k"])
