"""Streams into upsert tables: snapshots of the change log, and going on after a stop."""

from pyspark.sql import functions as F

from boxdata import tables
from boxdata.plans import dataset
from boxdata.streaming import annotation_stream, best_checkpoint_stream, changelog


def _halves(spark, tables_dir, name, by, folder):
    """Yield a stream source after each half of a table, in order of ``by``, has landed in ``folder``."""
    rows = tables.load(spark, tables_dir, name)
    key = F.col(by).cast("double")
    cut = rows.select(key.alias("k")).approxQuantile("k", [0.5], 0.01)[0]
    for half in (key <= cut, key > cut):
        rows.where(half).write.mode("append").parquet(folder)
        yield spark.readStream.schema(tables.SCHEMAS[name]).parquet(folder)


def _same(got, want):
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_snapshots_replace_older_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    table = str(tmp_path / "table")
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("b", 3), ("b", 4)]]):
        changelog.write_batch(spark.createDataFrame(rows, "k string, v int"), table, batch,
                              changelog.last_written(["k"]))
    got = changelog.current(spark, table, ["k"])
    assert sorted(map(tuple, got.collect())) == [("a", 2), ("b", 3), ("b", 4)]
    assert changelog.history(spark, table).count() == 4  # a and b from the snapshot, and the last batch


def test_annotations_go_on_after_a_stop(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 1)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for source in _halves(spark, sf_small, "annotation_pages", "fetched_at", str(tmp_path / "source")):
        annotation_stream.run(spark, source, tables.load(spark, sf_small, "version_tags"), table,
                              checkpoint).awaitTermination()
    _same(annotation_stream.current_table(spark, table), dataset.current_boxes(spark, sf_small))
