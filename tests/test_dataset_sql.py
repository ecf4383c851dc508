"""Dataset jobs against their reference SQL at the 0.01 scale."""

import pytest

from boxdata.plans import dataset as ds

from pyspark.sql import functions as F

from .conftest import assert_same_rows, duckdb_query, normalized_rows, spark_rows

CASES = [
    (ds.select_dataset, ds.SELECT_DATASET_SQL),
    (ds.flatten_annotations, ds.FLATTEN_ANNOTATIONS_SQL),
    (ds.polygon_to_box, ds.POLYGON_TO_BOX_SQL),
    (ds.resolve_tag_ids, ds.RESOLVE_TAG_IDS_SQL),
    (ds.dedupe_annotation_files, ds.DEDUPE_ANNOTATION_FILES_SQL),
    (ds.quarantine_annotations, ds.QUARANTINE_ANNOTATIONS_SQL),
    (ds.box_quality_report, ds.BOX_QUALITY_REPORT_SQL),
    (ds.basename_collisions, ds.BASENAME_COLLISIONS_SQL),
    (ds.class_count, ds.CLASS_COUNT_SQL),
    (ds.merge_tag_dictionary, ds.MERGE_TAG_DICTIONARY_SQL),
    (ds.label_map_items, ds.EXPORT_LABEL_MAPS_SQL),
    (ds.split_dataset, ds.SPLIT_DATASET_SQL),
    (ds.split_sizes, ds.SPLIT_SIZES_SQL),
    (ds.paginate, ds.PAGINATE_SQL),
    (ds.class_split_balance, ds.CLASS_SPLIT_BALANCE_SQL),
    (ds.version_dataset_summary, ds.VERSION_DATASET_SUMMARY_SQL),
    (ds.current_boxes, ds.CURRENT_BOXES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duckdb_query(sf_mid, sql))


def _parse_lists(rows, cols):
    out = []
    for row in rows:
        d = dict(zip(cols, row))
        for c in ("xmins", "xmaxs", "ymins", "ymaxs"):
            d[c] = tuple(float(x) for x in d[c].split(";")) if d[c] else ()
        out.append(tuple(d[c] for c in cols))
    return out


def test_pack_manifest_matches_reference_after_parsing(spark, sf_mid):
    got = ds.pack_manifest(spark, sf_mid)
    cols = got.columns
    ref = duckdb_query(sf_mid, ds.PACK_MANIFEST_SQL)
    assert normalized_rows(_parse_lists(spark_rows(got, cols), cols)) == \
        normalized_rows(_parse_lists(ref.select(cols), cols))


def test_tag_exports_merge_in_any_order(spark, sf_small, tmp_path):
    """Exports that come in slices, the newest first, give the same dictionary as all at once."""
    from boxdata import tables
    from boxdata.operators import tags
    rows = tables.load(spark, sf_small, "version_tags")
    cut = rows.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    for part in (F.col("updated_at") > cut, F.col("updated_at") <= cut):
        tags.merge_into(spark, str(tmp_path), rows.where(part))
    want = ds.merge_tag_dictionary(spark, sf_small)
    assert set(map(tuple, tags.read_current(spark, str(tmp_path)).collect())) == set(map(tuple, want.collect()))
