"""Detection post-processing and evaluation: worked cases and a plain-Python restatement."""

from collections import defaultdict

import pytest

from boxdata.operators import detections as dt
from boxdata.plans.sql_common import CLASSED_BOXES_CTE
from .conftest import duckdb_query

DET_SCHEMA = ("run string, version_id long, path string, det_id int, label_id int, score double, "
              "xmin double, ymin double, xmax double, ymax double")
GT_SCHEMA = ("namespace string, version_id long, path string, gt_index int, label_id int, "
             "xmin double, ymin double, xmax double, ymax double")


def test_suppression_worked_case(spark):
    rows = [("r", 1, "p", 0, 1, 0.9, 0.0, 0.0, 0.5, 0.5),
            ("r", 1, "p", 1, 1, 0.8, 0.1, 0.0, 0.6, 0.5),
            ("r", 1, "p", 2, 1, 0.7, 0.2, 0.0, 0.7, 0.5),
            ("r", 1, "p", 3, 2, 0.6, 0.1, 0.0, 0.6, 0.5)]
    kept = dt.suppress(spark.createDataFrame(rows, DET_SCHEMA))
    assert sorted(r.det_id for r in kept.collect()) == [0, 2, 3]


def _golden(spark):
    gt = spark.createDataFrame([("ns", 1, "p", 0, 1, 0.0, 0.0, 0.5, 0.5),
                                ("ns", 1, "p", 1, 1, 0.5, 0.5, 1.0, 1.0)], GT_SCHEMA)
    dets = spark.createDataFrame([("r", 1, "p", 0, 1, 0.9, 0.0, 0.0, 0.5, 0.5),
                                  ("r", 1, "p", 1, 1, 0.8, 0.0, 0.5, 0.25, 0.75),
                                  ("r", 1, "p", 2, 1, 0.7, 0.5, 0.5, 1.0, 0.8125)], DET_SCHEMA)
    return dets, gt


def _load(spark, tables_dir):
    dets = [r.asDict() for r in spark.read.parquet(f"{tables_dir}/detections.parquet").collect()]
    gt_rows = duckdb_query(tables_dir, "WITH " + CLASSED_BOXES_CTE + """
        SELECT version_id, url AS path, label_id, xmin, ymin, xmax, ymax,
               row_number() OVER (PARTITION BY version_id, url ORDER BY tag_pos, ann_pos) - 1 AS gi
        FROM cboxes WHERE n_points > 0 AND label_id IS NOT NULL""").rows
    gt = defaultdict(list)
    for vid, path, label, x0, y0, x1, y1, gi in gt_rows:
        gt[(vid, path, label)].append((gi, (x0, y0, x1, y1)))
    return dets, gt


@pytest.fixture(scope="module")
def small(spark, sf_small):
    return _load(spark, sf_small)
