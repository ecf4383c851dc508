"""Jobs that explain detections and choose settings, against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from boxdata.functions import matching
from boxdata.plans import dataset, model_review
from boxdata.plans.sql_common import CLASSED_BOXES_CTE

from . import coco_reference as ref
from .conftest import duckdb_query


class Small:
    """The small tables as plain rows."""

    def __init__(self, spark, tables_dir):
        self.dets = [r.asDict() for r in spark.read.parquet(f"{tables_dir}/detections.parquet").collect()]
        self.runs = {(d["run"], d["version_id"]) for d in self.dets}
        self.boxes = defaultdict(list)  # every drawn box of an image, in order
        for vid, path, *b in duckdb_query(tables_dir, "WITH " + CLASSED_BOXES_CTE + """
                SELECT version_id, url, label_id, xmin, ymin, xmax, ymax, tag_pos, ann_pos
                FROM cboxes WHERE n_points > 0 ORDER BY tag_pos, ann_pos""").rows:
            self.boxes[(vid, path)].append((b[0], tuple(b[1:5]), b[5], b[6]))
        self.files = {tuple(r) for r in duckdb_query(
            tables_dir, "SELECT DISTINCT version_id, unnest(data.files).url FROM annotation_pages").rows}

    def exported(self, above: float = -1.0) -> list[dict]:
        return ref.caps(ref.nms([d for d in ref.unique(self.dets) if d["label_id"] != 0 and d["score"] > above]))


@pytest.fixture(scope="module")
def small(spark, sf_small):
    return Small(spark, sf_small)


def by_image(dets: list[dict]) -> dict:
    groups = defaultdict(list)
    for d in sorted(dets, key=ref.order):
        groups[(d["run"], d["version_id"], d["path"])].append(d)
    return groups


def take(d: dict, boxes: list[tuple], fits, level: float = 0.5) -> int | None:
    """The last of the boxes with the highest overlap at or above the level, among those that fit."""
    best = max(((ref.iou(ref.box(d), b[1]), j) for j, b in enumerate(boxes) if fits(j)), default=(0, 0))
    return best[1] if best[0] >= level else None


def test_matching_of_optional_boxes():
    pick = np.random.default_rng(5)
    for _ in range(200):
        ious = np.round(pick.random((pick.integers(0, 9), pick.integers(0, 7))), 1)
        optional = pick.random(ious.shape[1]) < 0.5
        got = matching.greedy_match(ious, [0.3, 0.6], optional)
        for level, row in zip([0.3, 0.6], got, strict=True):
            used = set()
            for i, j in enumerate(row):
                free = [(not optional[k], ious[i, k], k) for k in range(ious.shape[1]) if k not in used and ious[i, k] >= level]
                assert j == (max(free)[2] if free else -1)
                used.add(j)


def test_class_confusion(spark, sf_small, small):
    want, left = Counter(), Counter()
    for run, vid in small.runs:
        for (v, path), boxes in small.boxes.items():
            if v == vid and (v, path) in small.files:
                left.update((run, b[0]) for b in boxes if b[0] is not None)
    for (run, vid, path), dets in by_image(small.exported(0.5)).items():
        if (vid, path) not in small.files:
            continue
        boxes, used = [b for b in small.boxes[(vid, path)] if b[0] is not None], set()
        for d in dets:
            j = take(d, boxes, lambda k: k not in used)
            used.add(j)
            want[(run, None if j is None else boxes[j][0], d["label_id"])] += 1
            if j is not None:
                left[(run, boxes[j][0])] -= 1
    want.update({(run, label, None): n for (run, label), n in left.items() if n})
    got = {(r.run, r.gt_label_id, r.det_label_id): r.n for r in model_review.class_confusion(spark, sf_small).collect()}
    assert got == dict(want)


def test_annotation_review_queue(spark, sf_small, small):
    want = set()
    for (run, vid, path), dets in by_image(small.exported(0.5)).items():
        if (vid, path) not in small.files:
            continue
        boxes, taken = small.boxes[(vid, path)], {}
        for d in dets:
            j = take(d, boxes, lambda k: k not in taken.values() and boxes[k][0] == d["label_id"])
            if j is not None:
                taken[d["det_id"]] = j
        for d in dets:
            if d["det_id"] in taken:
                continue
            row = (run, path, d["det_id"], d["label_id"], d["score"])
            if take(d, boxes, lambda k: True) is None:
                want.add((*row, "missing_box", None, None, None))
            elif (j := take(d, boxes, lambda k: k not in taken.values())) is not None:
                want.add((*row, "other_class", boxes[j][2], boxes[j][3], boxes[j][0]))
    got = [tuple(r) for r in model_review.annotation_review_queue(spark, sf_small).collect()]
    assert len(got) == len(want) and set(got) == want and {r[5] for r in got} == {"missing_box", "other_class"}


def mean_precision_and_recall(flags: dict, counts: dict) -> tuple:
    """``flags``: per (class, level), (order, hit) of the detections that count."""
    if not counts:
        return None, None
    precision, recall = [], []
    for label, n in counts.items():
        for level in range(10):
            hits, at = 0, []
            for i, (_, hit) in enumerate(sorted(flags.get((label, level), [])), 1):
                hits += hit
                at.append((hits, hits / i))
            precision.append(sum(max((p for c, p in at if c * 100 >= k * n), default=0.0) for k in range(101)) / 101)
            recall.append(hits / n)
    return sum(precision) / len(precision), sum(recall) / len(recall)


def test_postprocessing_sweep(spark, sf_small, small):
    got = {(r.run, r.suppression_iou, r.max_per_image): r for r in model_review.postprocessing_sweep(
        spark, sf_small, most=(3, 100)).collect()}
    gt = defaultdict(list)
    for (vid, path), boxes in small.boxes.items():
        for i, b in enumerate(boxes):
            if b[0] is not None:
                gt[(vid, path, b[0])].append((i, b[1]))
    plain = [d for d in ref.unique(small.dets) if d["label_id"] != 0]
    for limit in (0.5, 0.6, 0.7):
        kept = ref.top_k(ref.nms(plain, limit), ("run", "path", "label_id"), 100)
        for most in (3, 100):
            dets = ref.top_k(kept, ("run", "path"), most)
            sizes, want = Counter(d["run"] for d in dets), ref.evaluate(dets, gt, [-1.0], lambda d: d)
            for run, _ in small.runs:
                r = got[(run, limit, most)]
                assert r.n_detections == sizes[run]
                if (run, -1.0) in want:
                    assert (r.map, r.ar) == pytest.approx(want[(run, -1.0)])
    assert len(got) == 6 * len(small.runs)


def test_class_score_thresholds(spark, sf_small, small):
    val = {(r[1], r[2]) for r in duckdb_query(
        sf_small, f"SELECT namespace, version_id, url FROM ({dataset.SPLIT_DATASET_SQL}) WHERE split = 'val'").rows}
    counts, gt = defaultdict(Counter), defaultdict(list)
    for image in val:
        for i, b in enumerate(small.boxes[image]):
            if b[0] is not None:
                counts[image[0]][b[0]] += 1
                gt[(*image, b[0])].append((i, b[1]))
    dets = [d for d in small.exported() if (d["version_id"], d["path"]) in val]
    matched = ref.match(dets, gt)
    want = {}
    for run, vid in small.runs:
        for label, n in counts[vid].items():
            mine = [(d["score"], matched[(run, d["path"], d["det_id"])][0] is not None) for d in dets
                    if d["run"] == run and d["label_id"] == label]
            tried = []
            for k in range(1, 20):
                above = [hit for score, hit in mine if score > k / 20]
                tried.append((Fraction(2 * sum(above), len(above) + n), -k, len(above), sum(above)))
            f1, k, kept, hits = max(tried)
            want[(run, label)] = (n, -k / 20, hits / kept if kept else None, hits / n, float(f1))
    got = {(r.run, r.label_id): tuple(r)[2:] for r in model_review.class_score_thresholds(spark, sf_small).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
