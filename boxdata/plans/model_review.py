"""Jobs that explain a model's detections: class mix-ups, doubtful annotations, accuracy by object size,
and the export and score settings that suit each run."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxdata import tables
from boxdata.functions.geometry import BOX_FIELDS
from boxdata.functions.matching import greedy_match, iou_matrix, iou_of, keep_best, match_pairs, pairs_within, places
from boxdata.operators import annotations as ann
from boxdata.operators import detections as dt
from boxdata.operators import evaluation as ev
from boxdata.operators import images as img
from boxdata.operators import split
from boxdata.operators.image_pass import NONE, Columns, boxes_of, over_batches, over_images
from boxdata.session import materialize, partitions_for

#: Object sizes by area in pixels, ends included.
OBJECT_SIZES = {"small": (0.0, 32.0 * 32), "medium": (32.0 * 32, 96.0 * 96), "large": (96.0 * 96, float("inf"))}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "detections").select(*dt.DET_COLS)


def _runs(dets: DataFrame) -> DataFrame:
    return dets.select("run", "version_id").distinct()


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.current_files(tables.load(spark, tables_dir, "annotation_pages"))


def _tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "version_tags")


def _on_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows whose image is one of ``files``."""
    return rows.join(files.select("version_id", F.col("url").alias("path")), ["version_id", "path"], "left_semi")


def _confident(spark: SparkSession, tables_dir: str, files: DataFrame, threshold: float) -> DataFrame:
    """Exported detections above ``threshold`` on files of the run's version.

    Suppression and caps visit detections by descending score, so the
    threshold may go first and fewer rows are carried through them.
    """
    dets = dt.above(_raw(spark, tables_dir), threshold)
    return dt.post_process(_on_files(dets, files).select(*dt.DET_COLS), drop_background=True)


def _same_class(ious: np.ndarray, a: Columns, b: Columns) -> np.ndarray:
    """Overlaps of boxes of one class; those of two classes count as none."""
    return np.where(a["label_id"][:, None] == b["label_id"], ious, 0.0)


def _overlaps(a: Columns, b: Columns, a_at: np.ndarray, b_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of boxes of one image and class, and how much they overlap."""
    i, j = pairs_within(a_at, b_at)
    same = a["label_id"][i] == b["label_id"][j]
    i, j = i[same], j[same]
    return i, j, iou_of(boxes_of(a)[i], boxes_of(b)[j])


def _or_null(name: str) -> Column:
    return F.when(F.col(name) != NONE, F.col(name)).alias(name)


# --- mix-ups and annotation mistakes ------------------------------------------------

def class_confusion(spark: SparkSession, tables_dir: str, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """How often each run reports one class for objects of another, misses them, or sees what is not there.

    Detections above ``threshold`` take ground-truth boxes of any class, one
    each. Objects that none took count under a null ``det_label_id``, and
    detections that took none under a null ``gt_label_id``.
    """
    files = _files(spark, tables_dir)
    gt = ev.ground_truth(files, _tags(spark, tables_dir)).select("version_id", "path", "gt_index", "label_id", *BOX_FIELDS)

    def pair(d: Columns, g: Columns) -> Columns:
        taken = greedy_match(iou_matrix(boxes_of(d), boxes_of(g)), [overlap])[0]
        return {"det_label_id": d["label_id"], "gt_label_id": np.append(g["label_id"], NONE)[taken]}

    pairs = (over_images(_confident(spark, tables_dir, files, threshold), gt, pair, "det_label_id int, gt_label_id int")
             .groupBy("run", _or_null("gt_label_id"), "det_label_id").agg(F.count(F.lit(1)).alias("n")))
    objects = _runs(_raw(spark, tables_dir)).join(ev.gt_counts(gt), "version_id").select(
        "run", F.col("label_id").alias("gt_label_id"), F.col("n_gt").alias("n"))
    found = pairs.where("gt_label_id is not null").select("run", "gt_label_id", (-F.col("n")).alias("n"))
    missed = (objects.unionByName(found).groupBy("run", "gt_label_id").agg(F.sum("n").alias("n")).where("n > 0")
              .select("run", "gt_label_id", F.lit(None).cast("int").alias("det_label_id"), "n"))
    return pairs.unionByName(missed)


def annotation_review_queue(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                            overlap: float = 0.5) -> DataFrame:
    """Confident detections that point to an annotation mistake, for annotators to look at.

    ``missing_box``: no drawn box explains the detection. ``other_class``: it
    covers a box that no detection of the box's own class found; that box
    and its class are given. Detections on boxes that others matched are
    duplicates and left out.
    """
    files = _files(spark, tables_dir)
    boxes = (ann.annotation_boxes(files, _tags(spark, tables_dir)).where("n_points > 0")
             .select("version_id", F.col("url").alias("path"), "tag_pos", "ann_pos", "label_id", *BOX_FIELDS))

    def doubt(d: Columns, g: Columns) -> Columns:
        ious = iou_matrix(boxes_of(d), boxes_of(g))
        taken = greedy_match(_same_class(ious, d, g), [overlap])[0]  # no detection has the class NONE
        free = ~np.isin(np.arange(ious.shape[1]), taken)
        covers = ious >= overlap
        explained = covers.any(1)
        shown = (taken < 0) & ((covers & free).any(1) | ~explained)
        best = np.full(len(taken), -1)
        if ious.shape[1]:
            last = ious.shape[1] - 1 - np.where(covers & free, ious, -1.0)[:, ::-1].argmax(1)
            best = np.where(explained, last, -1)
        return {**{c: d[c][shown] for c in ("det_id", "label_id", "score")}, "explained": explained[shown],
                **{n: np.append(g[c], NONE)[best[shown]] for n, c in
                   (("tag_pos", "tag_pos"), ("ann_pos", "ann_pos"), ("annotated_label_id", "label_id"))}}

    found = over_images(_confident(spark, tables_dir, files, threshold), boxes, doubt,
                        "det_id int, label_id int, score double, explained boolean, tag_pos int, ann_pos int, "
                        "annotated_label_id int")
    reason = F.when(F.col("explained"), "other_class").otherwise("missing_box").alias("reason")
    return found.select("run", "path", "det_id", "label_id", "score", reason, *map(
        _or_null, ("tag_pos", "ann_pos", "annotated_label_id")))


# --- accuracy by object size ----------------------------------------------------------

def evaluation_by_object_size(spark: SparkSession, tables_dir: str,
                              sizes: dict[str, tuple[float, float]] = OBJECT_SIZES) -> DataFrame:
    """mAP and AR of each run for objects of each size in pixels.

    Per size, boxes of other sizes are optional: a detection takes one only
    if no box of the size fits, and is then left out of precision and recall,
    as is an unmatched detection that is itself of another size. Images
    without a readable file have no pixel size and are left out.
    """
    pixels = materialize(img.metadata(tables.load(spark, tables_dir, "image_blobs")).where("problem is null").select(
        "path", (F.col("width") * F.lit(1.0)).alias("_w"), (F.col("height") * F.lit(1.0)).alias("_h")))
    raw = _raw(spark, tables_dir)
    tasks = partitions_for(raw)

    def with_area(rows: DataFrame) -> DataFrame:
        area = (F.col("xmax") - F.col("xmin")) * F.col("_w") * ((F.col("ymax") - F.col("ymin")) * F.col("_h"))
        return rows.join(pixels, "path").withColumn("area", area).drop("_w", "_h")

    dets = with_area(dt.top_per_class(dt.unique(raw.repartition(tasks, "path"))))  # the join shares this shuffle
    gt = materialize(with_area(ev.ground_truth(_files(spark, tables_dir), _tags(spark, tables_dir)).select(
        "version_id", "path", "gt_index", "label_id", *BOX_FIELDS).repartition(tasks, "path")))
    bits = 1 << np.arange(ev.N_LEVELS)

    def by_size(d: Columns, g: Columns, d_at: np.ndarray, g_at: np.ndarray) -> Columns:
        at, box, ious = _overlaps(d, g, d_at, g_at)
        made = {"image": np.repeat(np.arange(len(d_at) - 1), np.diff(d_at)), **{c: d[c] for c in ("det_id", "label_id", "score")}}
        for i, (low, high) in enumerate(sizes.values()):
            of_size = (g["area"] >= low) & (g["area"] <= high)
            taken = match_pairs(at, box, ious, len(d["det_id"]), len(of_size), ev.IOU_LEVELS, optional=~of_size)
            hit = np.append(of_size, False)[taken]
            other = ~((d["area"] >= low) & (d["area"] <= high))
            made |= {f"found_{i}": bits @ hit, f"counted_{i}": bits @ (hit | ((taken < 0) & ~other))}
        return made

    flags = {c: [f"{c}_{i}" for i in range(len(sizes))] for c in ("found", "counted")}
    passed = over_batches(dets, gt, by_size, "det_id int, label_id int, score double, " + ", ".join(
        f"{c} int" for c in sum(flags.values(), [])), tasks)
    matched = passed.withColumns({c: F.array(*names) for c, names in flags.items()})
    per_size = F.array(*[F.count_if(F.col("area").between(low, high)) for low, high in sizes.values()])
    counts = gt.groupBy("version_id", "label_id").agg(per_size.alias("n_gt"))
    total = (counts.select("version_id", F.posexplode("n_gt").alias("variant", "n"))
             .groupBy("version_id", "variant").agg(F.sum("n").alias("n_gt")))
    runs = _runs(raw)
    names = F.posexplode(F.array(*map(F.lit, sizes))).alias("variant", "object_size")
    result = ev.evaluate(matched, counts, runs, ev.NO_THRESHOLD)
    return (runs.select("run", "version_id", names).join(total, ["version_id", "variant"], "left")
            .join(result, ["run", "variant"], "left")
            .select("run", "object_size", F.coalesce("n_gt", F.lit(0)).cast("long").alias("n_gt"),
                    F.col("precision").alias("map"), F.col("recall").alias("ar")))


# --- choosing settings ----------------------------------------------------------------

def postprocessing_sweep(spark: SparkSession, tables_dir: str, overlaps: tuple[float, ...] = (0.5, 0.6, 0.7),
                         most: tuple[int, ...] = (100, 300), per_class: int = dt.PER_CLASS_CAP) -> DataFrame:
    """Output size, mAP and AR of each run for every pair of suppression limit and cap per image.

    Detections are read and grouped by image once, and ranked once for all
    settings. A cap only cuts the lowest scores of an image, so what the
    higher ones matched stays, and one matching per limit serves all caps.
    """
    raw = _raw(spark, tables_dir)
    gt = ev.ground_truth(_files(spark, tables_dir), _tags(spark, tables_dir)).select(
        "version_id", "path", "gt_index", "label_id", *BOX_FIELDS)
    bits = 1 << np.arange(ev.N_LEVELS)

    def settings(d: Columns, g: Columns, d_at: np.ndarray, g_at: np.ndarray) -> Columns:
        n, image = len(d["det_id"]), np.repeat(np.arange(len(d_at) - 1), np.diff(d_at))
        later, earlier, covers = _overlaps(d, d, d_at, d_at)
        at, box, ious = _overlaps(d, g, d_at, g_at)
        made = {"image": image, **{c: d[c] for c in ("det_id", "label_id", "score")}}
        for i, limit in enumerate(overlaps):
            over = (earlier < later) & (covers > limit)
            rows = np.flatnonzero(keep_best(later[over], earlier[over], n))
            rows = rows[places(d["label_id"][rows], image[rows]) <= per_class]
            place = np.zeros(n, dtype=np.int64)
            place[rows] = places(image[rows])
            place[place > max(most)] = 0
            stays = place[at] > 0
            found = match_pairs(at[stays], box[stays], ious[stays], n, len(g["label_id"]), ev.IOU_LEVELS) >= 0
            made |= {f"place_{i}": place, f"found_{i}": bits @ found}
        used = np.any([made[f"place_{i}"] > 0 for i in range(len(overlaps))], 0)
        return {c: v[used] for c, v in made.items()}

    dets = dt.unique(dt.by_image(raw)).where("label_id <> 0")
    passed = materialize(over_batches(dets, gt, settings, "det_id int, label_id int, score double, " + ", ".join(
        f"place_{i} int, found_{i} int" for i in range(len(overlaps))), partitions_for(raw)))
    tried = [(i, limit, cap) for i, limit in enumerate(overlaps) for cap in most]
    stays = [F.col(f"place_{i}").between(1, cap) for i, _, cap in tried]
    matched = passed.withColumns({
        "found": F.array(*[F.when(s, F.col(f"found_{i}")).otherwise(0) for s, (i, _, _) in zip(stays, tried)]),
        "counted": F.array(*[F.when(s, int(bits.sum())).otherwise(0) for s in stays])})
    size = passed.groupBy("run").agg(F.array(*map(F.count_if, stays)).alias("sizes"))
    counts = ev.gt_counts(gt).withColumn("n_gt", F.array_repeat("n_gt", len(tried)))
    result = ev.evaluate(matched, counts, _runs(raw), ev.NO_THRESHOLD)
    names = F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(limit).alias("suppression_iou"), F.lit(cap).alias("max_per_image"))
                      for v, (_, limit, cap) in enumerate(tried)])
    return (_runs(raw).select("run", F.inline(names)).join(result, ["run", "variant"], "left").join(size, "run", "left")
            .select("run", "suppression_iou", "max_per_image",
                    F.coalesce(F.get("sizes", F.col("variant")), F.lit(0)).cast("long").alias("n_detections"),
                    F.col("precision").alias("map"), F.col("recall").alias("ar")))


def class_score_thresholds(spark: SparkSession, tables_dir: str, step: float = 0.05) -> DataFrame:
    """The score threshold per run and class with the best F1 on the version's validation images.

    Thresholds are the multiples of ``step`` below 1. A histogram of scores
    per class, summed from the top, gives what each keeps. F1 values are
    compared as fractions of whole numbers, so that ties are real; the lowest
    threshold wins them.
    """
    thresholds = []
    while (at := Decimal(str(step)) * (len(thresholds) + 1)) < 1:
        thresholds.append(float(at))
    files = _files(spark, tables_dir)
    assigned = split.assign_split(ann.tagged(files).select("namespace", "version_id", "url"), ["version_id"], "url")
    val = assigned.where("split = 'val'")
    raw = _raw(spark, tables_dir)
    gt = _on_files(ev.ground_truth(files, _tags(spark, tables_dir)), val)
    dets = dt.post_process(_on_files(raw, val).select(*dt.DET_COLS), drop_background=True)
    histogram = (ev.match(dets, gt).withColumn("band", ev.band_of(F.col("score"), thresholds)).where("band > 0")
                 .groupBy("run", "label_id", "band").agg(F.count(F.lit(1)).alias("kept"), F.sum("tp_0").alias("hits")))
    bands = F.explode(F.sequence(F.lit(1), F.lit(len(thresholds)))).alias("band")
    from_top = (Window.partitionBy("run", "label_id").orderBy(F.desc("band"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_each = (_runs(raw).join(ev.gt_counts(gt), "version_id").select("run", "label_id", "n_gt", bands)
               .join(histogram, ["run", "label_id", "band"], "left")
               .select("run", "label_id", "n_gt", "band", *[
                   F.coalesce(F.sum(c).over(from_top), F.lit(0)).cast("long").alias(c) for c in ("kept", "hits")]))
    tried = at_each.groupBy("run", "label_id", "n_gt").agg(
        F.array_sort(F.collect_list(F.struct("band", "kept", "hits"))).alias("tried"))

    def better(best: Column, new: Column) -> Column:
        ahead = new["hits"] * (best["kept"] + F.col("n_gt")) > best["hits"] * (new["kept"] + F.col("n_gt"))
        return F.when(ahead, new).otherwise(best)

    best = tried.withColumn("b", F.aggregate("tried", F.get("tried", F.lit(0)), better))
    return best.select(
        "run", "label_id", "n_gt", F.get(F.array(*map(F.lit, thresholds)), F.col("b.band") - 1).alias("threshold"),
        F.when(F.col("b.kept") > 0, F.col("b.hits") / F.col("b.kept")).alias("precision"),
        (F.col("b.hits") / F.col("n_gt")).alias("recall"), (2 * F.col("b.hits") / (F.col("b.kept") + F.col("n_gt"))).alias("f1"))
