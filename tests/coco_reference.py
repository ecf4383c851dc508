"""A plain-Python statement of the detection rules, used only to check the Spark jobs."""

from __future__ import annotations

from collections import defaultdict

LEVELS = [(10 + k) / 20 for k in range(10)]


def iou(a, b):
    iw = min(a[2], b[2]) - max(a[0], b[0])
    ih = min(a[3], b[3]) - max(a[1], b[1])
    inter = max(iw, 0.0) * max(ih, 0.0)
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


def unique(dets):
    seen = {}
    for d in dets:
        seen.setdefault((d["run"], d["path"], d["det_id"]), d)
    return list(seen.values())


def box(d):
    return (d["xmin"], d["ymin"], d["xmax"], d["ymax"])


def order(d):
    return (-d["score"], d["det_id"])


def nms(dets, limit=0.6):
    groups = defaultdict(list)
    for d in dets:
        groups[(d["run"], d["path"], d["label_id"])].append(d)
    out = []
    for g in groups.values():
        kept = []
        for d in sorted(g, key=order):
            if not any(iou(box(k), box(d)) > limit for k in kept):
                kept.append(d)
        out.extend(kept)
    return out


def top_k(dets, keys, k):
    groups = defaultdict(list)
    for d in dets:
        groups[tuple(d[c] for c in keys)].append(d)
    return [d for g in groups.values() for d in sorted(g, key=order)[:k]]


def caps(dets):
    return top_k(top_k(dets, ("run", "path", "label_id"), 100), ("run", "path"), 100)


def match(dets, gt):
    """gt: {(version_id, path, label_id): [(gt_index, box), ...]}. Returns {(run, path, det_id): [idx per level]}."""
    groups = defaultdict(list)
    for d in dets:
        groups[(d["run"], d["version_id"], d["path"], d["label_id"])].append(d)
    res = {}
    for (run, vid, path, label), g in groups.items():
        gts = sorted(gt.get((vid, path, label), []))
        ds = sorted(g, key=order)
        per_det = {d["det_id"]: [] for d in ds}
        for lv in LEVELS:
            used = [False] * len(gts)
            for d in ds:
                best, j = lv, -1
                for i, (_, b) in enumerate(gts):
                    if used[i]:
                        continue
                    v = iou(box(d), b)
                    if v >= best:
                        best, j = v, i
                if j >= 0:
                    used[j] = True
                    per_det[d["det_id"]].append(gts[j][0])
                else:
                    per_det[d["det_id"]].append(None)
        for d in ds:
            res[(run, path, d["det_id"])] = per_det[d["det_id"]]
    return res


def ap_and_recall(dets, matches, n_gt, level):
    ds = sorted(dets, key=lambda d: (-d["score"], d["path"], d["det_id"]))
    tp = 0
    prec, rec = [], []
    for i, d in enumerate(ds, 1):
        if matches[(d["run"], d["path"], d["det_id"])][level] is not None:
            tp += 1
        prec.append(tp / i)
        rec.append(tp)
    total = 0.0
    for k in range(101):
        cand = [p for p, c in zip(prec, rec) if c * 100 >= k * n_gt]
        total += max(cand) if cand else 0.0
    return total / 101, (tp / n_gt)


def evaluate(dets, gt, thresholds, post_process):
    """Per (run, threshold): (mAP, AR) following the protocol literally, one threshold at a time."""
    runs = {(d["run"], d["version_id"]) for d in dets}
    n_gt = defaultdict(int)
    for (vid, _path, label), boxes in gt.items():
        n_gt[(vid, label)] += len(boxes)
    out = {}
    for t in thresholds:
        kept = post_process([d for d in dets if d["score"] > t])
        m = match(kept, gt)
        for run, vid in runs:
            classes = [lab for (v, lab) in n_gt if v == vid]
            if not classes:
                out[(run, t)] = (None, None)
                continue
            aps, recs = [], []
            for lab in classes:
                cd = [d for d in kept if d["run"] == run and d["label_id"] == lab]
                for lv in range(10):
                    a, r = ap_and_recall(cd, m, n_gt[(vid, lab)], lv)
                    aps.append(a)
                    recs.append(r)
            out[(run, t)] = (sum(aps) / len(aps), sum(recs) / len(recs))
    return out
