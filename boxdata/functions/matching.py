"""Overlaps of boxes, greedy one-to-one matching and suppression within one image, in NumPy.

Used inside Arrow passes over rows that already hold a group's sorted
detections and its ground-truth boxes. The IoU uses the same arithmetic as
:func:`boxdata.functions.geometry.iou`.
"""

from __future__ import annotations

import numpy as np


def iou_of(d: np.ndarray, g: np.ndarray) -> np.ndarray:
    """IoU of the boxes of two arrays that broadcast; the last axis holds x0, y0, x1, y1."""
    iw = np.minimum(d[..., 2], g[..., 2]) - np.maximum(d[..., 0], g[..., 0])
    ih = np.minimum(d[..., 3], g[..., 3]) - np.maximum(d[..., 1], g[..., 1])
    inter = np.maximum(iw, 0.0) * np.maximum(ih, 0.0)
    area_d = (d[..., 2] - d[..., 0]) * (d[..., 3] - d[..., 1])
    area_g = (g[..., 2] - g[..., 0]) * (g[..., 3] - g[..., 1])
    union = area_d + area_g - inter
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(union > 0, inter / np.where(union > 0, union, 1.0), 0.0)


def iou_matrix(d: np.ndarray, g: np.ndarray) -> np.ndarray:
    """IoU of every detection (rows) with every ground-truth box (columns); boxes are x0, y0, x1, y1."""
    return iou_of(d[:, None], g[None])


def greedy_match(ious: np.ndarray, levels: list[float], optional: np.ndarray | None = None) -> np.ndarray:
    """Matched column per (level, detection), -1 when unmatched.

    Detections (rows) are visited in order, at all levels in one step; each
    takes the free column with the highest IoU at or above the level, the
    later column winning ties. Columns marked ``optional`` are taken only
    where no other fits.
    """
    n_det, n_gt = ious.shape
    limits = np.array(levels)[:, None]
    out = np.full((len(levels), n_det), -1, dtype=np.int64)
    if not n_det or not n_gt:
        return out
    free = np.ones((len(levels), n_gt), dtype=bool)
    tiers = [None] if optional is None else [~optional, optional]
    for i in np.flatnonzero(ious.max(1) >= limits.min()):
        fits = free & (ious[i] >= limits)
        for tier in tiers:
            value = np.where(fits if tier is None else fits & tier, ious[i], -1.0)[:, ::-1]
            last = value.argmax(1)
            level = np.flatnonzero((value[np.arange(len(value)), last] >= 0) & (out[:, i] < 0))
            column = n_gt - 1 - last[level]
            out[level, i] = column
            free[level, column] = False
    return out


def pairs_within(a_at: np.ndarray, b_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a row of ``a`` and a row of ``b`` in the same group; group ``k`` is ``at[k]`` to ``at[k + 1]``."""
    n_a = np.diff(a_at)
    partners = np.repeat(np.diff(b_at), n_a)
    first = np.repeat(b_at[:-1], n_a) - (np.cumsum(partners) - partners)
    return np.repeat(np.arange(a_at[0], a_at[-1]), partners), np.arange(partners.sum()) + np.repeat(first, partners)


def match_pairs(d: np.ndarray, g: np.ndarray, ious: np.ndarray, n_det: int, n_gt: int, levels: list[float],
                optional: np.ndarray | None = None) -> np.ndarray:
    """:func:`greedy_match` for many groups at once, from the pairs ``(d, g)`` that may match.

    Detections are numbered in visiting order. A detection has its favourite
    free box for good once no earlier open detection could take that box, so
    each round settles many groups together.
    """
    level, at = np.nonzero(ious >= np.array(levels)[:, None])
    det, box = level * n_det + d[at], level * n_gt + g[at]
    tier = np.zeros(len(at), dtype=bool) if optional is None else optional[g[at]]
    order = np.lexsort((-box, -ious[at], tier, det))
    det, box = det[order], box[order]
    out = np.full(len(levels) * n_det, -1, dtype=np.int64)
    taken, earliest = np.zeros(len(levels) * n_gt, dtype=bool), np.empty(len(levels) * n_gt, dtype=np.int64)
    while len(det):
        earliest[box[::-1]] = det[::-1]  # the last write stays: the first detection
        won = np.append(True, det[1:] != det[:-1]) & (earliest[box] == det)
        out[det[won]] = box[won] % n_gt
        taken[box[won]] = True
        still = (out[det] < 0) & ~taken[box]
        det, box = det[still], box[still]
    return out.reshape(len(levels), n_det)


def keep_best(later: np.ndarray, earlier: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` boxes is kept, given which pairs overlap too much.

    A box is dropped if it overlaps an earlier kept one. Each round settles
    the boxes whose earlier ones are all settled, in all groups together.
    """
    kept, waiting = np.ones(n, dtype=bool), np.zeros(n, dtype=bool)
    waiting[later] = True
    while len(later):
        dropped = later[~waiting[earlier]]
        kept[dropped] = False
        waiting[dropped] = False
        left = waiting[later] & kept[earlier]
        later, earlier = later[left], earlier[left]
        waiting[:] = False
        waiting[later] = True
    return kept


def places(*keys: np.ndarray) -> np.ndarray:
    """The place of each row among those with equal keys, from 1, in the order given."""
    order = np.lexsort(keys)
    new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], 0))[:len(order)]
    at, out = np.arange(len(order)), np.empty(len(order), dtype=np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0)) + 1
    return out


def slices(work: np.ndarray, most: int = 1_000_000) -> list[tuple[int, int]]:
    """Runs of consecutive groups whose ``work`` adds up to about ``most``, so that their pairs fit in memory."""
    if not len(work):
        return []
    cuts = np.flatnonzero(np.diff(np.cumsum(work) // most)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(work)]))
