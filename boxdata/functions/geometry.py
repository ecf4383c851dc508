"""Box geometry as Spark column expressions.

Boxes are ``(xmin, ymin, xmax, ymax)`` on continuous coordinates. The same
formulas are used inside higher-order functions over arrays of box structs,
so they take plain ``Column`` arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def area(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return (xmax - xmin) * (ymax - ymin)


def iou(a: Column, b: Column) -> Column:
    """Intersection over union of two box structs; 0 when the union is not positive."""
    iw = F.least(a["xmax"], b["xmax"]) - F.greatest(a["xmin"], b["xmin"])
    ih = F.least(a["ymax"], b["ymax"]) - F.greatest(a["ymin"], b["ymin"])
    inter = F.greatest(iw, F.lit(0.0)) * F.greatest(ih, F.lit(0.0))
    union = (area(a["xmin"], a["ymin"], a["xmax"], a["ymax"])
             + area(b["xmin"], b["ymin"], b["xmax"], b["ymax"]) - inter)
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def polygon_box(poly: Column) -> dict[str, Column]:
    """Bounding box of a polygon (array of ``{x, y}``): min and max of its points, unclamped."""
    xs = F.transform(poly, lambda p: p["x"])
    ys = F.transform(poly, lambda p: p["y"])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys),
            "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


def n_points(poly: Column) -> Column:
    """Point count of a polygon, 0 when it is empty or null."""
    return F.when(poly.isNull(), F.lit(0)).otherwise(F.size(poly))


# SQL text of the IoU formula over two aliases, for DuckDB reference queries.
def iou_sql(a: str, b: str) -> str:
    inter = (f"greatest(least({a}.xmax, {b}.xmax) - greatest({a}.xmin, {b}.xmin), 0.0)"
             f" * greatest(least({a}.ymax, {b}.ymax) - greatest({a}.ymin, {b}.ymin), 0.0)")
    union = (f"(({a}.xmax - {a}.xmin) * ({a}.ymax - {a}.ymin)"
             f" + ({b}.xmax - {b}.xmin) * ({b}.ymax - {b}.ymin) - ({inter}))")
    return f"(CASE WHEN {union} > 0 THEN ({inter}) / {union} ELSE 0.0 END)"
