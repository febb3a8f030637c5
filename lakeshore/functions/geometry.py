"""Planar predicates and measures over parsed geometries, as native Column expressions.

Coordinates are Cartesian with no units. Polygons use the even-odd rule over all rings, so
holes are outside and ring orientation does not matter. Tests compare signs of cross products
rather than dividing, so vertices and edges on integer or half-integer coordinates are decided
exactly.

* `st_within(point, polygon)`: the point lies in the polygon's interior (boundary excluded).
* `st_intersects(line, polygon)`: the line and the closed polygon share at least one point
  (crossing, touching an edge or corner, running along an edge, or lying inside).
* `st_distance(point, point)`: Euclidean distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.wkt import segments


def _orient(ax, ay, bx, by, px, py) -> Column:
    """Twice the signed area of (a, b, p): > 0 when p lies left of a->b, 0 when collinear."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    return ((_orient(e["ax"], e["ay"], e["bx"], e["by"], px, py) == 0)
            & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
            & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))


def _crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """The edge crosses the horizontal ray from p towards +x (half-open in y)."""
    o = _orient(e["ax"], e["ay"], e["bx"], e["by"], px, py)
    return (((e["ay"] <= py) & (e["by"] > py) & (o > 0))
            | ((e["by"] <= py) & (e["ay"] > py) & (o < 0)))


def on_boundary(edges: Column, px: Column, py: Column) -> Column:
    return F.exists(edges, lambda e: _on_edge(e, px, py))


def odd_crossings(edges: Column, px: Column, py: Column) -> Column:
    return F.size(F.filter(edges, lambda e: _crosses_ray(e, px, py))) % 2 == 1


def point_xy(geom: Column) -> tuple[Column, Column]:
    first = F.get(F.get(geom["rings"], 0), 0)
    return first["x"], first["y"]


def st_within_edges(px: Column, py: Column, poly: Column, edges: Column) -> Column:
    """Point strictly inside the polygon whose edges are precomputed in `edges`."""
    in_box = (px > poly["xmin"]) & (px < poly["xmax"]) & (py > poly["ymin"]) & (py < poly["ymax"])
    return in_box & ~on_boundary(edges, px, py) & odd_crossings(edges, px, py)


def st_within(point: Column, poly: Column) -> Column:
    """Point geometry strictly inside a polygon geometry; NULL when either is invalid."""
    px, py = point_xy(point)
    return F.when(point["valid"] & poly["valid"],
                  (point["kind"] == "point") & (poly["kind"] == "polygon")
                  & st_within_edges(px, py, poly, segments(poly)))


def _covers_point(edges: Column, px: Column, py: Column) -> Column:
    return on_boundary(edges, px, py) | odd_crossings(edges, px, py)


def _segments_meet(s: Column, e: Column) -> Column:
    """Closed segments s and e share a point."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], s["ax"], s["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], s["bx"], s["by"])
    o3 = _orient(s["ax"], s["ay"], s["bx"], s["by"], e["ax"], e["ay"])
    o4 = _orient(s["ax"], s["ay"], s["bx"], s["by"], e["bx"], e["by"])
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    overlap = ((F.greatest(F.least(s["ax"], s["bx"]), F.least(e["ax"], e["bx"]))
                <= F.least(F.greatest(s["ax"], s["bx"]), F.greatest(e["ax"], e["bx"])))
               & (F.greatest(F.least(s["ay"], s["by"]), F.least(e["ay"], e["by"]))
                  <= F.least(F.greatest(s["ay"], s["by"]), F.greatest(e["ay"], e["by"]))))
    general = ((F.signum(o1) * F.signum(o2) <= 0) & (F.signum(o3) * F.signum(o4) <= 0))
    return F.when(collinear, overlap).otherwise(general)


def boxes_touch(a: Column, b: Column) -> Column:
    return ((a["xmin"] <= b["xmax"]) & (b["xmin"] <= a["xmax"])
            & (a["ymin"] <= b["ymax"]) & (b["ymin"] <= a["ymax"]))


def st_intersects_edges(line: Column, poly: Column, poly_edges: Column,
                        line_segments: Column | None = None) -> Column:
    """Line (or point) geometry meets the closed polygon whose edges are in `poly_edges`
    (the line's own segments may be passed precomputed)."""
    vertices = F.flatten(line["rings"])
    vertex_in = F.exists(vertices, lambda v: _covers_point(poly_edges, v["x"], v["y"]))
    segs = segments(line) if line_segments is None else line_segments
    crossing = F.exists(segs, lambda s: F.exists(poly_edges, lambda e: _segments_meet(s, e)))
    return boxes_touch(line, poly) & (vertex_in | crossing)


def st_intersects(line: Column, poly: Column) -> Column:
    """Line geometry shares at least one point with a polygon; NULL when either is invalid."""
    return F.when(line["valid"] & poly["valid"],
                  (poly["kind"] == "polygon") & st_intersects_edges(line, poly, segments(poly)))


def st_distance_xy(px: Column, py: Column, ox: Column, oy: Column) -> Column:
    dx, dy = px - ox, py - oy
    return F.sqrt(dx * dx + dy * dy)


def st_distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two point geometries; NULL when either is invalid."""
    ax, ay = point_xy(a)
    bx, by = point_xy(b)
    return F.when(a["valid"] & b["valid"] & (a["kind"] == "point") & (b["kind"] == "point"),
                  st_distance_xy(ax, ay, bx, by))
