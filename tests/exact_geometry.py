"""An independent, exact (rational arithmetic) reading of the WKT and planar predicate rules,
used by the tests as a brute-force reference. Slow, and only for small inputs."""

from __future__ import annotations

import re
from fractions import Fraction

NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse(wkt):
    """Return (kind, rings) with Fraction coordinates, or None when invalid."""
    if wkt is None:
        return None
    m = re.fullmatch(r"\s*([A-Za-z]+)\s*\((.*)\)\s*", wkt, re.S)
    if not m:
        return None
    kind, body = m.group(1).lower(), m.group(2)

    def seq(text):
        verts = []
        for part in text.split(","):
            nums = part.split()
            if len(nums) != 2 or not all(re.fullmatch(NUM, n) for n in nums):
                return None
            verts.append((Fraction(nums[0]), Fraction(nums[1])))
        return verts

    if kind in ("point", "linestring"):
        if "(" in body or ")" in body:
            return None
        ring = seq(body)
        if ring is None or (kind == "point" and len(ring) != 1) or (kind == "linestring" and len(ring) < 2):
            return None
        return kind, [ring]
    if kind == "polygon":
        if not re.fullmatch(r"\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*", body):
            return None
        rings = []
        for inner in re.findall(r"\(([^()]*)\)", body):
            ring = seq(inner)
            if ring is None or len(ring) < 4 or ring[0] != ring[-1]:
                return None
            rings.append(ring)
        return kind, rings
    return None


def _orient(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _edges(rings):
    for r in rings:
        for i in range(len(r) - 1):
            yield r[i], r[i + 1]


def _on_segment(a, b, p):
    return (_orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def locate(rings, p):
    """'boundary', 'inside' or 'outside' (even-odd rule over all rings)."""
    inside = False
    for a, b in _edges(rings):
        if _on_segment(a, b, p):
            return "boundary"
        if (a[1] > p[1]) != (b[1] > p[1]):
            x = a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            if p[0] < x:
                inside = not inside
    return "inside" if inside else "outside"


def _segments_meet(p1, p2, q1, q2):
    d1, d2 = _orient(q1, q2, p1), _orient(q1, q2, p2)
    d3, d4 = _orient(p1, p2, q1), _orient(p1, p2, q2)
    if ((d1 > 0 and d2 < 0) or (d1 < 0 and d2 > 0)) and ((d3 > 0 and d4 < 0) or (d3 < 0 and d4 > 0)):
        return True
    return (_on_segment(q1, q2, p1) or _on_segment(q1, q2, p2) or _on_segment(p1, p2, q1)
            or _on_segment(p1, p2, q2))


def within(point_rings, poly_rings):
    return locate(poly_rings, point_rings[0][0]) == "inside"


def intersects(line_rings, poly_rings):
    verts = line_rings[0]
    if any(locate(poly_rings, v) != "outside" for v in verts):
        return True
    segs = list(zip(verts, verts[1:]))
    return any(_segments_meet(a, b, c, d) for a, b in segs for c, d in _edges(poly_rings))


def box(rings):
    xs = [v[0] for r in rings for v in r]
    ys = [v[1] for r in rings for v in r]
    return min(xs), min(ys), max(xs), max(ys)


def boxes_touch(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
