"""WKT parsing as native Column expressions (no Python worker).

Supported text: POINT, LINESTRING and POLYGON (with holes), keywords in any case, free white
space around numbers, commas and parentheses, signed decimal or exponent numbers. The parsed
geometry is a struct:

    kind        'point' | 'linestring' | 'polygon'
    rings       array<array<struct<x double, y double>>>  (one ring for points and lines)
    n_vertices  every coordinate pair as written, closing vertices and holes included
    xmin, ymin, xmax, ymax   bounding box of all vertices
    valid       false for NULL, empty, EMPTY, malformed text, a point without exactly two
                coordinates, a line with fewer than two vertices, or a polygon ring with fewer
                than four vertices or not closed; then every other field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number grammar: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PAIR = rf"{NUMBER}\s+{NUMBER}"
# possessive (*+): the engine then loops over vertices instead of recursing, so length has no limit
SEQUENCE = rf"\s*{PAIR}(?:\s*,\s*{PAIR})*+\s*"
POINT_RE = rf"(?i)\A\s*POINT\s*\(\s*{PAIR}\s*\)\s*\z"
POINT_CAPTURE = rf"(?i)\A\s*POINT\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*\z"
LINESTRING_RE = rf"(?i)\A\s*LINESTRING\s*\({SEQUENCE}\)\s*\z"
POLYGON_RE = rf"(?i)\A\s*POLYGON\s*\(\s*\({SEQUENCE}\)(?:\s*,\s*\({SEQUENCE}\))*+\s*\)\s*\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _vertex(text: Column) -> Column:
    parts = F.split(_strip(text), r"\s+")
    return F.struct(F.get(parts, 0).try_cast("double").alias("x"),
                    F.get(parts, 1).try_cast("double").alias("y"))


def _closed(ring: Column) -> Column:
    last = F.get(ring, F.size(ring) - 1)
    first = F.get(ring, 0)
    return (first["x"] == last["x"]) & (first["y"] == last["y"])


def wkt_kind(wkt: Column) -> Column:
    """'point', 'linestring' or 'polygon' when the text matches that keyword's grammar."""
    keyword = F.lower(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))
    return (F.when((keyword == "point") & wkt.rlike(POINT_RE), F.lit("point"))
            .when((keyword == "linestring") & wkt.rlike(LINESTRING_RE), F.lit("linestring"))
            .when((keyword == "polygon") & wkt.rlike(POLYGON_RE), F.lit("polygon")))


def wkt_rings(wkt: Column, kind: Column) -> Column:
    """Vertex rings of grammatical text (NULL otherwise). Points take a direct path with two
    captured numbers; lines and polygons split their rings and vertices."""
    ring_texts = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), 1)
    point = F.struct(F.regexp_extract(wkt, POINT_CAPTURE, 1).try_cast("double").alias("x"),
                     F.regexp_extract(wkt, POINT_CAPTURE, 2).try_cast("double").alias("y"))
    return (F.when(kind == "point", F.array(F.array(point)))
            .when(kind.isNotNull(),
                  F.transform(ring_texts, lambda r: F.transform(F.split(_strip(r), r"\s*,\s*"), _vertex))))


def geometry_struct(kind: Column, rings: Column) -> Column:
    """The geometry struct from a kind and its rings (validity checks applied)."""
    shape_ok = (F.when(kind == "point", F.size(F.get(rings, 0)) == 1)
                .when(kind == "linestring", F.size(F.get(rings, 0)) >= 2)
                .when(kind == "polygon",
                      F.forall(rings, lambda r: (F.size(r) >= 4) & _closed(r))))
    valid = F.coalesce(kind.isNotNull() & shape_ok, F.lit(False))
    flat = F.flatten(rings)
    xs = F.transform(flat, lambda p: p["x"])
    ys = F.transform(flat, lambda p: p["y"])
    first = F.get(F.get(rings, 0), 0)
    is_point = kind == "point"

    def bound(point_value: Column, other: Column) -> Column:
        return F.when(valid & is_point, point_value).when(valid, other)

    return F.struct(
        F.when(valid, kind).alias("kind"),
        F.when(valid, rings).alias("rings"),
        F.when(valid, F.when(is_point, F.lit(1)).otherwise(F.size(flat))).alias("n_vertices"),
        bound(first["x"], F.array_min(xs)).alias("xmin"),
        bound(first["y"], F.array_min(ys)).alias("ymin"),
        bound(first["x"], F.array_max(xs)).alias("xmax"),
        bound(first["y"], F.array_max(ys)).alias("ymax"),
        valid.alias("valid"),
    )


def parse_wkt(wkt: Column) -> Column:
    """Parse a WKT string column into the geometry struct described in the module docstring.

    As one expression it re-evaluates shared parts; `lakeshore.operators.spatial.with_geometry`
    stages the same steps as columns so that each is computed once per row."""
    kind = wkt_kind(wkt)
    return geometry_struct(kind, wkt_rings(wkt, kind))


def segments(geom: Column) -> Column:
    """Edges of every ring (polygons) or the segments of a line, as
    array<struct<ax, ay, bx, by>>."""
    def ring_edges(r: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(r) - 2),
                           lambda i: F.struct(F.get(r, i)["x"].alias("ax"), F.get(r, i)["y"].alias("ay"),
                                              F.get(r, i + 1)["x"].alias("bx"),
                                              F.get(r, i + 1)["y"].alias("by")))
    return F.flatten(F.transform(F.filter(geom["rings"], lambda r: F.size(r) >= 2), ring_edges))
