"""The geometry functions for SQL text: ST_GeomFromWKT, ST_Within, ST_Distance and ST_Intersects.

`register` adds them to a session as SQL functions, so Spark sees plain expressions: they work in SELECT,
WHERE and join conditions, in any case, without a Python worker. A geometry is a struct of its `kind`, its
vertices' `x` and `y` in order, `joined` (whether an edge leads from the vertex before to this one) and its
bounding box. Parsing uses no lambda function, so Spark parses a constant once, when it plans the query.

Rules are those of `functions.wkt` and `functions.geometry`. Text that is no valid geometry gives null, and so
does any function of a null geometry."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakeshore.functions.wkt import LINESTRING_RE, NUMBER, PAIR, POINT_RE, POLYGON_RE

GEOMETRY = ("STRUCT<kind: STRING, x: ARRAY<DOUBLE>, y: ARRAY<DOUBLE>, joined: ARRAY<BOOLEAN>, "
            "xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE>")

# every ring of four vertices or more
_RINGS = POLYGON_RE.replace("*+", "{3,}+", 1).replace("*+", "{3,}+", 1)


def _numbers(before: str, group: int, after: str = "") -> str:
    """SQL for one coordinate of all vertices that stand between two patterns."""
    return rf"try_cast(regexp_extract_all(wkt, r'{before}\s*({NUMBER})\s+({NUMBER})\s*{after}', {group}) AS ARRAY<DOUBLE>)"


_FIRST, _LAST = (_numbers(r"\(", 1), _numbers(r"\(", 2)), (_numbers("[(,]", 1, r"\)"), _numbers("[(,]", 2, r"\)"))

PARSE = rf"""
CASE WHEN wkt RLIKE r'{POINT_RE}' THEN 'point'
     WHEN wkt RLIKE r'{LINESTRING_RE}' AND wkt RLIKE r'{PAIR}\s*,' THEN 'linestring'
     WHEN wkt RLIKE r'{_RINGS}' AND {_FIRST[0]} = {_LAST[0]} AND {_FIRST[1]} = {_LAST[1]} THEN 'polygon' END"""

BUILD = f"""
CASE WHEN kind IS NOT NULL THEN named_struct(
  'kind', kind, 'x', x, 'y', y, 'joined', joined,
  'xmin', array_min(x), 'ymin', array_min(y), 'xmax', array_max(x), 'ymax', array_max(y)) END"""


def _turn(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Above 0 if p lies to the left of the way from a to b, 0 if all three are in line."""
    return f"(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax}))"


def _edges(g: str, i: str) -> str:
    """Places in `g` whose vertex ends an edge; a point is an edge from itself to itself."""
    return f"filter(sequence(0, size({g}.x) - 1), {i} -> {g}.joined[{i}] OR {g}.kind = 'point')"


def _edge(g: str, i: str) -> tuple[str, str, str, str]:
    before = f"greatest({i} - 1, 0)"
    return f"{g}.x[{before}]", f"{g}.y[{before}]", f"{g}.x[{i}]", f"{g}.y[{i}]"


def _on_edge(g: str, px: str, py: str) -> str:
    ax, ay, bx, by = _edge(g, "i")
    return (f"exists({_edges(g, 'i')}, i -> {_turn(ax, ay, bx, by, px, py)} = 0 AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
            f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def _inside(g: str, px: str, py: str) -> str:
    """An odd number of edges crosses the ray from p to the right."""
    ax, ay, bx, by = _edge(g, "i")
    turn = _turn(ax, ay, bx, by, px, py)
    return (f"({g}.kind = 'polygon' AND size(filter({_edges(g, 'i')}, i -> ({ay} <= {py} AND {by} > {py} AND {turn} > 0) "
            f"OR ({by} <= {py} AND {ay} > {py} AND {turn} < 0))) % 2 = 1)")


def _meet(a: str, b: str) -> str:
    """Some edge of a and some edge of b share a point."""
    s, e = _edge(a, "i"), _edge(b, "j")
    turns = [_turn(*e, *s[:2]), _turn(*e, *s[2:]), _turn(*s, *e[:2]), _turn(*s, *e[2:])]
    overlap = " AND ".join(f"greatest(least({s[k]}, {s[k + 2]}), least({e[k]}, {e[k + 2]})) <= least(greatest({s[k]}, {s[k + 2]}), greatest({e[k]}, {e[k + 2]}))" for k in (0, 1))
    return (f"exists({_edges(a, 'i')}, i -> exists({_edges(b, 'j')}, j -> {overlap} AND "
            f"sign({turns[0]}) * sign({turns[1]}) <= 0 AND sign({turns[2]}) * sign({turns[3]}) <= 0))")


def _to_edges(g: str, px: str, py: str) -> str:
    """Distance from p to the nearest edge."""
    ax, ay, bx, by = _edge(g, "i")
    length = f"(({bx} - {ax}) * ({bx} - {ax}) + ({by} - {ay}) * ({by} - {ay}))"
    along = f"coalesce(least(greatest(try_divide(({px} - {ax}) * ({bx} - {ax}) + ({py} - {ay}) * ({by} - {ay}), {length}), 0), 1), 0)"
    near = f"transform({_edges(g, 'i')}, i -> named_struct('dx', {px} - {ax} - {along} * ({bx} - {ax}), 'dy', {py} - {ay} - {along} * ({by} - {ay})))"
    return f"array_min(transform({near}, d -> sqrt(d.dx * d.dx + d.dy * d.dy)))"


def _bound(body: str) -> str:
    """`body` over `t.a` and `t.b`, so that each argument is worked out once per row."""
    return f"CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN transform(array(named_struct('a', a, 'b', b)), t -> {body})[0] END"


WITHIN = _bound(f"""t.a.kind = 'point' AND t.b.kind = 'polygon'
  AND t.a.xmin > t.b.xmin AND t.a.xmin < t.b.xmax AND t.a.ymin > t.b.ymin AND t.a.ymin < t.b.ymax
  AND NOT {_on_edge('t.b', 't.a.x[0]', 't.a.y[0]')} AND {_inside('t.b', 't.a.x[0]', 't.a.y[0]')}""")

INTERSECTS = _bound(f"""t.a.xmin <= t.b.xmax AND t.b.xmin <= t.a.xmax AND t.a.ymin <= t.b.ymax AND t.b.ymin <= t.a.ymax
  AND ({_inside('t.b', 't.a.x[0]', 't.a.y[0]')} OR {_inside('t.a', 't.b.x[0]', 't.b.y[0]')} OR {_meet('t.a', 't.b')})""")

DISTANCE = _bound(f"""
  CASE WHEN t.b.kind = 'point' AND NOT {_inside('t.a', 't.b.x[0]', 't.b.y[0]')} THEN {_to_edges('t.a', 't.b.x[0]', 't.b.y[0]')}
       WHEN t.a.kind = 'point' AND NOT {_inside('t.b', 't.a.x[0]', 't.a.y[0]')} THEN {_to_edges('t.b', 't.a.x[0]', 't.a.y[0]')}
       WHEN t.a.kind = 'point' OR t.b.kind = 'point' THEN 0D END""")


def register(spark: SparkSession) -> None:
    """Add the functions to the session.

    * `ST_GeomFromWKT(text)`: points, line strings and polygons with holes
    * `ST_Within(a, b)`: point a lies inside polygon b, not on its boundary; false for other kinds
    * `ST_Intersects(a, b)`: a and b, of any kinds, share a point, boundaries included
    * `ST_Distance(a, b)`: planar distance if one of the two is a point, else null"""
    def add(name: str, arguments: str, returns: str, body: str) -> None:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {returns} RETURN {body}")

    add("lakeshore_geometry", "kind STRING, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>, joined ARRAY<BOOLEAN>", GEOMETRY, BUILD)
    joined = rf"try_cast(split(translate(array_join(regexp_extract_all(wkt, r'([(,])\s*{PAIR}', 1), ''), '(,', '01'), '(?!^)(?=.)') AS ARRAY<BOOLEAN>)"
    add("ST_GeomFromWKT", "wkt STRING", GEOMETRY, f"lakeshore_geometry({PARSE}, {_numbers('[(,]', 1)}, {_numbers('[(,]', 2)}, {joined})")
    for name, returns, body in (("ST_Within", "BOOLEAN", WITHIN), ("ST_Intersects", "BOOLEAN", INTERSECTS), ("ST_Distance", "DOUBLE", DISTANCE)):
        add(name, f"a {GEOMETRY}, b {GEOMETRY}", returns, body)
