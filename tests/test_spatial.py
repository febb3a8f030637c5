"""Spatial jobs: golden boundary cases, odd WKT, brute-force equality of the grid join, the
nearest-point search, and the absence of nested-loop joins in the plan."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import exact_geometry as X
from conftest import data_root
from lakeshore.functions import geometry as geo
from lakeshore.functions import spatial_sql
from lakeshore.functions.wkt import parse_wkt
from lakeshore.operators import nearest, spatial
from lakeshore.plans import spatial_queries as sq

TRIANGLE = "POLYGON((-6 -2, 6 -2, 0 10, -6 -2))"


def test_points_and_lines_against_a_triangle(spark):
    # height along the axis, and whether the point lies strictly inside
    heights = {-3: False, -2: False, -1.5: True, 4: True, 9.75: True, 10: False, 12: False}
    pts = spark.createDataFrame([(float(y), f"POINT(0 {y})") for y in heights], "y double, wkt string")
    q = spatial.literal_geometry(spark, TRIANGLE)
    o = spatial.literal_geometry(spark, "POINT(3 -2)")
    got = {r.y: (r.w, r.d) for r in spatial.with_geometry(pts).select(
        "y", geo.st_within(F.col("geom"), q).alias("w"), geo.st_distance(F.col("geom"), o).alias("d")).collect()}
    for y, inside in heights.items():
        assert got[y][0] == inside
        assert math.isclose(got[y][1], math.hypot(3, y + 2))
    lines = {"LINESTRING(-1 0, 1 1)": True, "LINESTRING(7 -2, 7 10)": False, "LINESTRING(-9 3, 9 3)": True,
             "LINESTRING(-6 -2, 2 -2)": True, "LINESTRING(0 10, 0 15)": True, "LINESTRING(-5 9, 5 12)": False}
    df = spark.createDataFrame([(k,) for k in lines], "wkt string")
    assert {r.wkt: r.f for r in spatial.with_geometry(df).select(
        "wkt", geo.st_intersects(F.col("geom"), q).alias("f")).collect()} == lines


def test_shapes_of_100_000_vertices(spark):
    line = ", ".join(f"{i} {i % 7}.5" for i in range(100_000))
    ring = f"(({line}, 0 0.5))"
    df = spark.createDataFrame([(f"LINESTRING({line})",), (f"POLYGON{ring}",)], "wkt string")
    got = df.select(parse_wkt(F.col("wkt"))["n_vertices"].alias("n")).collect()
    assert sorted(r.n for r in got) == [100_000, 100_001]


ODD_WKT = [
    "POLYGON((0 0, 10 0, 10 10, 5 5, 0 10, 0 0))",                       # concave
    "POLYGON((0 0, 0 10, 10 10, 10 0, 0 0), (3 3, 7 3, 7 7, 3 7, 3 3))",  # hole
    "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))",                            # other orientation
    "polygon (( 2E0  2e0 , 8 2 , 8 8 , 2 8 , 2.0 2 ))",                  # spacing, case, exponents
]
ODD_POINTS = ["POINT(5 7)", "POINT(5 4)", "POINT(5 5)", "POINT(1 9)", "POINT(0 5)", "POINT(-1e-1 5)", "POINT(5 3)",
              "POINT(4 4)", "POINT ( 2 2 )", "point(9.5 .5)"]
ODD_LINES = ["LINESTRING(-1 5, 11 5)", "LINESTRING(4 4, 6 6)", "LINESTRING(10 10, 12 12)", "LINESTRING(11 0, 11 10)",
             "LINESTRING(-1 -1, -2 -2)", "LINESTRING(3 3, 7 3)", "LINESTRING(4 4, 5 5, 6 4)"]
INVALID = [None, "", "POINT EMPTY", "POINT(12.5)", "LINESTRING(1 1)", "POINT(abc 1)", "POLYGON((0 0, 1 0, 1 1))",
           "POLYGON((0 0, 1 0, 1 1, 0 2))", "CIRCLE(1 1)", "POINT(1 2 3)"]


def test_odd_wkt_parse(spark):
    texts = ODD_WKT + ODD_POINTS + ODD_LINES + INVALID
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, wkt string")
    got = {r.id: (r.g.valid, r.g.kind, r.g.n_vertices) for r in df.select("id", parse_wkt(F.col("wkt")).alias("g")).collect()}
    for i, t in enumerate(texts):
        ref = X.parse(t)
        exp = (ref is not None, ref[0] if ref else None, sum(len(r) for r in ref[1]) if ref else None)
        assert got[i] == exp, t


def test_odd_predicates_equal_exact_reference(spark):
    polys = spark.createDataFrame(list(enumerate(ODD_WKT)), "pid bigint, pwkt string")
    pts = spark.createDataFrame(list(enumerate(ODD_POINTS + ODD_LINES)), "fid bigint, fwkt string")
    pairs = (spatial.with_geometry(pts, "fwkt", "f").crossJoin(spatial.with_geometry(polys, "pwkt", "p"))
             .select("fid", "pid", "fwkt", "pwkt",
                     F.when(F.col("f.kind") == "point", geo.st_within(F.col("f"), F.col("p"))).alias("w"),
                     geo.st_intersects(F.col("f"), F.col("p")).alias("i")))
    for r in pairs.collect():
        f, p = X.parse(r.fwkt), X.parse(r.pwkt)
        if f[0] == "point":
            assert r.w == X.within(f[1], p[1]), (r.fwkt, r.pwkt)
        assert r.i == X.intersects(f[1], p[1]), (r.fwkt, r.pwkt)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_grid_joins_equal_testing_every_pair(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(data_dir, "geo_features.parquet")).to_pylist()
    parsed = [(r["feature_id"], r["layer"], X.parse(r["wkt"])) for r in rows]
    zones = [(f, p[1]) for f, layer, p in parsed if layer == "zone" and p and p[0] == "polygon"]
    points = [(f, p[1]) for f, layer, p in parsed if layer == "poi" and p and p[0] == "point"]
    routes = [(f, p[1]) for f, layer, p in parsed if layer == "route" and p]
    zb = [(z, zr, X.box(zr)) for z, zr in zones]
    exp_p = sorted((a, z) for a, pr in points for z, zr, b in zb
                   if X.boxes_touch(X.box(pr), b) and X.within(pr, zr))
    got_p = sorted((r.point_id, r.zone_id) for r in sq.points_in_zones_join(spark, data_dir).collect())
    assert got_p == exp_p
    exp_r = sorted((a, z) for a, rr in routes for z, zr, b in zb
                   if X.boxes_touch(X.box(rr), b) and X.intersects(rr, zr))
    got_r = sorted((r.route_id, r.zone_id) for r in sq.routes_zones_join(spark, data_dir).collect())
    assert got_r == exp_r


@pytest.mark.parametrize("cell", [0.7, 3.0, 50.0])
def test_grid_join_does_not_depend_on_cell_size(spark, cell):
    polys = spatial.with_geometry(spark.createDataFrame(list(enumerate(ODD_WKT)), "zone_id bigint, zwkt string"),
                                  "zwkt", "zgeom").filter("zgeom.valid")
    items = spatial.with_geometry(spark.createDataFrame(list(enumerate(ODD_LINES)), "item_id bigint, iwkt string"),
                                  "iwkt", "igeom").filter("igeom.valid")
    a = sorted(tuple(r) for r in spatial.spatial_join(items, polys, "intersects", "igeom", "zgeom", cell)
               .select("item_id", "zone_id").collect())
    b = sorted(tuple(r) for r in spatial.spatial_join(items, polys, "intersects", "igeom", "zgeom", 1000.0)
               .select("item_id", "zone_id").collect())
    assert a == b and len(a) > 0


def test_long_lines_meet_each_zone_once(spark):
    rng = random.Random(5)
    zones = [(i, f"POLYGON(({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))") for i, (x, y, w, h) in enumerate(
        (rng.randint(-40, 40), rng.randint(-40, 40), rng.choice([1, 2, 30]), rng.choice([1, 2])) for _ in range(400))]
    lines = [(i, "LINESTRING(" + ", ".join(f"{rng.randint(-45, 45)} {rng.randint(-45, 45)}" for _ in range(rng.randint(2, 6))) + ")")
             for i in range(40)] + [(40, "LINESTRING(3 -45, 3 45)"), (41, "LINESTRING(-45 3, 45 3, -45 3)")]
    polys = spatial.with_geometry(spark.createDataFrame(zones, "zone_id bigint, zwkt string"), "zwkt", "zgeom")
    items = spatial.with_geometry(spark.createDataFrame(lines, "item_id bigint, iwkt string"), "iwkt", "igeom")
    got = sorted(tuple(r) for r in spatial.spatial_join(items, polys, "intersects", "igeom", "zgeom").select("item_id", "zone_id").collect())
    rings = [[(i, X.parse(wkt)[1]) for i, wkt in side] for side in (lines, zones)]
    assert got == sorted((i, z) for i, line in rings[0] for z, zone in rings[1] if X.intersects(line, zone))


def test_a_line_of_200_000_units_over_unit_zones(spark):
    zones = spark.range(0, 200_000, 100).select(F.col("id").alias("zone_id"), F.format_string(
        "POLYGON((%1$d %1$d, %2$d %1$d, %2$d %2$d, %1$d %2$d, %1$d %1$d))", "id", F.col("id") + 1).alias("zwkt"))
    line = spark.createDataFrame([(1, "LINESTRING(0.5 0.25, 200000.5 200000.25)")], "item_id bigint, iwkt string")
    met = spatial.spatial_join(spatial.with_geometry(line, "iwkt", "igeom"), spatial.with_geometry(zones, "zwkt", "zgeom"),
                               "intersects", "igeom", "zgeom")
    assert met.count() == met.select("zone_id").distinct().count() == 2000


def test_grid_join_level_at_an_exact_power_of_two(spark):
    # With base cell 1 the wide square spans exactly 3 * 2^29 cells, where the logarithm in
    # Spark rounds up past the coarsest level the points are assigned to.
    w = 3 * 2 ** 29
    polys = ["POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", f"POLYGON((0 0, {w} 0, {w} {w}, 0 {w}, 0 0))"]
    right = spatial.with_geometry(spark.createDataFrame(list(enumerate(polys)), "zone_id bigint, zwkt string"),
                                  "zwkt", "zgeom")
    pts = ["POINT(0.5 0.5)", "POINT(7 9)", f"POINT({w // 2} {w // 3})", f"POINT({w + 1} 5)"]
    left = spatial.with_geometry(spark.createDataFrame(list(enumerate(pts)), "item_id bigint, iwkt string"),
                                 "iwkt", "igeom")
    assert spatial.grid_levels(right, "zgeom", 1.0) == (1.0, 29)
    got = sorted(tuple(r) for r in spatial.spatial_join(left, right, "within", "igeom", "zgeom", 1.0)
                 .select("item_id", "zone_id").collect())
    assert got == [(0, 0), (0, 1), (1, 1), (2, 1)]


def test_spatial_join_plan_has_no_nested_loop(spark, sf001):
    plan = sq.points_in_zones_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Python" not in plan


def test_nearest_points_equal_brute_force(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "geo_features.parquet")).to_pylist()
    cands = {}
    for r in rows:
        p = X.parse(r["wkt"])
        if r["layer"] == "poi" and p and p[0] == "point":
            x, y = p[1][0][0]
            cands[r["feature_id"]] = math.hypot(float(x) - 503.5, float(y) - 497.2)
    exp = sorted(cands.items(), key=lambda kv: (kv[1], kv[0]))[:10]
    got = sq.nearest_points_topk(spark, odd_dir).collect()
    assert [r.rank for r in got] == list(range(1, len(exp) + 1))
    assert [r.feature_id for r in got] == [k for k, _ in exp]
    assert all(math.isclose(r.distance, d, rel_tol=1e-12) for r, (_, d) in zip(got, exp))


def test_feature_ingest_keeps_each_valid_feature_once(spark, odd_dir):
    got = sq.feature_ingest(spark, odd_dir)
    ids = [r.feature_id for r in got.select("feature_id").collect()]
    assert len(ids) == len(set(ids))
    rows = pq.read_table(os.path.join(odd_dir, "geo_features.parquet")).to_pylist()
    valid = {r["feature_id"] for r in rows if X.parse(r["wkt"]) is not None}
    assert set(ids) == valid


def test_sql_functions_say_the_same_as_the_jobs(spark, odd_dir):
    points = sq.points_within_polygon(spark, odd_dir).select("feature_id", F.lit("poi"), "wkt", "within_polygon", "distance", F.lit(None))
    lines = sq.lines_intersect_polygon(spark, odd_dir).select("feature_id", F.lit("route"), "wkt", F.lit(None), F.lit(None), "intersects_polygon")
    assert Counter(map(tuple, sq.features_by_sql(spark, odd_dir).collect())) == Counter(map(tuple, [*points.collect(), *lines.collect()]))


def test_sql_functions_in_where_and_join(spark):
    spatial_sql.register(spark)
    spark.createDataFrame([(1, "POINT(1 1)"), (2, "point ( 9 9 )"), (3, "POINT(3 3)"), (4, "POINT(x)"), (5, None)], "id int, wkt string").createOrReplaceTempView("places")
    ring = "POLYGON((0 0, 0 6, 6 6, 6 0, 0 0), (2 2, 2 4, 4 4, 4 2, 2 2))"
    spark.createDataFrame([(1, ring), (2, "LINESTRING(0 9, 9 9)"), (3, "POLYGON((0 0, 1 0, 1 1))")], "id int, wkt string").createOrReplaceTempView("shapes")
    ask = lambda text: sorted(tuple(r) for r in spark.sql(text).collect())
    assert ask(f"SELECT id FROM places WHERE st_within(St_GeomFromWkt(wkt), ST_GEOMFROMWKT('{ring}'))") == [(1,)]
    assert ask("""SELECT p.id, s.id FROM places p JOIN shapes s
                  ON ST_Intersects(ST_GeomFromWKT(p.wkt), ST_GeomFromWKT(s.wkt))""") == [(1, 1), (2, 2)]
    distances = spark.sql("SELECT p.id, ST_Distance(ST_GeomFromWKT(p.wkt), ST_GeomFromWKT(s.wkt)) AS d FROM places p, shapes s WHERE s.id = 1").collect()
    assert {r.id: r.d for r in distances} == {1: 0.0, 2: pytest.approx(18 ** 0.5), 3: 1.0, 4: None, 5: None}
    assert spark.sql("SELECT ST_GeomFromWKT(wkt) AS g FROM shapes WHERE id = 2").first().g.x == [0.0, 9.0]


def test_a_constant_polygon_is_parsed_when_the_query_is_planned(spark):
    spatial_sql.register(spark)
    spark.createDataFrame([("POINT(1 1)",)], "wkt string").createOrReplaceTempView("places")
    plan = spark.sql("SELECT ST_Within(ST_GeomFromWKT(wkt), ST_GeomFromWKT('POLYGON((0 0, 0 7, 7 7, 0 0))')) FROM places")
    assert "[0.0,0.0,7.0,0.0]" in plan._jdf.queryExecution().optimizedPlan().toString()


def made_up_zones(seed: int) -> list[tuple[int, str]]:
    """Triangles and rings, some of them far away from the others."""
    rng = random.Random(seed)
    zones = []
    for i in range(30):
        x, y, size = rng.choice([0, 0, 0, 5000]) + rng.randint(0, 60), rng.randint(0, 60), rng.randint(1, 20)
        hole = f", ({x + 1} {y + 1}, {x + 1} {y + 2}, {x + 2} {y + 2}, {x + 1} {y + 1})" if size > 5 else ""
        zones.append((i // 2 if i > 25 else i + 50, f"POLYGON(({x} {y}, {x} {y + size}, {x + size} {y + size}, {x + size} {y}, {x} {y}){hole})"))
    return list({i: (i, w) for i, w in zones}.values())


def to_zone(x: float, y: float, wkt: str) -> float:
    """Distance from a place to a zone, edge by edge; 0 inside."""
    best, odd = math.inf, False
    for text in re.findall(r"\(([^()]+)\)", wkt):
        ring = [tuple(map(float, p.split())) for p in text.split(",")]
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            t = min(max(((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / ((bx - ax) ** 2 + (by - ay) ** 2), 0), 1)
            best = min(best, math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay)))
            odd ^= (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return 0.0 if odd else best


def test_nearest_zone_equals_every_zone_measured(spark):
    rng = random.Random(6)
    zones = made_up_zones(5)
    places = [(i, rng.choice([0, 2500, -9e5, 5000]) + rng.randint(-10, 160) / 2, rng.randint(-10, 160) / 2) for i in range(400)]
    points = spatial.with_geometry(spark.createDataFrame([(i, f"POINT({x} {y})") for i, x, y in places], "point_id bigint, wkt string"))
    shapes = spatial.with_geometry(spark.createDataFrame(zones, "zone_id bigint, wkt string"))
    got = {r.point_id: r for r in nearest.nearest_polygons(points, shapes).collect()}
    for i, x, y in places:
        distances = {z: to_zone(x, y, w) for z, w in zones}
        least = min(distances.values())
        assert got[i].zone_id == min(z for z, d in distances.items() if d <= least + 1e-9)
        assert got[i].distance == pytest.approx(least, abs=1e-9)
    assert len(got) == len(places)
    alone = nearest.nearest_polygons(points, shapes.limit(0)).collect()
    assert len(alone) == len(places) and all(r.zone_id is None and r.distance is None for r in alone)
