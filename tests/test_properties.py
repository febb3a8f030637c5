"""Property checks with generated inputs: the grid join equals testing every pair, within
implies intersects, and repartitioning the input changes no result."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import exact_geometry as X
from lakeshore.functions import geometry as geo
from lakeshore.operators import security as sec
from lakeshore.operators import spatial

coord = st.integers(min_value=-5, max_value=25)


@st.composite
def rectangles(draw):
    x0, y0 = draw(coord), draw(coord)
    w, h = draw(st.integers(1, 12)), draw(st.integers(1, 12))
    ring = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h), (x0, y0)]
    if draw(st.booleans()):
        ring = ring[::-1]
    return "POLYGON((" + ", ".join(f"{x} {y}" for x, y in ring) + "))"


@st.composite
def lines(draw):
    pts = draw(st.lists(st.tuples(coord, coord), min_size=2, max_size=4))
    return "LINESTRING(" + ", ".join(f"{x} {y}" for x, y in pts) + ")"


points = st.tuples(coord, coord).map(lambda p: f"POINT({p[0]} {p[1]})")
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(polys=st.lists(rectangles(), min_size=1, max_size=4), items=st.lists(st.one_of(points, lines()), min_size=1,
                                                                                 max_size=8),
       cell=st.sampled_from([1.0, 2.5, 7.0]))
def test_grid_join_equals_every_pair(spark, polys, items, cell):
    right = spatial.with_geometry(spark.createDataFrame(list(enumerate(polys)), "zone_id bigint, zwkt string"),
                                  "zwkt", "zgeom")
    left = spatial.with_geometry(spark.createDataFrame(list(enumerate(items)), "item_id bigint, iwkt string"),
                                 "iwkt", "igeom")
    got_i = sorted(tuple(r) for r in spatial.spatial_join(left, right, "intersects", "igeom", "zgeom", cell)
                   .select("item_id", "zone_id").collect())
    got_w = sorted(tuple(r) for r in spatial.spatial_join(left, right, "within", "igeom", "zgeom", cell)
                   .select("item_id", "zone_id").collect())
    parsed_items = [X.parse(t) for t in items]
    parsed_polys = [X.parse(t) for t in polys]
    exp_i = sorted((i, z) for i, a in enumerate(parsed_items) for z, b in enumerate(parsed_polys)
                   if X.intersects(a[1], b[1]))
    exp_w = sorted((i, z) for i, a in enumerate(parsed_items) for z, b in enumerate(parsed_polys)
                   if a[0] == "point" and X.within(a[1], b[1]))
    assert got_i == exp_i
    assert got_w == exp_w
    assert set(got_w) <= set(got_i)


@FAST
@given(n=st.integers(1, 6))
def test_repartitioning_changes_no_result(spark, n):
    rows = [(i, ["A", "B", "C", None, "a"][i % 5], i * 10) for i in range(60)]
    sales = spark.createDataFrame(rows, "entry_id bigint, uf string, amount bigint")
    grants = spark.createDataFrame([("G1", "A"), ("G2", "B")], "group_name string, uf string")
    members = spark.createDataFrame([("p", "G1"), ("p", "G2")], "principal string, group_name string")
    base = sorted(tuple(r) for r in sec.visible_totals_by_code(sec.visible_rows(sales, grants, members, "p")).collect())
    shuffled = sales.repartition(n, F.col("entry_id"))
    again = sorted(tuple(r) for r in sec.visible_totals_by_code(sec.visible_rows(shuffled, grants, members, "p")).collect())
    assert base == again


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(st.one_of(points, lines()), min_size=1, max_size=8))
def test_grid_join_with_a_huge_polygon(spark, items):
    polys = ["POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", "POLYGON((2 2, 3 2, 3 3, 2 3, 2 2))",
             "POLYGON((-400 -400, 400 -400, 400 400, -400 400, -400 -400), (5 5, 6 5, 6 6, 5 6, 5 5))"]
    right = spatial.with_geometry(spark.createDataFrame(list(enumerate(polys)), "zone_id bigint, zwkt string"),
                                  "zwkt", "zgeom")
    left = spatial.with_geometry(spark.createDataFrame(list(enumerate(items)), "item_id bigint, iwkt string"),
                                 "iwkt", "igeom")
    parsed_items = [X.parse(t) for t in items]
    parsed_polys = [X.parse(t) for t in polys]
    for predicate in ("within", "intersects"):
        got = sorted(tuple(r) for r in spatial.spatial_join(left, right, predicate, "igeom", "zgeom")
                     .select("item_id", "zone_id").collect())
        exp = sorted((i, z) for i, a in enumerate(parsed_items) for z, b in enumerate(parsed_polys)
                     if (X.intersects(a[1], b[1]) if predicate == "intersects"
                         else a[0] == "point" and X.within(a[1], b[1])))
        assert got == exp


def test_point_on_an_edge_is_not_within_but_intersects(spark):
    df = spark.createDataFrame([("POINT(0 3)",), ("POINT(2 2)",)], "wkt string")
    q = spatial.literal_geometry(spark, "POLYGON((0 -1, 0 7, 5 3, 0 -1))")
    got = [(r.w, r.i) for r in spatial.with_geometry(df).select(
        geo.st_within(F.col("geom"), q).alias("w"), geo.st_intersects(F.col("geom"), q).alias("i")).collect()]
    assert got == [(False, True), (True, True)]
