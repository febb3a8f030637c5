"""Spatial table jobs: parse WKT once into a geometry column, test geometries against one
literal polygon, join geometry tables by a spatial predicate, and find nearest points.

The join is a grid join. Both sides are assigned to the square grid cells their bounding boxes
cover, equi-joined on the cell and refined with the exact predicate, so no pair of rows is
tested unless their boxes share a cell. The base cell is about the median polygon extent; a
polygon too large for it goes to a coarser level (cell size doubled until its box spans at most
a few cells per axis), and the other side is assigned to cells at every level in use, so no pair is
missed. A long line goes only to the cells it runs through, not to all those of its box. A pair whose
boxes share several cells is kept only in the cell holding the lower-left corner of the two boxes'
intersection, or for a long line in the first cell of the polygon's box that it enters, so each pair is
produced exactly once without a de-duplicating shuffle. When the polygon side is small enough (its
estimated size is checked first) it is broadcast and the large side is never shuffled, which
also makes hot cells harmless; otherwise both sides shuffle on the cell and adaptive execution
splits skewed cells.
"""

from __future__ import annotations

import math
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore import session
from lakeshore.functions import geometry as geo
from lakeshore.functions.wkt import geometry_struct, parse_wkt, segments, wkt_kind, wkt_rings

# The polygon side is broadcast when its estimated in-memory size is below this many bytes.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def with_geometry(df: DataFrame, wkt_col: str = "wkt", out: str = "geom") -> DataFrame:
    """Add the parsed geometry of `wkt_col` as struct column `out`. The grammar check, the
    rings and the flattened vertices are separate steps, so each is evaluated once per row."""
    staged = (session.spread(df).withColumn("_wkt_kind", wkt_kind(F.col(wkt_col)))
              .withColumn("_wkt_rings", wkt_rings(F.col(wkt_col), F.col("_wkt_kind"))))
    return (staged.withColumn(out, geometry_struct(F.col("_wkt_kind"), F.col("_wkt_rings")))
            .drop("_wkt_kind", "_wkt_rings"))


def literal_geometry(spark: SparkSession, wkt: str) -> Column:
    """Parse one WKT parameter with the same parser and return it as a literal struct column,
    so each row compares against constants instead of re-parsing the parameter."""
    row = (spark.range(1).select(parse_wkt(F.lit(wkt)).alias("g"))
           .select("g.*", segments(F.col("g")).alias("edges")).first())
    if not row["valid"]:
        raise ValueError(f"invalid WKT parameter: {wkt!r}")
    def point(p) -> Column:
        return F.struct(F.lit(p["x"]).cast("double").alias("x"), F.lit(p["y"]).cast("double").alias("y"))

    rings = F.array(*[F.array(*[point(p) for p in ring]) for ring in row["rings"]])
    return F.struct(F.lit(row["kind"]).alias("kind"), rings.alias("rings"),
                    F.lit(row["n_vertices"]).alias("n_vertices"),
                    *[F.lit(float(row[k])).alias(k) for k in ("xmin", "ymin", "xmax", "ymax")],
                    F.lit(True).alias("valid"))


# A polygon whose box would cover more than this many cells per axis moves to a coarser level.
CELLS_PER_AXIS = 4


def _cells(geom: Column, cell, kind: str | None = None, level: Column | None = None) -> Column:
    """Grid cells (level, gx, gy) covering the geometry's box at cell size `cell` (a number or
    a column); NULL (no cells) for an invalid geometry or one of another kind than `kind`."""
    ok = geom["valid"] if kind is None else geom["valid"] & (geom["kind"] == kind)
    size = cell if isinstance(cell, Column) else F.lit(float(cell))
    lvl = F.lit(0) if level is None else level
    gx0, gx1 = F.floor(geom["xmin"] / size), F.floor(geom["xmax"] / size)
    gy0, gy1 = F.floor(geom["ymin"] / size), F.floor(geom["ymax"] / size)
    return F.when(ok, F.flatten(F.transform(F.sequence(gx0, gx1), lambda gx: F.transform(
        F.sequence(gy0, gy1), lambda gy: F.struct(lvl.alias("level"), gx.alias("gx"), gy.alias("gy"))))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _steps(first: Column, last: Column, bounds: tuple[Column, Column] | None) -> Column:
    """The whole numbers from `first` to `last` that lie within `bounds`."""
    if bounds is None:
        return F.sequence(first, last)
    ends = F.struct(F.greatest(first, bounds[0]).alias("first"), F.least(last, bounds[1]).alias("last"))
    return _once(ends, lambda e: F.when(e["first"] <= e["last"], F.sequence(e["first"], e["last"]))
                 .otherwise(F.array().cast("array<bigint>")))


def segment_cells(ax: Column, ay: Column, bx: Column, by: Column, size: Column,
                  xs: tuple[Column, Column] | None = None, ys: tuple[Column, Column] | None = None) -> Column:
    """Grid cells (gx, gy) that a segment runs through, column by column; only those with gx within `xs` and gy
    within `ys`, if given.

    A long segment gets about as many cells as it is long, not all those of its box. Where it runs along the
    line between two cells, rounding may add the cell on the other side."""
    low, high = F.least(ax, bx), F.greatest(ax, bx)

    def height(x: Column) -> Column:
        return F.when(high > low, ay + (x - ax) * (by - ay) / (bx - ax))

    def column(gx: Column) -> Column:
        ends = [height(F.greatest(low, F.least(high, (gx + k) * size))) for k in (0, 1)]
        span = F.struct(F.coalesce(F.least(*ends), F.least(ay, by)).alias("bottom"),
                        F.coalesce(F.greatest(*ends), F.greatest(ay, by)).alias("top"))

        def rows(s: Column) -> Column:
            room = (F.abs(s["bottom"]) + F.abs(s["top"]) + size) * 1e-9
            return _steps(F.floor((s["bottom"] - room) / size), F.floor((s["top"] + room) / size), ys)

        return F.transform(_once(span, rows), lambda gy: F.struct(gx.alias("gx"), gy.alias("gy")))

    return F.flatten(F.transform(_steps(F.floor(low / size), F.floor(high / size), xs), column))


def _level(geom: Column, cell: float, top: int) -> Column:
    """Smallest level L whose cells (size cell * 2^L) cover the box in at most CELLS_PER_AXIS
    cells per axis; 0 for points and small geometries. Capped at `top`, the coarsest level the
    other side is assigned to, so a rounding difference in the logarithm can never place a
    polygon on a level nothing else uses (at the cap it merely covers a few more cells)."""
    extent = F.greatest(geom["xmax"] - geom["xmin"], geom["ymax"] - geom["ymin"])
    ratio = extent / F.lit(cell * (CELLS_PER_AXIS - 1))
    return F.least(F.when(ratio <= 1, F.lit(0)).otherwise(F.ceil(F.log2(ratio))), F.lit(top)).cast("int")


# A line whose box covers more cells than this goes to the cells it runs through instead.
BOX_CELLS = 16


def _path_cells(segs: Column, size: Column, xs: tuple[Column, Column] | None = None,
                ys: tuple[Column, Column] | None = None) -> Column:
    """Cells (part, gx, gy) that each segment of a line runs through, `part` being the segment's number."""
    return F.flatten(F.transform(segs, lambda s, i: F.transform(
        segment_cells(s["ax"], s["ay"], s["bx"], s["by"], size, xs, ys),
        lambda c: F.struct(i.alias("part"), c["gx"].alias("gx"), c["gy"].alias("gy")))))


def _levels_cells(geom: Column, segs: Column, cell: float, levels: list[int]) -> Column:
    """Cells (level, part, gx, gy) of the geometry at each of `levels`; `part` is -1 unless it is a long line."""
    def at_level(lv: Column) -> Column:
        size = F.lit(cell) * F.pow(F.lit(2.0), lv)
        wide, high = (F.floor(geom[f"{a}max"] / size) - F.floor(geom[f"{a}min"] / size) + 1.0 for a in "xy")
        path = F.transform(_path_cells(segs, size), lambda c: F.struct(
            lv.alias("level"), c["part"].alias("part"), c["gx"].alias("gx"), c["gy"].alias("gy")))
        box = F.transform(_cells(geom, size, None, lv), lambda c: F.struct(
            lv.alias("level"), F.lit(-1).alias("part"), c["gx"].alias("gx"), c["gy"].alias("gy")))
        long_line = geom["valid"] & (geom["kind"] == "linestring") & (wide * high > BOX_CELLS)
        return F.when(long_line, path).otherwise(box)

    return F.flatten(F.transform(F.array(*[F.lit(lv) for lv in levels]), at_level))


def grid_cell_size(polygons: DataFrame, geom: str = "geom") -> float:
    """A cell size of about the median polygon extent, so a typical polygon covers a few cells."""
    return grid_levels(polygons, geom)[0]


def _top_level(widest: float, cell: float) -> int:
    return 0 if widest <= cell * (CELLS_PER_AXIS - 1) else int(math.ceil(math.log2(widest / (cell * (CELLS_PER_AXIS - 1)))))


def grid_levels(polygons: DataFrame, geom: str = "geom", cell_size: float | None = None) -> tuple[float, int]:
    """The grid of a polygon side, from one aggregation over it: the base cell size (about the
    median polygon extent unless `cell_size` is given) and the coarsest level the widest
    polygon needs. Jobs that join several tables against the same polygons compute it once."""
    g = F.col(geom)
    extent = F.when(g["valid"], F.greatest(g["xmax"] - g["xmin"], g["ymax"] - g["ymin"]))
    row = polygons.select(F.percentile_approx(extent, 0.5, 1000).alias("m"), F.max(extent).alias("x")).first()
    median = float(row["m"]) if row["m"] and row["m"] > 0 else 1.0
    cell = cell_size or median
    return cell, _top_level(float(row["x"] or 0.0), cell)


def spatial_join(left: DataFrame, right: DataFrame, predicate: str, left_geom: str = "geom",
                 right_geom: str = "geom", cell_size: float | None = None,
                 grid: tuple[float, int] | None = None) -> DataFrame:
    """Pairs of rows of `left` and `right` (the polygon side) that satisfy `predicate`:

    * "within": the left point lies strictly inside the right polygon;
    * "intersects": the left geometry shares a point with the closed right polygon.

    Rows with an invalid geometry, a right geometry that is not a polygon or (for "within") a
    left geometry that is not a point get no grid cell and so never pair; no separate filter
    is needed (a filter on the parsed struct would be pushed below the parse and evaluate it
    twice). Every left row meets every right row it satisfies, repeats included. Column names
    of the two sides must not collide. `grid` is a precomputed `grid_levels(right, ...)`."""
    if predicate not in ("within", "intersects"):
        raise ValueError(f"unknown spatial predicate {predicate!r}")
    cell, top = grid or grid_levels(right, right_geom, cell_size)
    rg, lg = F.col(right_geom), F.col(left_geom)
    level = _level(rg, cell, top)
    polys = (right.withColumn("_edges", segments(rg))
             .withColumn("_cell", F.explode(_cells(rg, F.lit(cell) * F.pow(F.lit(2.0), level), "polygon", level)))
             .select("*", F.col("_cell.level").alias("_gl"), F.col("_cell.gx").alias("_gx"),
                     F.col("_cell.gy").alias("_gy")).drop("_cell"))
    # One pass over the polygon side gives its broadcast size and the levels that hold any
    # polygon (a few small integers); the other side is assigned to those levels only.
    stats = polys.select(F.sum(F.size("_edges") * 96 + 128).alias("b"),
                         F.array_sort(F.collect_set("_gl")).alias("levels")).first()
    est = stats["b"] or 0
    levels = list(stats["levels"] or []) or [0]
    if predicate == "within":
        # A point lies in exactly one cell per level: its coordinates become plain columns so the
        # refinement reads doubles instead of nested arrays.
        px, py = geo.point_xy(lg)
        is_point = lg["valid"] & (lg["kind"] == "point")
        items = left.withColumn("_px", F.when(is_point, px)).withColumn("_py", F.when(is_point, py))
        if len(levels) == 1:
            size = cell * 2.0 ** levels[0]
            items = (items.withColumn("_ll", F.lit(levels[0])).withColumn("_lx", F.floor(F.col("_px") / size))
                     .withColumn("_ly", F.floor(F.col("_py") / size)))
        else:
            items = (items.withColumn("_cell", F.explode(F.when(is_point, F.transform(
                F.array(*[F.lit(lv) for lv in levels]), lambda lv: F.struct(
                    lv.alias("level"), F.floor(F.col("_px") / (F.lit(cell) * F.pow(F.lit(2.0), lv))).alias("gx"),
                    F.floor(F.col("_py") / (F.lit(cell) * F.pow(F.lit(2.0), lv))).alias("gy"))))))
                .select("*", F.col("_cell.level").alias("_ll"), F.col("_cell.gx").alias("_lx"),
                        F.col("_cell.gy").alias("_ly")).drop("_cell"))
    else:
        items = (left.withColumn("_segs", segments(lg))
                 .withColumn("_cell", F.explode(_levels_cells(lg, F.col("_segs"), cell, levels)))
                 .select("*", F.col("_cell.level").alias("_ll"), F.col("_cell.part").alias("_part"),
                         F.col("_cell.gx").alias("_lx"), F.col("_cell.gy").alias("_ly")).drop("_cell"))
    if est <= BROADCAST_BYTES_LIMIT:
        polys = F.broadcast(polys)
    joined = items.join(polys, (F.col("_ll") == F.col("_gl")) & (F.col("_lx") == F.col("_gx"))
                        & (F.col("_ly") == F.col("_gy")))
    if predicate == "within":
        test = geo.st_within_edges(F.col("_px"), F.col("_py"), rg, F.col("_edges"))
    else:
        # Keep a pair only in the cell (at the polygon's level) of the lower-left corner of the
        # boxes' intersection, or in the first cell of the polygon's box that a long line enters.
        size = F.lit(cell) * F.pow(F.lit(2.0), F.col("_gl"))
        ref_x = F.greatest(lg["xmin"], rg["xmin"])
        ref_y = F.greatest(lg["ymin"], rg["ymin"])
        corner = (F.floor(ref_x / size) == F.col("_gx")) & (F.floor(ref_y / size) == F.col("_gy"))
        xs, ys = ((F.floor(rg[f"{a}min"] / size), F.floor(rg[f"{a}max"] / size)) for a in "xy")
        first = F.get(_path_cells(F.col("_segs"), size, xs, ys), 0) == F.struct(
            F.col("_part").alias("part"), F.col("_gx").alias("gx"), F.col("_gy").alias("gy"))
        joined = joined.filter(F.when(F.col("_part") < 0, corner).otherwise(first))
        test = geo.st_intersects_edges(lg, rg, F.col("_edges"), F.col("_segs"))
    return joined.filter(test).drop("_edges", "_segs", "_gl", "_gx", "_gy", "_ll", "_lx", "_ly", "_part", "_px", "_py")


def _local_top_k(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"feature_id": pd.Series([], dtype="int64"),
                             "distance": pd.Series([], dtype="float64")})
        for batch in batches:
            batch = batch.dropna(subset=["distance"])
            best = (pd.concat([best, batch], ignore_index=True).drop_duplicates()
                    .sort_values(["distance", "feature_id"], kind="mergesort").head(k))
        yield best
    return run


def nearest_points(points: DataFrame, x: float, y: float, k: int, id_col: str = "feature_id",
                   geom: str = "geom") -> DataFrame:
    """The k distinct point ids nearest to (x, y), ties to the smaller id, ranked 1..k.

    Each partition keeps only its k best distinct candidates (Arrow batches, no shuffle of the
    point table); copies of a point are identical, so the global answer is among those."""
    g = F.col(geom)
    px, py = geo.point_xy(g)
    is_point = g["valid"] & (g["kind"] == "point")
    cand = points.select(F.col(id_col).cast("bigint").alias("feature_id"),
                         F.when(is_point, geo.st_distance_xy(px, py, F.lit(float(x)), F.lit(float(y))))
                         .alias("distance"))
    session.ship_library(points.sparkSession)
    local = cand.mapInPandas(_local_top_k(k), "feature_id bigint, distance double")
    top = local.distinct().orderBy("distance", "feature_id").limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy("distance", "feature_id")).cast("int")
    return top.select(rank.alias("rank"), F.col("feature_id").alias(id_col), "distance")
