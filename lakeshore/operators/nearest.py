"""The nearest polygon to every point, as a search down a grid whose cells shrink step by step.

Polygon edges are laid over square cells, and every four by four cells form one of the next level. Points
that share a cell search together. From the few cells of the highest level they step down to those
inside, and leave out each cell that is surely farther than another one: its nearest corner is farther
than the other's farthest. What is left are a few small cells around the nearest edge, wherever it is, and
only their edges are measured. Each step is a join on cells, so neither many polygons nor points far from
all of them make it compare everything with everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.geometry import point_xy
from lakeshore.functions.wkt import segments
from lakeshore.operators import spatial

STEP = 4
TIE = 1e-9


def _apart(low: Column, high: Column, other_low: Column, other_high: Column) -> tuple[Column, Column]:
    """Least and greatest distance along one axis between places in two intervals."""
    return F.greatest(other_low - high, low - other_high, F.lit(0.0)), F.greatest(other_high - low, high - other_low)


def _closest(cells: DataFrame, cell: float, size: float) -> DataFrame:
    """Of the edge cells (`gx`, `gy`, of width `size`) known for each point cell (`px`, `py`, of width `cell`),
    those that may hold the edge nearest to one of its points."""
    sides = [_apart(F.col(p) * cell, (F.col(p) + 1) * cell, F.col(g) * size, (F.col(g) + 1) * size) for p, g in (("px", "gx"), ("py", "gy"))]
    near, far = (F.sqrt(sides[0][k] * sides[0][k] + sides[1][k] * sides[1][k]) for k in (0, 1))
    # cells of an edge are found with a little room, so compare with some more
    best = F.min(far).over(Window.partitionBy("px", "py")) + cell * 1e-6 + TIE
    return cells.withColumns({"_near": near, "_best": best}).where("_near <= _best").drop("_near", "_best")


def nearest_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """`point_id`, `zone_id` and `distance` for points (`point_id`, `geom`) and polygons (`zone_id`, `geom`), all valid.

    The distance is 0 inside a polygon and on its boundary; a hole is outside. Of polygons within TIE of the
    smallest distance, the one with the smallest id is taken. Without polygons both columns are null."""
    session.checkpoint_root(points.sparkSession)
    points = points.select("point_id", "geom").checkpoint()  # parsed once, read in several steps
    polygons = polygons.select("zone_id", F.col("geom").alias("zone_geom")).checkpoint()
    cell, _ = spatial.grid_levels(polygons, "zone_geom")
    edges = polygons.select("zone_id", F.explode(segments(F.col("zone_geom"))).alias("e")).select("zone_id", "e.*")
    edges = edges.withColumn("at", F.explode(spatial.segment_cells(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), F.lit(cell))))
    edges = edges.select("zone_id", "ax", "ay", "bx", "by", "at.*").checkpoint()
    used = edges.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("gx", "gy") for f in (F.min, F.max))).first()
    x, y = point_xy(F.col("geom"))
    places = points.select("point_id", x.alias("x"), y.alias("y"))
    if used["min_gx"] is None:
        return places.select("point_id", F.lit(None).cast(polygons.schema["zone_id"].dataType).alias("zone_id"), F.lit(None).cast("double").alias("distance"))

    places = places.withColumns({"px": F.floor(F.col("x") / cell), "py": F.floor(F.col("y") / cell)})
    levels = 0
    while max(used[f"max_{c}"] // STEP ** levels - used[f"min_{c}"] // STEP ** levels for c in ("gx", "gy")) >= STEP:
        levels += 1
    span = lambda c: F.explode(F.sequence(*(F.lit(used[f"{end}_{c}"] // STEP ** levels).cast("bigint") for end in ("min", "max"))))
    found = places.select("px", "py").distinct().withColumn("gx", span("gx")).withColumn("gy", span("gy"))  # at most 4 by 4
    for level in range(levels, -1, -1):
        scale = STEP ** level
        inside = edges.select(F.floor(F.col("gx") / scale).alias("gx"), F.floor(F.col("gy") / scale).alias("gy")).distinct()
        if level < levels:  # step down from the cells one level higher
            above = inside.select(F.floor(F.col("gx") / STEP).alias("ux"), F.floor(F.col("gy") / STEP).alias("uy"), "gx", "gy")
            found = found.withColumnsRenamed({"gx": "ux", "gy": "uy"}).join(above, ["ux", "uy"]).drop("ux", "uy")
        else:
            found = found.join(inside, ["gx", "gy"])
        found = _closest(found, cell, cell * scale)

    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((F.col("x") - F.col("ax")) * dx + (F.col("y") - F.col("ay")) * dy) / length).otherwise(0.0)
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    ex, ey = F.col("x") - F.col("ax") - along * dx, F.col("y") - F.col("ay") - along * dy
    near_edges = found.join(edges, ["gx", "gy"]).select("px", "py", "zone_id", "ax", "ay", "bx", "by").distinct()
    measured = places.join(near_edges, ["px", "py"]).select("point_id", "zone_id", F.sqrt(ex * ex + ey * ey).alias("distance"))
    covered = spatial.spatial_join(points, polygons, "within", "geom", "zone_geom").select("point_id", "zone_id", F.lit(0.0).alias("distance"))
    pairs = measured.unionByName(covered).groupBy("point_id", "zone_id").agg(F.min("distance").alias("distance"))
    pairs = pairs.withColumn("least", F.min("distance").over(Window.partitionBy("point_id")))
    return (pairs.where(F.col("distance") <= F.col("least") + TIE).groupBy("point_id")
            .agg(F.min("zone_id").alias("zone_id"), F.min("least").alias("distance"))
            .withColumn("distance", F.when(F.col("distance") < TIE, 0.0).otherwise(F.col("distance"))))
