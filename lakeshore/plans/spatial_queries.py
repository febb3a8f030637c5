"""Spatial jobs over the map feature table (`geo_features`: zones, points of interest, routes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions import geometry as geo
from lakeshore.functions import spatial_sql
from lakeshore.operators import nearest, spatial
from lakeshore.sources.tables import read_table

DEFAULT_POLYGON = "POLYGON((450 450, 450 560, 560 560, 560 450, 450 450))"
DEFAULT_ORIGIN = "POINT(0 0)"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_features")


def geometry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with its parsed kind, vertex count, bounding box and validity."""
    g = F.col("geom")
    return (spatial.with_geometry(_features(spark, data_dir).select("feature_id", "layer", "wkt"))
            .select("feature_id", "layer", g["kind"].alias("kind"), g["n_vertices"].alias("n_vertices"),
                    g["xmin"].alias("xmin"), g["ymin"].alias("ymin"), g["xmax"].alias("xmax"),
                    g["ymax"].alias("ymax"), g["valid"].alias("valid")))


def feature_ingest(spark: SparkSession, data_dir: str, table: str = "geo_features_parsed",
                   quarantine: str = "geo_features_quarantine") -> DataFrame:
    """Keep each feature once, parse its WKT once, write the geometry table and quarantine the
    features whose WKT is invalid (with their raw text). Returns the valid features."""
    feats = spatial.with_geometry(_features(spark, data_dir).dropDuplicates(["feature_id"]))
    g = F.col("geom")
    parsed = feats.select("feature_id", "layer", "name", "wkt", "observed_at",
                          g["kind"].alias("kind"), g["n_vertices"].alias("n_vertices"),
                          g["xmin"].alias("xmin"), g["ymin"].alias("ymin"), g["xmax"].alias("xmax"),
                          g["ymax"].alias("ymax"), g["rings"].alias("rings"), g["valid"].alias("valid"))
    checked = f"{table}_checked"
    session.overwrite_table(parsed, checked, partition_by=["valid"])
    base = session.current_location(spark, checked)
    written = spark.read.parquet(base)
    for name, flag, cols in ((table, "true", [c for c in parsed.columns if c not in ("wkt", "valid")]),
                             (quarantine, "false", ["feature_id", "layer", "name", "wkt", "observed_at"])):
        session.drop_table(spark, name)
        spark.catalog.createTable(session.qualified(name), path=f"{base}/valid={flag}", source="parquet",
                                  schema=written.select(*cols).schema)
    spark.sql(f"REFRESH TABLE {session.qualified(table)}")
    return spark.table(session.qualified(table)).select(
        "feature_id", "layer", "name", "kind", "n_vertices", "xmin", "ymin", "xmax", "ymax")


def points_within_polygon(spark: SparkSession, data_dir: str, polygon: str = DEFAULT_POLYGON,
                          origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Every point-of-interest row flagged strictly inside `polygon`, with its distance to
    `origin`; NULL flags and distances for invalid WKT. No row is filtered out."""
    q = spatial.literal_geometry(spark, polygon)
    o = spatial.literal_geometry(spark, origin)
    pts = spatial.with_geometry(_features(spark, data_dir).filter(F.col("layer") == "poi")
                                .select("feature_id", "wkt"))
    g = F.col("geom")
    return pts.select("feature_id", "wkt", geo.st_within(g, q).alias("within_polygon"),
                      geo.st_distance(g, o).alias("distance"))


def lines_intersect_polygon(spark: SparkSession, data_dir: str, polygon: str = DEFAULT_POLYGON) -> DataFrame:
    """Every route row flagged when it shares any point with `polygon` (boundary included)."""
    q = spatial.literal_geometry(spark, polygon)
    routes = spatial.with_geometry(_features(spark, data_dir).filter(F.col("layer") == "route")
                                   .select("feature_id", "wkt"))
    return routes.select("feature_id", "wkt", geo.st_intersects(F.col("geom"), q).alias("intersects_polygon"))


def _layer(spark: SparkSession, data_dir: str, layer: str, prefix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One layer's rows with parsed geometry. Invalid geometries stay in; the spatial join
    gives them no grid cell, so they never pair."""
    df = spatial.with_geometry(_features(spark, data_dir).filter(F.col("layer") == layer)
                               .select("feature_id", "wkt", *extra), out=f"{prefix}geom")
    return df.select(F.col("feature_id").alias(f"{prefix}id"), f"{prefix}geom",
                     *[F.col(c).alias(f"{prefix}{c}") for c in extra])


def points_in_zones_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (point row, zone row) pair where the point lies strictly inside the zone."""
    points = _layer(spark, data_dir, "poi", "point_")
    zones = _layer(spark, data_dir, "zone", "zone_")
    return (spatial.spatial_join(points, zones, "within", "point_geom", "zone_geom")
            .select("point_id", "zone_id"))


def routes_zones_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (route row, zone row) pair sharing at least one point, boundary included."""
    routes = _layer(spark, data_dir, "route", "route_")
    zones = _layer(spark, data_dir, "zone", "zone_")
    return (spatial.spatial_join(routes, zones, "intersects", "route_geom", "zone_geom")
            .select("route_id", "zone_id"))


def zone_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid zone: distinct points strictly inside and distinct routes touching it."""
    zones = _layer(spark, data_dir, "zone", "zone_", extra=("name",))
    points = _layer(spark, data_dir, "poi", "point_")
    routes = _layer(spark, data_dir, "route", "route_")
    zones = zones.filter(F.col("zone_geom.valid") & (F.col("zone_geom.kind") == "polygon"))
    zone_key = zones.select("zone_id", "zone_geom").dropDuplicates(["zone_id"])
    grid = spatial.grid_levels(zone_key, "zone_geom")
    inside = (spatial.spatial_join(points, zone_key, "within", "point_geom", "zone_geom", grid=grid)
              .groupBy("zone_id").agg(F.count_distinct("point_id").alias("points")))
    touching = (spatial.spatial_join(routes, zone_key, "intersects", "route_geom", "zone_geom", grid=grid)
                .groupBy("zone_id").agg(F.count_distinct("route_id").alias("routes")))
    names = zones.groupBy("zone_id").agg(F.first("zone_name").alias("name"))
    return (names.join(inside, "zone_id", "left").join(touching, "zone_id", "left")
            .select("zone_id", "name", F.coalesce("points", F.lit(0).cast("bigint")).alias("points"),
                    F.coalesce("routes", F.lit(0).cast("bigint")).alias("routes")))


def nearest_points_topk(spark: SparkSession, data_dir: str, x: float = 503.5, y: float = 497.2,
                        k: int = 10) -> DataFrame:
    """The k distinct valid points nearest to (x, y), nearest first, ties to the smaller id."""
    pts = spatial.with_geometry(_features(spark, data_dir).filter(F.col("layer") == "poi")
                                .select("feature_id", "wkt"))
    return spatial.nearest_points(pts, x, y, k)


def features_by_sql(spark: SparkSession, data_dir: str, polygon: str = DEFAULT_POLYGON, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Points inside `polygon` with their distance to `origin`, and routes that meet it, asked for in SQL.

    Leaves the temporary views `points` and `lines` and the functions of `spatial_sql` in the session, for
    more questions of this kind. Every row of both views is returned; invalid text gives nulls."""
    spatial_sql.register(spark)
    features = _features(spark, data_dir)
    for view, layer in (("points", "poi"), ("lines", "route")):
        features.where(F.col("layer") == layer).createOrReplaceTempView(view)
    points = spark.sql("""
        SELECT feature_id, layer, wkt,
               ST_Within(ST_GeomFromWKT(wkt), ST_GeomFromWKT(:polygon)) AS within_polygon,
               ST_Distance(ST_GeomFromWKT(wkt), ST_GeomFromWKT(:origin)) AS distance_from_origin,
               CAST(NULL AS BOOLEAN) AS intersects_polygon
        FROM points""", {"polygon": polygon, "origin": origin})
    return points.unionByName(spark.sql("""
        SELECT feature_id, layer, wkt, CAST(NULL AS BOOLEAN) AS within_polygon, CAST(NULL AS DOUBLE) AS distance_from_origin,
               ST_Intersects(ST_GeomFromWKT(wkt), ST_GeomFromWKT(:polygon)) AS intersects_polygon
        FROM lines""", {"polygon": polygon}))


def nearest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid point with the zone nearest to it and the distance, 0 inside the zone."""
    features = _features(spark, data_dir).select("feature_id", "layer", "wkt").dropDuplicates(["feature_id"])
    layer = lambda name, kind: spatial.with_geometry(features.where(F.col("layer") == name)).where(F.col("geom.kind") == kind)
    return nearest.nearest_polygons(layer("poi", "point").select(F.col("feature_id").alias("point_id"), "geom"),
                                    layer("zone", "polygon").select(F.col("feature_id").alias("zone_id"), "geom"))
