"""Spatial joins between points, lines and polygons.

Candidate pairs come from a bucketed bounding-box equi-join
(:func:`incident_grid.operators.joins.bbox_join`); the exact predicate then
runs on each pair as a column expression. The bounded side (boundaries,
regions, grid cells) is broadcast where adaptive execution measures it to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.functions.crs import transform_geometry
from incident_grid.operators.cleaning import dedup_by_key
from incident_grid.operators.grid import city_areas, unique_features
from incident_grid.operators.joins import bbox_join

# Tolerances for "on the boundary": degrees for EPSG:4326, metres for EPSG:27700.
TOL_DEGREES = 1e-11
TOL_METRES = 1e-6


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _point_bounds(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.withColumns({"xmin": F.col(x), "xmax": F.col(x), "ymin": F.col(y), "ymax": F.col(y)})


def national_grid_dedup(grid_cells: DataFrame) -> DataFrame:
    """One row per cell code: the copy with the smallest (eof_origin, nof_origin)."""
    return dedup_by_key(grid_cells, ["cell_code"], ["eof_origin", "nof_origin"])


def incident_area_check(incidents: DataFrame, area_boundaries: DataFrame,
                        bucket_deg: float = 0.01, tol: float = TOL_DEGREES) -> DataFrame:
    """Per distinct (area_code, lon, lat): is the point inside its recorded area?

    Incident rows are first reduced to distinct positions (many incidents share
    a snap point, and a hot area reduces map-side), then matched against the
    boundaries with a point-in-polygon test, boundary included.
    """
    points = (incidents.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
              .groupBy("area_code", "lon", "lat").agg(F.count(F.lit(1)).alias("rows")))
    polys = _prefixed(G.with_bounds(area_boundaries.select("area_code", "geometry")), "r_")
    pairs = bbox_join(_prefixed(_point_bounds(points, "lon", "lat"), "l_"), polys, bucket_deg)
    hits = (pairs.filter(G.point_in_polygon(F.col("l_lon"), F.col("l_lat"), F.col("r_geometry"), tol))
            .select(F.col("l_area_code").alias("area_code"), F.col("l_lon").alias("lon"),
                    F.col("l_lat").alias("lat"), F.lit(None).cast("long").alias("rows"),
                    F.col("r_area_code").alias("hit")))
    every = points.withColumn("hit", F.lit(None).cast("string")).unionByName(hits)
    summary = every.groupBy("area_code", "lon", "lat").agg(
        F.max("rows").alias("rows"), F.min("hit").alias("containing_area"),
        F.max(F.col("hit") == F.col("area_code")).alias("_inside"))
    known = area_boundaries.select("area_code", F.lit(True).alias("_known"))
    status = (F.when(F.col("area_code").isNull() | F.col("_known").isNull(), F.lit("no_area"))
              .when(F.coalesce(F.col("_inside"), F.lit(False)), F.lit("inside"))
              .otherwise(F.lit("outside")))
    return (summary.join(known, "area_code", "left")
            .select("area_code", "lon", "lat", "rows", "containing_area", status.alias("status")))


def features_per_area(map_features: DataFrame, area_boundaries: DataFrame,
                      bucket_deg: float = 0.01, tol: float = TOL_DEGREES) -> DataFrame:
    """Distinct features of each layer touching each area (closed shapes, planar degrees)."""
    feats = G.with_bounds(unique_features(map_features).select("layer", "osm_id", "geometry"))
    feats = feats.filter(F.col("xmin").isNotNull())
    polys = G.with_bounds(area_boundaries.select("area_code", "geometry"))
    pairs = bbox_join(_prefixed(feats, "l_"), _prefixed(polys, "r_"), bucket_deg)
    touching = pairs.filter(G.geometries_touch(F.col("l_geometry"), F.col("r_geometry"), tol))
    return (touching.groupBy(F.col("r_area_code").alias("area_code"), F.col("l_layer").alias("layer"))
            .agg(F.count_distinct("l_osm_id").alias("features")))


def areas_by_region(area_boundaries: DataFrame, admin_regions: DataFrame,
                    bucket_deg: float = 0.1, tol: float = TOL_DEGREES) -> DataFrame:
    """Region containing each area's centroid (smallest code on ties, null when none)."""
    c = G.centroid("geometry")
    pts = area_boundaries.select("area_code", c["x"].alias("cx"), c["y"].alias("cy"))
    regions = G.with_bounds(admin_regions.select("region_code", "region_name", "geometry"))
    pairs = bbox_join(_prefixed(_point_bounds(pts.filter(F.col("cx").isNotNull()), "cx", "cy"), "l_"),
                      _prefixed(regions, "r_"), bucket_deg)
    best = (pairs.filter(G.point_in_polygon(F.col("l_cx"), F.col("l_cy"), F.col("r_geometry"), tol))
            .groupBy(F.col("l_area_code").alias("area_code"))
            .agg(F.min(F.struct(F.col("r_region_code").alias("code"),
                                F.col("r_region_name").alias("name"))).alias("r")))
    return (pts.select("area_code").join(best, "area_code", "left")
            .select("area_code", F.col("r.code").alias("region_code"), F.col("r.name").alias("region_name")))


def _laea_window(area_boundaries: DataFrame, place: str, margin_m: float) -> tuple[float, float, float, float]:
    """EPSG:3035 box holding the city areas, widened by ``margin_m``.

    The city's longitude/latitude box is sampled along its edges and
    projected; over a city-sized box the projected edges bend by far less
    than the margin. Only these four numbers reach the driver.
    """
    from incident_grid.functions.crs import transform_point
    b = G.with_bounds(area_boundaries.filter(F.col("area_name").contains(F.lit(place)))).agg(
        F.min("xmin").alias("x0"), F.min("ymin").alias("y0"), F.max("xmax").alias("x1"),
        F.max("ymax").alias("y1")).first()
    if b is None or b["x0"] is None:
        raise ValueError(f"no area name contains {place!r}")
    steps = [i / 8 for i in range(9)]
    pts = ([(b["x0"] + t * (b["x1"] - b["x0"]), y) for t in steps for y in (b["y0"], b["y1"])]
           + [(x, b["y0"] + t * (b["y1"] - b["y0"])) for t in steps for x in (b["x0"], b["x1"])])
    spark = area_boundaries.sparkSession
    proj = (spark.createDataFrame(pts, "x double, y double")
            .select(transform_point("x", "y", 4326, 3035).alias("p"))
            .agg(F.min("p.x"), F.min("p.y"), F.max("p.x"), F.max("p.y")).first())
    return proj[0] - margin_m, proj[1] - margin_m, proj[2] + margin_m, proj[3] + margin_m


def study_area_cells(grid_cells: DataFrame, area_boundaries: DataFrame, place: str = "Hull",
                     bucket_m: float = 1000.0, tol: float = TOL_METRES, margin_m: float = 2000.0) -> DataFrame:
    """National grid cells (EPSG:3035) touching any city area, compared in EPSG:27700.

    Cells are first limited to the city's box in their own coordinates with
    plain range predicates on the origins, which reach the Parquet scan, so
    only nearby cells are reprojected and tested.
    """
    e0, n0, e1, n1 = _laea_window(area_boundaries, place, margin_m)
    size = 1000.0
    near = grid_cells.filter(F.col("eof_origin").between(e0 - size, e1) & F.col("nof_origin").between(n0 - size, n1))
    cells = national_grid_dedup(near).withColumn("geometry", transform_geometry("geometry", 3035, 27700))
    cells = G.with_bounds(cells).filter(F.col("xmin").isNotNull())
    areas = city_areas(area_boundaries, place).select("area_code", "geometry", "xmin", "ymin", "xmax", "ymax")
    pairs = bbox_join(_prefixed(cells, "l_"), _prefixed(areas, "r_"), bucket_m)
    touching = pairs.filter(G.geometries_touch(F.col("l_geometry"), F.col("r_geometry"), tol))
    return (touching.groupBy(F.col("l_cell_code").alias("cell_code"), F.col("l_eof_origin").alias("eof_origin"),
                             F.col("l_nof_origin").alias("nof_origin"))
            .agg(F.count_distinct("r_area_code").alias("areas")))
