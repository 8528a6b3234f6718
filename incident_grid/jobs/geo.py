"""Jobs over map layers, boundaries and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.functions.crs import transform_geometry, transform_point
from incident_grid.functions.dates import parse_month
from incident_grid.jobs.common import (CATEGORY, PLACE, city_areas_bng, derived_table, map_features_bng,
                                       study_grid_500, study_grid_1000, tables, write_table)
from incident_grid.operators import grid as GR
from incident_grid.operators import nearest as NE
from incident_grid.operators import overlay as OV
from incident_grid.operators import shapes as SH
from incident_grid.operators import spatial as SP
from incident_grid.operators.cleaning import filter_category_place
from incident_grid.plans import near_repeat as NR


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every map feature's vertices in EPSG:27700 (repeats kept), recorded as such."""
    feats = tables(spark, data_dir).map_features.filter(F.col("geometry").isNotNull())
    return SH.reproject(feats.select("osm_id", "layer", "geometry"), 4326, 27700)


def centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.centroids(tables(spark, data_dir).area_boundaries)


def polygon_area(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = tables(spark, data_dir).area_boundaries
    return SH.polygon_areas(areas.withColumn("geometry", transform_geometry("geometry", 4326, 27700)))


def total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.total_bounds(tables(spark, data_dir).map_features.filter(F.col("geometry").isNotNull()))


def polygon_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.polygon_boundary(tables(spark, data_dir).area_boundaries)


def make_grid(spark: SparkSession, data_dir: str, size: float = 1000.0) -> DataFrame:
    spec = GR.study_grid(tables(spark, data_dir).area_boundaries, size, PLACE)
    return spec.cells(spark)


def quad_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.quad_split(study_grid_1000(spark, data_dir).cells(spark))


def within_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.within_join(map_features_bng(spark, data_dir), study_grid_500(spark, data_dir))


def feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature counts per 500 m study cell; the grid is also written with its squares."""
    spec = study_grid_500(spark, data_dir)
    counts = GR.feature_grid(spark, map_features_bng(spark, data_dir), spec)
    cells = spec.cells(spark).select("grid_index", "x0", "y0", "x1", "y1")
    with_geom = counts.join(cells, "grid_index").withColumn(
        "geometry", G.rectangle(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))).drop("x0", "y0", "x1", "y1")
    written = write_table(spark, with_geom, "feature_grid", epsg=27700)
    return written.drop("geometry")


def intersects_join(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = study_grid_500(spark, data_dir)
    return GR.cells_touching(city_areas_bng(spark, data_dir), spec)


def _landuse_bng(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_features_bng(spark, data_dir).filter(
        (F.col("layer") == "landuse") & (F.col("geometry")["kind"] == "polygon"))


def overlay_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = study_grid_1000(spark, data_dir)
    return GR.overlay_grid(_landuse_bng(spark, data_dir), spec).select("osm_id", "grid_index", "fclass", "area_sq_m")


def overlay_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shape of every land-use polygon's part in each 1 km study cell, written in EPSG:27700."""
    pieces = OV.overlay_pieces(_landuse_bng(spark, data_dir), study_grid_1000(spark, data_dir))
    return write_table(spark, pieces, "overlay_pieces", epsg=27700)


def class_area_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = study_grid_1000(spark, data_dir)
    return GR.class_area_by_cell(_landuse_bng(spark, data_dir), spec).select(
        "ix", "iy", "grid_index", "fclass", "area_sq_m")


def count_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = study_grid_1000(spark, data_dir)
    return GR.count_by_cell(spark, map_features_bng(spark, data_dir), spec)


def class_count_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings of each type, transport points and points of interest of each class, per study cell."""
    return GR.class_count_by_cell(map_features_bng(spark, data_dir), study_grid_1000(spark, data_dir))


def count_by_subcell(spark: SparkSession, data_dir: str, layer: str = "buildings") -> DataFrame:
    spec = study_grid_1000(spark, data_dir)
    return GR.count_by_subcell(spark, map_features_bng(spark, data_dir), spec, layer)


def national_grid_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.national_grid_dedup(tables(spark, data_dir).grid_cells)


def study_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return SP.study_area_cells(t.grid_cells, t.area_boundaries, PLACE)


def incident_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position checks per distinct point; mismatches are written for review."""
    t = tables(spark, data_dir)
    checked = write_table(spark, SP.incident_area_check(t.incidents, t.area_boundaries), "incident_area_check")
    review = checked.filter(F.col("status") != "inside")
    write_table(spark, review, "incident_area_review")
    return checked


def features_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return SP.features_per_area(t.map_features, t.area_boundaries)


def areas_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return SP.areas_by_region(t.area_boundaries, t.admin_regions)


def cell_month_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered burglaries per 500 m study cell and month, by each incident's position."""
    rows = filter_category_place(tables(spark, data_dir).incidents, CATEGORY, PLACE).select(
        "lon", "lat", parse_month("month").alias("month"))
    return GR.cell_month_counts(rows, study_grid_500(spark, data_dir))


def cell_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 500 m study cell for every month of the data, with its filtered-burglary
    count (0 when none) and its four feature counts: a model frame at cell grain.

    Months are generated from the span of parsed months; each cell row is
    exploded to that sequence, so no join of two tables forms the product.
    """
    spec = study_grid_500(spark, data_dir)
    span = tables(spark, data_dir).incidents.select(parse_month("month").alias("m")).agg(
        F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    counts = cell_month_incidents(spark, data_dir).select("grid_index", "month", "incidents")
    feats = GR.feature_grid(spark, map_features_bng(spark, data_dir), spec)
    months = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 MONTH"))
    frame = feats.withColumn("month", F.explode(months))
    return (frame.join(counts, ["grid_index", "month"], "left")
            .select("grid_index", "ix", "iy", "month", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                    "building_count", "landuse_count", "poi_count", "transport_count"))


def hot_spot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord Gi* score of filtered burglaries for every 500 m cell that touches a city area, in every month."""
    from incident_grid.plans.hot_spots import hot_spots
    span = tables(spark, data_dir).incidents.select(parse_month("month").alias("m")).agg(
        F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    ny = study_grid_500(spark, data_dir).ny
    cells = write_table(spark, intersects_join(spark, data_dir).select("grid_index").distinct().select(
        "grid_index", F.floor(F.col("grid_index") / ny).cast("int").alias("ix"),
        (F.col("grid_index") % ny).cast("int").alias("iy")), "city_cells")
    return hot_spots(cells, cell_month_incidents(spark, data_dir), span["lo"], span["hi"])


def nearest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every incident position to the nearest building, land use, point of interest and transport point."""
    features = map_features_bng(spark, data_dir).filter(F.col("layer").isin(list(GR.FEATURE_GRID_LAYERS)))
    near = derived_table(spark, "feature_squares", data_dir, lambda: NE.squares_of(
        features.select("layer", "osm_id", "geometry", "xmin", "ymin", "xmax", "ymax")))
    positions = (tables(spark, data_dir).incidents.select("lon", "lat").filter("lon is not null and lat is not null")
                 .distinct().withColumn("p", transform_point("lon", "lat", 4326, 27700)))
    return (NE.nearest_features(positions.select("lon", "lat", "p.x", "p.y"), near)
            .select("lon", "lat", "layer", "osm_id", "distance_m"))


def near_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """City burglaries by distance and months apart, against the number of pairs expected by chance."""
    rows = filter_category_place(tables(spark, data_dir).incidents, CATEGORY, PLACE).select(
        "incident_id", parse_month("month").alias("month"), "lon", "lat")
    burglaries = rows.na.drop().distinct().withColumn("p", transform_point("lon", "lat", 4326, 27700))
    return NR.near_repeat(write_table(spark, burglaries.select("p.x", "p.y", "month"), "burglary_positions"))
