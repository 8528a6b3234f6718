"""From filtered incidents to the wide analysis table.

area_month_panel -> cell_area_features -> analysis_table. Aggregation happens
before every join, and the spatial step (which cells touch which area) runs
on distinct areas only, before the fan-out to months and incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.operators.cleaning import city_burglaries
from incident_grid.operators.grid import GridSpec, cells_touching, city_areas, feature_grid
from incident_grid.plans.census import dominant_categories

COUNT_COLUMNS = ["building_count", "landuse_count", "poi_count", "transport_count"]
CENSUS_COLUMNS = ["age", "health", "birth_country", "occupation", "tenure"]
CELL_AREA_COLUMNS = (["grid_index", "area_code", "month", "incident_count", "area_name"]
                     + COUNT_COLUMNS + CENSUS_COLUMNS)
INCIDENT_COLUMNS = ["incident_id", "lon", "lat", "location", "category", "outcome"]
ANALYSIS_COLUMNS = CELL_AREA_COLUMNS + INCIDENT_COLUMNS


def area_month_counts_filtered(incidents: DataFrame, category: str = "Burglary",
                               place: str = "Hull") -> DataFrame:
    """(area_code, month, incident_count) of the filtered incidents."""
    return (city_burglaries(incidents, category, place)
            .groupBy("area_code", F.col("month_date").alias("month"))
            .agg(F.count("incident_id").alias("incident_count")))


def area_month_panel(incidents: DataFrame, area_boundaries: DataFrame, category: str = "Burglary",
                     place: str = "Hull") -> DataFrame:
    """Monthly filtered counts per area with the area's boundary attached."""
    counts = area_month_counts_filtered(incidents, category, place)
    bounds = area_boundaries.select("area_code", "area_name", "name", "label", "geometry")
    return counts.join(bounds, "area_code").select(
        "area_code", "month", "incident_count", "area_name", "name", "label", "geometry")


def cell_area_features(spark: SparkSession, incidents: DataFrame, area_boundaries: DataFrame,
                       census: DataFrame, feats_bng: DataFrame, spec: GridSpec,
                       category: str = "Burglary", place: str = "Hull",
                       areas_bng: DataFrame | None = None) -> DataFrame:
    """Panel rows joined to touching study cells, their feature counts and census categories.

    ``feats_bng`` are the unique map features in EPSG:27700 with bounds and
    ``areas_bng`` the city areas likewise (computed here when not given).
    """
    panel = area_month_panel(incidents, area_boundaries, category, place).drop("geometry", "name", "label")
    areas = areas_bng if areas_bng is not None else city_areas(area_boundaries, place)
    touching = cells_touching(areas, spec)
    counts = feature_grid(spark, feats_bng, spec).select("grid_index", *COUNT_COLUMNS)
    dominant = dominant_categories(census)
    joined = (panel.join(touching, "area_code")
              .join(counts, "grid_index")
              .join(dominant, "area_code", "left"))
    return joined.select(*CELL_AREA_COLUMNS)


def analysis_table(incidents: DataFrame, features: DataFrame, category: str = "Burglary",
                   place: str = "Hull") -> DataFrame:
    """Each filtered incident joined to every cell-area-month row of its area and month.

    The feature side holds one row per (cell, area, month), bounded by the
    geography and the calendar, while incidents grow with the data; the
    join is on (area_code, month), so even the busiest area spreads over
    its months, and adaptive execution broadcasts or splits as sizes demand.
    """
    rows = city_burglaries(incidents, category, place).select(
        "area_code", F.col("month_date").alias("month"), *INCIDENT_COLUMNS)
    return features.join(rows, ["area_code", "month"]).select(*ANALYSIS_COLUMNS)
