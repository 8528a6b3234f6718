"""Polygons cut by the cells of a grid, with the shape of every piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.functions.clipping import clip_to_box
from incident_grid.operators.grid import GridSpec, overlap_error
from incident_grid.session import ship_package

PARTS_TYPE = "array<array<array<struct<x: double, y: double>>>>"


def clipped_parts(parts: list, x0: float, y0: float, x1: float, y1: float, least_area: float) -> list:
    rings = [[[(point["x"], point["y"]) for point in ring] for ring in part] for part in parts]
    return [[[{"x": x, "y": y} for x, y in ring] for ring in part]
            for part in clip_to_box(rings, x0, y0, x1, y1, least_area)]


def facing(parts: Column) -> Column:
    """The components with clockwise shells and counter-clockwise holes."""
    def turned(ring: Column, i: Column) -> Column:
        return F.when((G.ring_area(ring) > 0) == (i > 0), ring).otherwise(F.reverse(ring))
    return F.transform(parts, lambda part: F.transform(part, turned))


def overlay_pieces(polygons: DataFrame, spec: GridSpec) -> DataFrame:
    """The common part of every polygon (with bounds, in the grid's coordinates) and cell that share an area.

    ``geometry`` has one component for each separate part, with clockwise shells and
    counter-clockwise holes. Most polygons lie in one cell and stay as they are; only
    the others are cut.
    """
    ship_package(polygons.sparkSession)
    pairs = spec.candidate_cells(polygons, mode="overlap").withColumn("error", overlap_error())
    whole = ((F.col("xmin") >= F.col("cx0")) & (F.col("xmax") <= F.col("cx1"))
             & (F.col("ymin") >= F.col("cy0")) & (F.col("ymax") <= F.col("cy1")))
    clip = F.udf(clipped_parts, PARTS_TYPE, useArrow=True)
    kept = ["osm_id", "grid_index", "fclass"]
    cut = (pairs.filter(~whole)
           .select(*kept, "error", clip("geometry.parts", "cx0", "cy0", "cx1", "cy1", "error").alias("parts")))
    pieces = pairs.filter(whole).select(*kept, "error", facing(F.col("geometry.parts")).alias("parts")).unionByName(cut)
    return (pieces.select(*kept, "error", G.make_geometry("polygon", F.col("parts")).alias("geometry"))
            .withColumn("area_sq_m", G.polygon_area("geometry")).filter(F.col("area_sq_m") > F.col("error")).drop("error"))
