"""Regular metric grids and the features that fall in their cells.

A grid is fully described by its lower-left origin, cell size and the number
of columns and rows, so cell membership is arithmetic on coordinates: no
join is needed to place a feature in a cell, and the grid itself is
generated with ``spark.range`` in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.functions.crs import transform_geometry

# Layer name -> count column of the feature grid, in output order.
FEATURE_GRID_LAYERS = {"buildings": "building_count", "landuse": "landuse_count",
                       "pois": "poi_count", "transport": "transport_count"}


@dataclass(frozen=True)
class GridSpec:
    x0: float
    y0: float
    size: float
    nx: int
    ny: int

    @classmethod
    def covering(cls, xmin: float, ymin: float, xmax: float, ymax: float, size: float) -> "GridSpec":
        """Cells from the lower-left bound, ``ceil(extent / size) + 1`` per axis."""
        nx = math.ceil((xmax - xmin) / size) + 1
        ny = math.ceil((ymax - ymin) / size) + 1
        return cls(float(xmin), float(ymin), float(size), int(nx), int(ny))

    def halved(self) -> "GridSpec":
        return GridSpec(self.x0, self.y0, self.size / 2, self.nx * 2, self.ny * 2)

    def cell_x0(self, ix: Column) -> Column:
        return F.lit(self.x0) + F.lit(self.size) * ix

    def cell_y0(self, iy: Column) -> Column:
        return F.lit(self.y0) + F.lit(self.size) * iy

    def cells(self, spark: SparkSession) -> DataFrame:
        """One row per cell: grid_index = ix * ny + iy, with its corners."""
        n = self.nx * self.ny
        parts = max(1, min(n // 200_000 + 1, 4096))
        ids = spark.range(0, n, numPartitions=parts)
        ix = (F.col("id") / F.lit(self.ny)).cast("long")
        return (ids.select(F.col("id").alias("grid_index"), ix.cast("int").alias("ix"),
                           (F.col("id") % F.lit(self.ny)).cast("int").alias("iy"))
                .withColumns({"x0": self.cell_x0(F.col("ix")), "y0": self.cell_y0(F.col("iy"))})
                .withColumns({"x1": self.cell_x0(F.col("ix") + 1), "y1": self.cell_y0(F.col("iy") + 1)}))

    def within_index(self, kind: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
        """grid_index of the cell wholly containing a shape, else null.

        Lines and polygons need every vertex in the closed cell; a point must
        lie strictly inside, so a point on a cell edge matches nothing.
        """
        s = F.lit(self.size)
        ix = F.floor((xmin - F.lit(self.x0)) / s)
        iy = F.floor((ymin - F.lit(self.y0)) / s)
        cx0, cy0 = self.cell_x0(ix), self.cell_y0(iy)
        cx1, cy1 = self.cell_x0(ix + 1), self.cell_y0(iy + 1)
        in_range = (ix >= 0) & (ix < self.nx) & (iy >= 0) & (iy < self.ny)
        point_ok = (xmin > cx0) & (xmin < cx1) & (ymin > cy0) & (ymin < cy1)
        shape_ok = (xmax <= cx1) & (ymax <= cy1)
        ok = in_range & F.when(kind == "point", point_ok).otherwise(shape_ok)
        return F.when(ok, ix * F.lit(self.ny) + iy)

    def candidate_cells(self, df: DataFrame, mode: str = "touch") -> DataFrame:
        """Explode rows (with xmin..ymax) to the cells their bounding box may meet.

        ``touch`` keeps cells whose closed square meets the closed box;
        ``overlap`` only cells that can share positive area with it.
        """
        s = F.lit(self.size)
        fx0 = (F.col("xmin") - F.lit(self.x0)) / s
        fx1 = (F.col("xmax") - F.lit(self.x0)) / s
        fy0 = (F.col("ymin") - F.lit(self.y0)) / s
        fy1 = (F.col("ymax") - F.lit(self.y0)) / s
        if mode == "touch":
            lo_x, hi_x, lo_y, hi_y = F.ceil(fx0) - 1, F.floor(fx1), F.ceil(fy0) - 1, F.floor(fy1)
        else:
            lo_x, hi_x, lo_y, hi_y = F.floor(fx0), F.ceil(fx1) - 1, F.floor(fy0), F.ceil(fy1) - 1
        lo_x, lo_y = F.greatest(lo_x, F.lit(0)), F.greatest(lo_y, F.lit(0))
        hi_x, hi_y = F.least(hi_x, F.lit(self.nx - 1)), F.least(hi_y, F.lit(self.ny - 1))
        empty = F.array().cast("array<bigint>")
        xs = F.when(lo_x <= hi_x, F.sequence(lo_x.cast("long"), hi_x.cast("long"))).otherwise(empty)
        ys = F.when(lo_y <= hi_y, F.sequence(lo_y.cast("long"), hi_y.cast("long"))).otherwise(empty)
        out = df.withColumn("ix", F.explode(xs)).withColumn("iy", F.explode(ys))
        return (out.withColumn("grid_index", F.col("ix") * F.lit(self.ny) + F.col("iy"))
                .withColumns({"cx0": self.cell_x0(F.col("ix")), "cy0": self.cell_y0(F.col("iy")),
                              "cx1": self.cell_x0(F.col("ix") + 1), "cy1": self.cell_y0(F.col("iy") + 1)})
                .withColumn("ix", F.col("ix").cast("int")).withColumn("iy", F.col("iy").cast("int")))


def city_areas(area_boundaries: DataFrame, place: str = "Hull", epsg: int = 27700) -> DataFrame:
    """Area boundaries whose name contains ``place``, reprojected, with bounds."""
    areas = area_boundaries.filter(F.col("area_name").contains(F.lit(place)))
    if epsg != 4326:
        areas = areas.withColumn("geometry", transform_geometry("geometry", 4326, epsg))
    return G.with_bounds(areas)


def study_grid(area_boundaries: DataFrame, size: float = 500.0, place: str = "Hull") -> GridSpec:
    """Grid covering the city areas in EPSG:27700; only four numbers reach the driver."""
    b = city_areas(area_boundaries, place).agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")).first()
    if b is None or b["xmin"] is None:
        raise ValueError(f"no area name contains {place!r}")
    return GridSpec.covering(b["xmin"], b["ymin"], b["xmax"], b["ymax"], size)


def unique_features(map_features: DataFrame, layers=None) -> DataFrame:
    """One row per (layer, osm_id) with a geometry; repeats are identical copies."""
    df = map_features
    if layers is not None:
        df = df.filter(F.col("layer").isin(list(layers)))
    return df.filter(F.col("geometry").isNotNull()).dropDuplicates(["layer", "osm_id"])


def features_bng(map_features: DataFrame, layers=None) -> DataFrame:
    """Unique features reprojected to EPSG:27700 with bounding-box columns."""
    df = unique_features(map_features, layers).withColumn(
        "geometry", transform_geometry("geometry", 4326, 27700))
    return G.with_bounds(df).filter(F.col("xmin").isNotNull())


def assign_within(features: DataFrame, spec: GridSpec) -> DataFrame:
    """Add ``grid_index``: the cell wholly containing each feature, or null."""
    return features.withColumn("grid_index", spec.within_index(
        F.col("geometry")["kind"], F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")))


def within_join(feats_bng: DataFrame, spec: GridSpec) -> DataFrame:
    """Each unique feature (EPSG:27700, with bounds) with the study cell wholly containing it, or null."""
    return assign_within(feats_bng, spec).select("layer", "osm_id", "grid_index")


def feature_grid(spark: SparkSession, feats_bng: DataFrame, spec: GridSpec,
                 layers: dict[str, str] | None = None) -> DataFrame:
    """One row per cell with zero-filled counts of features wholly inside it.

    Features are counted per (cell, layer) with one pivoted aggregate; only
    the counts (at most one row per cell) are joined to the generated grid.
    """
    layers = layers or FEATURE_GRID_LAYERS
    placed = assign_within(feats_bng.filter(F.col("layer").isin(list(layers))), spec).filter(
        F.col("grid_index").isNotNull())
    counts = placed.groupBy("grid_index").pivot("layer", list(layers)).agg(F.count(F.lit(1)))
    grid = spec.cells(spark).select("grid_index", "ix", "iy")
    out = grid.join(counts, "grid_index", "left")
    return out.select("grid_index", "ix", "iy",
                      *[F.coalesce(F.col(layer), F.lit(0)).cast("long").alias(name)
                        for layer, name in layers.items()])


def count_by_cell(spark: SparkSession, feats_bng: DataFrame, spec: GridSpec,
                  layers=("buildings", "transport", "pois"), by: str | None = None) -> DataFrame:
    """Features per (layer, cell), zero-filled over every cell of the grid.

    With ``by`` (for example ``'fclass'``) the counts are split by that column
    and only non-zero groups are returned.
    """
    placed = assign_within(feats_bng.filter(F.col("layer").isin(list(layers))), spec).filter(
        F.col("grid_index").isNotNull())
    if by:
        return (placed.groupBy("layer", by, "grid_index").agg(F.count(F.lit(1)).alias("features"))
                .withColumn("ix", (F.col("grid_index") / F.lit(spec.ny)).cast("int"))
                .withColumn("iy", (F.col("grid_index") % F.lit(spec.ny)).cast("int"))
                .select("layer", by, "ix", "iy", "grid_index", "features"))
    counts = placed.groupBy("layer", "grid_index").agg(F.count(F.lit(1)).alias("features"))
    cells = spec.cells(spark).select("grid_index", "ix", "iy").withColumn(
        "layer", F.explode(F.array(*[F.lit(x) for x in layers])))
    return (cells.join(counts, ["layer", "grid_index"], "left")
            .select("layer", "ix", "iy", "grid_index",
                    F.coalesce(F.col("features"), F.lit(0)).cast("long").alias("features")))


def class_count_by_cell(feats_bng: DataFrame, spec: GridSpec,
                        layers=("buildings", "transport", "pois")) -> DataFrame:
    """Features per (layer, cell, fclass, type), each counted once as a point; groups without a feature give no row.

    A building stands at its centroid, or at its vertex when it has no area. A
    cell holds its lower and left edges, not its upper and right ones.
    """
    centre, vertex = G.centroid("geometry"), F.col("geometry")["parts"][0][0][0]
    ix = F.floor((F.coalesce(centre["x"], vertex["x"]) - F.lit(spec.x0)) / F.lit(spec.size))
    iy = F.floor((F.coalesce(centre["y"], vertex["y"]) - F.lit(spec.y0)) / F.lit(spec.size))
    return (feats_bng.filter(F.col("layer").isin(list(layers))).withColumns({"ix": ix, "iy": iy})
            .filter(F.col("ix").between(0, spec.nx - 1) & F.col("iy").between(0, spec.ny - 1))
            .groupBy("layer", (F.col("ix") * F.lit(spec.ny) + F.col("iy")).alias("grid_index"), "fclass", "type")
            .agg(F.count(F.lit(1)).alias("features")))


def quad_split(cells: DataFrame) -> DataFrame:
    """Four half-size squares per cell: 1 SW, 2 SE, 3 NW, 4 NE, with display labels.

    The label is ``{parent div 4}kmE{cx}N{cy}_{quadrant}`` from the truncated
    centre of the small square; it is for display only, never a join key.
    """
    q = F.col("quadrant")
    mx = (F.col("x0") + F.col("x1")) / F.lit(2.0)
    my = (F.col("y0") + F.col("y1")) / F.lit(2.0)
    east = (q % 2) == 0
    north = q >= 3
    out = (cells.select(F.col("grid_index").alias("parent_index"), "x0", "y0", "x1", "y1",
                        F.explode(F.array(*[F.lit(i) for i in (1, 2, 3, 4)])).alias("quadrant"))
           .select("parent_index", "quadrant",
                   F.when(east, mx).otherwise(F.col("x0")).alias("sx0"),
                   F.when(north, my).otherwise(F.col("y0")).alias("sy0"),
                   F.when(east, F.col("x1")).otherwise(mx).alias("sx1"),
                   F.when(north, F.col("y1")).otherwise(my).alias("sy1")))
    cx = ((F.col("sx0") + F.col("sx1")) / F.lit(2.0)).cast("long")
    cy = ((F.col("sy0") + F.col("sy1")) / F.lit(2.0)).cast("long")
    label = F.format_string("%dkmE%dN%d_%d", (F.col("parent_index") / F.lit(4)).cast("long"), cx, cy,
                            F.col("quadrant"))
    return out.select("parent_index", F.col("quadrant").cast("int"), F.col("sx0").alias("x0"),
                      F.col("sy0").alias("y0"), F.col("sx1").alias("x1"), F.col("sy1").alias("y1"),
                      label.alias("label"))


def count_by_subcell(spark: SparkSession, feats_bng: DataFrame, spec: GridSpec,
                     layer: str = "buildings") -> DataFrame:
    """Features of one layer per half-size sub-cell of ``spec``, with labels."""
    sub = spec.halved()
    placed = assign_within(feats_bng.filter(F.col("layer") == layer), sub).filter(F.col("grid_index").isNotNull())
    ix2 = (F.col("grid_index") / F.lit(sub.ny)).cast("long")
    iy2 = F.col("grid_index") % F.lit(sub.ny)
    counts = (placed.select(((ix2 / 2).cast("long") * F.lit(spec.ny) + (iy2 / 2).cast("long")).alias("parent_index"),
                            (F.lit(1) + ix2 % 2 + F.lit(2) * (iy2 % 2)).cast("int").alias("quadrant"))
              .groupBy("parent_index", "quadrant").agg(F.count(F.lit(1)).alias("features")))
    subcells = quad_split(spec.cells(spark)).select("parent_index", "quadrant", "label")
    return (subcells.join(counts, ["parent_index", "quadrant"], "left")
            .select("parent_index", "quadrant", "label",
                    F.coalesce(F.col("features"), F.lit(0)).cast("long").alias("features")))


def overlap_error() -> Column:
    """Most square metres that rounding can add to the common area of a shape and a candidate cell.

    Coordinates are exact to 2^-52 of their size, and an edge misplaced by so much
    shifts the area by its length. Twice the outline of the common bounding box, the
    error of both its sides and of the sums stays below it. A shape that only touches
    the cell has no more area than this; a thin piece has.
    """
    width = F.least("xmax", "cx1") - F.greatest("xmin", "cx0")
    height = F.least("ymax", "cy1") - F.greatest("ymin", "cy0")
    largest = F.greatest(F.abs("cx0"), F.abs("cx1"), F.abs("cy0"), F.abs("cy1"))
    return F.lit(2.0 ** -49) * largest * (width + height)


def overlay_grid(polygons_bng: DataFrame, spec: GridSpec) -> DataFrame:
    """Cut polygons (EPSG:27700, with bounds) by the cells; one row per piece with area.

    Candidate cells come from each polygon's bounding box, so no pair of
    polygon and far-away cell is ever formed. Pieces that only touch a cell
    have no area and are dropped.
    """
    cand = spec.candidate_cells(polygons_bng, mode="overlap")
    area = G.clipped_area("geometry", F.col("cx0"), F.col("cy0"), F.col("cx1"), F.col("cy1"))
    return (cand.withColumn("area_sq_m", area).filter(F.col("area_sq_m") > overlap_error())
            .select("osm_id", "grid_index", "ix", "iy", "fclass", "area_sq_m"))


def class_area_by_cell(polygons_bng: DataFrame, spec: GridSpec) -> DataFrame:
    """Polygon area per (cell, class) from the overlay pieces."""
    return (overlay_grid(polygons_bng, spec)
            .groupBy("ix", "iy", "grid_index", "fclass").agg(F.sum("area_sq_m").alias("area_sq_m")))


def cells_touching(areas_bng: DataFrame, spec: GridSpec, key: str = "area_code",
                   tol: float = 1e-6) -> DataFrame:
    """(grid_index, key) for every cell whose closed square shares a point with an area."""
    cand = spec.candidate_cells(areas_bng, mode="touch")
    hit = G.box_touches("geometry", F.col("cx0") - F.lit(tol), F.col("cy0") - F.lit(tol),
                        F.col("cx1") + F.lit(tol), F.col("cy1") + F.lit(tol))
    return cand.filter(hit).select("grid_index", key)


def cell_month_counts(points: DataFrame, spec: GridSpec, lon: str = "lon", lat: str = "lat",
                      month: str = "month") -> DataFrame:
    """Points per (cell, month), each placed by its own position (strictly inside a cell).

    Rows are first reduced to distinct (position, month) with their counts, as
    many reports share one snap point, so only distinct positions are
    reprojected and a busy position never weighs on one task.
    """
    from incident_grid.functions.crs import transform_point
    distinct = (points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull() & F.col(month).isNotNull())
                .groupBy(lon, lat, month).agg(F.count(F.lit(1)).alias("_n")))
    p = transform_point(lon, lat, 4326, 27700)
    placed = distinct.withColumn("_p", p).withColumn("grid_index", spec.within_index(
        F.lit("point"), F.col("_p.x"), F.col("_p.y"), F.col("_p.x"), F.col("_p.y")))
    return (placed.filter(F.col("grid_index").isNotNull())
            .groupBy("grid_index", F.col(month).alias("month")).agg(F.sum("_n").alias("incidents"))
            .select("grid_index", (F.col("grid_index") / F.lit(spec.ny)).cast("int").alias("ix"),
                    (F.col("grid_index") % F.lit(spec.ny)).cast("int").alias("iy"), "month", "incidents"))
