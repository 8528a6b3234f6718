"""The nearest feature of every layer to each point, however far away.

Space is divided into squares, four times as wide on each level as on the one below.
Every square that a feature reaches into is listed, up to a few squares that hold
everything. From there the search goes down: a square of points keeps only those
squares of features that may hold the nearest one, that is, those no farther away
than the farthest that a feature of the best square can be. Few are left on each
level, whether the nearest feature is across the street or across the country. Only
points and features of the squares left at the end are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G

#: Width in metres of the smallest squares, and number of levels: the top squares are 2,097 km wide.
SQUARE = 128.0
LEVELS = 8


def gap(low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
    """Distance between two intervals, 0 if they meet."""
    return F.greatest(low_b - high_a, low_a - high_b, F.lit(0.0))


def reach(low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
    """Farthest distance between points of two intervals."""
    return F.greatest(high_b - low_a, high_a - low_b)


def hypotenuse(measure, x_bounds: tuple, y_bounds: tuple) -> Column:
    return F.hypot(measure(*x_bounds), measure(*y_bounds))


def distance_to_edge(x: Column, y: Column, edge: Column) -> Column:
    """Distance from a point to a segment; a segment without length is a point."""
    dx, dy = edge["x1"] - edge["x0"], edge["y1"] - edge["y0"]
    square = dx * dx + dy * dy
    along = F.when(square > 0, ((x - edge["x0"]) * dx + (y - edge["y0"]) * dy) / square).otherwise(0.0)
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - edge["x0"] - along * dx, y - edge["y0"] - along * dy)


def distance(x: Column, y: Column, geometry: Column) -> Column:
    """Distance from a point to a shape, 0 inside a polygon; holes are no part of it."""
    to_edges = F.array_min(F.transform(G.edges(geometry), lambda edge: distance_to_edge(x, y, edge)))
    return F.when(G.point_in_polygon(x, y, geometry), 0.0).otherwise(to_edges)


def squares_of(features: DataFrame) -> DataFrame:
    """Each feature with every smallest square (sx, sy) that it reaches into."""
    def span(axis: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(f"{axis}min") / SQUARE), F.floor(F.col(f"{axis}max") / SQUARE)))
    squares = features.withColumn("sx", span("x")).withColumn("sy", span("y"))
    one = (F.floor(F.col("xmin") / SQUARE) == F.floor(F.col("xmax") / SQUARE)) & (
        F.floor(F.col("ymin") / SQUARE) == F.floor(F.col("ymax") / SQUARE))
    inside = G.box_touches("geometry", F.col("sx") * SQUARE, F.col("sy") * SQUARE,
                           (F.col("sx") + 1) * SQUARE, (F.col("sy") + 1) * SQUARE)
    return squares.filter(one | inside)


def squares_in_reach(points: DataFrame, occupied: DataFrame) -> DataFrame:
    """(px, py, layer, sx, sy): squares that may hold the nearest feature of a layer to any point of a square.

    ``points`` has the squares (px, py) of points, ``occupied`` those of features
    (layer, sx, sy).
    """
    def level(k: int) -> DataFrame:
        up = 4 ** k
        return occupied.select("layer", F.floor(F.col("sx") / up).alias("sx"), F.floor(F.col("sy") / up).alias("sy")).distinct()

    def narrowed(pairs: DataFrame, width: float) -> DataFrame:
        bounds = [(F.col(p) * SQUARE, (F.col(p) + 1) * SQUARE, F.col(s) * width, (F.col(s) + 1) * width)
                  for p, s in (("px", "sx"), ("py", "sy"))]
        best = F.min(hypotenuse(reach, *bounds)).over(Window.partitionBy("px", "py", "layer"))
        return (pairs.withColumns({"__best": best, "__near": hypotenuse(gap, *bounds)})
                .filter(F.col("__near") <= F.col("__best")).drop("__best", "__near"))

    def down(pairs: DataFrame, k: int) -> DataFrame:
        below = level(k).withColumns({"ux": F.floor(F.col("sx") / 4), "uy": F.floor(F.col("sy") / 4)})
        pairs = pairs.withColumnsRenamed({"sx": "ux", "sy": "uy"})
        return narrowed(pairs.join(below, ["layer", "ux", "uy"]).drop("ux", "uy"), SQUARE * 4 ** k)

    # The top squares are so wide that each layer has a handful of them at most.
    top = level(LEVELS - 1).groupBy("layer").agg(F.collect_list(F.struct("sx", "sy")).alias("squares"))
    tops = F.broadcast(top.agg(F.collect_list(F.struct("layer", "squares")).alias("layers"), F.lit(0).alias("all")))
    start = (points.withColumn("all", F.lit(0)).join(tops, "all")
             .select("px", "py", F.inline("layers")).select("px", "py", "layer", F.inline("squares")))
    return reduce(down, range(LEVELS - 2, -1, -1), start)


def nearest_features(points: DataFrame, near: DataFrame) -> DataFrame:
    """The nearest feature of every layer to each row of ``points``.

    ``points`` has distinct x and y and any other columns. ``near`` is what
    :func:`squares_of` gives for features (layer, osm_id, geometry and its bounds) in the
    same metric coordinates; it should be a stored table, as every level reads it. Adds
    layer, osm_id and distance_m, the smallest osm_id when several are equally near.
    Layers without features give no rows.
    """
    placed = points.withColumns({"px": F.floor(F.col("x") / SQUARE), "py": F.floor(F.col("y") / SQUARE)})
    squares = squares_in_reach(placed.select("px", "py").distinct(), near.select("layer", "sx", "sy").distinct())

    x, y = F.col("x"), F.col("y")
    sides = [(value, value, F.col(s) * SQUARE, (F.col(s) + 1) * SQUARE) for value, s in ((x, "sx"), (y, "sy"))]
    # The same bound as for squares, now from the point itself.
    pairs = (placed.join(squares, ["px", "py"])
             .withColumn("bound", F.min(hypotenuse(reach, *sides)).over(Window.partitionBy("x", "y", "layer")))
             .filter(hypotenuse(gap, *sides) <= F.col("bound")))
    boxes = [(x, x, F.col("xmin"), F.col("xmax")), (y, y, F.col("ymin"), F.col("ymax"))]
    found = (pairs.join(near, ["layer", "sx", "sy"]).filter(hypotenuse(gap, *boxes) <= F.col("bound"))
             .groupBy(*points.columns, "layer")
             .agg(F.min(F.struct(distance(x, y, F.col("geometry")).alias("distance_m"), "osm_id")).alias("nearest")))
    return found.select(*points.columns, "layer", "nearest.osm_id", "nearest.distance_m")
