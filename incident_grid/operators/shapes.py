"""Per-geometry measures and layer-wide summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.functions.crs import transform_geometry


def reproject(df: DataFrame, source: int = 4326, target: int = 27700, geom: str = "geometry") -> DataFrame:
    """Replace ``geom`` with its reprojection; the target EPSG is kept in the column metadata."""
    out = df.withColumn(geom, transform_geometry(geom, source, target))
    return out.withMetadata(geom, {"epsg": target})


CENTROID_SQL = """
WITH g AS (SELECT area_code, geometry.parts AS ps, geometry.parts[1][1][1].x AS ox,
                  geometry.parts[1][1][1].y AS oy FROM area_boundaries),
p AS (SELECT area_code, ox, oy, ps, unnest(range(1, len(ps) + 1)) AS pi FROM g),
r AS (SELECT area_code, ox, oy, pi, ps[pi] AS rings, unnest(range(1, len(ps[pi]) + 1)) AS ri FROM p),
e AS (SELECT area_code, ox, oy, pi, ri, rings[ri] AS vs, unnest(range(1, len(rings[ri]))) AS i FROM r),
c AS (SELECT area_code, ox, oy, pi, ri, vs[i].x - ox AS x0, vs[i].y - oy AS y0,
             vs[i + 1].x - ox AS x1, vs[i + 1].y - oy AS y1 FROM e),
s AS (SELECT area_code, any_value(ox) AS ox, any_value(oy) AS oy, ri,
             sum(x0 * y1 - x1 * y0) AS a2, sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS mx,
             sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS my
      FROM c GROUP BY area_code, pi, ri),
w AS (SELECT *, (CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END) * sign(a2) AS wt FROM s)
SELECT area_code, sum(wt * mx / 6) / sum(wt * a2 / 2) + any_value(ox) AS cx,
       sum(wt * my / 6) / sum(wt * a2 / 2) + any_value(oy) AS cy
FROM w GROUP BY area_code
"""


def centroids(df: DataFrame, key: str = "area_code", geom: str = "geometry") -> DataFrame:
    c = G.centroid(geom)
    return df.select(key, c["x"].alias("cx"), c["y"].alias("cy"))


def polygon_areas(df: DataFrame, key: str = "area_code", geom: str = "geometry") -> DataFrame:
    return df.select(key, G.polygon_area(geom).alias("area_sq_m"))


TOTAL_BOUNDS_SQL = """
SELECT layer, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
FROM (SELECT layer, UNNEST(flatten(flatten(geometry.parts))) AS v FROM map_features WHERE geometry IS NOT NULL)
GROUP BY layer
"""


def total_bounds(df: DataFrame, by: str = "layer", geom: str = "geometry") -> DataFrame:
    """Extremes of x and y over every vertex, per group; empty geometries ignored."""
    b = G.bounds(geom)
    rows = df.filter(G.vertex_count(geom) > 0).select(by, *[v.alias(k) for k, v in b.items()])
    return rows.groupBy(by).agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                                F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


POLYGON_BOUNDARY_SQL = """
WITH p AS (SELECT area_code, geometry.parts AS ps, unnest(range(len(geometry.parts))) AS part FROM area_boundaries),
r AS (SELECT area_code, part, ps[part + 1] AS rings, unnest(range(len(ps[part + 1]))) AS ring FROM p),
e AS (SELECT area_code, part, ring, rings[ring + 1] AS vs, unnest(range(len(rings[ring + 1]) - 1)) AS edge FROM r)
SELECT area_code, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring, CAST(edge AS INTEGER) AS edge,
       vs[edge + 1].x AS x0, vs[edge + 1].y AS y0, vs[edge + 2].x AS x1, vs[edge + 2].y AS y1
FROM e
"""


def polygon_boundary(df: DataFrame, key: str = "area_code", geom: str = "geometry") -> DataFrame:
    """One row per ring edge: part, ring and edge positions with both end points."""
    parts = df.select(key, F.posexplode(F.col(geom)["parts"]).alias("part", "rings"))
    rings = parts.select(key, "part", F.posexplode("rings").alias("ring", "vertices"))
    return rings.select(key, "part", "ring", F.posexplode(G.ring_edges(F.col("vertices"))).alias("edge", "e")) \
        .select(key, F.col("part").cast("int"), F.col("ring").cast("int"), F.col("edge").cast("int"),
                F.col("e.x0"), F.col("e.y0"), F.col("e.x1"), F.col("e.y1"))
