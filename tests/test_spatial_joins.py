"""Bucketed spatial joins find exactly the pairs an all-pairs comparison finds (test-only cross join)."""

from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.operators import spatial as SP
from incident_grid.operators.grid import unique_features
from incident_grid.sources.tables import read_table


def test_features_per_area_against_all_pairs(spark, small_dir):
    feats = G.with_bounds(unique_features(read_table(spark, small_dir, "map_features"))
                          .select("layer", "osm_id", "geometry"))
    areas = G.with_bounds(read_table(spark, small_dir, "area_boundaries").select("area_code", "geometry"), "geometry", "a")
    areas = areas.withColumnRenamed("geometry", "ag")
    # Touching shapes have overlapping closed boxes, so the box test only trims the work.
    boxes = ((F.col("xmin") <= F.col("axmax")) & (F.col("axmin") <= F.col("xmax"))
             & (F.col("ymin") <= F.col("aymax")) & (F.col("aymin") <= F.col("ymax")))
    pairs = feats.crossJoin(areas).filter(boxes).filter(G.geometries_touch("geometry", "ag", SP.TOL_DEGREES))
    want = sorted(map(tuple, pairs.groupBy("area_code", "layer").agg(F.count_distinct("osm_id")).collect()))
    got = sorted(map(tuple, SP.features_per_area(read_table(spark, small_dir, "map_features"),
                                                 read_table(spark, small_dir, "area_boundaries")).collect()))
    assert got == want and len(got) > 0


def test_incident_area_check_against_all_polygons(spark, small_dir):
    inc = read_table(spark, small_dir, "incidents")
    areas = read_table(spark, small_dir, "area_boundaries")
    # A band of longitudes keeps the all-pairs comparison small.
    inc = inc.filter(F.col("lon").between(-0.45, -0.3))
    got = {(r["area_code"], r["lon"], r["lat"]): r for r in SP.incident_area_check(inc, areas).collect()}
    pts = inc.filter(F.col("lon").isNotNull()).select("area_code", "lon", "lat").distinct()
    hits = (pts.crossJoin(areas.select(F.col("area_code").alias("a"), "geometry"))
            .filter(G.point_in_polygon(F.col("lon"), F.col("lat"), F.col("geometry"), SP.TOL_DEGREES))
            .groupBy("area_code", "lon", "lat").agg(F.min("a").alias("first"), F.collect_set("a").alias("all")))
    expect = {(r["area_code"], r["lon"], r["lat"]): r for r in hits.collect()}
    assert len(got) == pts.count()
    for k, r in got.items():
        e = expect.get(k)
        assert r["containing_area"] == (e["first"] if e else None)
        if r["status"] == "inside":
            assert k[0] in e["all"]
        elif r["status"] == "outside":
            assert e is None or k[0] not in e["all"]


def test_study_cells_against_all_pairs(spark, small_dir):
    from incident_grid.functions.crs import transform_geometry
    from incident_grid.operators.grid import city_areas
    result = SP.study_area_cells(read_table(spark, small_dir, "grid_cells"),
                                 read_table(spark, small_dir, "area_boundaries")).collect()
    got = {r["cell_code"]: r["areas"] for r in result}
    # Every cell of the table is reprojected; only the box test below trims the pairs.
    cells = SP.national_grid_dedup(read_table(spark, small_dir, "grid_cells"))
    near = cells.withColumn("geometry", transform_geometry("geometry", 3035, 27700))
    areas = city_areas(read_table(spark, small_dir, "area_boundaries")).select(
        "area_code", F.col("geometry").alias("ag"), F.col("xmin").alias("ax0"), F.col("xmax").alias("ax1"),
        F.col("ymin").alias("ay0"), F.col("ymax").alias("ay1"))
    near = G.with_bounds(near)
    boxes = ((F.col("xmin") <= F.col("ax1") + 1) & (F.col("ax0") - 1 <= F.col("xmax"))
             & (F.col("ymin") <= F.col("ay1") + 1) & (F.col("ay0") - 1 <= F.col("ymax")))
    pairs = near.crossJoin(areas).filter(boxes).filter(G.geometries_touch("geometry", "ag", SP.TOL_METRES))
    want = {r["cell_code"]: r["n"] for r in
            pairs.groupBy("cell_code").agg(F.count_distinct("area_code").alias("n")).collect()}
    assert got == want and len(got) > 0
