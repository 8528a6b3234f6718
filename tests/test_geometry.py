import math

import pytest
from pyspark.sql import functions as F

from incident_grid.functions import crs
from incident_grid.functions import geometry as G
from incident_grid.functions.geodesy import distance_to_point
from incident_grid.operators.grid import GridSpec, quad_split

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def poly(*rings):
    return ("polygon", [[[(float(x), float(y)) for x, y in r] for r in rings]])


TRIANGLE = poly([(0, 0), (0, 1500), (1500, 0), (0, 0)])
L_SHAPE = poly([(0, 0), (0, 2000), (500, 2000), (500, 500), (2000, 500), (2000, 0), (0, 0)],
               [(900, 100), (1100, 100), (1100, 300), (900, 300), (900, 100)])


def geoms(spark, items):
    return spark.createDataFrame([(i, g) for i, g in enumerate(items)], f"id int, g {GEOM}")


def test_area_and_centroid(spark):
    ccw = poly([(0, 0), (1500, 0), (0, 1500), (0, 0)])
    df = geoms(spark, [TRIANGLE, ccw, L_SHAPE])
    rows = df.select(G.polygon_area("g").alias("a"), G.centroid("g").alias("c")).collect()
    assert rows[0]["a"] == pytest.approx(1_125_000) and rows[1]["a"] == pytest.approx(1_125_000)
    assert rows[0]["c"]["x"] == pytest.approx(500) and rows[0]["c"]["y"] == pytest.approx(500)
    assert rows[1]["c"]["x"] == pytest.approx(500)
    assert rows[2]["a"] == pytest.approx(2000 * 500 + 1500 * 500 - 200 * 200)


@pytest.mark.parametrize("shape,cells", [
    (TRIANGLE, {(0, 0): 875_000, (0, 1): 125_000, (1, 0): 125_000, (1, 1): 0}),
    (L_SHAPE, {(0, 0): 730_000, (0, 1): 500_000, (1, 0): 480_000, (1, 1): 0}),
])
def test_clipped_area(spark, shape, cells):
    df = geoms(spark, [shape])
    for (ix, iy), want in cells.items():
        x0, y0 = float(ix * 1000), float(iy * 1000)
        got = df.select(G.clipped_area("g", F.lit(x0), F.lit(y0), F.lit(x0 + 1000), F.lit(y0 + 1000))).first()[0]
        assert got == pytest.approx(want, abs=1e-6)


def test_overlay_pieces_sum_to_area(spark):
    from incident_grid.operators.grid import overlay_grid
    df = geoms(spark, [TRIANGLE, L_SHAPE]).select(
        F.col("id").cast("long").alias("osm_id"), F.lit("x").alias("fclass"), F.col("g").alias("geometry"))
    df = G.with_bounds(df)
    spec = GridSpec(0.0, 0.0, 1000.0, 3, 3)
    pieces = overlay_grid(df, spec).groupBy("osm_id").agg(F.sum("area_sq_m").alias("a")).collect()
    areas = {r["osm_id"]: r["a"] for r in pieces}
    assert areas[0] == pytest.approx(1_125_000)
    assert areas[1] == pytest.approx(2000 * 500 + 1500 * 500 - 200 * 200)


def test_class_counts_place_each_feature_once(spark):
    from incident_grid.operators.grid import class_count_by_cell
    across = poly([(900, 100), (900, 200), (1200, 200), (1200, 100), (900, 100)])
    no_area = poly([(1000, 1000)] * 4)
    outside = poly([(3000, 100), (3000, 200), (3100, 200), (3100, 100), (3000, 100)])
    df = geoms(spark, [across, across, no_area, outside]).select(
        F.lit("buildings").alias("layer"), F.lit("building").alias("fclass"),
        F.when(F.col("id") == 1, "house").alias("type"), F.col("g").alias("geometry"))
    rows = class_count_by_cell(df, GridSpec(0.0, 0.0, 1000.0, 3, 3)).collect()
    assert {(r["grid_index"], r["type"]): r["features"] for r in rows} == {(3, None): 1, (3, "house"): 1, (4, None): 1}


def test_edge_touch_without_area(spark):
    square = poly([(1000, 0), (1000, 1000), (2000, 1000), (2000, 0), (1000, 0)])
    df = geoms(spark, [square])
    row = df.select(
        G.box_touches("g", F.lit(0.0), F.lit(0.0), F.lit(1000.0), F.lit(1000.0)).alias("t"),
        G.geometries_touch("g", G.rectangle(F.lit(0.0), F.lit(0.0), F.lit(1000.0), F.lit(1000.0))).alias("t2"),
        G.clipped_area("g", F.lit(0.0), F.lit(0.0), F.lit(1000.0), F.lit(1000.0)).alias("a")).first()
    assert row["t"] and row["t2"] and row["a"] == pytest.approx(0.0)


def test_point_in_polygon_with_hole(spark):
    df = geoms(spark, [L_SHAPE])
    pts = [((250, 250), True), ((1000, 200), False), ((900, 200), True), ((1500, 1500), False), ((0, 1000), True)]
    for (x, y), want in pts:
        got = df.select(G.point_in_polygon(F.lit(float(x)), F.lit(float(y)), F.col("g"))).first()[0]
        assert got == want, (x, y)


def test_reprojection_vectors(spark):
    df = spark.createDataFrame([(-0.335827, 53.767750, 5.0, 50.0)], "lon double, lat double, lx double, ly double")
    row = df.select(crs.transform_point("lon", "lat", 4326, 27700).alias("bng"),
                    crs.transform_point("lx", "ly", 4326, 3035).alias("laea")).first()
    assert row["bng"]["x"] == pytest.approx(509788.24, abs=0.01)
    assert row["bng"]["y"] == pytest.approx(431440.69, abs=0.01)
    assert row["laea"]["x"] == pytest.approx(3962799.45, abs=0.01)
    assert row["laea"]["y"] == pytest.approx(2999718.85, abs=0.01)
    # Projection alone, on OSGB36 latitude and longitude.
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    v = F.array(F.struct(F.lit(lon).alias("x"), F.lit(lat).alias("y")))
    for stage in crs.AIRY_TO_BNG:
        v = F.transform(v, stage)
    p = df.select(v[0].alias("p")).first()["p"]
    assert p["x"] == pytest.approx(651409.903, abs=0.001) and p["y"] == pytest.approx(313177.270, abs=0.001)


def test_laea_round_trip(spark):
    df = spark.createDataFrame([(x / 7.0 - 1.5, 52 + x / 11.0) for x in range(20)], "lon double, lat double")
    there = df.select("lon", "lat", crs.transform_point("lon", "lat", 4326, 3035).alias("p"))
    back = there.select("lon", "lat", crs.transform_point(F.col("p.x"), F.col("p.y"), 3035, 4326).alias("q"))
    for r in back.collect():
        assert r["q"]["x"] == pytest.approx(r["lon"], abs=1e-7)
        assert r["q"]["y"] == pytest.approx(r["lat"], abs=1e-7)


def vincenty(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * sU1 * sU2 / c2a
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m) - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * A * (sig - ds)


def test_distance_against_vincenty(spark):
    lat1 = -(37 + 57 / 60 + 3.7203 / 3600)
    lon1 = 144 + 25 / 60 + 29.5244 / 3600
    lat2 = -(37 + 39 / 60 + 10.1561 / 3600)
    lon2 = 143 + 55 / 60 + 35.3839 / 3600
    pts = [(lon2, lat2)] + [(-0.3358 + i * 0.003, 53.7677 + j * 0.002) for i in range(-3, 4) for j in range(-3, 4)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = df.select(distance_to_point("lon", "lat", lon1, lat1)).first()[0]
    assert got == pytest.approx(54972.271, abs=0.01)
    near = df.select("lon", "lat", distance_to_point("lon", "lat", -0.335827, 53.767750).alias("d")).collect()[1:]
    for r in near:
        assert r["d"] == pytest.approx(vincenty(53.767750, -0.335827, r["lat"], r["lon"]), abs=0.005)


def test_grid_sizes_and_labels(spark):
    assert GridSpec.covering(0, 0, 2500, 2000, 1000).nx == 4
    assert GridSpec.covering(0, 0, 2500, 2000, 1000).ny == 3
    cells = spark.createDataFrame([(5, 1000.0, 2000.0, 2000.0, 3000.0)],
                                  "grid_index long, x0 double, y0 double, x1 double, y1 double")
    labels = [r["label"] for r in quad_split(cells).orderBy("quadrant").collect()]
    assert labels == ["1kmE1250N2250_1", "1kmE1750N2250_2", "1kmE1250N2750_3", "1kmE1750N2750_4"]
    tiles = quad_split(cells).agg(F.sum((F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0")))).first()[0]
    assert tiles == 1000.0 * 1000.0


def test_within_rules(spark):
    spec = GridSpec(0.0, 0.0, 500.0, 4, 4)
    df = spark.createDataFrame([("point", 500.0, 250.0, 500.0, 250.0), ("polygon", 490.0, 10.0, 510.0, 30.0),
                                ("point", 600.0, 250.0, 600.0, 250.0), ("polygon", 500.0, 0.0, 1000.0, 500.0),
                                ("point", -1.0, 5.0, -1.0, 5.0)],
                               "kind string, xmin double, ymin double, xmax double, ymax double")
    got = [r[0] for r in df.select(spec.within_index(F.col("kind"), F.col("xmin"), F.col("ymin"),
                                                     F.col("xmax"), F.col("ymax"))).collect()]
    assert got == [None, None, 4, 4, None]


def test_segments(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0, 2.0, 0.0, 2.0, 2.0, 0.0), (0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 2.0, 0.0),
                                (0.0, 0.0, 1.0, 0.0, 1.5, 0.0, 2.0, 0.0), (0.0, 0.0, 1.0, 1.0, 0.5, 0.5, 0.5, 0.5)],
                               "ax0 double, ay0 double, ax1 double, ay1 double, bx0 double, by0 double, bx1 double, by1 double")
    a = F.struct(F.col("ax0").alias("x0"), F.col("ay0").alias("y0"), F.col("ax1").alias("x1"), F.col("ay1").alias("y1"))
    b = F.struct(F.col("bx0").alias("x0"), F.col("by0").alias("y0"), F.col("bx1").alias("x1"), F.col("by1").alias("y1"))
    assert [r[0] for r in df.select(G.segments_intersect(a, b)).collect()] == [True, True, False, True]


def test_validity(spark):
    bad = [("polygon", [[[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]]]), ("polygon", [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]]]),
           ("line", [[[(0.0, 0.0)]]]), ("point", [[[(float("nan"), 0.0)]]]), ("point", [[[]]]), TRIANGLE]
    df = geoms(spark, bad)
    got = [r[0] for r in df.orderBy("id").select(G.validity_reason("g")).collect()]
    assert got == ["bad_ring", "bad_ring", "short_line", "non_finite", "no_vertex", None]


def test_cell_month_counts_brute_force(spark, small_dir):
    from incident_grid.jobs.common import study_grid_500
    from incident_grid.operators.cleaning import city_burglaries
    from incident_grid.operators.grid import cell_month_counts
    spec = study_grid_500(spark, small_dir)
    rows = city_burglaries(spark.read.parquet(f"{small_dir}/incidents.parquet")).select(
        "lon", "lat", F.col("month_date").alias("month"))
    got = {(r["grid_index"], r["month"]): r["incidents"] for r in cell_month_counts(rows, spec).collect()}
    pts = rows.filter("lon is not null").select(
        "month", crs.transform_point("lon", "lat", 4326, 27700).alias("p")).collect()
    want = {}
    for r in pts:
        fx, fy = (r["p"]["x"] - spec.x0) / spec.size, (r["p"]["y"] - spec.y0) / spec.size
        ix, iy = math.floor(fx), math.floor(fy)
        if 0 <= ix < spec.nx and 0 <= iy < spec.ny and fx > ix and fy > iy:
            key = (ix * spec.ny + iy, r["month"])
            want[key] = want.get(key, 0) + 1
    assert got == want and sum(got.values()) > 0


def test_cell_month_panel_totals(spark, small_dir):
    from incident_grid.jobs import geo
    panel = geo.cell_month_panel(spark, small_dir)
    counts = geo.cell_month_incidents(spark, small_dir)
    cells = panel.select("grid_index").distinct().count()
    months = panel.select("month").distinct().count()
    assert panel.count() == cells * months
    assert panel.agg(F.sum("incidents")).first()[0] == counts.agg(F.sum("incidents")).first()[0]
