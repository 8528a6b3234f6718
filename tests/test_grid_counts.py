"""Feature counts per grid cell, model features and scaling on tables small enough to count by hand."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.ml.frame import model_frame, standard_scale
from incident_grid.operators.grid import GridSpec, count_by_cell, count_by_subcell, feature_grid
from incident_grid.operators.overlay import PARTS_TYPE

SPEC = GridSpec(0.0, 0.0, 10.0, 3, 2)


def box(x, y, width):
    return [(x, y), (x, y + width), (x + width, y + width), (x + width, y), (x, y)]


@pytest.fixture(scope="module")
def features(spark):
    shapes = [("buildings", "polygon", box(1, 1, 2)), ("buildings", "polygon", box(6, 6, 2)), ("buildings", "polygon", box(8, 1, 4)),
              ("buildings", "polygon", box(0, 10, 10)), ("landuse", "polygon", box(20, 0, 9)), ("pois", "point", [(15, 5)]),
              ("pois", "point", [(15, 5)]), ("pois", "point", [(10, 5)]), ("transport", "point", [(29, 19)]),
              ("transport", "point", [(31, 5)]), ("roads", "line", [(1, 1), (2, 2)])]
    rows = [(layer, i, "class", kind, [[[(float(x), float(y)) for x, y in ring]]]) for i, (layer, kind, ring) in enumerate(shapes)]
    frame = spark.createDataFrame(rows, f"layer string, osm_id bigint, fclass string, kind string, parts {PARTS_TYPE}")
    return G.with_bounds(frame.select("layer", "osm_id", "fclass", G.make_geometry(F.col("kind"), F.col("parts")).alias("geometry")))


def test_feature_grid_counts_what_lies_wholly_inside(spark, features):
    found = {(row.ix, row.iy): tuple(row)[3:] for row in feature_grid(spark, features, SPEC).collect()}
    # The third building crosses an edge and the third point lies on one; the last transport point is outside.
    assert found == {(0, 0): (2, 0, 0, 0), (0, 1): (1, 0, 0, 0), (1, 0): (0, 0, 2, 0), (1, 1): (0, 0, 0, 0),
                     (2, 0): (0, 1, 0, 0), (2, 1): (0, 0, 0, 1)}


def test_counts_by_cell_and_class(spark, features):
    found = count_by_cell(spark, features, SPEC).collect()
    assert len(found) == 3 * 6
    assert {(row.layer, row.grid_index): row.features for row in found if row.features} == {
        ("buildings", 0): 2, ("buildings", 1): 1, ("pois", 2): 2, ("transport", 5): 1}
    by_class = count_by_cell(spark, features, SPEC, by="fclass").collect()
    assert {(row.layer, row.fclass, row.ix, row.iy): row.features for row in by_class} == {
        ("buildings", "class", 0, 0): 2, ("buildings", "class", 0, 1): 1, ("pois", "class", 1, 0): 2,
        ("transport", "class", 2, 1): 1}


def test_counts_by_quarter_of_a_cell(spark, features):
    found = count_by_subcell(spark, features, SPEC).collect()
    assert len(found) == 4 * 6
    # The building that fills the second cell lies in none of its quarters.
    assert {(row.parent_index, row.quadrant): row.features for row in found if row.features} == {(0, 1): 1, (0, 4): 1}


def test_features_hold_counts_mean_position_and_month(spark):
    cells = spark.createDataFrame(
        [(1, "E1", date(2021, 3, 1), 4, 3, None, 1, 2), (2, "E2", date(2021, 3, 1), 0, 0, 0, 0, 1)],
        "grid_index long, area_code string, month date, building_count long, landuse_count long, poi_count long, "
        "transport_count long, incident_count long")
    incidents = spark.createDataFrame(
        [("E1", "Hull 1", "2021-03", "Burglary", 1.0, 50.0), ("E1", "Hull 1", "2021-03", "Burglary", 2.0, 54.0),
         ("E1", "Hull 1", "2021-03", "Burglary", None, None), ("E1", "Hull 1", "2021-04", "Burglary", 9.0, 9.0),
         ("E2", "Hull 2", "2021-03", "Drugs", 9.0, 9.0)],
        "area_code string, area_name string, month string, category string, lon double, lat double")
    found = {row.grid_index: (row.features, row.label) for row in model_frame(cells, incidents).collect()}
    assert found == {1: ([4.0, 3.0, 0.0, 1.0, 52.0, 1.5, 3.0], 2.0), 2: ([0.0] * 6 + [3.0], 1.0)}


def test_scaling_uses_the_training_rows_alone(spark):
    rows = spark.createDataFrame([("train", [1.0, 7.0]), ("train", [3.0, 7.0]), ("train", [8.0, 7.0]), ("test", [100.0, 9.0])],
                                 "split string, features array<double>")
    deviation = math.sqrt(((1 - 4) ** 2 + (3 - 4) ** 2 + (8 - 4) ** 2) / 3)
    scaled = {row.features[0]: row.scaled for row in standard_scale(rows).collect()}
    assert scaled == {value: [pytest.approx((value - 4) / deviation), 0.0] for value in (1.0, 3.0, 8.0, 100.0)}
