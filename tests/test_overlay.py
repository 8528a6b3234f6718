"""Pieces of polygons cut by grid cells."""

import math
import random

import pytest
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.functions.clipping import clip_to_box, holds, signed_area
from incident_grid.jobs import geo
from incident_grid.operators.grid import GridSpec, class_area_by_cell, overlay_grid
from incident_grid.operators.overlay import PARTS_TYPE, overlay_pieces


def star(chance, size, points, whole_numbers):
    """A star-shaped polygon; corners at whole numbers often lie on cell edges."""
    ring = []
    for i in range(points):
        angle, reach = -2 * math.pi * i / points, size * chance.uniform(0.3, 1)
        point = reach * math.cos(angle), reach * math.sin(angle)
        ring.append(tuple(float(round(value)) if whole_numbers else value for value in point))
    return [*ring, ring[0]]


@pytest.mark.parametrize("whole_numbers", [True, False])
def test_pieces_hold_the_same_points_as_the_polygon(whole_numbers):
    chance, several = random.Random(3), 0
    for _ in range(150):
        shell = star(chance, 14, chance.randrange(5, 14), whole_numbers)
        polygon = [shell, [(x * 0.2, y * 0.2) for x, y in shell]]
        area = 0.0
        for x0 in range(-15, 15, 5):
            for y0 in range(-15, 15, 5):
                parts = clip_to_box([polygon], x0, y0, x0 + 5, y0 + 5, 1e-12)
                several += len(parts) > 1
                for shell_piece, *holes in parts:
                    assert signed_area(shell_piece) < 0 and all(signed_area(hole) > 0 for hole in holes)
                    area -= sum(signed_area(ring) for ring in (shell_piece, *holes))
                for _ in range(3):
                    x, y = chance.uniform(x0, x0 + 5), chance.uniform(y0, y0 + 5)
                    inside = sum(holds(ring, x, y) for ring in polygon) % 2
                    assert sum(holds(ring, x, y) for part in parts for ring in part) == inside
        assert area == pytest.approx(abs(signed_area(shell)) * 0.96)
    assert several > 10


def polygons(spark, shapes):
    rows = [(i, "park", ([[[(float(x), float(y)) for x, y in ring] for ring in part] for part in parts]))
            for i, parts in enumerate(shapes)]
    frame = spark.createDataFrame(rows, f"osm_id bigint, fclass string, parts {PARTS_TYPE}")
    return G.with_bounds(frame.select("osm_id", "fclass", G.make_geometry("polygon", F.col("parts")).alias("geometry")))


def test_a_concave_polygon_falls_into_parts_and_contacts_give_none(spark):
    comb = [(0, 0), (0, 9), (2, 9), (2, 2), (4, 2), (4, 9), (6, 9), (6, 0), (0, 0)]
    touching = [(10, 0), (10, 5), (12, 5), (12, 0), (10, 0)]
    # A thousandth of a millimetre reaches into the next cell.
    sliver = [(12, 20), (12, 30), (20 + 1e-6, 30), (20 + 1e-6, 20), (12, 20)]
    shapes = polygons(spark, [[[comb]], [[touching]], [[sliver]]])
    spec = GridSpec(0.0, 0.0, 5.0, 10, 10)
    pieces = {(row.osm_id, row.grid_index): row for row in overlay_pieces(shapes, spec).collect()}
    assert len(pieces[0, 1].geometry.parts) == 2  # the comb's teeth in the cell above its back
    assert sorted(key for key in pieces if key[0] == 1) == [(1, 20)]
    assert {key: row.area_sq_m for key, row in pieces.items() if key == (2, 44)} == {(2, 44): pytest.approx(5e-6, rel=1e-6)}
    areas = {(row.osm_id, row.grid_index): row.area_sq_m for row in overlay_grid(shapes, spec).collect()}
    assert areas.keys() == pieces.keys()
    for key, row in pieces.items():
        assert row.area_sq_m == pytest.approx(areas[key])
    by_class = {row.grid_index: row.area_sq_m for row in class_area_by_cell(shapes, spec).collect()}
    assert sum(by_class.values()) == pytest.approx(sum(areas.values())) and by_class[1] == pytest.approx(areas[0, 1])


def test_pieces_of_real_shapes_sum_to_the_overlay(spark, small_dir):
    pieces = geo.overlay_pieces(spark, small_dir)
    assert pieces.schema["geometry"].metadata == {"epsg": 27700}
    found = {(row.osm_id, row.grid_index): row.area_sq_m for row in pieces.drop("geometry").collect()}
    expected = {(row.osm_id, row.grid_index): row.area_sq_m for row in geo.overlay_grid(spark, small_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key], rel=1e-6) for key in found)
    assert pieces.filter(G.validity_reason("geometry").isNotNull()).isEmpty()
