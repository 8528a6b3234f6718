"""Nearest features and near-repeat pairs against comparisons of all pairs."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G
from incident_grid.operators.nearest import nearest_features, squares_of
from incident_grid.operators.overlay import PARTS_TYPE
from incident_grid.plans.near_repeat import near_repeat


def to_segment(x, y, ax, ay, bx, by):
    square = (bx - ax) ** 2 + (by - ay) ** 2
    along = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / square)) if square else 0
    return math.hypot(x - ax - along * (bx - ax), y - ay - along * (by - ay))


def inside(x, y, rings):
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            crossings += (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return crossings % 2 == 1


def plain_distance(x, y, kind, rings):
    if kind == "polygon" and inside(x, y, rings):
        return 0.0
    return min(to_segment(x, y, *a, *b) for ring in rings for a, b in zip(ring, ring[1:] or ring))


def test_nearest_equals_all_pairs(spark):
    random = np.random.default_rng(8)

    def box(x, y, width):
        return [(x, y), (x, y + width), (x + width, y + width), (x + width, y), (x, y)]
    shapes = [("pois", i, "point", [[tuple(random.uniform(0, 3000, 2))]]) for i in range(60)]
    shapes += [("pois", 90 + i, "point", [[(500.0, 500.0)]]) for i in range(2)]
    for i in range(30):
        x, y, width = *random.uniform(-2000, 40_000, 2), random.uniform(5, 900)
        shapes.append(("landuse", i, "polygon", [box(x, y, width), box(x + width / 4, y + width / 4, width / 2)[::-1]]))
    shapes += [("buildings", 1, "polygon", [[(70_000.0, 10.0)] * 5]), ("landuse", 99, "polygon", [box(-9000, 100, 8000)])]
    features = spark.createDataFrame(
        [(layer, i, kind, [[[(float(x), float(y)) for x, y in ring] for ring in rings]]) for layer, i, kind, rings in shapes],
        f"layer string, osm_id bigint, kind string, parts {PARTS_TYPE}")
    features = G.with_bounds(features.select("layer", "osm_id", G.make_geometry(F.col("kind"), F.col("parts")).alias("geometry")))

    points = [tuple(map(float, p)) for p in random.uniform(-3000, 6000, (40, 2))]
    points += [(500.0, 500.0), (600_000.0, 900_000.0), (-40_000.0, 128.0), (70_000.0, 10.0), (-5000.0, 4000.0)]
    found = nearest_features(spark.createDataFrame(points, "x double, y double"), squares_of(features)).collect()
    assert len(found) == 3 * len(points)
    for row in found:
        nearest, osm_id = min((plain_distance(row.x, row.y, kind, rings), i) for layer, i, kind, rings in shapes
                              if layer == row.layer)
        assert row.distance_m == pytest.approx(nearest, abs=1e-6)
        assert row.osm_id == osm_id or nearest > 0


def test_pairs_equal_all_pairs(spark):
    random = np.random.default_rng(4)
    places = random.uniform(0, 2500, (25, 2))
    rows = [(*map(float, places[min(i % 40, 24)]), date(2021 + int(m) // 12, int(m) % 12 + 1, 1))
            for i, m in enumerate(random.integers(0, 20, 300))]
    pairs, lags, bands, total = Counter(), Counter(), Counter(), 0
    for i, (x, y, a) in enumerate(rows):
        for other_x, other_y, b in rows[:i]:
            lag = abs((a.year - b.year) * 12 + a.month - b.month)
            band = int(math.hypot(x - other_x, y - other_y) // 200) * 200
            pairs[band, lag] += 1
            lags[lag] += 1
            bands[band] += 1
            total += 1
    found = near_repeat(spark.createDataFrame(rows, "x double, y double, month date")).collect()
    assert sorted((row.band_m, row.lag) for row in found) == [(b, l) for b in range(0, 1000, 200) for l in range(13)]
    for row in found:
        expected = bands[row.band_m] * lags[row.lag] / total
        assert (row.pairs, row.expected) == (pairs[row.band_m, row.lag], pytest.approx(expected))
        assert row.ratio == (pytest.approx(row.pairs / expected) if expected else None)


def test_no_incidents_give_no_pairs(spark):
    found = near_repeat(spark.createDataFrame([], "x double, y double, month date")).collect()
    assert len(found) == 65 and {(row.pairs, row.expected, row.ratio) for row in found} == {(0, 0.0, None)}
