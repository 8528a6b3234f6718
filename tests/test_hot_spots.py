import math
from datetime import date

from pyspark.sql import functions as F

from incident_grid.jobs import geo
from incident_grid.plans.hot_spots import hot_spots


def test_scores_equal_the_formula_over_all_pairs_of_cells(spark):
    cells = [(ix * 10 + iy, ix, iy) for ix in range(4) for iy in range(3) if (ix, iy) != (3, 2)]
    january, february, march = (date(2021, month, 1) for month in (1, 2, 3))
    # A count outside the cells is no part of the city.
    counts = {(0, 0, january): 5, (1, 1, january): 2, (3, 0, january): 1, (9, 9, january): 50}
    counts |= {(ix, iy, march): 3 for _, ix, iy in cells}
    found = hot_spots(spark.createDataFrame(cells, "grid_index long, ix int, iy int"),
                      spark.createDataFrame([(*key, n) for key, n in counts.items()],
                                            "ix int, iy int, month date, incidents long"), january, march).collect()
    assert len(found) == 3 * len(cells)
    place = {index: (ix, iy) for index, ix, iy in cells}
    for row in found:
        x, y = place[row.grid_index]
        values = [counts.get((ix, iy, row.month), 0) for _, ix, iy in cells]
        near = [counts.get((ix, iy, row.month), 0) for _, ix, iy in cells if abs(ix - x) <= 1 and abs(iy - y) <= 1]
        n, k, mean = len(cells), len(near), sum(values) / len(cells)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
        assert (row.burglaries, row.neighbours, row.nearby) == (counts.get((x, y, row.month), 0), k, sum(near))
        if row.month == january:
            assert math.isclose(row.z, (sum(near) - k * mean) / (deviation * math.sqrt((n * k - k * k) / (n - 1))))
        else:
            assert row.z is None


def test_a_single_cell_has_no_score(spark):
    month = date(2021, 1, 1)
    found = hot_spots(spark.createDataFrame([(0, 0, 0)], "grid_index long, ix int, iy int"),
                      spark.createDataFrame([(0, 0, month, 4)], "ix int, iy int, month date, incidents long"), month, month)
    assert [(r.burglaries, r.neighbours, r.nearby, r.z) for r in found.collect()] == [(4, 1, 4, None)]


def test_incidents_without_an_area_code_count(spark, odd_dir):
    found = geo.hot_spot_cells(spark, odd_dir)
    assert found.agg(F.sum("burglaries")).first()[0] == 1000
