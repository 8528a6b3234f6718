from tests.helpers import duck, duck_rows, spark_rows
from incident_grid.plans.rates import AREA_BURGLARY_RATES_SQL, area_burglary_rates
from incident_grid.sources.tables import Tables


def test_rates_by_hand(spark):
    incidents = spark.createDataFrame(
        [("i1", "a", "Burglary", "2021-03"), ("i1", "a", "Burglary", "2021-03-01"), ("i2", "a", "Burglary", "2021-07"),
         (None, "a", "Burglary", "2021-07"), ("i3", "a", "burglary", "2021-07"), ("i4", "b", "Burglary", "2023-01"),
         ("i5", "b", "Burglary", "?")], "incident_id string, area_code string, category string, month string")
    areas = spark.createDataFrame([("a", "Hull 1"), ("b", "Hull 2"), ("c", "Elsewhere")], "area_code string, area_name string")
    census = spark.createDataFrame([("a", "age", 1, 300), ("a", "age", 1, 300), ("a", "age", 2, 200), ("a", "health", 1, 9),
                                    ("b", "age", 1, 0)], "area_code string, dimension string, category_code int, observation long")
    found = area_burglary_rates(incidents, areas, census).collect()
    assert sorted((r.area_code, r.year, r.burglaries, r.residents, r.rate_per_1000) for r in found) == [
        ("a", 2021, 2, 500, 4.0), ("a", 2022, 0, 500, 0.0), ("a", 2023, 0, 500, 0.0),
        ("b", 2021, 0, 0, None), ("b", 2022, 0, 0, None), ("b", 2023, 1, 0, None)]


def test_rates_equal_sql(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = area_burglary_rates(t.incidents, t.area_boundaries, t.census_observations)
    assert spark_rows(found) == duck_rows(duck(odd_dir), AREA_BURGLARY_RATES_SQL)
