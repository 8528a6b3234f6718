import json

import pytest
from pyspark.sql import functions as F

from incident_grid.jobs import analysis as jobs
from tests.helpers import duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return jobs.build_analysis_table(spark, small_dir).cache()


@pytest.fixture(scope="module")
def con(table, small_dir):
    pdf = table.toPandas()
    return duck(small_dir, {"analysis_table": pdf})


def test_pipeline_grain(spark, small_dir, table):
    from incident_grid.jobs.common import study_grid_500, tables
    from incident_grid.operators.cleaning import city_burglaries
    from incident_grid.operators.grid import cells_touching, city_areas
    from incident_grid.plans.panel import area_month_panel
    t = tables(spark, small_dir)
    panel = area_month_panel(t.incidents, t.area_boundaries)
    touching = cells_touching(city_areas(t.area_boundaries), study_grid_500(spark, small_dir))
    per_area = touching.groupBy("area_code").count()
    feats = jobs.cell_area_features(spark, small_dir)
    expect = panel.join(per_area, "area_code").agg(F.sum("count")).first()[0]
    assert feats.count() == expect
    per_key = feats.groupBy("area_code", "month").count()
    rows = city_burglaries(t.incidents).select("area_code", F.col("month_date").alias("month"))
    assert table.count() == rows.join(per_key, ["area_code", "month"]).agg(F.sum("count")).first()[0]
