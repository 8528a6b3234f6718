"""Stored tables follow their inputs, and results of one job don't disturb each other."""

import shutil

from incident_grid.jobs import analysis


def copied(small_dir, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    for name in ("incidents", "area_boundaries", "census_observations", "map_features", "grid_cells"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    return folder


def test_replaced_inputs_change_the_totals(spark, small_dir, tmp_path):
    folder = copied(small_dir, tmp_path)
    before = analysis.total_count(spark, str(folder)).first()[0]
    half = spark.read.parquet(f"{small_dir}/incidents.parquet").filter("xxhash64(location, month) % 2 = 0")
    half.coalesce(1).write.parquet(str(tmp_path / "half"))
    shutil.copyfile(next((tmp_path / "half").glob("part-*")), folder / "incidents.parquet")
    assert 0 < analysis.total_count(spark, str(folder)).first()[0] < before


def test_two_results_of_one_job_stay_readable(spark, small_dir, odd_dir):
    first = analysis.area_month_panel(spark, small_dir)
    rows = first.count()
    analysis.area_month_panel(spark, odd_dir).count()
    assert first.count() == rows
