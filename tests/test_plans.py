"""Physical plans stay free of cartesian products and row-at-a-time Python, and scans are pruned."""

import pytest

from incident_grid.jobs import analysis, geo, incident_reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    incident_reports.heat_points, incident_reports.extreme_groups, geo.intersects_join, geo.study_area_cells,
    geo.incident_area_check, geo.features_per_area, geo.areas_by_region, geo.overlay_grid, geo.within_join,
    analysis.cell_area_features, analysis.build_analysis_table,
])
def test_no_cartesian_or_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = plan_of(incident_reports.area_counts(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<area_code:string,area_name:string,category:string>" in scan
    assert "PushedFilters: [IsNotNull(category), IsNotNull(area_name), EqualTo(category,Burglary)" in scan
