"""Answers to forecast requests, which are made up for the tests."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from incident_grid.jobs import analysis


def test_queries_take_values_by_name(spark, small_dir):
    table = analysis.analysis_source(spark, small_dir)
    expected = (table.filter((F.col("outcome") == "Under investigation") & (F.year("month") == 2023))
                .groupBy("location").agg(F.count_distinct("incident_id").alias("incidents")))
    found = analysis.table_query(spark, small_dir)
    assert found.columns == ["location", "incidents"] and not found.isEmpty()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    count = "SELECT count(*) AS n FROM analysis_table WHERE outcome = :outcome"
    assert analysis.table_query(spark, small_dir, count, outcome="x' OR '1' = '1").first().n == 0
    with pytest.raises((AnalysisException, ParseException)):
        analysis.table_query(spark, small_dir, count).collect()
