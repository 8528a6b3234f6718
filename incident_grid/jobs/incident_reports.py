"""Jobs over the incident table alone: counts, profiles, filters and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.functions.text import point_wkt as wkt
from incident_grid.jobs.common import CATEGORY, PLACE, tables, write_table
from incident_grid.operators import aggregates as A
from incident_grid.operators import timeseries as TS
from incident_grid.operators.cleaning import filter_category_place as _filter
from incident_grid.operators.sampling import sample_fraction as _sample


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_counts(tables(spark, data_dir).incidents)


def area_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.area_month_counts(tables(spark, data_dir).incidents)


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.active_months(tables(spark, data_dir).incidents, CATEGORY, PLACE)


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.area_counts(tables(spark, data_dir).incidents, CATEGORY, PLACE)


def extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.extreme_groups(tables(spark, data_dir).incidents, CATEGORY, PLACE)


def hotspot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hotspot_split(tables(spark, data_dir).incidents, CATEGORY, PLACE)


def monthly_indicator_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_indicator_sum(tables(spark, data_dir).incidents)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_values(tables(spark, data_dir).incidents)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.count_distinct(tables(spark, data_dir).incidents)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.value_counts(tables(spark, data_dir).incidents, "area_name")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.null_counts(tables(spark, data_dir).incidents)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.table_profile(tables(spark, data_dir).incidents)


def filter_category_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter(tables(spark, data_dir).incidents, CATEGORY, PLACE)


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heat_points(tables(spark, data_dir).incidents, CATEGORY, PLACE)


def incident_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.incident_calendar_parts(tables(spark, data_dir).incidents)


def point_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = (tables(spark, data_dir).incidents.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
           .select("lon", "lat").distinct())
    return pts.select("lon", "lat", wkt("lon", "lat").alias("wkt"))


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.04, seed: int = 42) -> DataFrame:
    return _sample(tables(spark, data_dir).incidents, fraction, seed)


def burglary_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.burglary_monthly_series(tables(spark, data_dir).incidents, PLACE)


def lag_sequences(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    return TS.lag_sequences(TS.burglary_monthly_series(tables(spark, data_dir).incidents, PLACE), window)


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    windows = lag_sequences(spark, data_dir)
    return TS.chronological_split(windows, fraction).select("area_code", "target_month", "position", "split")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    series = write_table(spark, TS.burglary_monthly_series(tables(spark, data_dir).incidents, PLACE), "monthly_series")
    split = TS.chronological_split(TS.lag_sequences(series, 12), 0.8)
    return TS.minmax_scale(series, split)


def area_trend(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Change on the previous month and three-month rolling mean of burglaries per city area."""
    return TS.area_trend(TS.burglary_monthly_series(tables(spark, data_dir).incidents, PLACE), window)
