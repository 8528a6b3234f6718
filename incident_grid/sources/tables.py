"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Geometry: kind ('point' | 'line' | 'polygon') and parts -> rings -> vertices.
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])

INCIDENTS = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("reported_by", T.StringType()),
    T.StructField("falls_within", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

AREA_BOUNDARIES = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

CENSUS_OBSERVATIONS = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("observation", T.LongType()),
])

MAP_FEATURES = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("fclass", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

GRID_CELLS = T.StructType([
    T.StructField("cell_code", T.StringType()),
    T.StructField("eof_origin", T.LongType()),
    T.StructField("nof_origin", T.LongType()),
    T.StructField("geometry", GEOMETRY),
])

ADMIN_REGIONS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

MODEL_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "incidents": INCIDENTS,
    "area_boundaries": AREA_BOUNDARIES,
    "census_observations": CENSUS_OBSERVATIONS,
    "map_features": MAP_FEATURES,
    "grid_cells": GRID_CELLS,
    "admin_regions": ADMIN_REGIONS,
    "model_requests": MODEL_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Named access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
