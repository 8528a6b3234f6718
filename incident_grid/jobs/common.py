"""Shared pieces of the jobs: table access, written outputs and default settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.operators.grid import GridSpec, study_grid
from incident_grid.session import new_work_path, shared_dir
from incident_grid.sources.tables import SCHEMAS, Tables

CATEGORY = "Burglary"
PLACE = "Hull"
SUBCELL_SIZE = 500.0
CELL_SIZE = 1000.0


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps a named output: one folder per application, so concurrent
    applications never overwrite each other's tables."""
    return f"{shared_dir(spark)}/tables/{spark.sparkContext.applicationId}/{name}"


def input_digest(spark: SparkSession, data_dir: str) -> str:
    """Digest of the input tables' files: their paths, lengths and modification times.

    Whatever is stored for later jobs is named by it, so replaced inputs are never
    answered from an old table. Only the files' entries are read.
    """
    names = "|".join(SCHEMAS)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
             .select("path", "length", "modificationTime").filter(F.col("path").rlike(rf"/({names})\.parquet(/|$)")))
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{data_dir.rstrip('/')} {tuple(found)}".encode()).hexdigest()[:12]


def write_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
                epsg: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared one and return the written table.

    ``epsg`` is recorded in the geometry column's metadata, which Parquet keeps.
    """
    path = new_work_path(spark, name)
    if epsg is not None and "geometry" in df.columns:
        df = df.withMetadata("geometry", {"epsg": epsg})
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


_GRIDS: dict[tuple[str, str, float], GridSpec] = {}


def _grid(spark: SparkSession, data_dir: str, size: float) -> GridSpec:
    """The study grid of a data folder; five numbers, computed once per application and input."""
    key = (spark.sparkContext.applicationId, input_digest(spark, data_dir), size)
    if key not in _GRIDS:
        _GRIDS[key] = study_grid(tables(spark, data_dir).area_boundaries, size, PLACE)
    return _GRIDS[key]


def study_grid_500(spark: SparkSession, data_dir: str) -> GridSpec:
    return _grid(spark, data_dir, SUBCELL_SIZE)


def study_grid_1000(spark: SparkSession, data_dir: str) -> GridSpec:
    return _grid(spark, data_dir, CELL_SIZE)


_WRITTEN: dict[tuple[str, str], str] = {}


def derived_table(spark: SparkSession, name: str, data_dir: str, build) -> DataFrame:
    """A table derived from ``data_dir``, written once for its present files and then reused.

    Later jobs read the written Parquet instead of recomputing its lineage,
    which also cuts the plan at a point every executor can read back.
    """
    key = (spark.sparkContext.applicationId, f"{name}:{input_digest(spark, data_dir)}")
    path = _WRITTEN.get(key)
    if path is None:
        path = new_work_path(spark, name)
        build().write.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def map_features_bng(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique map features reprojected to EPSG:27700 with bounds, written once per application.

    Every grid job reads this table instead of reprojecting the layers again.
    """
    from incident_grid.operators.grid import features_bng
    return derived_table(spark, "map_features_bng", data_dir,
                         lambda: features_bng(tables(spark, data_dir).map_features))


def city_areas_bng(spark: SparkSession, data_dir: str) -> DataFrame:
    """City area boundaries in EPSG:27700 with bounds, written once per application."""
    from incident_grid.operators.grid import city_areas
    return derived_table(spark, "city_areas_bng", data_dir,
                         lambda: city_areas(tables(spark, data_dir).area_boundaries, PLACE))
