"""Map-layer features: validation into a geometry table, and the class catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.functions import geometry as G


def map_layer_ingest(features: DataFrame, epsg: int = 4326) -> tuple[DataFrame, DataFrame]:
    """(valid features with bounds, quarantined rows with reason).

    Exact copies count once; a (layer, osm_id) whose distinct rows differ is
    quarantined whole. The reference system is kept in the geometry column's
    metadata, which Parquet stores with the table.
    """
    cols = features.columns
    distinct = features.distinct()
    per_key = distinct.groupBy("layer", "osm_id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = distinct.join(per_key, ["layer", "osm_id"]).withColumn(
        "reason", F.when(F.col("_n") > 1, F.lit("conflicting_key")).otherwise(G.validity_reason("geometry")))
    valid = G.with_bounds(flagged.filter(F.col("reason").isNull()).select(*cols))
    valid = valid.withMetadata("geometry", {"epsg": epsg})
    bad = flagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    return valid, bad


LAYER_CATALOG_SQL = "SELECT layer, fclass, COUNT(*) AS features FROM map_features GROUP BY layer, fclass"


def layer_catalog(features: DataFrame) -> DataFrame:
    """Distinct (layer, fclass) with row counts; null fclass is its own value."""
    return features.groupBy("layer", "fclass").agg(F.count(F.lit(1)).alias("features"))


def write_layer(df: DataFrame, path: str, epsg: int, geom: str = "geometry", mode: str = "errorifexists") -> None:
    """Save a geometry table as Parquet with bounds and its reference system.

    The EPSG code is kept in the geometry column's metadata, which Parquet
    stores with the schema, so a later stage reads it back with the data.
    """
    out = df if "xmin" in df.columns else G.with_bounds(df, geom)
    out.withMetadata(geom, {"epsg": epsg}).write.mode(mode).parquet(path)


def layer_epsg(df: DataFrame, geom: str = "geometry") -> int | None:
    """The EPSG code recorded with a geometry column, if any."""
    return df.schema[geom].metadata.get("epsg")
