"""Census extracts: validation, dominant categories and the five-way merges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Census dimensions in merge order.
DIMENSIONS = ("age", "health", "birth_country", "occupation", "tenure")
CENSUS_KEY = ["area_code", "dimension", "category_code"]


CENSUS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM census_observations),
k AS (SELECT area_code, dimension, category_code, COUNT(*) AS n FROM d GROUP BY ALL)
SELECT d.area_code, d.area_name, d.dimension, d.category_code, d.category, d.observation
FROM d JOIN k USING (area_code, dimension, category_code)
WHERE k.n = 1 AND d.observation IS NOT NULL AND d.observation >= 0
"""


def census_ingest(census: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split census rows into (valid, quarantine).

    Exact copies count once. A key (area, dimension, category code) whose
    distinct rows disagree is quarantined whole; so is any row with a null or
    negative observation. The grouping aggregates map-side, so a key with
    many copies does not pile up in one task.
    """
    cols = census.columns
    distinct = census.distinct()
    per_key = distinct.groupBy(*CENSUS_KEY).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.first(F.struct(*cols)).alias("_row"))
    valid = (per_key.filter((F.col("_n") == 1) & F.col("_row.observation").isNotNull()
                            & (F.col("_row.observation") >= 0))
             .select("_row.*").select(*cols))
    conflicts = per_key.filter(F.col("_n") > 1).select(*CENSUS_KEY)
    reason = (F.when(F.col("_conflict").isNotNull(), F.lit("conflicting_key"))
              .when(F.col("observation").isNull(), F.lit("null_observation"))
              .otherwise(F.lit("negative_observation")))
    flagged = distinct.join(conflicts.withColumn("_conflict", F.lit(True)), CENSUS_KEY, "left")
    quarantine = (flagged.filter(F.col("_conflict").isNotNull() | F.col("observation").isNull()
                                 | (F.col("observation") < 0))
                  .select(*cols, reason.alias("reason")))
    return valid, quarantine


def dominant_categories(census: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Per area, the category with the largest observation in each dimension.

    Ties go to the lowest category code; a missing dimension gives null.
    """
    best = (census.filter(F.col("dimension").isin(list(dimensions)))
            .groupBy("area_code", "dimension")
            .agg(F.min(F.struct((-F.col("observation")).alias("o"), F.col("category_code").alias("c"),
                                F.col("category").alias("category"))).alias("m")))
    wide = best.groupBy("area_code").pivot("dimension", list(dimensions)).agg(F.first("m.category"))
    return wide.select("area_code", *[F.col(d).alias(d) for d in dimensions])


def _dimension_part(rows: DataFrame, dim: str) -> DataFrame:
    return rows.filter(F.col("dimension") == dim).select(
        "area_code", F.col("area_name").alias(f"_{dim}_name"), F.col("category").alias(dim),
        F.col("observation").alias(f"{dim}_observation"))


OUTPUT_COLUMNS = ["area_code", "area_name"] + [c for d in DIMENSIONS for c in (d, f"{d}_observation")]


def outer_merge(census: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Full outer merge of the dimensions on area code; repeated keys multiply.

    An area with n_d rows per dimension gives prod(max(1, n_d)) rows; a missing
    dimension leaves its two columns null.
    """
    rows = census.distinct()
    parts = [_dimension_part(rows, d) for d in dimensions]
    merged = reduce(lambda a, b: a.join(b, "area_code", "full"), parts)
    name = F.coalesce(*[F.col(f"_{d}_name") for d in dimensions])
    return merged.select("area_code", name.alias("area_name"),
                         *[c for d in dimensions for c in (F.col(d), F.col(f"{d}_observation"))])


def census_profile(census: DataFrame, place: str = "Hull", dimensions=DIMENSIONS) -> DataFrame:
    """One row per area and combination of one category from each dimension.

    Inner joins give the product per area directly (an area missing a
    dimension gives no row), and rows with any null are dropped.
    """
    rows = census.filter(F.col("area_name").contains(F.lit(place))).distinct()
    parts = [_dimension_part(rows, d) for d in dimensions]
    merged = reduce(lambda a, b: a.join(b, "area_code", "inner"), parts)
    out = merged.select("area_code", F.col(f"_{dimensions[0]}_name").alias("area_name"),
                        *[c for d in dimensions for c in (F.col(d), F.col(f"{d}_observation"))])
    return out.na.drop("any")
