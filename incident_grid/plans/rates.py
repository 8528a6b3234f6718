"""Burglaries in relation to the people who live in an area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.functions.dates import parse_month

AREA_BURGLARY_RATES_SQL = """
WITH p AS (SELECT incident_id, area_code, category, year(TRY_CAST(substr(month, 1, 7) || '-01' AS DATE)) AS year
           FROM incidents WHERE regexp_matches(month, '^[0-9]{4}-[0-9]{2}')),
years AS (SELECT unnest(generate_series(min(year), max(year))) AS year FROM p),
counts AS (SELECT area_code, year, count(DISTINCT incident_id) AS burglaries FROM p
           WHERE category = 'Burglary' GROUP BY 1, 2),
people AS (SELECT area_code, sum(observation) AS residents
           FROM (SELECT area_code, category_code, any_value(observation) AS observation FROM census_observations
                 WHERE dimension = 'age' GROUP BY 1, 2) GROUP BY 1)
SELECT a.area_code, a.area_name, CAST(y.year AS INTEGER) AS year, coalesce(c.burglaries, 0) AS burglaries,
       CAST(r.residents AS BIGINT) AS residents,
       1000.0 * coalesce(c.burglaries, 0) / nullif(CAST(r.residents AS DOUBLE), 0) AS rate_per_1000
FROM area_boundaries a CROSS JOIN years y
LEFT JOIN counts c ON c.area_code = a.area_code AND c.year = y.year
LEFT JOIN people r ON r.area_code = a.area_code
WHERE contains(a.area_name, 'Hull')
"""


def area_burglary_rates(incidents: DataFrame, area_boundaries: DataFrame, census: DataFrame,
                        category: str = "Burglary", place: str = "Hull") -> DataFrame:
    """Incidents of a category per 1,000 residents, for every area of the place and calendar year.

    Republished and repeated reports of an incident count once. Years run from the
    first to the last in the incident table; a year without incidents has 0. Areas
    without residents, or without a census count, have no rate.
    """
    year = F.year(parse_month("month"))
    span = incidents.agg(F.min(year).alias("first"), F.max(year).alias("last")).first()
    areas = area_boundaries.filter(F.col("area_name").contains(place)).select("area_code", "area_name")
    years = F.sequence(F.lit(span["first"]).cast("int"), F.lit(span["last"]).cast("int"))
    counts = (incidents.filter(F.col("category") == category).groupBy("area_code", year.alias("year"))
              .agg(F.count_distinct("incident_id").alias("burglaries")))
    people = (census.filter(F.col("dimension") == "age").groupBy("area_code", "category_code")
              .agg(F.min("observation").alias("observation"))
              .groupBy("area_code").agg(F.sum("observation").alias("residents")))
    burglaries = F.coalesce("burglaries", F.lit(0))
    return (areas.withColumn("year", F.explode(years)).join(counts, ["area_code", "year"], "left")
            .join(people, "area_code", "left")
            .select("area_code", "area_name", "year", burglaries.alias("burglaries"), "residents",
                    F.try_divide(burglaries * 1000.0, F.col("residents").cast("double")).alias("rate_per_1000")))
