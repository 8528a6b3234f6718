"""Jobs that build the area-month panel and the analysis table, and report on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.jobs.common import (CATEGORY, PLACE, city_areas_bng, derived_table, input_digest, map_features_bng,
                                       study_grid_500, tables, write_table)
from incident_grid.plans import analysis as AN
from incident_grid.operators.tables import table_query as query_table
from incident_grid.session import new_work_path
from incident_grid.plans import census as CE
from incident_grid.plans import panel as PA
from incident_grid.plans import rates as RA

# Default query point of the radius search: the city centre used for the heat map.
CITY_CENTRE_LON = -0.335827
CITY_CENTRE_LAT = 53.767750


def area_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    panel = PA.area_month_panel(t.incidents, t.area_boundaries, CATEGORY, PLACE)
    return write_table(spark, panel, "area_month_panel", epsg=4326)


def census_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, quarantine = CE.census_ingest(tables(spark, data_dir).census_observations)
    write_table(spark, quarantine, "census_quarantine")
    return write_table(spark, valid, "census")


def census_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = CE.census_profile(tables(spark, data_dir).census_observations, PLACE)
    return write_table(spark, profile, "census_profile")


def area_burglary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly burglaries per 1,000 residents of every city area."""
    t = tables(spark, data_dir)
    return RA.area_burglary_rates(t.incidents, t.area_boundaries, t.census_observations, CATEGORY, PLACE)


def outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return CE.outer_merge(tables(spark, data_dir).census_observations)


def cell_area_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-area-month features, written once per application and shared by later jobs."""
    def build():
        t = tables(spark, data_dir)
        return PA.cell_area_features(spark, t.incidents, t.area_boundaries, t.census_observations,
                                     map_features_bng(spark, data_dir), study_grid_500(spark, data_dir),
                                     CATEGORY, PLACE, city_areas_bng(spark, data_dir))
    return derived_table(spark, "cell_area_features", data_dir, build)


def build_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table computed from the input tables (not stored)."""
    features = cell_area_features(spark, data_dir)
    return PA.analysis_table(tables(spark, data_dir).incidents, features, CATEGORY, PLACE)


def analysis_table_name(spark: SparkSession, data_dir: str) -> str:
    """Catalog name of the analysis table loaded from the present files of a data folder."""
    return "analysis_table_" + input_digest(spark, data_dir)


def load_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog table if absent, append if empty, else leave it; report which."""
    name = analysis_table_name(spark, data_dir)
    rows = build_analysis_table(spark, data_dir)
    return AN.load_if_empty(spark, rows, name, new_work_path(spark, name))


def analysis_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded analysis table, loading it first when the catalog lacks it."""
    name = analysis_table_name(spark, data_dir)
    if not spark.catalog.tableExists(name):
        load_analysis_table(spark, data_dir)
    return spark.table(name)


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table: written as a headed CSV folder and loaded into the catalog."""
    table = analysis_source(spark, data_dir)
    AN.write_csv(table, new_work_path(spark, "analysis_table_csv"))
    return table.select(*PA.ANALYSIS_COLUMNS)


def analysis_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_analysis_table(spark, data_dir)


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.total_count(analysis_source(spark, data_dir))


def month_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.month_name_counts(analysis_source(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return AN.top_areas(analysis_source(spark, data_dir), k)


def counts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.counts_by(analysis_source(spark, data_dir), "age", order="value")


def counts_by_birth_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.counts_by(analysis_source(spark, data_dir), "birth_country")


def counts_by_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.counts_by(analysis_source(spark, data_dir), "health")


def counts_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.counts_by(analysis_source(spark, data_dir), "occupation")


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top areas as JSON lines, written as a JSON-lines folder too."""
    records = AN.json_records(top_areas(spark, data_dir))
    records.select("record").write.text(new_work_path(spark, "top_areas_json"))
    return records


def radius_search(spark: SparkSession, data_dir: str, lon: float = CITY_CENTRE_LON,
                  lat: float = CITY_CENTRE_LAT, radius: float = 1000.0) -> DataFrame:
    return AN.radius_search(analysis_source(spark, data_dir), lon, lat, radius, 100)


#: Open cases per street; an incident that the table repeats for several cells counts once.
OPEN_CASES_SQL = """
SELECT location, COUNT(DISTINCT incident_id) AS incidents
FROM analysis_table
WHERE outcome = :outcome AND month BETWEEN :first AND :last
GROUP BY location
"""
OPEN_CASES = {"outcome": "Under investigation", "first": date(2023, 1, 1), "last": date(2023, 12, 1)}


def table_query(spark: SparkSession, data_dir: str, sql: str = OPEN_CASES_SQL, **values) -> DataFrame:
    """A client's own SQL over the loaded analysis table, with a value for each ``:name`` in it.

    Values are passed apart from the text and never read as SQL. Without a text of
    one's own, open cases per street.
    """
    if sql == OPEN_CASES_SQL:
        values = OPEN_CASES | values
    return query_table(spark, analysis_source(spark, data_dir), sql, "analysis_table", **values)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest areas of the analysis table, built straight from the inputs."""
    return AN.top_areas(build_analysis_table(spark, data_dir), 10)
