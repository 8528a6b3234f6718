"""Ingest jobs: incident files, outcome merges and map layers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.jobs.common import output_path, tables, write_table
from incident_grid.plans.file_audit import file_audit, unreadable_names
from incident_grid.session import new_work_path, shared_dir
from incident_grid.sources import incidents as INC
from incident_grid.sources import layers as LY
from incident_grid.streaming import incidents as STI
from incident_grid.streaming import requests as STR


def ingest_incident_files(spark: SparkSession, csv_root: str) -> DataFrame:
    """Monthly report files under ``csv_root`` into the month-partitioned incident table of that folder."""
    source = hashlib.sha1(csv_root.rstrip("/").encode()).hexdigest()[:12]
    return INC.ingest_incident_csvs(spark, csv_root, output_path(spark, f"incidents_clean_{source}"),
                                    output_path(spark, f"incidents_quarantine_{source}"))


def apply_outcome_batch(spark: SparkSession, batch: DataFrame, state_path: str) -> None:
    """Add one batch of raw incident rows to the outcome state at ``state_path``.

    The state is a log of row versions that is only ever appended to, so a crash
    loses nothing and a batch applied again changes no result. Read it with
    ``current_outcomes``; ``compact_outcomes`` drops the copies that replays leave.
    """
    INC.outcome_versions(batch).write.mode("append").parquet(state_path)


def compact_outcomes(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write the distinct versions of the state to a new folder; the old one stays valid until readers move."""
    INC.distinct_versions(spark.read.parquet(state_path)).write.parquet(new_path)


def incident_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current outcome per incident id from all published rows."""
    state_path = new_work_path(spark, "incident_outcomes")
    apply_outcome_batch(spark, tables(spark, data_dir).incidents, state_path)
    return INC.current_outcomes(spark.read.parquet(state_path))


def map_layer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, bad = LY.map_layer_ingest(tables(spark, data_dir).map_features)
    write_table(spark, bad, "map_layer_quarantine")
    return write_table(spark, valid, "map_layers", epsg=4326)


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return LY.layer_catalog(tables(spark, data_dir).map_features)


def run_incident_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over everything available in ``source_dir`` and return the table."""
    work = work_dir or f"{shared_dir(spark)}/streams/incident_ingest"
    q = STI.incident_ingest_stream(spark, source_dir, f"{work}/table", f"{work}/quarantine",
                                   f"{work}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return STI.read_ingested(spark, f"{work}/table")


def run_count_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    work = work_dir or f"{shared_dir(spark)}/streams/area_month_counts"
    STI.area_month_counts_stream(spark, source_dir, f"{work}/checkpoint", max_files_per_trigger).awaitTermination()
    return STI.read_counts(spark, f"{work}/checkpoint")


def run_request_stream(spark: SparkSession, source_dir: str, model, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    work = work_dir or f"{shared_dir(spark)}/streams/request_scoring"
    q = STR.request_scoring_stream(spark, source_dir, model, f"{work}/requests", f"{work}/checkpoint",
                                   max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return STR.read_scores(spark, f"{work}/requests")


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome shares per area and month from the current (latest published) incident rows."""
    state = INC.merge_outcomes(None, tables(spark, data_dir).incidents)
    return INC.outcome_mix(INC.current_outcomes(state))


def incident_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing files and repeated, late, rejected and republished rows per force and month.

    Source file names that don't tell month and force are written for review.
    """
    incidents = tables(spark, data_dir).incidents
    write_table(spark, unreadable_names(incidents), "unreadable_file_names")
    return file_audit(incidents)
