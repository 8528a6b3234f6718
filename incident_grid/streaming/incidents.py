"""Continuous ingestion of incident files and continuously updated area-month counts.

Both jobs read new files of a folder as a stream and keep their progress
in a checkpoint folder, so a stopped job resumes where it left off. Neither
uses a watermark: rows for earlier months are never dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.functions.dates import parse_month
from incident_grid.sources.incidents import CLEAN_COLUMNS, classify_incidents, split_classified
from incident_grid.sources.sinks import append_new_rows
from incident_grid.sources.tables import INCIDENTS


def incident_ingest_stream(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the ingest stream; returns the running query.

    Each micro-batch is validated and de-duplicated like the batch ingest,
    then only rows not already in the month-partitioned table are appended.
    """
    reader = spark.readStream.schema(INCIDENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = classify_incidents(batch).persist()
        valid, bad = split_classified(typed)
        append_new_rows(spark, valid, table_path, ["month"])
        append_new_rows(spark, bad, quarantine_path)
        typed.unpersist()

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CLEAN_COLUMNS)


def area_month_counts_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None):
    """Start the counting stream; returns the running query.

    The counts table is the stream's own state: each micro-batch updates the areas and
    months that it holds, in place and in one step with the stream's progress, so a
    restart neither loses a row nor counts it twice. :func:`read_counts` reads it.
    """
    reader = spark.readStream.schema(INCIDENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = (reader.parquet(source_dir)
            .select("area_code", parse_month("month").alias("month"), "incident_id")
            .filter(F.col("area_code").isNotNull() & F.col("month").isNotNull()))
    counts = rows.groupBy("area_code", "month").agg(F.sum(F.lit(1)), F.count("incident_id"))
    return (counts.writeStream.outputMode("update").format("noop")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts per area and month as of the stream's last complete batch."""
    return (spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
            .toDF("area_code", "month", "rows", "incident_count"))
