"""Continuous scoring of feature requests as they arrive.

Retried requests repeat a row and late ones arrive out of order; without a watermark
nothing is dropped. Of several versions of one request the earliest received counts,
in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.ml.scoring import score_requests
from incident_grid.operators.cleaning import dedup_by_key
from incident_grid.sources.requests import validate_requests
from incident_grid.sources.sinks import table_exists
from incident_grid.sources.tables import MODEL_REQUESTS

SCORES = ["request_id", "received_at", "score", "score_3", "label"]


def append_earlier_versions(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the requests of which the table has no version, or only later ones.

    A batch that runs again therefore appends nothing.
    """
    if table_exists(spark, path):
        known = (spark.read.parquet(path).groupBy("request_id")
                 .agg(F.min(F.struct("received_at", "payload")).alias("earliest")))
        rows = (rows.join(known, "request_id", "left")
                .filter(F.col("earliest").isNull() | (F.struct("received_at", "payload") < F.col("earliest")))
                .drop("earliest"))
    rows.write.mode("append").parquet(path)


def request_scoring_stream(spark: SparkSession, source_dir: str, model, requests_path: str, checkpoint: str,
                           route: str = "predict_ml", max_files_per_trigger: int | None = None):
    """Start the scoring stream; returns the running query.

    Valid and rejected requests are kept in one table, since an earlier version of
    either kind replaces a later one; see :func:`read_scores` and :func:`read_rejected`.
    """
    reader = spark.readStream.schema(MODEL_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch.filter(F.col("route") == route)).cache()
        scores = score_requests(model, checked.filter(F.col("reason").isNull())).drop("received_at")
        append_earlier_versions(spark, checked.drop("features").join(scores, "request_id", "left"), requests_path)
        checked.unpersist()

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    """The earliest version of every request, with its score or the reason for its rejection."""
    return dedup_by_key(spark.read.parquet(requests_path), ["request_id"], ["received_at", "payload"])


def read_scores(spark: SparkSession, requests_path: str) -> DataFrame:
    return read_requests(spark, requests_path).filter("reason is null").select(*SCORES)


def read_rejected(spark: SparkSession, requests_path: str) -> DataFrame:
    return read_requests(spark, requests_path).filter("reason is not null").select("request_id", "received_at", "reason")
