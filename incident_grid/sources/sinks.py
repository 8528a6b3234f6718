"""Idempotent appends: rows are added only when their key is not in the table yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str, partition_by: list[str] | None = None,
                    key: str = "row_digest") -> None:
    """Append rows whose key is not yet in the table at ``path``; nothing is ever deleted.

    Batches should come with the rows of each partition in a few tasks; every task
    writes a file for each partition that it has rows of.

    The check reads only the partitions present in the batch (partition
    pruning), and running the same batch again appends nothing, which makes
    re-runs and replayed stream batches leave the table unchanged.
    """
    shared = None
    if table_exists(spark, path):
        existing = spark.read.parquet(path)
        if partition_by:
            values = [r[0] for r in batch.select(*partition_by).distinct().collect()]
            existing = existing.filter(F.col(partition_by[0]).isin(values))
        # Only hashes of keys are shuffled to see which may be there already. Mostly they are
        # few or none, so that whole rows stay where they are.
        code = F.xxhash64(key).alias("code")
        shared = existing.select(code).join(batch.select(code), "code", "left_semi").persist()
        if shared.count():
            known = existing.select(key, code).join(shared, "code", "left_semi")
            batch = batch.join(known, key, "left_anti")
    writer = batch.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if shared is not None:
        shared.unpersist()
