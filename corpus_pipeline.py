"""From raw documents to the shards of a training mix.

Documents that score badly go first, then near copies and documents that hold
benchmark items. What is left is mixed to target weights by source and dealt to
shards. Each stage takes (spark, docs, data_dir), works on everything its
predecessor kept and returns a table that is written before the next one starts, so
a lost executor never costs more than one stage. Every run starts from the documents
and writes to folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_grid.llm import decontamination, mixing, near_duplicates, quality, sharding
from incident_grid.llm.storage import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.good_documents(docs, table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.clean_documents(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``: the mix's documents with shard and slot."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
