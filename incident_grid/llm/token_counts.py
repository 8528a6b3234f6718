"""Token counts of documents, kept in a cache keyed by content and tokenizer digests.

A document's count depends on its content and on the tokenizer's definition
alone, so both digests together are the key of a stored count. Only content that
the cache lacks is encoded, once however many documents share it.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.llm.storage import table
from incident_grid.session import shared_dir, ship_package
from incident_grid.sources.sinks import table_exists

TOKENIZER_FILE = "byte_bpe_50k.json"
TEXTS_PER_CALL = 32


@functools.lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer, built once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_version(definition: str) -> str:
    import tokenizers
    return hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()


def encoded_lengths(misses: DataFrame, definition: str) -> DataFrame:
    """(digest, n_tokens) of rows (digest, text)."""
    shared = misses.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            lengths: list[int] = []
            # A few texts per call: an encoding takes far more memory than its text.
            for start in range(0, batch.num_rows, TEXTS_PER_CALL):
                texts = batch.column("text").slice(start, TEXTS_PER_CALL).to_pylist()
                lengths += [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(lengths, pa.int64())],
                                             names=["digest", "n_tokens"])

    return misses.select("digest", "text").mapInArrow(encode, "digest string, n_tokens bigint")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the tokens of the whole text, without added special tokens.

    ``cache_path`` holds counts of earlier runs, or nothing yet; counts that it
    lacks are appended. A missing text counts as empty, repeated rows keep their
    number, and a column named ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = tokenizer_version(definition)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(content, 256)

    distinct = docs.select(digest.alias("digest"), content.alias("text")).dropDuplicates(["digest"])
    if table_exists(spark, cache_path):
        known = spark.read.parquet(cache_path).filter(F.col("version") == version).select("digest")
        distinct = distinct.join(known, "digest", "left_anti")
    encoded_lengths(distinct, definition).withColumn("version", F.lit(version)).write.mode("append").parquet(cache_path)

    # Two runs that fill one cache at once may both store a count; either is right.
    counts = (spark.read.parquet(cache_path).filter(F.col("version") == version)
              .groupBy(F.col("digest").alias("__digest")).agg(F.first("n_tokens").alias("n_tokens")))
    kept = [name for name in docs.columns if name != "n_tokens"]
    return (docs.select(*kept, digest.alias("__digest")).join(counts, "__digest")
            .select(*kept, "n_tokens"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over 512 tokens.

    The tokenizer is read from the folder that ``TOKENIZER_DIR`` names. The cache lies
    below ``spark.checkpoint.dir`` and serves all later calls.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs.withColumn("n_bytes", F.octet_length(text).cast("long")),
                           os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
                           f"{shared_dir(spark)}/token-counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
