"""Digests of values that many rows make up together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_sha256(rows: DataFrame, key: str, order: str, value: str, separator: str = "\n") -> DataFrame:
    """SHA-256 of each key's values, joined in order: (key, sha256 in lower-case hex).

    The digest of a whole depends on all that stands before, so a key's rows pass one
    task; they stream through it and are never held together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests, pa.string())],
                                              names=[key, "sha256"])
        keys, digests, key_type, state, current = [], [], None, None, None
        for batch in batches:
            key_type = batch.schema.field(key).type
            for row_key, text in zip(batch.column(key).to_pylist(), batch.column(value).to_pylist()):
                if state is None or row_key != current:
                    if state is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = row_key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode())
            if len(keys) > 10_000:
                yield result()
                keys, digests = [], []
        if state is not None:
            keys.append(current)
            digests.append(state.hexdigest())
            yield result()

    schema = T.StructType([rows.schema[key], T.StructField("sha256", T.StringType())])
    return (rows.select(key, order, value).repartition(key).sortWithinPartitions(key, order)
            .select(key, value).mapInArrow(digest, schema))
