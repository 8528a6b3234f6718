"""Exact top-k search by inner product with an impact-ordered index.

A vector's components are the postings of its dimensions. Each batch of vectors
is indexed by quantised impact: a posting belongs to the segment of its rounded
magnitude. Queries add up segments in descending impact, score at a time. What a
vector's unread and rounded-off postings can still contribute is bounded by their
norm, so reading stops once that bound proves that few vectors can be among the
best; those are scored again exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_grid.llm.storage import stored, table
from incident_grid.session import new_work_path, ship_package

LEVELS = 16
#: Lowest impact of each group of segments, in reading order.
SEGMENT_FLOORS = (8, 4, 2, 1)
QUERIES_PER_BLOCK = 4096
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 100_000


def as_matrix(vectors, width: int | None = None) -> np.ndarray:
    """Integer matrix of the vectors; short ones are padded with zeros, which add nothing to a product."""
    width = max([width or 0, *map(len, vectors)])
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        matrix[row, :len(vector)] = vector
    return matrix


class ImpactIndex:
    """Postings of a batch of vectors in segments of equal quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        # Of equal vectors only the smallest ids can be among the best; one more covers a query's own row.
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        place = np.arange(len(ids))
        place -= np.maximum.accumulate(np.where(new, place, 0))
        self.ids, self.vectors = ids[place <= keep], vectors[place <= keep]

        step = max(np.abs(self.vectors).max(initial=0) / LEVELS, 1e-9)
        impacts = np.rint(self.vectors / step)
        self.segments, self.rest = [], []
        read = np.zeros_like(impacts)
        for floor, above in zip(SEGMENT_FLOORS, (np.inf, *SEGMENT_FLOORS)):
            segment = np.where((np.abs(impacts) >= floor) & (np.abs(impacts) < above), impacts, 0) * step
            read += segment
            self.segments.append(segment.T.astype(np.float32))
            self.rest.append(np.linalg.norm(self.vectors - read, axis=1).astype(np.float32))
        self.norms = np.linalg.norm(self.vectors, axis=1).astype(np.float32)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query position, vector id, score) of every vector that may be among a query's k best."""
        own = query_ids[:, None] == self.ids[None, :]
        others = len(self.ids) - own.sum(axis=1)
        score = np.zeros(own.shape, np.float32)
        left = queries.astype(np.float32)
        length = np.linalg.norm(left, axis=1)[:, None]
        at = min(k, len(self.ids)) - 1
        for segment, rest in zip(self.segments, self.rest):
            score += left @ segment
            # The last term covers rounding in single precision.
            slack = length * (rest + 1e-5 * self.norms)
            lowest = np.where(own, -np.inf, score - slack)
            bar = -np.partition(-lowest, at, axis=1)[:, at]
            bar[others <= k] = -np.inf
            possible = (score + slack >= bar[:, None]) & ~own
            if possible.sum() <= 4 * k * len(queries):
                break
        return self.rescore(queries, *np.nonzero(possible))

    def rescore(self, queries: np.ndarray, query: np.ndarray, row: np.ndarray):
        exact = [np.einsum("ij,ij->i", queries[query[i:i + PAIRS_AT_ONCE]], self.vectors[row[i:i + PAIRS_AT_ONCE]])
                 for i in range(0, len(query), PAIRS_AT_ONCE)]
        return query, self.ids[row], np.concatenate([np.zeros(0, np.int64), *exact])


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int):
    """The k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    start = np.searchsorted(query, query)
    kept = np.arange(len(query)) - start < k
    return query[kept], ids[kept], score[kept]


def search_block(vectors: DataFrame, query_rows: list, k: int) -> DataFrame:
    """The k best vectors of each partition for a block of queries."""
    query_ids = np.array([row.id for row in query_rows], np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, as_matrix([row.vector for row in query_rows])))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries = shared.value
        found = (np.zeros(0, np.int64),) * 3
        for batch in batches:
            if not len(batch):
                continue
            matrix = as_matrix(batch["vector"].tolist(), queries.shape[1])
            wide = np.pad(queries, ((0, 0), (0, matrix.shape[1] - queries.shape[1])))
            index = ImpactIndex(batch["id"].to_numpy(), matrix, k)
            for start in range(0, len(wide), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                query, ids, score = index.search(query_ids[part], wide[part], k)
                found = tuple(map(np.concatenate, zip(found, best(query + start, ids, score, k))))
            found = best(*found, k)
        yield pd.DataFrame({"query_id": query_ids[found[0]], "vec_id": found[1], "score": found[2]})

    return vectors.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each row of ``queries``.

    Both tables hold ``id`` (bigint, unique) and ``vector`` (array of bigint). A row is
    not its own neighbour. Ties go to the smaller id; fewer than ``k`` other rows
    are all returned. Vectors of unlike length are padded with zeros. Queries are
    sent to the executors in blocks of ``queries_per_block``, each of which reads
    the vectors once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    blocks = max(1, -(-queries.count() // queries_per_block))
    path = new_work_path(spark, "top-k")
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "vector").collect()
        search_block(vectors.select("id", "vector"), rows, k).write.mode("append").parquet(path)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(path).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """Of the rows that repeat an id, the one with the smallest vector; rows without id are left out."""
    return vectors.filter("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product of components in 256ths.

    Vectors that are null or hold null or non-finite components take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored(one_per_id(
        table(spark, data_dir, "embeddings").filter(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col("vec_id").alias("id"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))), "vectors")
    return top_k(vectors, vectors.filter(F.col("id") % 50 == 0), k=5)
