"""Quality scores by random-indexing word vectors and a small neural network.

Every word owns a sparse random index vector. A word's vector is its own index
vector plus those of its neighbours, summed over the whole corpus, so words used
alike get similar vectors. Words share a fixed number of rows by their checksum,
which bounds the table. A document is the mean of its words' vectors; a network
with one hidden layer, trained on labelled documents and calibrated by a
temperature on labelled documents it has not seen, turns that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.llm.storage import table
from incident_grid.session import ship_package

ROWS = 1 << 14
WIDTH = 64
NONZERO = 4
BLOCK_ROWS = 1024
HIDDEN = 32
SAMPLE_ROWS = 20_000
WORDS_AT_ONCE = 1 << 16
KEEP_FROM = 0.7
#: Runs of letters and digits, and runs of other signs.
UNITS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def word_rows(text: str | None) -> np.ndarray:
    units = UNITS.findall((text or "").encode())
    return np.fromiter(map(crc32, units), np.int64, len(units)) & (ROWS - 1)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every row's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, WIDTH, (ROWS, NONZERO)), random.choice([-1.0, 1.0], (ROWS, NONZERO))


def neighbour_sums(docs: DataFrame) -> np.ndarray:
    """For every word row, the sum of its neighbours' index vectors over all documents.

    Each task sums its own documents into one table of fixed size; the tables are
    then added in two steps, block by block.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, signs = index_vectors()
        total = np.zeros(ROWS * WIDTH)

        def add(rows: np.ndarray) -> None:
            pairs = np.flatnonzero((rows[1:] >= 0) & (rows[:-1] >= 0))
            left, right = rows[pairs], rows[pairs + 1]
            for word, near in ((left, right), (right, left)):
                for i in range(NONZERO):
                    total[:] += np.bincount(word * WIDTH + places[near, i], signs[near, i], ROWS * WIDTH)

        waiting, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting += [word_rows(text), np.array([-1])]
                size += len(waiting[-2])
                if size > 16 * WORDS_AT_ONCE:
                    add(np.concatenate(waiting))
                    waiting, size = [], 0
        if waiting:
            add(np.concatenate(waiting))
        if total.any():
            blocks = total.astype(np.float32).reshape(-1, BLOCK_ROWS * WIDTH)
            yield pd.DataFrame({"block": np.arange(len(blocks)), "sums": list(blocks)})

    def added(tables: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": tables["block"].iloc[:1], "sums": [np.sum(np.stack(tables["sums"]), axis=0)]})

    schema = "block int, sums array<float>"
    parts = docs.select("text").mapInPandas(sums, schema)
    part = F.pmod(F.spark_partition_id(), F.lit(64))
    found = parts.groupBy("block", part.alias("part")).applyInPandas(added, schema)
    found = found.groupBy("block").applyInPandas(added, schema).collect()
    total = np.zeros((ROWS // BLOCK_ROWS, BLOCK_ROWS * WIDTH), np.float32)
    for row in found:
        total[row.block] = row.sums
    return total.reshape(ROWS, WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    near = neighbour_sums(docs)
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    places, signs = index_vectors()
    np.add.at(near, (np.arange(ROWS)[:, None], places), (signs / np.sqrt(NONZERO)).astype(np.float32))
    return near


def document_vector(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and the logarithm of the length; zeros for a text without words."""
    rows = word_rows(text)
    total = np.zeros(WIDTH + 1, np.float32)
    for start in range(0, len(rows), WORDS_AT_ONCE):
        total[:WIDTH] += vectors[rows[start:start + WORDS_AT_ONCE]].sum(axis=0)
    total /= max(len(rows), 1)
    total[WIDTH] = np.log1p(len(rows)) / 10
    return total


class Network:
    """Two layers of weights; the second gives log-odds, divided by the temperature."""

    def __init__(self, width: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.weights = [random.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
        self.centre, self.spread, self.temperature = np.zeros(width), np.ones(width), 1.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.maximum((x - self.centre) / self.spread @ w + b, 0) @ v + c[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.odds(x) / self.temperature, -500, 500)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3,
            decay: float = 1e-3) -> None:
        self.centre, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.centre) / self.spread
        random = np.random.default_rng(5)
        mean, square = [np.zeros_like(p) for p in self.weights], [np.zeros_like(p) for p in self.weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(x))
            for start in range(0, len(x), batch):
                part, step = order[start:start + batch], step + 1
                w, b, v, c = self.weights
                hidden = np.maximum(x[part] @ w + b, 0)
                error = (1 / (1 + np.exp(np.clip(-(hidden @ v + c[0]), -500, 500))) - y[part]) / len(part)
                back = np.outer(error, v) * (hidden > 0)
                slopes = [x[part].T @ back + decay * w, back.sum(axis=0), hidden.T @ error + decay * v,
                          np.array([error.sum()])]
                for p, g, m, s in zip(self.weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """The temperature under which unseen labels are likeliest."""
        odds = self.odds(x)
        temperatures = np.geomspace(0.25, 20, 120)
        loss = [np.logaddexp(0, np.where(y > 0, -odds, odds) / t).sum() for t in temperatures]
        self.temperature = float(temperatures[int(np.argmin(loss))])


def train(docs: DataFrame, labels: DataFrame, vectors, sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Fit and calibrate on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id and quality (0 or 1). A fifth of the sample sets the
    temperature. Returns None when no document has a label.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "doc_id": batch["doc_id"],
                                "x": [document_vector(text, vectors.value) for text in batch["text"]]})

    # Its size is bounded by sample_rows.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(pooled, "quality int, doc_id bigint, x array<float>").toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values("doc_id")
    x, y = np.stack(rows["x"]).astype(float), rows["quality"].to_numpy(float)
    held = np.array([crc32(b"temperature %d" % doc_id) % 5 == 0 for doc_id in rows["doc_id"]])
    network = Network(x.shape[1])
    network.fit(x[~held] if not held.all() else x, y[~held] if not held.all() else y)
    if held.any():
        network.calibrate(x[held], y[held])
    return network


def quality_score(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Column expression that scores ``text``: the probability of label 1.

    Word vectors come from all of ``docs``, the network from ``labels``. Only the
    text counts. Null and empty texts are scored like any other. Without any
    labelled document there is nothing to reject, and every score is 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    network = train(docs, labels, vectors, sample_rows)
    if network is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        return pd.Series(network.probability(np.stack([document_vector(text, vectors.value) for text in texts])))

    return score("text")


def held_out(doc_id) -> F.Column:
    """One document in four, by a checksum of its id, that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learnable(labels: DataFrame) -> DataFrame:
    return labels.filter(~held_out(F.col("doc_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; from 0.7 on it counts as good. A document without id isn't held out."""
    docs = table(spark, data_dir, "documents")
    score = quality_score(docs, learnable(table(spark, data_dir, "labels")))
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score ``keep_from`` or more."""
    return docs.filter(quality_score(docs, learnable(labels)) >= keep_from)
