"""A feed-forward burglary classifier on incident position and calendar.

The network has hidden layers of 64 and 32 rectified units and one sigmoid output. Every epoch,
each task takes mini-batch steps over its share of the training rows, starting from
the same weights, and the tasks' weights are averaged for the next epoch. On the way,
rows that are held back measure how much less the loss of the epoch's first weights is
than that of the plain share of burglaries. The weights that gain most are the model. If
no gain exceeds what chance may give, it stays with the share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_grid.functions.dates import category_flag, parse_month
from incident_grid.operators.sampling import mark_lowest, round_half_even, seeded_hash
from incident_grid.session import ship_package

DENSE_FEATURES = ["Latitude", "Longitude", "hour", "dayofweek", "month"]
LAYERS = (len(DENSE_FEATURES), 64, 32, 1)
EPOCHS = 10
BATCH = 16
#: One training row in so many measures the loss instead.
HELD_BACK = 10
Weights = list[np.ndarray]


def training_rows(incidents: DataFrame) -> DataFrame:
    """Features and burglary label of incidents with a position and month, and a hash of the whole row."""
    rows = (incidents.withColumn("_m", parse_month("month"))
            .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("_m").isNotNull()))
    feats = F.array(F.col("lat"), F.col("lon"), F.lit(0.0), F.weekday("_m").cast("double"), F.month("_m").cast("double"))
    return rows.select(feats.alias("features"), category_flag("category").cast("double").alias("label"),
                       seeded_hash(42, *incidents.columns).alias("hash"))


def split_rows(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Mark exactly ``test_fraction`` of the rows, those of the lowest hashes, as test and the others as train."""
    marked = mark_lowest(rows, round_half_even(test_fraction * rows.count()), "hash", ["features", "label"], "test")
    return marked.withColumn("split", F.when(F.col("test"), "test").otherwise("train")).drop("test")


def first_weights(share: float, seed: int) -> Weights:
    random = np.random.default_rng(seed)
    weights: Weights = []
    for inputs, outputs in zip(LAYERS, LAYERS[1:]):
        weights += [random.normal(0, math.sqrt(2 / inputs), (inputs, outputs)), np.zeros(outputs)]
    weights[-2][:] = 0
    weights[-1][:] = math.log(share / (1 - share))
    return weights


def shaped(flat: np.ndarray, like: Weights) -> Weights:
    """Views of a flat vector in the shapes of the given weights."""
    ends = np.cumsum([w.size for w in like])[:-1]
    return [part.reshape(w.shape) for part, w in zip(np.split(flat, ends), like)]


def activations(weights: Weights, x: np.ndarray) -> list[np.ndarray]:
    """The inputs of every layer and the output's log-odds."""
    layers = [x]
    for i in range(0, len(weights), 2):
        values = layers[-1] @ weights[i] + weights[i + 1]
        layers.append(values if i + 2 == len(weights) else np.maximum(values, 0))
    return layers


def gradients(weights: Weights, x: np.ndarray, y: np.ndarray) -> Weights:
    """Gradients of the mean cross-entropy."""
    layers = activations(weights, x)
    error = (1 / (1 + np.exp(-layers[-1])) - y[:, None]) / len(y)
    found: Weights = []
    for i in range(len(weights) - 2, -1, -2):
        below = layers[i // 2]
        found = [below.T @ error, error.sum(axis=0), *found]
        error = (error @ weights[i].T) * (below > 0)
    return found


def cross_entropy(odds: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, odds) - y * odds


def run_epoch(rows: DataFrame, weights: Weights, share: float, rate: float = 1e-3) -> tuple[Weights, float]:
    """The weights after one epoch, and what ``weights`` gain over ``share`` on the rows held back.

    The gain is the mean difference in loss, less twice its standard error.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All weights are steps of one vector, which takes far fewer calls than one array for each layer.
        flat = np.concatenate([w.ravel() for w in weights])
        own, mean, square = shaped(flat, weights), np.zeros_like(flat), np.zeros_like(flat)
        step, trained, held, gain, squares = 0, 0, 0, 0.0, 0.0
        for batch in batches:
            x = batch.column("scaled").flatten().to_numpy().reshape(-1, LAYERS[0])
            y, aside = batch.column("label").to_numpy(), batch.column("held").to_numpy(zero_copy_only=False)
            gains = (cross_entropy(np.full(aside.sum(), math.log(share / (1 - share))), y[aside])
                     - cross_entropy(activations(weights, x[aside])[-1][:, 0], y[aside]))
            held, gain, squares = held + len(gains), gain + float(gains.sum()), squares + float((gains ** 2).sum())
            x, y = x[~aside], y[~aside]
            trained += len(y)
            for start in range(0, len(y), BATCH):
                step += 1
                g = np.concatenate([part.ravel() for part in gradients(own, x[start:start + BATCH], y[start:start + BATCH])])
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        yield pa.RecordBatch.from_pylist([{"weights": flat.tolist(), "trained": trained, "held": held, "gain": gain,
                                           "squares": squares}])

    # One small row for each task.
    done = rows.mapInArrow(
        train, "weights array<double>, trained bigint, held bigint, gain double, squares double").collect()
    total = sum(row.trained for row in done)
    flat = sum(np.array(row.weights) * (row.trained / max(total, 1)) for row in done)
    after = shaped(flat, weights)
    held = max(sum(row.held for row in done), 1)
    gain = sum(row.gain for row in done) / held
    return after, gain - 2 * math.sqrt(max(sum(row.squares for row in done) / held - gain ** 2, 0) / held)


def scaled(stats: list[tuple[float, float]]) -> Column:
    means = F.array(*[F.lit(float(mean)) for mean, _ in stats])
    deviations = F.array(*[F.lit(float(deviation)) for _, deviation in stats])
    return F.transform("features", lambda x, i: F.when(deviations[i] == 0, 0.0).otherwise((x - means[i]) / deviations[i]))


def probability(weights: Weights, stats: list[tuple[float, float]]) -> Column:
    def predict(rows: pd.Series) -> pd.Series:
        odds = activations(weights, np.stack(rows.to_numpy()))[-1][:, 0] if len(rows) else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(-odds)))
    return F.pandas_udf(predict, "double")(scaled(stats))


def fit_dense(rows: DataFrame, seed: int = 42) -> tuple[Weights, list[tuple[float, float]], DataFrame]:
    """Train on the rows marked train; returns (weights, scaler statistics, test metrics).

    ``rows`` (features, label, hash, split) should be a stored table.
    """
    ship_package(rows.sparkSession)
    train = rows.filter("split = 'train'")
    share = train.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        raise ValueError("training rows hold a single class; the classifier needs both")
    found = (train.select(F.posexplode("features").alias("i", "v")).groupBy("i")
             .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect())
    stats = [(row["m"], row["s"]) for row in sorted(found, key=lambda row: row["i"])]

    # In the order of a second hash, so that mini-batches are mixed and the same in every run.
    order = F.xxhash64("hash")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, 1)
    mixed = (train.select(scaled(stats).alias("scaled"), "label", order.alias("order"), (F.pmod(order, F.lit(HELD_BACK)) == 0)
                          .alias("held"))
             .repartition(tasks, "order").sortWithinPartitions("order", "scaled", "label").drop("order").persist())
    weights = best = first_weights(share, seed)
    most = 0.0
    for _ in range(EPOCHS + 1):  # the last round only measures
        after, gain = run_epoch(mixed, weights, share)
        if gain > most:
            best, most = weights, gain
        weights = after
    mixed.unpersist()

    p = F.least(F.greatest("p", F.lit(1e-15)), F.lit(1 - 1e-15))
    tested = rows.filter("split = 'test'").withColumn("p", probability(best, stats))
    metrics = tested.agg(
        F.avg(-F.col("label") * F.log(p) - (1 - F.col("label")) * F.log(1 - p)).alias("log_loss"),
        F.avg(-F.col("label") * math.log(share) - (1 - F.col("label")) * math.log(1 - share)).alias("baseline_log_loss"),
        F.avg(((F.col("p") > 0.5) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
        F.count("*").alias("test_rows"))
    return best, stats, metrics


def score_positions(weights: Weights, stats: list[tuple[float, float]], requests: DataFrame) -> DataFrame:
    """Probability of burglary for valid position requests (features in DENSE_FEATURES order)."""
    return (requests.select("request_id", probability(weights, stats).alias("probability"))
            .select("request_id", "probability", F.bround("probability", 3).alias("probability_3"),
                    (F.col("probability") > 0.5).cast("int").alias("prediction")))
