import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_grid.ml import dense


def test_gradients_equal_differences():
    random = np.random.default_rng(1)
    weights = [w + random.normal(0, 0.3, w.shape) for w in dense.first_weights(0.2, 3)]
    x, y = random.normal(size=(7, 5)), random.integers(0, 2, 7).astype(float)
    found = dense.gradients(weights, x, y)
    for layer, at in ((0, (2, 5)), (1, (4,)), (2, (9, 3)), (4, (7, 0)), (5, (0,))):
        losses = []
        for step in (1e-6, -1e-6):
            moved = [w.copy() for w in weights]
            moved[layer][at] += step
            losses.append(dense.cross_entropy(dense.activations(moved, x)[-1][:, 0], y).mean())
        assert found[layer][at] == pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)


def rows(spark, label):
    features = F.array(F.rand(1) * 2 + 50, F.rand(2), F.lit(0.0), F.floor(F.rand(3) * 7).cast("double"),
                       F.floor(F.rand(4) * 12).cast("double") + 1)
    return (spark.range(0, 6001, 1, 4).withColumn("features", features).withColumn("label", label.cast("double"))
            .select("features", "label", F.xxhash64("id").alias("hash")).cache())


def test_network_learns_a_place_and_splits_exactly(spark):
    split = dense.split_rows(rows(spark, (F.col("features")[1] > 0.7) & (F.col("features")[0] > 51))).cache()
    assert split.filter("split = 'test'").count() == 1200
    weights, stats, metrics = dense.fit_dense(split)
    found = metrics.first()
    assert found.log_loss < found.baseline_log_loss / 2 and found.accuracy > 0.95 and found.test_rows == 1200
    requests = spark.createDataFrame([("in", [51.8, 0.95, 0.0, 3.0, 6.0]), ("out", [50.2, 0.1, 0.0, 3.0, 6.0])],
                                     "request_id string, features array<double>")
    scores = {row.request_id: row for row in dense.score_positions(weights, stats, requests).collect()}
    assert scores["in"].prediction == 1 and scores["out"].prediction == 0
    again = dense.fit_dense(split)[0]
    assert all((a == b).all() for a, b in zip(weights, again))


def test_labels_without_pattern_are_no_worse_than_their_share(spark):
    found = dense.fit_dense(dense.split_rows(rows(spark, F.rand(9) < 0.1)).cache())[2].first()
    assert found.log_loss == pytest.approx(found.baseline_log_loss)


def test_one_class_is_an_error(spark):
    with pytest.raises(ValueError):
        dense.fit_dense(dense.split_rows(rows(spark, F.lit(0))))


def test_layers_are_views_of_one_vector():
    weights = dense.first_weights(0.3, 1)
    flat = np.concatenate([w.ravel() for w in weights])
    layers = dense.shaped(flat, weights)
    assert all((layer == w).all() for layer, w in zip(layers, weights, strict=True))
    flat += 1
    assert all((layer == w + 1).all() for layer, w in zip(layers, weights, strict=True))
