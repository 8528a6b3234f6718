import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_grid.ml import metrics as ME
from incident_grid.ml import models as MO


def frame(spark, xs, ys, split="train"):
    rows = [(i, "a", i, [float(v) for v in x], float(y), split) for i, (x, y) in enumerate(zip(xs, ys))]
    return (spark.createDataFrame(rows, "grid_index long, area_code string, m int, features array<double>, "
                                        "label double, split string")
            .withColumn("month", F.make_date(F.lit(2022), F.lit(1), F.lit(1))).drop("m"))


def test_ridge_matches_closed_form(spark):
    xs = [(i, (3 * i) % 5) for i in range(10)]
    ys = [(i * i) % 7 for i in range(10)]
    model = MO.Ridge(10.0, True).fit(MO.with_vector(frame(spark, xs, ys)))
    assert model.coefficients[0] == pytest.approx(0.09906542, abs=1e-7)
    assert model.coefficients[1] == pytest.approx(-0.16635514, abs=1e-7)
    x = np.array(xs, float)
    y = np.array(ys, float)
    xc, yc = x - x.mean(0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc + 10 * np.eye(2), xc.T @ yc)
    assert model.intercept == pytest.approx(y.mean() - x.mean(0) @ b, rel=1e-6)
    no_icpt = MO.Ridge(10.0, False).fit(MO.with_vector(frame(spark, xs, ys)))
    b0 = np.linalg.solve(x.T @ x + 10 * np.eye(2), x.T @ y)
    assert list(no_icpt.coefficients) == pytest.approx(list(b0), rel=1e-6)


def test_linear_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    y = x @ np.array([1.5, -2.0, 0.5]) + 3 + rng.normal(scale=0.1, size=60)
    model = MO.REGRESSORS["linear"]().fit(MO.with_vector(frame(spark, x.tolist(), y.tolist())))
    design = np.hstack([np.ones((60, 1)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert model.intercept == pytest.approx(coef[0], rel=1e-6)
    assert list(model.coefficients) == pytest.approx(list(coef[1:]), rel=1e-6)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (4.0, 3.0)], "label double, prediction double")
    r = ME.regression_metrics(df).first()
    mse = (0.25 + 0 + 1) / 3
    assert r["mse"] == pytest.approx(mse, rel=1e-12) and r["rmse"] == pytest.approx(math.sqrt(mse))
    sst = sum((v - 7 / 3) ** 2 for v in (1, 2, 4))
    assert r["r2"] == pytest.approx(1 - 1.25 / sst, rel=1e-12)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    assert ME.regression_metrics(const).first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "label double, prediction double")
    assert ME.regression_metrics(off).first()["r2"] == 0.0


def test_classification_metrics_and_confusion(spark):
    pairs = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 2.0), (3.0, 1.0), (1.0, 1.0), (4.0, 4.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    cm = {(r["actual"], r["predicted"]): r["n"] for r in ME.confusion_matrix(spark, df).collect()}
    assert len(cm) == 16 and sum(cm.values()) == len(pairs) and cm[(3.0, 3.0)] == 0
    got = ME.classification_metrics(df).first()
    classes = sorted({a for a, _ in pairs})
    n = len(pairs)
    prec = rec = f1 = 0.0
    for c in classes:
        tp = sum(1 for a, p in pairs if a == c and p == c)
        pp = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for a, _ in pairs if a == c)
        pc = tp / pp if pp else 0.0
        rc = tp / sup if sup else 0.0
        fc = 2 * pc * rc / (pc + rc) if pc + rc else 0.0
        prec += pc * sup / n
        rec += rc * sup / n
        f1 += fc * sup / n
    assert got["accuracy"] == pytest.approx(sum(a == p for a, p in pairs) / n, rel=1e-12)
    assert got["precision"] == pytest.approx(prec, rel=1e-12)
    assert got["recall"] == pytest.approx(rec, rel=1e-12)
    assert got["f1"] == pytest.approx(f1, rel=1e-12)


def test_classifiers_beat_majority_on_planted_signal(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] > 0).astype(float) + (x[:, 1] > 1).astype(float)
    split = np.where(np.arange(400) % 5 == 0, "test", "train")
    rows = [(i, "a", x[i].tolist(), float(y[i]), str(split[i])) for i in range(400)]
    df = (spark.createDataFrame(rows, "grid_index long, area_code string, features array<double>, label double, "
                                      "split string").withColumn("month", F.make_date(F.lit(2022), F.lit(1), F.lit(1))))
    train_labels = [y[i] for i in range(400) if split[i] == "train"]
    majority = max(set(train_labels), key=train_labels.count)
    base = np.mean([y[i] == majority for i in range(400) if split[i] == "test"])
    for kind in ("logistic", "tree", "forest"):
        pred, _ = MO.classifier_predictions(df, kind)
        rows = pred.collect()
        assert len(rows) == 80
        assert {r["prediction"] for r in rows} <= set(train_labels)
        acc = np.mean([r["prediction"] == r["label"] for r in rows])
        assert acc >= base, kind


def test_settings_sampling():
    picks = MO.sample_settings(MO.FOREST_SPACE, 20, 42)
    assert len(picks) == 20 and len({str(p) for p in picks}) == 20
    assert picks == MO.sample_settings(MO.FOREST_SPACE, 20, 42)
    assert len(MO.sample_settings(MO.TREE_SPACE, 100, 1)) == 72


def test_ridge_search_matches_fitted_cross_validation(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 3)) * np.array([1.0, 10.0, 0.01]) + np.array([0.0, 500.0, 53.7])
    y = x @ np.array([0.5, 0.01, 30.0]) + rng.normal(size=300)
    rows = [(i, f"a{i % 37}", x[i].tolist(), float(y[i]), i % 3) for i in range(300)]
    df = (spark.createDataFrame(rows, "grid_index long, area_code string, features array<double>, label double, "
                                      "fold int").withColumn("month", F.make_date(F.lit(2022), F.lit(1), F.lit(1))))
    fast, best_fast, model_fast = MO.ridge_search(spark, df, MO.RIDGE_SPACE, 8, 3)
    slow, best_slow, _ = MO.random_search(spark, df, MO.RIDGE_SPACE, MO.ridge_from, 8, 3)
    a = {r["candidate"]: r for r in fast.collect()}
    b = {r["candidate"]: r for r in slow.collect()}
    for k in a:
        assert a[k]["params"] == b[k]["params"]
        assert a[k]["mean_cv_mse"] == pytest.approx(b[k]["mean_cv_mse"], rel=1e-6)
    assert best_fast == best_slow
