"""Classifiers, regressors and random search over the model frame.

Features arrive as ``array<double>`` and are turned into MLlib vectors with
``array_to_vector``; every fit runs as Spark jobs over the training rows.
"""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.ml.forest import Forest
from incident_grid.ml.frame import FEATURE_NAMES, KEY
from incident_grid.ml.metrics import regression_metrics


# Rows times classes from which on a pass of the logistic fit is shared by a further task.
TASK_SCORES = 1_000_000


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("fv", array_to_vector(col))


def _train(frame_split: DataFrame) -> DataFrame:
    return with_vector(frame_split.filter(F.col("split") == "train"))


def _test(frame_split: DataFrame) -> DataFrame:
    return with_vector(frame_split.filter(F.col("split") == "test"))


CLASSIFIERS: dict[str, Callable[[int], Estimator]] = {
    # Multinomial L2 logistic regression with C = 1: regParam = 1 / n on the mean log-loss.
    "logistic": lambda n: LogisticRegression(featuresCol="fv", labelCol="label_idx", family="multinomial",
                                             regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                                             standardization=False, fitIntercept=True, maxIter=100),
    "tree": lambda n: Forest(classify=True, label="label_idx"),
    "forest": lambda n: Forest(100, classify=True, label="label_idx", bootstrap=True, features="sqrt"),
}


def fit_classifier(frame_split: DataFrame, kind: str) -> tuple[PipelineModel, list[float]]:
    """Fit on train rows; each distinct label value is a class (indexed, then mapped back)."""
    train = _train(frame_split)
    n, classes = train.agg(F.count("*"), F.count_distinct("label")).first()
    tasks = min(n * classes // TASK_SCORES, frame_split.sparkSession.sparkContext.defaultParallelism)
    if kind == "logistic" and tasks > 1:
        train = train.repartition(tasks, *KEY)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    model = Pipeline(stages=[indexer, CLASSIFIERS[kind](n)]).fit(train)
    labels = [float(x) for x in model.stages[0].labels]
    return model, labels


def classify(model: PipelineModel, labels: list[float], rows: DataFrame) -> DataFrame:
    """Predictions mapped back to label values; only classes seen in training come out."""
    scored = model.stages[-1].transform(with_vector(rows) if "fv" not in rows.columns else rows)
    lookup = F.array(*[F.lit(v) for v in labels])
    return scored.select(*KEY, "label", F.element_at(lookup, F.col("prediction").cast("int") + 1).alias("prediction"))


def classifier_predictions(frame_split: DataFrame, kind: str) -> tuple[DataFrame, PipelineModel]:
    model, labels = fit_classifier(frame_split, kind)
    return classify(model, labels, _test(frame_split)), model


class Ridge(Estimator):
    """Least squares with penalty ``alpha * |b|^2`` on unscaled features (intercept unpenalised).

    MLlib's normal-equation solver minimises ``1/(2n) |r|^2 + regParam/(2 sd_y) |b|^2``
    with the label's population deviation ``sd_y``; so ``regParam = alpha * sd_y / n``,
    recomputed for whatever rows the estimator is fitted on (each fold, the refit).
    """

    def __init__(self, alpha: float = 1.0, fit_intercept: bool = True, solver: str = "auto"):
        super().__init__()
        self.alpha = float(alpha)
        self.fit_intercept = bool(fit_intercept)
        self.solver = solver

    def _fit(self, dataset: DataFrame):
        stats = dataset.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).first()
        n, sd = stats["n"], stats["sd"] or 0.0
        reg = self.alpha * sd / n if (n and sd > 0) else 0.0
        lr = LinearRegression(featuresCol="fv", labelCol="label", solver="normal", regParam=reg,
                              elasticNetParam=0.0, standardization=False, fitIntercept=self.fit_intercept)
        return lr.fit(dataset)


REGRESSORS: dict[str, Callable[[], Estimator]] = {
    "linear": lambda: LinearRegression(featuresCol="fv", labelCol="label", solver="normal", regParam=0.0,
                                       fitIntercept=True, standardization=False),
    "tree": lambda: Forest(),
    "forest": lambda: Forest(100, bootstrap=True),
    "ridge": lambda: Ridge(1.0, True),
}


def fit_regressor(frame_split: DataFrame, kind: str, estimator: Estimator | None = None):
    return (estimator or REGRESSORS[kind]()).fit(_train(frame_split))


def regress(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(with_vector(rows) if "fv" not in rows.columns else rows)
    return scored.select(*KEY, "label", "prediction")


def coefficients(spark: SparkSession, model) -> DataFrame:
    """One row per term: the intercept, then each feature by name."""
    rows = [("intercept", float(model.intercept))]
    rows += [(name, float(v)) for name, v in zip(FEATURE_NAMES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


# Search spaces as listed settings; "None" depth means unlimited.
FOREST_SPACE = {"n_estimators": [100, 150, 200], "max_depth": [None, 10, 20], "min_samples_split": [2, 5],
                "min_samples_leaf": [1, 2], "bootstrap": [True]}
TREE_SPACE = {"criterion": ["squared_error", "friedman_mse"], "splitter": ["best"], "max_depth": [None, 10, 20],
              "min_samples_split": [2, 5], "min_samples_leaf": [1, 2], "max_features": [None, "sqrt", "log2"]}
RIDGE_SPACE = {"alpha": [0.01, 0.1, 1, 10], "fit_intercept": [True, False], "solver": ["auto", "lsqr", "saga"]}


def forest_from(p: dict) -> Estimator:
    """Random-forest regressor for one setting."""
    return Forest(p["n_estimators"], bootstrap=p["bootstrap"], depth=p["max_depth"], split=p["min_samples_split"],
                  leaf=p["min_samples_leaf"])


def tree_from(p: dict) -> Estimator:
    """One regression tree for one setting."""
    return Forest(features=p["max_features"], depth=p["max_depth"], split=p["min_samples_split"],
                  leaf=p["min_samples_leaf"])


def ridge_from(p: dict) -> Estimator:
    return Ridge(p["alpha"], p["fit_intercept"], p["solver"])


def sample_settings(space: dict, n_iter: int = 20, seed: int = 42) -> list[dict]:
    """``n_iter`` distinct settings drawn without replacement, in draw order."""
    keys = list(space)
    grid = [dict(zip(keys, combo)) for combo in itertools.product(*(space[k] for k in keys))]
    picks = random.Random(seed).sample(range(len(grid)), min(n_iter, len(grid)))
    return [grid[i] for i in picks]


def _mse(model, rows: DataFrame) -> float:
    return regression_metrics(model.transform(rows)).first()["mse"]


def _ranked(spark: SparkSession, settings: list[dict], means: dict[int, float]) -> tuple[DataFrame, dict]:
    """The table of settings by their mean error, and the best of them."""
    order = sorted(means, key=lambda ci: (means[ci], ci))
    rank = {ci: r + 1 for r, ci in enumerate(order)}
    rows = [(ci + 1, json.dumps(settings[ci]), float(means[ci]), rank[ci]) for ci in range(len(settings))]
    results = spark.createDataFrame(rows, "candidate int, params string, mean_cv_mse double, rank int")
    return results, settings[order[0]]


def random_search(spark: SparkSession, train_folds: DataFrame, space: dict,
                  make: Callable[[dict], Estimator], n_iter: int = 20, seed: int = 42,
                  parallelism: int = 4) -> tuple[DataFrame, dict, object]:
    """Seeded random search scored by cross-validated MSE, then a refit of the best.

    ``train_folds`` carries a ``fold`` column (see ``assign_folds``). Fits run
    concurrently from a small thread pool; each is an ordinary Spark job.
    Returns (results, best setting, refitted model).
    """
    data = with_vector(train_folds).select("fv", "label", "fold").cache()
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    settings = sample_settings(space, n_iter, seed)
    tasks = [(ci, fi) for ci in range(len(settings)) for fi in folds]

    def run(task):
        ci, fi = task
        model = make(settings[ci]).fit(data.filter(F.col("fold") != fi))
        return ci, _mse(model, data.filter(F.col("fold") == fi))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(run, tasks))
    per = {ci: [] for ci in range(len(settings))}
    for ci, mse in scores:
        per[ci].append(mse)
    means = {ci: sum(v) / len(v) for ci, v in per.items()}
    results, best = _ranked(spark, settings, means)
    refit = make(best).fit(data)
    data.unpersist()
    return results, best, refit


def forest_search(spark: SparkSession, train_folds: DataFrame, space: dict = FOREST_SPACE, n_iter: int = 20,
                  seed: int = 42, parallelism: int = 4) -> tuple[DataFrame, dict, object]:
    """Random search over forest settings that grows equal trees once.

    Settings that differ only in the number of trees or in the smallest split share their
    trees: for each fold the largest forest is grown, and each setting scored by its part of it.
    """
    data = with_vector(train_folds).select("fv", "label", "fold").cache()
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    settings = sample_settings(space, n_iter, seed)
    alike: dict[tuple, list[int]] = {}
    for ci, p in enumerate(settings):
        alike.setdefault((p["max_depth"], p["min_samples_leaf"], p["bootstrap"]), []).append(ci)

    def run(task):
        members, fi = task
        most = max(settings[ci]["n_estimators"] for ci in members)
        model = forest_from({**settings[members[0]], "n_estimators": most, "min_samples_split": 2}).fit(
            data.filter(F.col("fold") != fi))
        scored = model.smaller_forests(data.filter(F.col("fold") == fi), {
            f"p{ci}": (settings[ci]["n_estimators"], settings[ci]["min_samples_split"]) for ci in members})
        return scored.agg(*[F.avg(F.pow(F.col("label") - F.col(f"p{ci}"), 2)).alias(str(ci)) for ci in members]).first().asDict()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(run, [(members, fi) for members in alike.values() for fi in folds]))
    means = {ci: sum(s[str(ci)] for s in scores if str(ci) in s) / len(folds) for ci in range(len(settings))}
    results, best = _ranked(spark, settings, means)
    refit = forest_from(best).fit(data)
    data.unpersist()
    return results, best, refit


def fold_statistics(train_folds: DataFrame, p: int) -> dict:
    """Per fold: row count and sums of x, y, x x', x y and y^2 about a common shift.

    One aggregation pass over the training rows (partial sums map-side), after
    a first pass for the shift (the feature and label means), which keeps the
    sums well conditioned. Only (p + 1)^2 numbers per fold reach the driver.
    """
    import numpy as np
    f = F.col("features")
    mean_row = train_folds.agg(*[F.avg(f[i]).alias(f"m{i}") for i in range(p)], F.avg("label").alias("my")).first()
    shift = np.array([mean_row[f"m{i}"] or 0.0 for i in range(p)])
    y_shift = mean_row["my"] or 0.0
    xs = [f[i] - F.lit(float(shift[i])) for i in range(p)]
    ys = F.col("label") - F.lit(float(y_shift))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(ys).alias("sy"), F.sum(ys * ys).alias("syy")]
    aggs += [F.sum(xs[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(xs[i] * ys).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    out = {}
    for r in train_folds.groupBy("fold").agg(*aggs).collect():
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = r[f"sxx{i}_{j}"]
        out[r["fold"]] = {"n": r["n"], "sy": r["sy"], "syy": r["syy"],
                          "sx": np.array([r[f"sx{i}"] for i in range(p)]),
                          "sxy": np.array([r[f"sxy{i}"] for i in range(p)]), "sxx": xx}
    return {"folds": out, "shift": shift, "y_shift": y_shift}


def _combine(stats: list[dict]) -> dict:
    return {k: sum(s[k] for s in stats) for k in ("n", "sy", "syy", "sx", "sxy", "sxx")}


def _raw(s: dict, shift, y_shift) -> dict:
    """Sums about the origin from sums about the shift."""
    import numpy as np
    n = s["n"]
    sx = s["sx"] + n * shift
    sy = s["sy"] + n * y_shift
    sxx = s["sxx"] + np.outer(shift, s["sx"]) + np.outer(s["sx"], shift) + n * np.outer(shift, shift)
    sxy = s["sxy"] + shift * s["sy"] + y_shift * s["sx"] + n * shift * y_shift
    syy = s["syy"] + 2 * y_shift * s["sy"] + n * y_shift ** 2
    return {"n": n, "sx": sx, "sy": sy, "sxx": sxx, "sxy": sxy, "syy": syy}


def ridge_solve(s: dict, alpha: float, fit_intercept: bool, shift, y_shift):
    """Closed-form ridge (intercept unpenalised) from training sums; returns (b, c)."""
    import numpy as np
    p = len(shift)
    if fit_intercept:
        n = s["n"]
        mx, my = s["sx"] / n, s["sy"] / n
        cxx = s["sxx"] - n * np.outer(mx, mx)
        cxy = s["sxy"] - n * mx * my
        b = np.linalg.lstsq(cxx + alpha * np.eye(p), cxy, rcond=None)[0]
        c = (my + y_shift) - (mx + shift) @ b
        return b, float(c)
    raw = _raw(s, shift, y_shift)
    b = np.linalg.lstsq(raw["sxx"] + alpha * np.eye(p), raw["sxy"], rcond=None)[0]
    return b, 0.0


def held_out_mse(s: dict, b, c: float, shift, y_shift) -> float:
    """Mean squared error of x'b + c on a fold, from the fold's sums."""
    raw = _raw(s, shift, y_shift)
    n = raw["n"]
    sse = (raw["syy"] - 2 * c * raw["sy"] - 2 * b @ raw["sxy"] + n * c * c
           + 2 * c * b @ raw["sx"] + b @ raw["sxx"] @ b)
    return float(max(sse, 0.0) / n)


def ridge_search(spark: SparkSession, train_folds: DataFrame, space: dict = RIDGE_SPACE, n_iter: int = 20,
                 seed: int = 42) -> tuple[DataFrame, dict, object]:
    """Random search over ridge settings scored from per-fold sufficient statistics.

    Ridge is linear least squares, so each fold's fit and held-out error follow
    from the folds' sums of squares and cross-products: one distributed
    aggregation replaces the 60 cross-validation fits. The best setting is
    then refitted with MLlib on all training rows (the model that is saved).
    """
    p = len(train_folds.select("features").first()["features"])
    st = fold_statistics(train_folds, p)
    folds = sorted(st["folds"])
    settings = sample_settings(space, n_iter, seed)
    means = {}
    for ci, setting in enumerate(settings):
        errs = []
        for k in folds:
            fit_on = _combine([st["folds"][j] for j in folds if j != k])
            b, c = ridge_solve(fit_on, float(setting["alpha"]), bool(setting["fit_intercept"]),
                               st["shift"], st["y_shift"])
            errs.append(held_out_mse(st["folds"][k], b, c, st["shift"], st["y_shift"]))
        means[ci] = sum(errs) / len(errs)
    results, best = _ranked(spark, settings, means)
    refit = ridge_from(best).fit(with_vector(train_folds))
    return results, best, refit
