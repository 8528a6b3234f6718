"""Trees and forests, and the side-by-side comparisons of models."""

from threading import Barrier

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from incident_grid.jobs import models
from incident_grid.ml import models as fits
from incident_grid.ml.models import fit_regressor, regress


@pytest.mark.parametrize("kind, close", [("tree", 1e-9), ("forest", 1.5)])
def test_tree_models_follow_steps(spark, kind, close):
    rows = [(i, "a", [float(i), 0.0], float(10 * (i // 10)), "test" if i % 5 == 2 else "train") for i in range(60)]
    frame = (spark.createDataFrame(rows, "grid_index long, area_code string, features array<double>, label double, split string")
             .withColumn("month", F.make_date(F.lit(2022), F.lit(1), F.lit(1))))
    found = regress(fit_regressor(frame, kind), frame.filter("split = 'test'")).collect()
    assert len(found) == 12 and all(row.prediction == pytest.approx(row.label, abs=close) for row in found)


def test_comparisons_measure_each_model_on_the_same_rows(spark, small_dir, monkeypatch):
    written = {}
    write = models.write_table

    def remember(spark, df, name, *args, **kwargs):
        written[name] = write(spark, df, name, *args, **kwargs)
        return written[name]
    monkeypatch.setattr(models, "write_table", remember)
    regressors = {row.model: row for row in models.compare_regressors(spark, small_dir).collect()}
    errors = {row.model: row for row in written["regressor_test_predictions"].groupBy("model").agg(
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"), F.count("*").alias("n")).collect()}
    assert set(regressors) == {"linear", "tree", "forest"} and len({row.test_rows for row in regressors.values()}) == 1
    for name, row in regressors.items():
        assert (row.mse, row.test_rows) == (pytest.approx(errors[name].mse), errors[name].n)
        assert row.rmse == pytest.approx(row.mse ** 0.5)
    classifiers = {row.model: row for row in models.compare_classifiers(spark, small_dir).collect()}
    right = {row.model: row.share for row in written["classifier_test_predictions"].groupBy("model").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("share")).collect()}
    assert {name: row.accuracy for name, row in classifiers.items()} == pytest.approx(right)
    assert {row.test_rows for row in classifiers.values()} == {row.test_rows for row in regressors.values()}


def test_classifiers_are_fitted_at_the_same_time(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", 2.0, 2.0), (2, "a", 3.0, 2.0)],
                                 "grid_index long, area_code string, label double, prediction double")
    together = Barrier(3, timeout=60)

    def predictions(split, kind):
        together.wait()
        return rows, None
    monkeypatch.setattr(models, "frame_split", lambda *args: rows)
    monkeypatch.setattr(fits, "classifier_predictions", predictions)
    found = models.compare_classifiers(spark, "").collect()
    assert [(row.model, row.accuracy, row.test_rows) for row in found] == [(m, 0.5, 2) for m in ("logistic", "tree", "forest")]


def test_many_scores_of_a_logistic_fit_are_shared_by_tasks(spark, monkeypatch):
    frame = spark.range(60).coalesce(1).select(
        F.col("id").alias("grid_index"), F.lit("a").alias("area_code"), F.make_date(F.lit(2022), F.lit(1), F.lit(1)).alias("month"),
        F.array(F.col("id").cast("double")).alias("features"), F.floor(F.col("id") / 30).cast("double").alias("label"),
        F.lit("train").alias("split"))
    tasks, fit = [], LogisticRegression._fit

    def watched(self, dataset):
        tasks.append(dataset.rdd.getNumPartitions())
        return fit(self, dataset)
    monkeypatch.setattr(LogisticRegression, "_fit", watched)
    fits.fit_classifier(frame, "logistic")
    monkeypatch.setattr(fits, "TASK_SCORES", 60)
    fits.fit_classifier(frame, "logistic")
    assert tasks == [1, 2]
