"""Trees that are split in two steps: large nodes over all rows, the subtrees below them in tasks."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from incident_grid.ml.forest import Forest, ForestModel
from incident_grid.ml.models import forest_from, forest_search, random_search, with_vector


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 30, size=(600, 3)).astype(float)
    y = x[:, 0] * 3 + (x[:, 1] > 11) * 40 + rng.normal(size=600)
    kind = (x[:, 0] // 7 + (x[:, 2] > 20) * 2 + (rng.random(600) < 0.1)).astype(float)
    return with_vector(spark.createDataFrame([(i, x[i].tolist(), float(y[i]), float(kind[i])) for i in range(600)],
                                             "id int, features array<double>, label double, kind double")).cache()


def predictions(model, rows):
    found = {row.id: row.prediction for row in model.transform(rows).select("id", "prediction").collect()}
    assert len(found) == rows.count()
    return [found[i] for i in sorted(found)]


@pytest.mark.parametrize("task_rows", [1000, 150])
def test_a_regression_tree_is_the_one_that_mllib_grows(spark, rows, task_rows):
    theirs = DecisionTreeRegressor(featuresCol="fv", maxDepth=6, maxBins=64, minInstancesPerNode=3).fit(rows)
    ours = Forest(depth=6, leaf=3, task_rows=task_rows).fit(rows)
    assert bool(ours.shape["levels"]) == (task_rows < 600)
    assert predictions(ours, rows) == pytest.approx(predictions(theirs, rows))


@pytest.mark.parametrize("task_rows", [1000, 150])
def test_a_classification_tree_is_the_one_that_mllib_grows(spark, rows, task_rows):
    theirs = DecisionTreeClassifier(featuresCol="fv", labelCol="kind", maxDepth=4, maxBins=64).fit(rows)
    ours = Forest(classify=True, label="kind", depth=4, task_rows=task_rows).fit(rows)
    same = np.mean(np.array(predictions(ours, rows)) == np.array(predictions(theirs, rows)))
    assert same == 1


@pytest.mark.parametrize("classify", [False, True])
def test_a_forest_reads_back_as_it_was_saved_and_splits_large_nodes_over_all_rows(spark, rows, tmp_path, classify):
    label = "kind" if classify else "label"
    model = Forest(6, classify, label, bootstrap=True, features="sqrt", task_rows=250).fit(rows)
    assert model.shape["levels"] and model.shape["nodes"] > 6
    before = predictions(model, rows)
    model.write().overwrite().save(str(tmp_path / "forest"))
    assert predictions(ForestModel.load(str(tmp_path / "forest")), rows) == pytest.approx(before)
    truth = np.array([row[0] for row in rows.orderBy("id").select(label).collect()])
    if classify:
        assert np.mean(truth == before) > 0.9
    else:
        assert np.mean((truth - before) ** 2) < 0.1 * np.var(truth)


def test_many_equal_rows_make_one_leaf(spark):
    # Nothing tells the first 300 rows apart, though they are more than a task takes.
    rows = with_vector(spark.range(400).select(
        "id", F.when(F.col("id") < 300, F.array(F.lit(1.0), F.lit(2.0))).otherwise(
            F.array(F.col("id").cast("double"), F.lit(2.0))).alias("features"), (F.col("id") % 4).cast("double").alias("label")))
    found = predictions(Forest(3, bootstrap=True, task_rows=80).fit(rows), rows)
    assert len(set(found[:300])) == 1 and found[0] == pytest.approx(1.5, abs=0.3)


def test_the_forest_search_scores_settings_as_separate_fits_do(spark, rows):
    folds = rows.select("features", "label", (F.col("id") % 3).alias("fold")).filter("id < 240")
    space = {"n_estimators": [2, 4], "max_depth": [None, 3], "min_samples_split": [2, 9], "min_samples_leaf": [1],
             "bootstrap": [True]}
    shared, best, _ = forest_search(spark, folds, space, 4)
    fitted, same_best, _ = random_search(spark, folds, space, forest_from, 4)
    assert best == same_best
    for a, b in zip(shared.orderBy("candidate").collect(), fitted.orderBy("candidate").collect(), strict=True):
        assert (a.params, a.rank) == (b.params, b.rank) and a.mean_cv_mse == pytest.approx(b.mean_cv_mse)
