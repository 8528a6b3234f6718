"""The minimum split size on trees small enough to work out by hand."""

import pytest

from incident_grid.ml.models import forest_from, tree_from, with_vector

TREE = {"max_depth": None, "min_samples_leaf": 1, "max_features": None}
FOREST = {"n_estimators": 1, "max_depth": None, "min_samples_leaf": 1, "bootstrap": False}


@pytest.mark.parametrize("make, setting", [(tree_from, TREE), (forest_from, FOREST)])
def test_nodes_below_the_minimum_stay_whole(spark, make, setting):
    # The first split parts 0, 1, 2 and 3 from the six others; then 3 parts from 0, 1 and 2.
    labels = [0.0, 0.0, 0.0, 8.0, 100.0, 100.0, 100.0, 100.0, 100.0, 130.0]
    rows = with_vector(spark.createDataFrame([([float(i)], label) for i, label in enumerate(labels)],
                                             "features array<double>, label double"))

    def predictions(fewest):
        model = make({**setting, "min_samples_split": fewest}).fit(rows)
        return [row.prediction for row in model.transform(rows).orderBy("features").collect()]
    assert predictions(2) == labels
    assert predictions(5) == pytest.approx([2.0] * 4 + labels[4:])
    assert predictions(7) == pytest.approx([2.0] * 4 + [105.0] * 6)
    assert predictions(11) == pytest.approx([63.8] * 10)
