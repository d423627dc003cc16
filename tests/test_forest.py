"""The random forest: fully grown trees, bootstraps of all rows, and scores that don't depend on how rows are dealt."""

from __future__ import annotations

import numpy as np
import pytest
from compare import rows_of

from comptoir.operators import forest


def _leaves(tree: dict, x: np.ndarray) -> list[float]:
    out = []
    for point in x.T:
        node = 0
        while tree["feature"][node] >= 0:
            node = tree["child"][node] + int(point[tree["feature"][node]] > tree["threshold"][node])
        out.append(tree["value"][node])
    return out


def test_trees_grow_until_leaves_are_pure():
    # No first split lowers the error here.
    x = np.array([[0.0, 0.0, 1.0, 1.0], [0.0, 1.0, 0.0, 1.0]])
    y = np.array([0.0, 1.0, 1.0, 0.0])
    assert _leaves(forest.grow_tree(x, y, np.ones(4)), x) == y.tolist()
    # Every split takes off the largest target: 59 levels.
    x = np.array([np.arange(60.0), np.zeros(60)])
    assert _leaves(forest.grow_tree(x, 3.0 ** np.arange(60), np.ones(60)), x) == pytest.approx((3.0 ** np.arange(60)).tolist())


def test_weights_stand_for_repeated_rows():
    rng = np.random.default_rng(2)
    x, y, n = rng.integers(0, 9, (2, 80)).astype(float), rng.integers(0, 5, 80).astype(float), rng.integers(0, 4, 80)
    counted, repeated = forest.grow_tree(x, y, n), forest.grow_tree(np.repeat(x, n, axis=1), np.repeat(y, n), np.ones(n.sum()))
    for name, values in counted.items():
        assert values == pytest.approx(repeated[name]), name
    kept = n > 0
    means = [np.average(y[(x.T == p).all(axis=1)], weights=n[(x.T == p).all(axis=1)]) for p in x[:, kept].T]
    assert _leaves(counted, x[:, kept]) == pytest.approx(means)


def test_forest_is_the_same_however_rows_are_dealt(spark):
    rows = spark.range(5000).selectExpr("id", "double(id % 7) AS a", "double(id % 5) AS b", "double(id % 7 + id % 3) AS y")
    scores = []
    for dealt in (rows.repartition(3), rows.repartition(11, "id")):
        scored = forest.fit_forest(dealt, ["a", "b"], "y", trees=60).predict(dealt)
        scores.append({r[0]: r[1] for r in rows_of(scored.select("id", "Pred"))})
    assert len(scores[0]) == 5000 and scores[0] == pytest.approx(scores[1])
    # Each leaf's mean varies with its bootstrap around the mean of its 143 rows.
    assert all(abs(p - (i % 7 + 1)) < 0.1 for i, p in scores[0].items())
