"""Whitened embeddings against a plain computation in one array."""

from __future__ import annotations

import numpy as np
import pytest

from comptoir.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, weight int, places int"


@pytest.mark.parametrize("weights", ["one", "counts"])
def test_whitening_matches_a_plain_computation(spark, weights):
    # Made-up vectors: many copies of one, a null, null and non-finite components, another length, a null id.
    made = np.random.default_rng(2).normal(size=(60, 5)) * [4, 3, 2, 1, 0.5]
    vectors = [*made.tolist(), *[made[3].tolist()] * 40]
    odd = [None, [], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i if i else None, v, "x", 1, 2) for i, v in enumerate([*vectors, *odd])]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, weights).collect()

    x = np.floor(np.array(vectors, np.float32).astype(np.float64) * 256)
    fit = np.unique(x, axis=0) if weights == "one" else x
    n, mean = len(fit), fit.mean(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(vectors)
    for component in range(1, 5):
        part = {r["vec_id"] or 0: r for r in found if r["component"] == component}
        direction = directions[:, -component]
        places = (x - mean) @ direction / np.sqrt(variances[-component])
        sign = np.sign(places[5] * part[5]["whitened"])
        np.testing.assert_allclose([sign * part[i]["whitened"] for i in range(len(x))], places, rtol=1e-9, atol=1e-9)
        assert part[7]["explained"] == pytest.approx(variances[-component] / variances.sum())
    for row in found:
        own = x[row["vec_id"] or 0].astype(int)
        assert row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, fit.sum(axis=0)))
        assert (row["n"], row["identity_error"] < 1e-9) == (n, True)


def test_vectors_that_do_not_vary_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x", 1, 2), (2, [1.0, 2.0], "x", 1, 2)], SCHEMA)
    assert whiten(same).collect() == [] and whiten(same.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x", 1, 2) for i in range(4)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}
