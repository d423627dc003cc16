"""Hard negatives against a search through all pairs, and the bounds that spare most products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comptoir.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, node int, rank int"


def plain_negatives(rows: list[tuple], anchor_step: int) -> set[tuple]:
    grid = {(i, label, tuple(int(c) for c in np.floor(np.array(v, np.float32).astype(float) * 256))) for i, v, label in rows}
    made = set()
    for anchor, label, x in grid:
        if anchor % anchor_step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y in grid if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            made |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return made


@pytest.mark.parametrize("block_rows", [8192, 150])
def test_negatives_match_a_search_through_all_pairs(spark, block_rows):
    # Made-up vectors around a few centres, with ties, a zero vector, a label with two rows, nulls and repeated rows.
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + pick.normal(size=8) * 0.4).round(1).tolist(), int(pick.integers(0, 4))) for i in range(600)]
    rows[20] = (20, [0.0] * 8, 1)
    rows += [(600, [1.0] * 8, 9), (601, [1.0] * 8, 9), *rows[:3]]
    odd = [(602, None, 1), (603, [1.0] * 8, None), (None, [1.0] * 8, 1), (604, [1.0] * 7 + [None], 1), (605, [float("nan")] * 8, 1), (606, [1.0], 1)]
    vectors = spark.createDataFrame([(*r, "x", 1, 2) for r in [*rows, *odd]], SCHEMA).repartition(3)
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_negatives(rows, 10)
    assert hard_negatives.mine_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_bounds_hold_for_every_row_of_a_tile():
    pick = np.random.default_rng(7)
    x = (pick.normal(size=(400, 6)) * pick.uniform(0, 500, (400, 1))).astype(np.int64)
    references = np.eye(6)[:3]
    angles = hard_negatives._angles(x.astype(float), references)
    rows = hard_negatives.Rows(pa.table({"vec_id": np.arange(400), "label": np.zeros(400, np.int64), "x": x.tolist(), "angles": angles.tolist()}))
    for start in range(0, 400, 8):
        tile = np.arange(start, start + 8)
        low, high = hard_negatives.score_bounds(rows, rows, tile)
        scores = x @ x[tile].T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
