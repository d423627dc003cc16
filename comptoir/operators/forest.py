"""Random forest of fully grown regression trees on two or more numeric features.

Rows with equal features and target are counted first, so that the fit's work follows the number of different
rows: features made from monthly counts repeat across customers.  Trees grow side by side in tasks, each from its
own bootstrap of all rows, and stay in a checkpointed table; neither rows nor trees reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import checkpoint_root

# Most groups of trees: each gets its own copy of the counted rows.
TREE_GROUPS = 48

TREE_SCHEMA = ("part int, tree int, feature array<int>, threshold array<double>, child array<int>, value array<double>, "
               "importance array<double>")


def _best_cuts(column: np.ndarray, node: np.ndarray, centred: np.ndarray, weight: np.ndarray, sizes: np.ndarray):
    """For each node that ``column`` can split: the node, the largest drop in squared error and its threshold."""
    order = np.lexsort((column, node))
    at, x, w = node[order], column[order], weight[order]
    s = w * centred[order]
    upto_w, upto_s = np.cumsum(w), np.cumsum(s)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    cut = np.flatnonzero((at[1:] == at[:-1]) & (x[1:] != x[:-1]))
    nodes = at[cut]
    left_w = upto_w[cut] - (upto_w - w)[first][nodes]
    left_s = upto_s[cut] - (upto_s - s)[first][nodes]
    gain = left_s ** 2 * sizes[nodes] / (left_w * (sizes[nodes] - left_w))
    ranked = np.lexsort((-gain, nodes))
    found, top = np.unique(nodes[ranked], return_index=True)
    low, high = x[cut[ranked[top]]], x[cut[ranked[top]] + 1]
    middle = (low + high) / 2
    return found, gain[ranked[top]], np.where(middle < high, middle, low)


def grow_tree(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """A tree over weighted rows (``x``: features by rows), split until each leaf has one target or one point.

    Nodes are numbered level by level; the right child follows the left one, and leaves have feature -1."""
    x, y, weight = x[:, weight > 0], y[weight > 0], weight[weight > 0].astype(float)
    node = np.zeros(len(y), dtype=np.int64)
    levels, made, drops = [], 1, np.zeros(len(x))
    while len(y):
        sizes = np.bincount(node, weight)
        value = np.bincount(node, weight * y) / sizes
        low, high = np.full(len(sizes), np.inf), np.full(len(sizes), -np.inf)
        np.minimum.at(low, node, y)
        np.maximum.at(high, node, y)
        gain, feature, threshold = np.full(len(sizes), -1.0), np.full(len(sizes), -1), np.zeros(len(sizes))
        for j, column in enumerate(x):
            found, gains, cuts = _best_cuts(column, node, y - value[node], weight, sizes)
            better = (gains > gain[found]) & (low[found] < high[found])
            found = found[better]
            gain[found], feature[found], threshold[found] = gains[better], j, cuts[better]
        split = feature >= 0
        child = np.where(split, made + 2 * (np.cumsum(split) - 1), -1)
        drops += np.bincount(feature[split], gain[split], minlength=len(x))
        levels.append((feature, threshold, child, value))
        inner = split[node]
        x, y, weight, node = x[:, inner], y[inner], weight[inner], node[inner]
        right = x[feature[node], np.arange(len(y))] > threshold[node]
        node = child[node] - made + right
        made += 2 * int(split.sum())
    feature, threshold, child, value = (np.concatenate(c) for c in zip(*levels))
    return {"feature": feature, "threshold": threshold, "child": child, "value": value,
            "importance": drops / drops.sum() if drops.sum() > 0 else drops}


def _grow(features: list[str], target: str, trees: int, parts: int, seed: int):
    """Grows one group's trees, each from as many draws with replacement as there are rows."""

    def run(key: tuple, counted: pa.Table) -> pa.Table:
        x, y, n = np.stack([counted[f].to_numpy() for f in features]), counted[target].to_numpy(), counted["n"].to_numpy()
        order = np.lexsort((y, *x))
        x, y, n = x[:, order], y[order], n[order]
        part = key[0].as_py()
        made = []
        for tree in range(part, trees, parts):
            drawn = np.random.default_rng([seed, tree]).multinomial(n.sum(), n / n.sum())
            made.append({"part": part, "tree": tree, **grow_tree(x, y, drawn)})
        kinds = {"part": pa.int32(), "tree": pa.int32(), "feature": pa.list_(pa.int32()), "child": pa.list_(pa.int32())}
        return pa.table({name: pa.array([m[name] for m in made], kinds.get(name, pa.list_(pa.float64()))) for name in
                         ("part", "tree", "feature", "threshold", "child", "value", "importance")})

    return run


def _score(features: list[str]):
    """Adds up the predictions of one group's trees for each point."""

    def run(trees: pa.Table, points: pa.Table) -> pa.Table:
        x = np.stack([points[f].to_numpy() for f in features])
        total, rows = np.zeros(x.shape[1]), np.arange(x.shape[1])
        for i in range(trees.num_rows):
            feature, threshold, child, value = (trees[c][i].values.to_numpy() for c in ("feature", "threshold", "child", "value"))
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := feature[node] >= 0).any():
                node = np.where(inner, child[node] + (x[feature[node], rows] > threshold[node]), node)
            total += value[node]
        return pa.table({**{f: points[f] for f in features}, "total": total})

    return run


class Forest:
    """Fitted trees, one row each."""

    def __init__(self, trees: DataFrame, count: int, parts: int, features: list[str]):
        self.trees, self.count, self.parts, self.features = trees, count, parts, features

    def predict(self, rows: DataFrame, name: str = "Pred") -> DataFrame:
        """``rows`` with the mean prediction of all trees; each different point is scored once."""
        points = rows.select(*self.features).distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1))))
        totals = (self.trees.groupBy("part").cogroup(points.repartition(self.parts, "part").groupBy("part"))
                  .applyInArrow(_score(self.features), ", ".join(f"{f} double" for f in [*self.features, "total"])))
        means = totals.groupBy(*self.features).agg((F.sum("total") / F.lit(self.count)).alias(name))
        return rows.join(means, self.features, "left")

    def importances(self) -> dict[str, float]:
        """Each feature's share of the drop in squared error, averaged over the trees."""
        sums = self.trees.agg(*[F.sum(F.col("importance")[j]) for j in range(len(self.features))]).first()
        whole = sum(sums)
        return {f: s / whole if whole else 0.0 for f, s in zip(self.features, sums)}


def fit_forest(train: DataFrame, features: list[str], target: str, trees: int = 300, seed: int = 42) -> Forest:
    """``trees`` fully grown trees with all features tried at every split; the same rows and seed give the same trees."""
    checkpoint_root(train.sparkSession)
    parts = min(trees, TREE_GROUPS)
    counted = train.groupBy(*features, target).agg(F.count(F.lit(1)).alias("n"))
    grown = (counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(parts, "part")
             .groupBy("part").applyInArrow(_grow(features, target, trees, parts, seed), TREE_SCHEMA))
    return Forest(grown.checkpoint(), trees, parts, features)
