"""Customer segmentation: quartile rules, K-Means, silhouette and PCA.

No step gathers an unbounded set of values in one place, and each
works alike at every size:

* quantiles are located in counts per distinct value, cut into value ranges;
* group medians pre-aggregate (group, value) counts, so a group's window holds its
  distinct values, not its rows;
* the silhouette compares pairs of customer blocks of bounded size in tasks; no pair of
  customers becomes a row, and no customer passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from comptoir.operators.cleaning import ACTIVITY_SQL, ACTIVITY_WITH_AMOUNT_SQL, CLEAN_TRANSACTIONS_SQL
from comptoir.operators.features import FEATURE_COLUMNS, SEGMENT_LABELS_SQL
from comptoir.schemas import LABEL_HIGH_TICKET, LABEL_INACTIVE, LABEL_PREMIUM, LABEL_REGULAR, RISK_HIGH
from comptoir.session import checkpoint_root

# Customers of a silhouette block, and how many times larger blocks may get once there are SILHOUETTE_BLOCKS of them.
# They bound memory and shuffled copies, not the result.
SILHOUETTE_BLOCK = 10_000
SILHOUETTE_BLOCKS = 24
SILHOUETTE_GROWTH = 20
# Rows and columns of the distances computed at a time.
DISTANCE_TILE = (256, 512)
SILHOUETTE_SAMPLE = 2_000

# Customers of one K-Means task, and those near a border between clusters that all fits look at again between passes.
KMEANS_PART = 20_000
KMEANS_BORDER = 400_000

# (output column, feature, probability) of the segment rules' thresholds.
THRESHOLDS = [
    ("P75_Tx_Sum", "Tx_Sum", 0.75),
    ("P75_Tx_Mean", "Tx_Mean", 0.75),
    ("P75_Freq_Moy", "Freq_Moy", 0.75),
    ("P75_Recency_Jours", "Recency_Jours", 0.75),
    ("P25_Tx_Count", "Tx_Count", 0.25),
]
THRESHOLD_SCHEMA = StructType([StructField(name, DoubleType()) for name, _, _ in THRESHOLDS])


# Quantiles -------------------------------------------------------------------------------
def exact_quantiles(df: DataFrame, specs: list[tuple[str, str, float]]) -> dict[str, float]:
    """Exact interpolated quantiles ``{name: value}`` for ``(name, column, p)`` specs; 0 on no values.

    The rows become counts per (column, value), cut into value ranges.  The ranges' totals tell
    which range holds a wanted position, and only there are the counts accumulated.
    """
    checkpoint_root(df.sparkSession)
    columns = sorted({c for _, c, _ in specs})
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (df.select(F.explode(pairs).alias("pair")).select("pair.*").where(F.col("value").isNotNull())
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranges = counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals: dict[str, list[tuple[int, int]]] = {c: [] for c in columns}
    for r in ranges.groupBy("name", "part").agg(F.sum("n").alias("n")).orderBy("name", "part").collect():
        totals[r["name"]].append((r["part"], r["n"]))

    places = {}
    for name, column, p in specs:
        position = p * (sum(n for _, n in totals[column]) - 1)
        places[name] = [_locate(totals[column], i) for i in (math.floor(position), math.ceil(position))] \
            if totals[column] else []
    wanted = sorted({(column, *place) for name, column, _ in specs for place in places[name]})
    if not wanted:
        return {name: 0.0 for name, _, _ in specs}
    targets = F.broadcast(df.sparkSession.createDataFrame(wanted, "name string, part int, at long"))
    upto = F.sum("n").over(Window.partitionBy("name", "part").orderBy("value"))
    found = (ranges.join(targets.select("name", "part").distinct(), ["name", "part"], "left_semi")
             .withColumn("upto", upto).join(targets, ["name", "part"])
             .where((F.col("at") < F.col("upto")) & (F.col("at") >= F.col("upto") - F.col("n"))))
    value_at = {(r["name"], r["part"], r["at"]): r["value"] for r in found.collect()}
    out = {}
    for name, column, p in specs:
        if not places[name]:
            out[name] = 0.0
            continue
        low, high = (value_at[(column, *place)] for place in places[name])
        position = p * (sum(n for _, n in totals[column]) - 1)
        out[name] = float(low + (high - low) * (position - math.floor(position)))
    return out


def _locate(totals: list[tuple[int, int]], position: int) -> tuple[int, int]:
    """(range, position inside it) of a 0-based position over consecutive ranges."""
    for part, n in totals:
        if position < n:
            return part, position
        position -= n
    raise IndexError("position beyond the last value")


def segment_thresholds(features: DataFrame) -> DataFrame:
    values = exact_quantiles(features, THRESHOLDS)
    return features.sparkSession.createDataFrame([tuple(values[n] for n, _, _ in THRESHOLDS)], THRESHOLD_SCHEMA)


def approx_segment_thresholds(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The same thresholds from ``percentile_approx`` (rank error at most n / accuracy)."""
    aggs = [F.coalesce(F.percentile_approx(F.col(c), p, accuracy).cast("double"), F.lit(0.0)).alias(name)
            for name, c, p in THRESHOLDS]
    return features.agg(*aggs)


def grouped_median(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Interpolated median of ``value`` per group.

    Rows are first reduced to (group, value, count); the cumulative counts then
    locate the two middle values of each group.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(value)
    cum = counts.select(*groups, value, F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                        F.sum("_n").over(Window.partitionBy(*groups)).alias("_tot"))
    pos = (F.col("_tot") - 1) / 2.0
    lo = F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value)))
    hi = F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value)))
    return (cum.groupBy(*groups).agg(lo.alias("_lo"), hi.alias("_hi"), F.first(pos).alias("_pos"))
            .select(*groups, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos")))
                    .cast("double").alias(name)))


# Rule labels ---------------------------------------------------------------------------------
def segment_labels(features: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """First matching rule: Premium, then Inactive, then high ticket, else regular."""
    t = {k: F.lit(v) for k, v in thresholds.items()}
    label = (F.when((F.col("Tx_Sum") >= t["P75_Tx_Sum"]) & (F.col("Freq_Moy") >= t["P75_Freq_Moy"]),
                    F.lit(LABEL_PREMIUM))
             .when((F.col("Tx_Count") <= t["P25_Tx_Count"]) & (F.col("Recency_Jours") >= t["P75_Recency_Jours"]),
                   F.lit(LABEL_INACTIVE))
             .when(F.col("Tx_Mean") >= t["P75_Tx_Mean"], F.lit(LABEL_HIGH_TICKET))
             .otherwise(F.lit(LABEL_REGULAR)))
    return features.select("ID_Client", label.alias("Segment_Label"))


def label_counts(labels: DataFrame) -> DataFrame:
    return (labels.groupBy("Segment_Label").agg(F.count(F.lit(1)).alias("Nb_Clients"))
            .orderBy(F.col("Nb_Clients").desc(), F.col("Segment_Label").asc()))


# K-Means --------------------------------------------------------------------------------------
def feature_vectors(z: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``ID_Client`` and a ``features`` vector column, cached for iterative fits."""
    columns = columns or [c for c in FEATURE_COLUMNS if c in z.columns]
    vec = VectorAssembler(inputCols=columns, outputCol="features").transform(z).select("ID_Client", "features")
    return vec.cache()


def _held_blocks(vectors: DataFrame) -> RDD:
    """The feature vectors as byte arrays of up to some thousand customers, dealt and ordered by ID_Client alone."""
    parts = 1 + vectors.count() // KMEANS_PART

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).flatten().to_numpy().tobytes()], pa.binary())], ["x"])

    rows = vectors.repartition(parts, "ID_Client").sortWithinPartitions("ID_Client").select(vector_to_array("features").alias("x"))
    return rows.mapInArrow(pack, "x binary").rdd.map(lambda r: bytes(r[0]))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all centres (rows) to all points, less each point's own squared length."""
    return (centres ** 2).sum(axis=1)[:, None] - 2.0 * centres @ x.T


def _drawn_points(fits: list[np.ndarray], columns: int, seed: int):
    """For each fit, one of the task's customers, drawn by its squared distance to the fit's centres so far, with its
    draw: the least draw of all tasks is one over all customers.  Without centres all are equally likely."""

    def run(blocks):
        rng = np.random.default_rng([seed, len(fits[0]), TaskContext.get().partitionId()])
        draws, points = np.full(len(fits), np.inf), np.zeros((len(fits), columns))
        for held in blocks:
            x = np.frombuffer(held).reshape(-1, columns)
            lengths = (x ** 2).sum(axis=1)
            for i, centres in enumerate(fits):
                d2 = np.maximum(_nearest(x, centres).min(axis=0) + lengths, 0.0) if len(centres) else np.ones(len(x))
                draw = np.divide(rng.exponential(size=len(x)), d2, out=np.full(len(x), np.inf), where=d2 > 0)
                if draw.min() < draws[i]:
                    draws[i], points[i] = draw.min(), x[draw.argmin()]
        yield np.column_stack([draws, points])

    return run


def _first_centres(blocks: RDD, columns: int, ks: list[int], starts: int, seed: int) -> dict[tuple[int, int], np.ndarray]:
    """k customers for each (k, start), each drawn by its squared distance to those before it (k-means++)."""
    fits = {(k, i): np.zeros((0, columns)) for k in ks for i in range(starts)}
    for size in range(max(ks)):
        growing = [f for f in fits if f[0] > size]
        drawn = np.array(blocks.mapPartitions(_drawn_points([fits[f] for f in growing], columns, seed)).collect())
        for i, f in enumerate(growing):
            best = drawn[drawn[:, i, 0].argmin(), i]
            fits[f] = np.vstack([fits[f], best[1:] if np.isfinite(best[0]) else fits[f][-1]])
    return fits


def _settled_sums(fits: dict[tuple[int, int], np.ndarray], parts: int):
    """For each fit, what a task adds to the next centres: the sums of its customers that keep their cluster while no
    centre moves by more than ``reach``, and the customers nearest to a border between clusters, as they are."""
    centres = np.vstack(list(fits.values()))
    columns = centres.shape[1]
    firsts = np.cumsum([0, *(len(c) for c in fits.values())])
    open_rows = max(KMEANS_BORDER // len(fits) // parts, 16)

    def run(blocks):
        held = list(blocks)
        if not held:
            return
        x = np.concatenate([np.frombuffer(block).reshape(-1, columns) for block in held])
        d2, lengths, rows = _nearest(x, centres), (x ** 2).sum(axis=1), np.arange(len(x))
        for fit, first, end in zip(fits, firsts, firsts[1:]):
            own = d2[first:end].argmin(axis=0)
            distances = np.sqrt(np.maximum(d2[first:end] + lengths, 0.0))
            near = distances[own, rows]
            distances[own, rows] = np.inf
            margins = distances.min(axis=0) - near
            border, reach = rows, np.inf
            if len(x) > open_rows:
                order = np.argpartition(margins, open_rows)
                border, reach = order[:open_rows], margins[order[open_rows]] / 2
            settled = np.ones(len(x), dtype=bool)
            settled[border] = False
            member = (own == np.arange(end - first)[:, None]) & settled
            sums = np.column_stack([member @ x, member.sum(axis=1), member @ lengths])
            yield fit, (float(reach), sums, x[np.sort(border)])

    return run


def _moved_centres(fits: dict[tuple[int, int], np.ndarray], max_iter: int):
    """Lloyd iterations of one fit from its settled sums and border customers, for as long as the settled ones keep their
    clusters: the centres, the sum of squared distances, the iterations and whether the centres have stopped."""

    def run(made: tuple) -> tuple:
        fit, parts = made
        parts = list(parts)
        settled, x = sum(p[1] for p in parts), np.concatenate([p[2] for p in parts])
        start = centres = fits[fit]
        # Moves within rounding never count, or customers on a border would keep the fit from ending.
        reach = max(min(p[0] for p in parts), 1e-12 * (1.0 + np.abs(start).max()))
        lengths, before, steps, stopped = (x ** 2).sum(axis=1), None, 0, False
        while steps < max_iter and np.sqrt(((centres - start) ** 2).sum(axis=1)).max() <= reach:
            own = _nearest(x, centres).argmin(axis=0)
            if before is not None and np.array_equal(own, before):
                stopped = True
                break
            member = own == np.arange(len(centres))[:, None]
            sums = settled + np.column_stack([member @ x, member.sum(axis=1), member @ lengths])
            n = sums[:, -2:-1]
            centres = np.where(n > 0, sums[:, :-2] / np.maximum(n, 1), centres)
            cost = float((sums[:, -1] - 2 * (centres * sums[:, :-2]).sum(axis=1) + n[:, 0] * (centres ** 2).sum(axis=1)).sum())
            before, steps = own, steps + 1
        return fit, (centres, cost, steps, stopped)

    return run


def fit_kmeans_grid(vectors: DataFrame, ks: list[int], starts: int = 20, seed: int = 42,
                    max_iter: int = 10_000) -> dict[int, tuple]:
    """For every k, the best of ``starts`` seeded fits (smallest within-cluster sum
    of squares) as ``{k: (centres, cost)}``.

    Lloyd iterations run until no customer changes its cluster, so at the end
    every point's own centre is the mean of its cluster and a nearest centre.
    Most customers are far from the borders between clusters and can't change theirs while the centres move little.  So one pass
    over all customers, shared by all fits, serves many iterations: they only look again at the customers near a
    border, about ``KMEANS_BORDER`` of all fits, until a centre has moved too far for the others.
    """
    columns = len(vectors.first()["features"])
    blocks = _held_blocks(vectors).persist()
    try:
        fits = _first_centres(blocks, columns, ks, starts, seed)
        costs, moving, steps = {}, dict(fits), dict.fromkeys(fits, 0)
        while moving:
            sums = blocks.mapPartitions(_settled_sums(moving, blocks.getNumPartitions()))
            made = sums.groupByKey(len(moving)).map(_moved_centres(moving, max_iter)).collect()
            for fit, (centres, cost, taken, stopped) in made:
                fits[fit], costs[fit], steps[fit] = centres, cost, steps[fit] + taken
                if stopped or steps[fit] >= max_iter:
                    del moving[fit]
                else:
                    moving[fit] = centres
    finally:
        blocks.unpersist()
    best = {k: min((costs[k, i], i) for i in range(starts)) for k in ks}
    return {k: (fits[k, i], cost) for k, (cost, i) in best.items()}


def fit_kmeans(vectors: DataFrame, k: int, starts: int = 20, seed: int = 42, max_iter: int = 10_000):
    """Best of ``starts`` seeded K-Means fits for one ``k``: (centres, cost)."""
    return fit_kmeans_grid(vectors, [k], starts, seed, max_iter)[k]


def assign_clusters(centres: np.ndarray, vectors: DataFrame) -> DataFrame:
    """``ID_Client, Cluster`` with clusters renumbered by their smallest ID_Client."""

    def assign(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, centres.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_nearest(x, centres).argmin(axis=0), pa.int32())],
                                             ["ID_Client", "raw_cluster"])

    raw = vectors.select("ID_Client", vector_to_array("features").alias("x")).mapInArrow(assign, "ID_Client bigint, raw_cluster int")
    firsts = raw.groupBy("raw_cluster").agg(F.min("ID_Client").alias("first"))
    # One row per cluster: a bounded window.
    order = firsts.select("raw_cluster", (F.row_number().over(Window.orderBy("first")) - 1).alias("Cluster"))
    return raw.join(F.broadcast(order), "raw_cluster").select("ID_Client", F.col("Cluster").cast("int"))


def kmeans_clusters(z: DataFrame, k: int = 4, starts: int = 20, seed: int = 42) -> DataFrame:
    vectors = feature_vectors(z)
    try:
        model, _ = fit_kmeans(vectors, k, starts, seed)
    finally:
        vectors.unpersist()
    return assign_clusters(model, vectors)


# Silhouette ------------------------------------------------------------------------------------
def _pack(columns: list[str], labels: list[str]):
    """One block of customers as a single row of byte arrays, in order of ID_Client."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ID_Client")

        def held(names: list[str], kind: str) -> pa.Array:
            return pa.array([np.column_stack([rows[n].to_numpy() for n in names]).astype(kind).tobytes()], pa.binary())

        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "x": held(columns, "<f8"), "labels": held(labels, "<i4")})

    return pack


def _members(labels: np.ndarray, widths: list[int]) -> np.ndarray:
    """A column per cluster of all clusterings, 1 for its customers."""
    member = np.zeros((len(labels), sum(widths)))
    for column, start in zip(labels.T, np.cumsum([0, *widths])):
        member[np.arange(len(labels)), start + column] = 1.0
    return member


def _both_distance_sums(x: np.ndarray, y: np.ndarray, x_member: np.ndarray, y_member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the summed Euclidean distances to the rows of ``y`` in each cluster, and the other way round.

    Each distance is computed once, in tiles that stay in the processor's cache."""
    left = np.column_stack([x, (x ** 2).sum(axis=1), np.ones(len(x))])
    right = np.column_stack([-2.0 * y, np.ones(len(y)), (y ** 2).sum(axis=1)]).T.copy()
    to_y, to_x = np.zeros((len(x), y_member.shape[1])), np.zeros((len(y), x_member.shape[1]))
    rows, columns = DISTANCE_TILE
    for i in range(0, len(x), rows):
        for j in range(0, len(y), columns):
            distances = left[i:i + rows] @ right[:, j:j + columns]
            np.sqrt(np.maximum(distances, 0.0, out=distances), out=distances)
            to_y[i:i + rows] += distances @ y_member[j:j + columns]
            to_x[j:j + columns] += distances.T @ x_member[i:i + rows]
    return to_y, to_x


def _pair_sums(columns: int, widths: list[int]):
    """The distance sums of a pair of blocks, or of a block with itself, in slices of the blocks to be scored."""

    def run(pair: pa.Table) -> pa.Table:
        blocks = sorted(pair.to_pylist(), key=lambda r: not r["scored"])
        x = [np.frombuffer(r["x"], "<f8").reshape(-1, columns) for r in blocks]
        labels = [np.frombuffer(r["labels"], "<i4").reshape(len(held), -1) for r, held in zip(blocks, x)]
        members = [_members(own, widths) for own in labels]
        sums = _both_distance_sums(x[0], x[-1], members[0], members[-1])
        made = [{"block": r["block"], "slice": i, "labels": own[i:i + SILHOUETTE_BLOCK].tobytes(), "sums": near[i:i + SILHOUETTE_BLOCK].tobytes()}
                for r, own, near in zip(blocks, labels, sums) if r["scored"] for i in range(0, len(own), SILHOUETTE_BLOCK)]
        return pa.Table.from_pylist(made, pa.schema({"block": pa.int32(), "slice": pa.int32(), "labels": pa.binary(), "sums": pa.binary()}))

    return run


def _scores(own: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Silhouette of each customer from its distance sums per cluster."""
    rows = np.arange(len(own))
    a = sums[rows, own] / np.maximum(sizes[own] - 1, 1)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
    means[rows, own] = np.inf
    b = means.min(axis=1)
    top = np.maximum(a, b)
    return np.where((sizes[own] > 1) & (top > 0), (b - a) / np.where(top > 0, top, 1.0), 0.0)


def _total_scores(sizes: list[np.ndarray]):
    """Number and summed silhouettes, for each clustering, of a slice whose distance sums to all blocks are given."""
    starts = np.cumsum([0, *(len(s) for s in sizes)])

    def run(parts: pa.Table) -> pa.Table:
        near = sum(np.frombuffer(held.as_py(), "<f8") for held in parts["sums"]).reshape(-1, starts[-1])
        own = np.frombuffer(parts["labels"][0].as_py(), "<i4").reshape(len(near), -1)
        totals = [float(_scores(own[:, j], near[:, starts[j]:starts[j + 1]], size).sum()) for j, size in enumerate(sizes)]
        return pa.table({"n": [len(near)], **{f"total{j}": [total] for j, total in enumerate(totals)}})

    return run


def silhouettes(z: DataFrame, clusterings: dict[int, DataFrame], columns: list[str] | None = None,
                sample_size: int | None = None, block_rows: int = SILHOUETTE_BLOCK,
                seed: int = 42) -> dict[int, float | None]:
    """Mean Euclidean silhouette of each clustering ``{k: ID_Client, Cluster}``.

    Every customer is scored against all customers, in pairs of blocks of ``block_rows`` or so (more for large bases, so
    that fewer copies of the blocks are shuffled); each distance is computed once for both customers and all
    clusterings, and only each clustering's total reaches the driver.  With ``sample_size`` only that many
    customers, chosen by hashing ID_Client, are scored: an estimate.  A customer alone in its
    cluster scores 0.  A clustering with fewer than two clusters gets None.
    """
    columns = columns or [c for c in FEATURE_COLUMNS if c in z.columns]
    labels = {k: f"cluster_{k}" for k in clusterings}
    points = z.select("ID_Client", *columns)
    for k, clusters in clusterings.items():
        points = points.join(clusters.select("ID_Client", F.col("Cluster").alias(labels[k])), "ID_Client")
    points = points.cache()
    try:
        sizes = {}
        for k, label in labels.items():
            counts = {r[0]: r[1] for r in points.groupBy(label).count().collect()}
            sizes[k] = np.array([counts.get(j, 0) for j in range(max(counts, default=-1) + 1)], dtype=float)
        scored = [k for k in clusterings if (sizes[k] > 0).sum() >= 2]
        if not scored:
            return {k: None for k in clusterings}
        order = F.xxhash64("ID_Client", F.lit(seed))

        def packed(rows: DataFrame, blocks: int) -> DataFrame:
            return rows.groupBy(F.pmod(order, F.lit(blocks)).cast("int").alias("block")).applyInArrow(
                _pack(columns, [labels[k] for k in scored]), "block int, x binary, labels binary")

        def each(blocks: int) -> F.Column:
            return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

        n = int(sizes[scored[0]].sum())
        blocks = max(min(math.ceil(n / block_rows), SILHOUETTE_BLOCKS), math.ceil(n / (SILHOUETTE_GROWTH * block_rows)))
        held = ["block", "x", "labels"]
        if sample_size is None:
            copies = packed(points, blocks).withColumn("other", each(blocks))
            pairs = copies.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), *held, F.lit(True).alias("scored"))
            count = blocks * (blocks + 1) // 2
        else:
            own = math.ceil(min(n, sample_size) / block_rows)
            chosen = packed(points.orderBy(order, "ID_Client").limit(sample_size), own)
            pairs = chosen.select(F.col("block").alias("a"), each(blocks).alias("b"), *held, F.lit(True).alias("scored")).unionByName(
                packed(points, blocks).select(each(own).alias("a"), F.col("block").alias("b"), *held, F.lit(False).alias("scored")))
            count = own * blocks
        widths = [len(sizes[k]) for k in scored]
        sums = pairs.repartition(count, "a", "b").groupBy("a", "b").applyInArrow(
            _pair_sums(len(columns), widths), "block int, slice int, labels binary, sums binary")
        totals = [f"total{j}" for j in range(len(scored))]
        made = sums.groupBy("block", "slice").applyInArrow(
            _total_scores([sizes[k] for k in scored]), ", ".join(["n bigint", *(f"{c} double" for c in totals)])).agg(
            *[F.sum(c) for c in ("n", *totals)]).first()
        means = {k: made[1 + j] / made[0] for j, k in enumerate(scored)}
        return {k: means.get(k) for k in clusterings}
    finally:
        points.unpersist()


def silhouette(z: DataFrame, clusters: DataFrame, columns: list[str] | None = None,
               sample_size: int | None = None, block_rows: int = SILHOUETTE_BLOCK) -> float | None:
    """``silhouettes`` of one clustering."""
    return silhouettes(z, {0: clusters}, columns, sample_size, block_rows)[0]


def choose_k(z: DataFrame, k_min: int = 2, k_max: int = 6, starts: int = 20, seed: int = 42,
             default_k: int = 4):
    """Fits K-Means for k = k_min .. min(k_max, n - 1) and keeps the smallest k with
    the highest silhouette.  Returns (rows, chosen k, cluster assignments by k)."""
    vectors = feature_vectors(z)
    try:
        ks = list(range(k_min, min(k_max, vectors.count() - 1) + 1))
        models = fit_kmeans_grid(vectors, ks, starts, seed) if ks else {}
    finally:
        vectors.unpersist()
    assigned = {k: assign_clusters(models[k][0], vectors) for k in ks}
    scores = silhouettes(z, assigned) if ks else {}
    scored = {k: s for k, s in scores.items() if s is not None}
    chosen = min(scored, key=lambda k: (-scored[k], k)) if scored else None
    table = [(k, scores[k], k == chosen) for k in ks]
    return table, (chosen if chosen is not None else default_k), assigned


# PCA ----------------------------------------------------------------------------------------------
def principal_axes(z: DataFrame, columns: list[str] | None = None, k: int = 2) -> np.ndarray:
    """Unit eigenvectors of the covariance of the (already centred) features with
    the ``k`` largest eigenvalues, each signed so its largest-magnitude loading
    is positive; shape (features, k)."""
    columns = columns or [c for c in FEATURE_COLUMNS if c in z.columns]
    vec = VectorAssembler(inputCols=columns, outputCol="features").transform(z.select(*columns))
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vec)
    axes = np.array(model.pc.toArray(), dtype=float)
    for j in range(axes.shape[1]):
        top = int(np.argmax(np.abs(axes[:, j])))
        if axes[top, j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def pca_coordinates(z: DataFrame, clusters: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``ID_Client, Cluster, PC1, PC2``: projections as plain linear expressions."""
    columns = columns or [c for c in FEATURE_COLUMNS if c in z.columns]
    axes = principal_axes(z, columns)
    pcs = []
    for j, name in enumerate(["PC1", "PC2"]):
        expr = sum((F.col(c) * F.lit(float(axes[i, j])) for i, c in enumerate(columns)), F.lit(0.0))
        pcs.append(expr.alias(name))
    return z.join(clusters, "ID_Client", "left").select("ID_Client", "Cluster", *pcs)


# Profiles ------------------------------------------------------------------------------------------
def segment_overview(segments: DataFrame) -> DataFrame:
    """Per (Cluster, Segment_Label): size, mean amount, mean frequency, median recency."""
    stats = segments.groupBy("Cluster", "Segment_Label").agg(
        F.count(F.lit(1)).alias("Nb_Clients"), F.avg("Tx_Sum").alias("Tx_Sum_Moy"),
        F.avg("Freq_Moy").alias("Freq_Moy_Moy"))
    med = grouped_median(segments, ["Cluster", "Segment_Label"], "Recency_Jours", "Recency_Med")
    return stats.join(med, ["Cluster", "Segment_Label"]).select(
        "Cluster", "Segment_Label", "Nb_Clients", "Tx_Sum_Moy", "Freq_Moy_Moy", "Recency_Med")


def segment_kpis(features: DataFrame, labels: DataFrame, customers: DataFrame,
                 segment: str | None = None, ville: str | None = None) -> DataFrame:
    """Size, share and mean RFM per rule label over the customers passing the filters
    (labels always come from thresholds over all customers)."""
    rows = features.join(labels, "ID_Client")
    if segment is not None or ville is not None:
        keep = customers.select("ID_Client", F.col("Segment_Client").alias("_seg"), F.col("Ville").alias("_ville"))
        rows = rows.join(keep, "ID_Client", "left")
        if segment is not None:
            rows = rows.where(F.col("_seg") == F.lit(segment))
        if ville is not None:
            rows = rows.where(F.col("_ville") == F.lit(ville))
    per = rows.groupBy("Segment_Label").agg(
        F.count(F.lit(1)).alias("Nb_Clients"), F.avg("Tx_Count").alias("Tx_Count_Moy"),
        F.avg("Tx_Sum").alias("Tx_Sum_Moy"), F.avg("Recency_Jours").alias("Recency_Moy"),
        F.avg("Freq_Moy").alias("Freq_Moy_Moy"))
    total = F.sum("Nb_Clients").over(Window.partitionBy())
    return per.select("Segment_Label", "Nb_Clients", (F.col("Nb_Clients") / total).cast("double").alias("Part"),
                      "Tx_Count_Moy", "Tx_Sum_Moy", "Recency_Moy", "Freq_Moy_Moy")


def label_changes(before: DataFrame, after: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Customers whose two rule labels differ, with both labels under ``names``."""
    first, second = (df.select("ID_Client", F.col("Segment_Label").alias(n)) for df, n in zip((before, after), names))
    return first.join(second, "ID_Client").where(F.col(names[0]) != F.col(names[1]))


def missing_amount_impact(zero: DataFrame, drop: DataFrame, clean_tx: DataFrame) -> DataFrame:
    """Customers whose label depends on the rule for missing amounts, with their dated transactions without one."""
    missing = (clean_tx.where(F.col("Date_Transaction").isNotNull() & F.col("Montant").isNull())
               .groupBy("ID_Client").agg(F.count(F.lit(1)).alias("n")))
    return (label_changes(zero, drop, ("Label_Zero", "Label_Drop")).join(missing, "ID_Client", "left")
            .select("ID_Client", "Label_Zero", "Label_Drop", F.coalesce("n", F.lit(0)).cast("bigint").alias("Nb_Sans_Montant")))


def campaign_list(labels: DataFrame, customers: DataFrame, forecast: DataFrame) -> DataFrame:
    """Every customer's campaign with contact details: retain, reactivate, or remind before going inactive."""
    risk = forecast.select("ID_Client", F.col("Risque_Inactivite_Prochain_Mois").alias("Risque"))
    campaign = (F.when(F.col("Segment_Label") == LABEL_PREMIUM, F.lit("Fidelisation"))
                .when(F.col("Segment_Label") == LABEL_INACTIVE, F.lit("Reactivation"))
                .when(F.col("Risque") == RISK_HIGH, F.lit("Relance")))
    return (labels.join(customers.select("ID_Client", "Email", "Telephone"), "ID_Client", "left").join(risk, "ID_Client", "left")
            .select("ID_Client", "Email", "Telephone", "Segment_Label", "Risque", campaign.alias("Campagne")))


# Reference SQL (DuckDB) ------------------------------------------------------------------------
def _labels_upto_sql(batch: int) -> str:
    sql = SEGMENT_LABELS_SQL
    for table in ("bank_customer", "account_tx", "product_catalog"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE batch_id <= {batch})")
    return sql


SEGMENT_MIGRATION_202406_202601_SQL = f"""
SELECT ID_Client, a.Segment_Label AS Label_Avant, b.Segment_Label AS Label_Apres
FROM ({_labels_upto_sql(202406)}) a JOIN ({_labels_upto_sql(202601)}) b USING (ID_Client) WHERE a.Segment_Label <> b.Segment_Label
"""

MISSING_AMOUNT_IMPACT_SQL = f"""
SELECT ID_Client, z.Segment_Label AS Label_Zero, d.Segment_Label AS Label_Drop,
       (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL}) t WHERE t.ID_Client = z.ID_Client AND Date_Transaction IS NOT NULL AND Montant IS NULL) AS Nb_Sans_Montant
FROM ({SEGMENT_LABELS_SQL}) z JOIN ({SEGMENT_LABELS_SQL.replace(ACTIVITY_SQL, ACTIVITY_WITH_AMOUNT_SQL)}) d USING (ID_Client)
WHERE z.Segment_Label <> d.Segment_Label
"""
