"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Each row stores its angles to a few reference directions.  By the triangle inequality on angles, the angle between an anchor
and a row lies between the difference and the sum of their angles to any reference.  Rows are held in tiles of similar angles,
so a tile's angles and norms bound its scores with an anchor, and only tiles whose bounds overlap the scores
asked for are multiplied out, in integers.

All anchors meet all rows, in blocks; no pair is written out unless it is among an anchor's best of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.vectors import grid_vectors
from comptoir.operators.keys import with_positions
from comptoir.session import new_run_dir

POSITIVES, NEGATIVES = 5, 3
#: Lowest and highest score of a negative, in percent of the positive's.
SHARES = (50, 95)
REFERENCES = 16
BLOCK_ROWS = 8192
TILE_ROWS = 128
#: Room for rounding in angles (radians): far above the error of arccos, far below a useful angle.
SLACK = 1e-6
#: No row found yet: below every score.
NONE = np.iinfo(np.int64).min


def _angles(x: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles of the rows of ``x`` to unit vectors; a zero row's are right angles."""
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.arccos(np.clip((x @ references.T) / np.maximum(norms, 1e-300), -1, 1))


def _place(references: np.ndarray):
    """Adds the nearest reference, the angle to it, and all angles."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            angles = _angles(x, references)
            near = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.astype(np.int32)), pa.array(angles[np.arange(len(x)), near]), pa.array(angles.tolist(), pa.list_(pa.float64()))],
                [*batch.schema.names, "near", "angle", "angles"])

    return place


class Rows:
    """Vectors of a block with their stored angles, as arrays."""

    def __init__(self, table: pa.Table):
        def matrix(name: str, kind: type) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy().astype(kind).reshape(table.num_rows, -1)

        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.x, self.angles = matrix("x", np.int64), matrix("angles", np.float64)
        self.norms = np.linalg.norm(self.x.astype(np.float64), axis=1)

    def scores(self, mine: np.ndarray, other: Rows, theirs: np.ndarray) -> np.ndarray:
        """Inner products.  Doubles hold them exactly, and multiply faster, below 2^53."""
        exact = self.norms.max() * other.norms.max() < 2.0 ** 52
        kind = np.float64 if exact else np.int64
        return (self.x[mine].astype(kind) @ other.x[theirs].astype(kind).T).astype(np.int64)


def score_bounds(anchors: Rows, rows: Rows, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that any row of ``tile`` can have with each anchor."""
    low, high = rows.angles[tile].min(axis=0), rows.angles[tile].max(axis=0)
    least = np.maximum(np.maximum(low - anchors.angles, anchors.angles - high).max(axis=1) - SLACK, 0)
    sums = anchors.angles + high
    # Angles beyond a half turn come back on the other side.
    most = np.where(sums > np.pi, np.where(anchors.angles + low >= np.pi, 2 * np.pi - anchors.angles - low, np.pi), sums).min(axis=1)
    most = np.minimum(most + SLACK, np.pi)
    short, long = rows.norms[tile].min(), rows.norms[tile].max()
    cosines = np.cos([most, least])
    lowest = cosines[0] * np.where(cosines[0] < 0, long, short)
    highest = cosines[1] * np.where(cosines[1] < 0, short, long)
    room = 1 + 1e-9 * long * anchors.norms
    return anchors.norms * lowest - room, anchors.norms * highest + room


def _best(anchors: Rows, rows: Rows, lowest: np.ndarray, highest: np.ndarray, same_label: bool, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor the ids and scores of the ``count`` best rows that score from ``lowest`` to ``highest``.

    Only rows of the anchor's label are taken, or only rows of others.  Ties go to the smaller id; missing rows score ``NONE``.
    """
    ids, scores = np.zeros((len(anchors.ids), count), np.int64), np.full((len(anchors.ids), count), NONE)
    for start in range(0, len(rows.ids), TILE_ROWS):
        tile = np.arange(start, min(start + TILE_ROWS, len(rows.ids)))
        tile = tile[np.argsort(rows.ids[tile], kind="stable")]
        bottom, top = score_bounds(anchors, rows, tile)
        asked = np.flatnonzero((top >= np.maximum(lowest, scores[:, -1])) & (bottom <= highest))
        fits = (anchors.labels[asked, None] == rows.labels[tile]) == same_label
        fits &= anchors.ids[asked, None] != rows.ids[tile]
        asked, fits = asked[fits.any(axis=1)], fits[fits.any(axis=1)]
        if not len(asked):
            continue
        own = anchors.scores(asked, rows, tile)
        own[~fits | (own < lowest[asked, None]) | (own > highest[asked, None])] = NONE
        all_ids, all_scores = [ids[asked]], [scores[asked]]
        for _ in range(min(count, len(tile))):
            first = own.argmax(axis=1)[:, None]  # of equal scores the one with the smallest id
            all_ids.append(rows.ids[tile][first])
            all_scores.append(np.take_along_axis(own, first, 1))
            np.put_along_axis(own, first, NONE, 1)
        all_ids, all_scores = np.hstack(all_ids), np.hstack(all_scores)
        order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :count]
        ids[asked], scores[asked] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
    return ids, scores


FOUND = "node bigint, positive_score bigint, found_id bigint, score bigint"


def _found(nodes: np.ndarray, positive: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    row, place = np.nonzero(scores != NONE)
    return pa.table({"node": nodes[row], "positive_score": positive[row], "found_id": ids[row, place], "score": scores[row, place]})


def _positives(count: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "positive_score", "found_id", "score")})
        own = Rows(anchors)
        every = np.zeros(anchors.num_rows, np.int64)
        ids, scores = _best(own, Rows(rows), every + NONE + 1, every + np.iinfo(np.int64).max, True, count)
        return _found(anchors["node"].to_numpy(), every, ids, scores)

    return search


def _negatives(count: int, shares: tuple[int, int]):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "positive_score", "found_id", "score")})
        own, others = Rows(anchors), Rows(rows)
        nodes, positive = anchors["node"].to_numpy(), anchors["positive_score"].to_numpy()
        lowest, highest = -(-shares[0] * positive // 100), shares[1] * positive // 100
        return _found(nodes, positive, *_best(own, others, lowest, highest, False, count))

    return search


def _first(found: DataFrame, count: int) -> DataFrame:
    """The best rows over all blocks, with their rank."""
    order = Window.partitionBy("node", "positive_score").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a share of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; ``anchors`` is a condition on them.  A score is the inner product of two
    vectors on the integer grid of ``grid_vectors``.  An anchor's positives are the ``positives`` best other rows of its label; a
    negative scores at least ``shares[0]`` and at most ``shares[1]`` percent of the positive.  Ties go to the smaller id.

    Rows without an id or a label take no part, nor do those that ``grid_vectors`` leaves out.  Repeated rows count once, and a row is neither
    positive nor negative for an anchor with its own id.  Work grows with anchors times rows; a task holds ``block_rows`` of each.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors.where("vec_id is not null and label is not null")).withColumn("label", F.col("label").cast("bigint")).distinct()
    sample = rows.orderBy(F.xxhash64("vec_id", "x")).limit(REFERENCES).select("x").collect()
    references = np.array([r[0] for r in sample], np.float64)
    if len(references):
        references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)
    schema = "vec_id bigint, label bigint, x array<bigint>, near int, angle double, angles array<double>"
    folder = new_run_dir(spark, "hard-negatives")
    with_positions(rows.select("vec_id", "label", "x").mapInArrow(_place(references), schema), ["label", "near", "angle"], "node").write.parquet(f"{folder}/rows")
    # Read twice, as the two sides of a co-group may not share columns.
    placed, chosen = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/rows").where(anchors)
    blocks, groups = (1 + df.count() // block_rows for df in (placed, chosen))
    held = ["node", "vec_id", "label", "x", "angles"]
    keys = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("node"), F.lit(groups)).cast("int").alias("part")
    others = placed.select(*held, (F.col("node") / block_rows).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def meet(asking: DataFrame, search) -> DataFrame:
        return asking.groupBy("block", "part").cogroup(others.groupBy("block", "part")).applyInArrow(search, FOUND)

    _first(meet(chosen.select(*held, *keys), _positives(positives)), positives).select(
        "node", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    pairs = spark.read.parquet(f"{folder}/positives")
    asking = chosen.join(pairs.select("node", "positive_score").distinct(), "node").select(*held, "positive_score", *keys)
    found = _first(meet(asking, _negatives(negatives, shares)), negatives)
    return pairs.join(found, ["node", "positive_score"]).join(chosen.select("node", F.col("vec_id").alias("anchor_id")), "node").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
