"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors go to the cells whose centres are nearly as close as their nearest one, so that
two similar vectors on either side of a boundary still share a cell.  Within a cell,
bounded blocks of vectors are multiplied; no pair is ever written out as a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.graph import components, forest, map_rows, pair_blocks
from comptoir.llm.shared import hashed_sample, stored, table

MIN_COSINE = 0.93
MARGIN = 0.1
CELL_ROWS = 2000
MAX_CELLS = 1024
SAMPLE_ROWS = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very large and very small vectors finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centres of ``cells`` cells that maximise the cosine of each vector with its centre."""
    unit = _unit(vectors)
    centres = unit[np.random.default_rng(seed).choice(len(unit), min(cells, len(unit)), replace=False)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _cells_of(vector: Column, centres: np.ndarray, margin: float) -> Column:
    """The cells a vector joins, in ascending order; vectors of another length than the centres join cell 0."""

    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            joined = [[0]] * len(vectors)
            fits = [i for i, v in enumerate(vectors) if len(v) == centres.shape[1]]
            if fits:
                cosines = _unit(np.array([vectors.iloc[i] for i in fits], np.float64)) @ centres.T
                near = cosines >= cosines.max(axis=1, keepdims=True) - margin
                for i, row in zip(fits, near):
                    joined[i] = np.flatnonzero(row).tolist()
            yield pd.Series(joined)

    return cells(vector)


def _compare(min_cosine: float):
    """Links within one pair of blocks of a cell: each vector's number of linked rows and a linked vector."""

    def members(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n = len(vectors)
        node = vectors.field("node").to_numpy()
        copies = vectors.field("copies").to_numpy()
        unit = np.zeros((0, size))
        if n:
            unit = _unit(vectors.field("embedding").flatten().to_numpy().astype(np.float64).reshape(n, size))
        cells = vectors.field("cells")
        inside = np.zeros((n, MAX_CELLS), np.float32)
        inside[np.repeat(np.arange(n), np.diff(cells.offsets)), cells.flatten().to_numpy()] = 1
        return node, copies, unit, inside

    def compare(row: dict) -> pa.RecordBatch | None:
        size, cell = row["size"].as_py(), row["cell"].as_py()
        left, right = members(row["left"].values, size), members(row["right"].values, size)
        other = right if len(right[0]) else left
        shift = len(left[0]) if len(right[0]) else 0
        nodes = np.concatenate([left[0], right[0]])
        links = np.zeros(len(nodes), np.int64)
        a, b = [], []
        for start in range(0, len(left[0]), 512):
            rows = slice(start, start + 512)
            near = left[2][rows] @ other[2].T >= min_cosine
            # Two vectors that share several cells are compared in the first of them.
            near &= left[3][rows, :cell] @ other[3][:, :cell].T == 0
            if not shift:
                near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
            links[start:start + near.shape[0]] += near @ other[1]
            if shift:
                links[shift:] += left[1][rows] @ near
            i, j = np.nonzero(near)
            a.append(i + start)
            b.append(j + shift)
        label = forest(np.concatenate(a), np.concatenate(b), len(nodes))
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[linked]), pa.array(nodes[label[linked]]), pa.array(links[linked])], ["a", "b", "links"])

    return compare


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, margin: float = MARGIN,
                     cell_rows: int = CELL_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``vectors``: its direct links, its component and whether it is kept.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors with equal labels link at
    ``min_cosine`` or more; a null label, a null or zero vector, and one with null or
    non-finite components link with nothing.  Vectors of different lengths never link.
    ``component_id`` is the smallest ``vec_id`` of the vector's group; that row represents it.
    Repeated rows count as separate vectors that link with each other.

    Cells are fitted on at most ``sample_rows`` vectors; all vectors are assigned.  ``margin``
    trades work for recall: a pair is missed only if no cell is within ``margin`` of the nearest
    centre for both.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")).withColumn("node", F.monotonically_increasing_id()))
    count = distinct.count()
    sample = [r[0] for r in hashed_sample(distinct, sample_rows, "embedding", "node").select("embedding").collect()]
    size = max(map(len, sample), key=[len(v) for v in sample].count) if len(set(map(len, sample))) > 1 else len(sample[0]) if sample else 1
    fitted = np.array([v for v in sample if len(v) == size] or [[1.0] * size], np.float64)
    centres = spherical_kmeans(fitted, min(MAX_CELLS, 1 + count // cell_rows))

    members = distinct.withColumn("cells", _cells_of(F.col("embedding"), centres, margin)).select(
        "label", F.size("embedding").alias("size"), F.explode("cells").alias("cell"), "node", "copies", "embedding", "cells")
    blocks = pair_blocks(members, ["label", "size", "cell"], F.struct("node", "copies", "embedding", "cells"), F.xxhash64("node"))
    links = stored(map_rows(blocks.select("size", "cell", "left", "right"), _compare(min_cosine), "a bigint, b bigint, links bigint"))

    found = components(links.select("a", "b")).withColumnRenamed("node", "a")
    linked = links.groupBy("a").agg(F.sum("links").alias("links"))
    grouped = distinct.withColumnRenamed("node", "a").join(found, "a", "left").join(linked, "a", "left").select(
        "label", "embedding", "first", F.coalesce("component", "a").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = grouped.join(smallest, "component").select("label", "embedding", "n_links", "component_id")
    joined = rows.where("usable").join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return embedding_groups(table(spark, data_dir, "embeddings"))
