"""Embeddings on an integer grid, on which sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 256


def grid_vectors(vectors: DataFrame, grid: int = GRID) -> DataFrame:
    """``vec_id``, ``label`` if there is one, and ``x``: the embedding's components times ``grid``, rounded down.

    Rows whose embedding is null, empty or holds null or non-finite components are left out, and so are
    those of another length than most (the shorter of two equally common lengths counts).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("embedding") == (lengths["size"] if lengths else 0))
    kept = ["vec_id", *(["label"] if "label" in vectors.columns else [])]
    return rows.select(*kept, F.transform("embedding", lambda c: F.floor(c.cast("double") * grid)).alias("x"))
