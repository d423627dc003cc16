"""Whitened embeddings: principal components scaled to unit variance.

Equal vectors are grouped first.  Means and covariances weigh each distinct vector with its number of
rows, or with one; each is projected once, and the result is joined back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import table
from comptoir.llm.vectors import grid_vectors
from comptoir.session import new_run_dir

COMPONENTS = 4
#: Components with less than this share of the variance are rounding noise and can't be scaled.
LEAST_SHARE = 1e-12


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _covariance(distinct: DataFrame, total: int, mean: np.ndarray) -> np.ndarray:
    """The weighted covariance, centred before multiplying.  Tasks' products are added up by Spark."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch) - mean
            product += centred.T @ (centred * batch.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(product.size, dtype=np.int32)), pa.array(product.ravel())], ["at", "value"])

    added = distinct.select("x", "weight").mapInArrow(multiply, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    covariance = np.zeros(len(mean) ** 2)
    for at, value in added:
        covariance[at] = value / total
    return covariance.reshape(len(mean), -1)


def whiten(vectors: DataFrame, components: int = COMPONENTS, weights: str = "one") -> DataFrame:
    """One row per row of ``vectors`` and component: its place on the component, in standard deviations.

    ``vectors`` has ``vec_id`` and ``embedding``; ``grid_vectors`` says how embeddings are rounded and which rows
    are left out.  ``weights`` is ``one`` to fit on each distinct vector once, or ``counts`` to fit on all rows.  Components
    are numbered from 1 by falling variance.  There are fewer than ``components`` if the vectors vary in fewer directions, and
    no rows at all if they are all equal.  Repeated rows and null ids are returned as they come.

    ``n`` is the total weight, ``deviation`` the exact squared distance from the mean times n squared, ``explained`` the component's
    share of the variance, and ``identity_error`` how far the whitened vectors' covariance is from the identity at most.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors).select("vec_id", "x")
    folder = new_run_dir(spark, "whitening")
    weight = F.count("*") if weights == "counts" else F.lit(1).cast("bigint")
    rows.groupBy("x").agg(weight.alias("weight")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    size = distinct.select(F.size("x")).first()
    sums = [F.sum(F.col("x")[i] * F.col("weight")) for i in range(size[0] if size else 0)]
    total, *sums = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0)), *sums).first()
    mean = np.array(sums, np.float64) / max(total, 1)
    variances, directions = np.linalg.eigh(_covariance(distinct, total, mean)) if sums else (np.zeros(0), np.zeros((0, 0)))
    trace = variances.sum()
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * trace]
    scaled = directions[:, kept] / np.sqrt(variances[kept])
    squares = sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            own, cross = (x * x).sum(axis=1).tolist(), (x @ np.array(sums, np.int64)).tolist()
            # Python's integers, as the product with n squared may pass 64 bits.
            deviation = [total * total * a - 2 * total * b + squares for a, b in zip(own, cross)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("weight"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(((x - mean) @ scaled).tolist(), pa.list_(pa.float64()))],
                ["x", "weight", "deviation", "places"])

    distinct.mapInArrow(project, "x array<bigint>, weight bigint, deviation decimal(38,0), places array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    place = [F.col("places")[i] for i in range(len(kept))]
    pairs = [(i, j) for i in range(len(kept)) for j in range(i + 1)]
    moments = whitened.agg(F.count("*"), *(F.sum(p * F.col("weight")) for p in place), *(F.sum(place[i] * place[j] * F.col("weight")) for i, j in pairs)).first()[1:]
    centre, products = moments[:len(kept)], moments[len(kept):]
    error = max((abs(p / total - centre[i] * centre[j] / total ** 2 - (i == j)) for (i, j), p in zip(pairs, products)), default=0.0)

    explained = F.array(*(F.lit(float(variances[i] / trace)) for i in kept)).cast("array<double>")
    return rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(total).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table on its first components, fitted on each distinct vector once."""
    return whiten(table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("bigint"))
