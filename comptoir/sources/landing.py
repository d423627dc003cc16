"""Readers and writers for the landing zone (the lake's raw delivery tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.schemas import LANDING, LANDING_FILE


def landing_path(lake_dir: str, table: str) -> str:
    return os.path.join(lake_dir, f"{table}.parquet")


def read_landing(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """One landing table, read with its declared schema (no inference)."""
    schema = LANDING_FILE if table == "landing_file" else LANDING[table]
    return spark.read.schema(schema).parquet(landing_path(lake_dir, table))


def land_raw(df: DataFrame, lake_path: str) -> DataFrame:
    """Stores delivered rows unmodified in the lake, partitioned by ``batch_id``.

    Every column is kept as delivered, repeats included.  The write uses dynamic
    partition overwrite, so landing a batch again replaces only that batch's
    folder and landing everything twice gives the same lake.  Rows are gathered by batch
    first, large batches over several tasks, so that each task writes few files of bounded
    size.  Returns the landed rows read back from the lake.
    """
    columns = df.columns
    (df.hint("rebalance", "batch_id").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id")
       .parquet(lake_path))
    landed = df.sparkSession.read.schema(df.schema).parquet(lake_path)
    return landed.select(*columns)


def with_lineage(df: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Adds the landed file path and a load time to rows read from raw files."""
    out = df.withColumn("source_file", F.col("_metadata.file_path"))
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return out.withColumn("loaded_at", F.current_timestamp())


# Reference SQL (DuckDB): landing keeps every delivered transaction row as is
# (load times as UTC wall-clock time, as Spark returns them in a UTC session).
LAND_RAW_SQL = "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM account_tx"
