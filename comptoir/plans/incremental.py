"""Batch-by-batch load of the landing zone into the ODS and the warehouse.

Every uncommitted delivery batch is applied in ascending ``batch_id`` and committed
before the next begins.  For each batch:

1. its checked candidates (one per record of the batch) are written under
   ``candidates/<table>/batch_id=<b>``.  The ODS is the latest candidate per key over
   the committed batches, kept when valid (an upsert by key that never rewrites
   earlier batches);
2. every dimension gets the batch's valid members under ``dims/<dim>/batch_id=<b>``:
   known members with their key, new ones numbered after the highest key in ascending
   natural-key order.  The dimension is the latest row per member, so members are never
   removed and an older batch that arrives late never replaces newer attributes;
3. the batch's transactions and expenses are keyed against those dimensions and written
   under ``facts/<fact>/batch_id=<b>``, with earlier records that name a member first
   seen in this batch (they had the unknown key -1 until now).  A record whose latest
   delivery is invalid carries ``valid = false`` and leaves the fact;
4. a commit marker ``commits/batch_id=<b>`` is written last and counts only when complete.

A stopped load restarts at the first uncommitted batch; applying a batch again
rewrites only that batch's own folders with the same content.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from comptoir.operators import ods as ods_ops
from comptoir.operators.audits import CUSTOMER_VERSIONS_SQL
from comptoir.operators import warehouse
from comptoir.operators.keys import extend_register, with_keys
from comptoir.operators.ods import ODS_TABLES
from comptoir.plans.lake import Lake
from comptoir.schemas import LANDING, ODS
from comptoir.sources.files import exists, is_complete, list_dirs
from comptoir.sources.landing import landing_path
from comptoir.sources.manifest import source_completeness

# Landing table of each ODS table.
SOURCE = {"client": "bank_customer", "agence": "agency", "produit": "product_catalog",
          "transactions": "account_tx", "depenses": "branch_expense"}
KEY = ods_ops.ID_COLUMN
KEY_OF_LANDING = {SOURCE[t]: KEY[t] for t in SOURCE}
FACT_TABLES = {"fact_transactions": "transactions", "fact_depenses": "depenses"}
# Dimensions whose members a record may name before they are valid.
REFERENCED = {"transactions": ["dim_client", "dim_agence", "dim_produit"], "depenses": ["dim_agence"]}


def _part(root: str, *names) -> str:
    return os.path.join(root, *[str(n) for n in names])


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batches whose commit marker was fully written."""
    return sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, _part(root, "commits"))
                  if d.startswith("batch_id=") and is_complete(spark, _part(root, "commits", d)))


def delivery_batches(lake: Lake) -> list[int]:
    """Every batch present in a landing table (one small row per batch)."""
    ids: set[int] = set()
    for table in LANDING:
        ids |= {r[0] for r in lake.landing(table).select("batch_id").distinct().collect()}
    return sorted(ids)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_candidates(lake: Lake, root: str, batches: list[int]) -> None:
    """Checked candidates of every pending batch, one partitioned write per table
    (batches do not depend on each other at this step; only the listed batches'
    folders are replaced)."""
    pending = F.col("batch_id").isin(batches)
    landing = {t: df.where(pending) for t, df in lake.landing_tables().items()}
    # Candidates are per record and batch: the latest delivery within one batch.
    per_batch = {t: df.withColumn("_key", F.concat_ws(":", F.col(KEY_OF_LANDING[t]).cast("string"),
                                                      F.col("batch_id").cast("string")))
                 for t, df in landing.items()}
    for table in ODS_TABLES:
        src = per_batch[SOURCE[table]]
        cands = ods_ops.candidates_of(table, src, key="_key").drop("_key")
        (cands.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(_part(root, "candidates", table)))


def report_completeness(lake: Lake, root: str, batches: list[int]) -> DataFrame:
    """Workbooks of the pending batches that lack a required sheet, written under
    ``completeness/`` before those batches are loaded (nothing when the lake has
    no manifest)."""
    if not exists(lake.spark, landing_path(lake.lake_dir, "landing_file")):
        return None
    manifest = lake.landing("landing_file").where(F.col("batch_id").isin(batches))
    report = source_completeness(manifest)
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(_part(root, "completeness")))
    return report


def _candidates(spark: SparkSession, root: str, table: str, batches: list[int]) -> DataFrame | None:
    """Checked candidates of the given batches; None when they hold none."""
    paths = [_part(root, "candidates", table, f"batch_id={b}") for b in batches]
    paths = [p for p in paths if exists(spark, p)]
    if not paths:
        return None
    return spark.read.option("basePath", _part(root, "candidates", table)).parquet(*paths)


def _dimension_schema(name: str) -> StructType:
    table, key, rowid = warehouse.DIMENSIONS[name]
    whole = table not in FACT_TABLES.values()
    fields = [f for f in ODS[table].fields if whole or f.name == key]
    return StructType([StructField(rowid, LongType()), *fields])


def _dimension_rows(spark: SparkSession, root: str, name: str, batches: list[int]) -> DataFrame:
    """Members written for the given batches, with ``is_new`` and their ``batch_id``."""
    schema = StructType([*_dimension_schema(name).fields, StructField("is_new", BooleanType()),
                         StructField("batch_id", LongType())])
    path = _part(root, "dims", name)
    if not batches or not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id").isin(batches))


def update_dimension(spark: SparkSession, root: str, name: str, batch: int, done: list[int]) -> None:
    """Writes the batch's valid members of one dimension with their surrogate keys."""
    table, key, rowid = warehouse.DIMENSIONS[name]
    candidates = _candidates(spark, root, table, [batch])
    if candidates is None:
        return
    members = warehouse.dimension_members(name, ods_ops.valid_rows(candidates, table))
    # A member's first row in the dimension is the one that numbered it.
    known = _dimension_rows(spark, root, name, done).where("is_new").select(rowid, key)
    register = extend_register(members, key, rowid, known)
    top = known.agg(F.coalesce(F.max(rowid), F.lit(0))).collect()[0][0]
    _write(with_keys(members, key, rowid, register).withColumn("is_new", F.col(rowid) > top),
           _part(root, "dims", name, f"batch_id={batch}"))


def current_dimension(spark: SparkSession, root: str, name: str, batches: list[int]) -> DataFrame:
    """The dimension over the given batches: each member's row of its latest batch."""
    w = Window.partitionBy(warehouse.DIMENSIONS[name][1]).orderBy(F.col("batch_id").desc())
    rows = _dimension_rows(spark, root, name, batches).withColumn("_rn", F.row_number().over(w))
    return rows.where("_rn = 1").select(*_dimension_schema(name).names)


def _fact_rows(spark: SparkSession, root: str, name: str, batches: list[int]) -> DataFrame | None:
    paths = [_part(root, "facts", name, f"batch_id={b}") for b in batches]
    paths = [p for p in paths if is_complete(spark, p)]
    return spark.read.option("basePath", _part(root, "facts", name)).parquet(*paths) if paths else None


def resolved_records(spark: SparkSession, root: str, name: str, batch: int, done: list[int]) -> DataFrame | None:
    """Records of earlier batches that name a member first seen in ``batch``.  Only the folders of
    records with an unresolved reference are read."""
    table = FACT_TABLES[name]
    earlier = _fact_rows(spark, root, name, done)
    if earlier is None:
        return None
    waiting = earlier.where("unresolved = 'true'").select(*ODS[table].names, "record_batch")
    found = None
    for dim in REFERENCED[table]:
        key = warehouse.DIMENSIONS[dim][1]
        new = _dimension_rows(spark, root, dim, [batch]).where("is_new").select(key)
        hits = waiting.join(new, key, "left_semi").select(*waiting.columns)
        found = hits if found is None else found.unionByName(hits)
    return found.dropDuplicates([KEY[table], "record_batch"])


def write_facts(spark: SparkSession, root: str, name: str, batch: int, done: list[int]) -> None:
    """Keys the batch's records, and earlier ones that it resolves, against the dimensions."""
    table = FACT_TABLES[name]
    candidates = _candidates(spark, root, table, [batch])
    records = resolved_records(spark, root, name, batch, done)
    if candidates is not None:
        valid = ods_ops.valid_rows(candidates, table).withColumn("record_batch", F.lit(batch).cast("bigint"))
        records = valid if records is None else valid.unionByName(records)
    if records is None:
        return
    dims = {d: current_dimension(spark, root, d, [*done, batch]) for d in warehouse.DIMENSIONS}
    build = warehouse.fact_transactions if name == "fact_transactions" else warehouse.fact_depenses
    natural = [c for c in ODS[table].names if c not in (KEY[table], "Montant")]
    missing = [F.col(warehouse.DIMENSIONS[d][1]).isNotNull() & (F.col(warehouse.DIMENSIONS[d][2]) == warehouse.UNKNOWN)
               for d in REFERENCED[table]]
    rows = (build(records, dims, carry=(*natural, "record_batch"))
            .withColumn("unresolved", reduce(lambda a, b: a | b, missing)).withColumn("valid", F.lit(True)))
    if candidates is not None:
        invalid = candidates.where(F.size("reasons") > 0).select(
            KEY[table], F.lit(batch).cast("bigint").alias("record_batch"), F.lit(False).alias("unresolved"),
            F.lit(False).alias("valid"))
        rows = rows.unionByName(invalid, allowMissingColumns=True)
    rows = rows.withColumn("step", F.lit(len(done)))
    # A static overwrite also replaces what an interrupted attempt left.
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("unresolved")
     .parquet(_part(root, "facts", name, f"batch_id={batch}")))


def apply_batch(spark: SparkSession, root: str, batch: int, done: list[int]) -> None:
    """Updates the dimensions, then the facts, with one batch; ``done`` are the committed ones."""
    with ThreadPoolExecutor(max_workers=len(warehouse.DIMENSIONS)) as pool:
        list(pool.map(lambda name: update_dimension(spark, root, name, batch, done), warehouse.DIMENSIONS))
        list(pool.map(lambda name: write_facts(spark, root, name, batch, done), FACT_TABLES))


def commit(spark: SparkSession, root: str, batch: int) -> None:
    """Records ``batch`` as applied."""
    marker = spark.range(1).select(F.lit(batch).alias("applied"))
    marker.coalesce(1).write.mode("overwrite").parquet(_part(root, "commits", f"batch_id={batch}"))


def incremental_batch_load(lake: Lake, target: str, stop_after: int | None = None) -> DataFrame:
    """Applies every uncommitted delivery batch in order and returns the customer
    dimension over all committed batches.  ``stop_after`` ends the run after
    that batch (a planned stop; the next run resumes)."""
    spark = lake.spark
    root = _part(target, "incremental")
    done = committed_batches(spark, root)
    pending = [b for b in delivery_batches(lake) if b not in done and (stop_after is None or b <= stop_after)]
    if pending:
        report_completeness(lake, root, pending)
        write_candidates(lake, root, pending)
    for batch in pending:
        apply_batch(spark, root, batch, done)
        commit(spark, root, batch)
        done = [*done, batch]
    return current_dimension(spark, root, "dim_client", done)


def ods_after(spark: SparkSession, root: str, table: str, batch: int) -> DataFrame:
    """The ODS table as it stood after ``batch``: latest candidate per key, if valid."""
    cands = _candidates(spark, root, table, [b for b in committed_batches(spark, root) if b <= batch])
    if cands is None:
        return spark.createDataFrame([], ODS[table])
    w = Window.partitionBy(KEY[table]).orderBy(F.col("batch_id").desc())
    latest = cands.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return ods_ops.valid_rows(latest, table)


def fact_after(spark: SparkSession, root: str, name: str, batch: int) -> DataFrame:
    """The fact table over the deliveries up to ``batch``, with the keys known today: per record
    the row of its latest delivery that was keyed last, if valid."""
    key = KEY[FACT_TABLES[name]]
    rows = _fact_rows(spark, root, name, committed_batches(spark, root)).where(F.col("record_batch") <= batch)
    w = Window.partitionBy(key).orderBy(F.col("record_batch").desc(), F.col("step").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1 AND valid")
    natural = [c for c in ODS[FACT_TABLES[name]].names if c not in (key, "Montant")]
    return latest.drop("_rn", "valid", "batch_id", "record_batch", "step", "unresolved", *natural)


# Reference SQL (DuckDB) of the customer dimension after the last batch ----------------------------
INCREMENTAL_DIM_CLIENT_SQL = f"""
WITH v AS ({ods_ops.reasons_sql("client", CUSTOMER_VERSIONS_SQL)}),
     ok AS (SELECT * FROM v WHERE len(reasons) = 0),
     firsts AS (SELECT ID_Client, min(batch_id) AS first_batch FROM ok GROUP BY ID_Client),
     latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY ID_Client ORDER BY batch_id DESC) = 1)
SELECT row_number() OVER (ORDER BY f.first_batch, l.ID_Client) AS Client_rowid, l.ID_Client, l.Nom_Client,
       l.Prenom_Client, l.Email, l.Telephone, l.Ville, l.Pays, l.Segment_Client
FROM latest l JOIN firsts f USING (ID_Client)
"""
