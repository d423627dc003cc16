"""Streaming load of transaction deliveries into stored tables.

Deliveries are read as a stream from the lake (one folder per delivery batch).  Each micro-batch
cleans and checks its rows and merges them by ``ID_Transaction``: the row of the greatest
``batch_id`` stays, so an older delivery that arrives late changes nothing.  A row that comes in counts
+1 and the one it replaces -1; these changes are added to the monthly counts and to the totals per type.

A stream's folder holds its ``checkpoint`` and three tables:

* ``transactions``: the kept rows, those that break the contract apart under ``valid=false``;
* ``monthly``: transactions per customer and month;
* ``types``: count and amount per transaction type.

Every table is cut into parts (ranges of ids, months).  Micro-batch ``n`` writes the parts that it touches
whole, under ``micro_batch=n``, and the newest copy of a part counts.  It reads only copies of earlier
micro-batches and replaces its own folder, so one that is repeated after a stop gives the same tables.
Older copies are kept: delete them by the storage's own retention rules.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.parse import month_start
from comptoir.operators import ods as ods_ops
from comptoir.operators.cleaning import CLEAN_TX_COLUMNS, clean_transaction_columns
from comptoir.operators.joins import bounded_broadcast
from comptoir.schemas import LANDING
from comptoir.sources.files import exists

#: Ids of one part of the transaction table.  Ids are handed out in sequence, so most deliveries touch the latest parts only.
PART_IDS = 1_000_000

_PLACE = "micro_batch bigint, part bigint"
SCHEMAS = {
    "transactions": "ID_Transaction bigint, Date_Transaction date, ID_Client bigint, ID_Produit bigint, Type_Transaction string, "
                    f"Montant decimal(18,2), ID_Agence bigint, batch_id bigint, reasons array<string>, change int, valid boolean, {_PLACE}",
    "monthly": f"ID_Client bigint, YearMonth date, Tx_Month_Count bigint, {_PLACE}",
    "types": f"Type_Transaction string, Nb_Tx bigint, Montant_Total decimal(38,2), {_PLACE}",
}


def read_delivery_stream(spark: SparkSession, lake_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Transaction deliveries landed under ``lake_path`` (``batch_id=...`` folders), in the order in which their files were written."""
    return (spark.readStream.schema(LANDING["account_tx"]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(lake_path))


def _copies(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every copy of every part of a table; no rows before the first micro-batch."""
    path = os.path.join(folder, table)
    if not exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _newest(copies: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """The newest copy of each part, or of those in ``parts`` only."""
    newest = copies.groupBy("part").agg(F.max("micro_batch").alias("micro_batch"))
    if parts is not None:
        newest = newest.join(parts, "part", "left_semi")
    return copies.join(bounded_broadcast(newest), ["part", "micro_batch"])


def _write(df: DataFrame, folder: str, table: str, number: int, *split: str) -> None:
    # A static overwrite also replaces what an interrupted attempt left.
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*split, "part")
     .parquet(os.path.join(folder, table, f"micro_batch={number}")))


def merge_transactions(deliveries: DataFrame, number: int, folder: str, part_ids: int = PART_IDS) -> DataFrame:
    """Merges a micro-batch into the transaction table and returns its changes: rows with ``change`` +1 or -1."""
    spark = deliveries.sparkSession
    part = F.coalesce(F.floor(F.col("ID_Transaction") / part_ids), F.lit(-1)).cast("bigint")
    arriving = ods_ops.checked(clean_transaction_columns(deliveries), "transactions").select(
        *CLEAN_TX_COLUMNS, "reasons", F.lit(1).alias("change"), part.alias("part"))
    earlier = _copies(spark, folder, "transactions").where(F.col("micro_batch") < number)
    stored = _newest(earlier, deliveries.select(part.alias("part")).distinct()).where("change >= 0").withColumn("change", F.lit(0))
    # Of equal batches the stored row stays.  A part is written by one task, which holds the rows of its ids.
    order = Window.partitionBy("part", "ID_Transaction").orderBy(F.col("batch_id").desc(), "change")
    ranked = stored.select(*arriving.columns).unionByName(arriving).repartition("part").withColumn("rank", F.row_number().over(order))
    merged = ranked.where("rank = 1 or change = 0").withColumn("change", F.when(F.col("rank") == 1, F.col("change")).otherwise(-1))
    _write(merged.drop("rank").withColumn("valid", F.size("reasons") == 0), folder, "transactions", number, "valid")
    return _copies(spark, folder, "transactions").where((F.col("micro_batch") == number) & (F.col("change") != 0))


def add_changes(changes: DataFrame, number: int, folder: str, table: str, keys: list[str], sums: dict[str, Column]) -> None:
    """Adds a micro-batch's signed changes to the sums of a table; ``changes`` has its keys and ``part``."""
    types = {f.name: f.dataType for f in _copies(changes.sparkSession, folder, table).schema}

    def total(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return rows.groupBy("part", *keys).agg(*[F.sum(c).cast(types[name]).alias(name) for name, c in columns.items()])

    added = total(changes, sums)
    earlier = _copies(changes.sparkSession, folder, table).where(F.col("micro_batch") < number)
    stored = _newest(earlier, changes.select("part").distinct()).select(*added.columns)
    # Sums that fall to zero stay, so that a part never loses its newest copy.
    _write(total(stored.unionByName(added), {name: F.col(name) for name in sums}), folder, table, number)


def apply_micro_batch(deliveries: DataFrame, number: int, folder: str, part_ids: int = PART_IDS) -> None:
    """Brings the three tables under ``folder`` up to date with one micro-batch of raw deliveries."""
    changes = merge_transactions(deliveries, number, folder, part_ids)
    month = month_start("Date_Transaction")
    active = changes.where("ID_Client is not null and Date_Transaction is not null").withColumn("YearMonth", month).withColumn(
        "part", (F.year("YearMonth") * 100 + F.month("YearMonth")).cast("bigint"))
    add_changes(active, number, folder, "monthly", ["ID_Client", "YearMonth"], {"Tx_Month_Count": F.col("change")})
    typed = changes.where("Type_Transaction is not null").withColumn("part", F.lit(0).cast("bigint"))
    add_changes(typed, number, folder, "types", ["Type_Transaction"],
                {"Nb_Tx": F.col("change"), "Montant_Total": F.col("change") * F.coalesce("Montant", F.lit(0))})


def load_deliveries(spark: SparkSession, lake_path: str, folder: str, files_per_trigger: int = 1, part_ids: int = PART_IDS) -> None:
    """Loads every delivery available under ``lake_path`` into the tables of ``folder`` and stops.

    A later run resumes where this one stopped: nothing is applied twice and nothing is lost.
    """
    query = (read_delivery_stream(spark, lake_path, files_per_trigger).writeStream
             .foreachBatch(lambda deliveries, number: apply_micro_batch(deliveries, number, folder, part_ids))
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()


def streamed_transactions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The ODS transaction table and its quarantine (``rejects``) as they stand."""
    kept = _newest(_copies(spark, folder, "transactions")).where("change >= 0")
    return {"transactions": ods_ops.valid_rows(kept.where("valid"), "transactions"),
            "rejects": ods_ops.rejected_rows(kept.where("not valid"), "transactions", "ID_Transaction")}


def streamed_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per customer and month, each counted once in its current version."""
    return _newest(_copies(spark, folder, "monthly")).where("Tx_Month_Count > 0").select("ID_Client", "YearMonth", "Tx_Month_Count")


def streamed_tx_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count and amount per transaction type over current versions, most frequent first."""
    return (_newest(_copies(spark, folder, "types")).where("Nb_Tx > 0")
            .select("Type_Transaction", "Nb_Tx", F.col("Montant_Total").cast("double").alias("Montant_Total"))
            .orderBy(F.col("Nb_Tx").desc(), "Type_Transaction"))
