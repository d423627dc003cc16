"""The dashboard's headline figures for every combination of its filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.warehouse import STAR_SLICE_SQL, UNKNOWN, lookup

#: The filters, as they are named in ``Filtres``, and their columns.
FILTERS = {"mois": "YearMonth", "agence": "ID_Agence", "produit": "ID_Produit", "segment": "Segment_Client"}
_FACT_KEYS = {"mois": "YearMonth", "agence": "Agence_rowid", "produit": "Produit_rowid"}
# Facts of a task that copies them for every combination: few enough to be summed in memory.
CUBE_PART = 200_000


def dashboard_cube(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Transactions, distinct customers, amount and revenue per combination of set filters and values.

    Facts are summed per customer and finest cell first.  A customer's cells then lie in one partition, with its segment, where
    each of the combinations of month, branch and product counts it once; only sums over all customers of a partition are
    shuffled after the copying.  A customer has one segment, so distinct customers without a segment filter are the
    sum over the segments.
    """
    finest = (rf.groupBy(F.trunc("Date_Transaction", "month").alias("YearMonth"), "Agence_rowid", "Produit_rowid", "Client_rowid")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount"), F.sum("Revenu").alias("revenue")))
    sets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(_FACT_KEYS) - 1))).alias("set")
    segments = dims["dim_client"].select("Client_rowid", "Segment_Client")
    copied = (finest.repartition(1 + rf.count() // CUBE_PART, "Client_rowid").join(segments, "Client_rowid", "left")
              .select("*", sets))
    keys = [F.when(F.col("set").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(_FACT_KEYS.values())]
    sums = [F.sum(c).alias(c) for c in ("n", "amount", "revenue")]
    held = ["set", *_FACT_KEYS.values()]
    per_customer = (copied.select("Client_rowid", "Segment_Client", "set", *keys, "n", "amount", "revenue")
                    .groupBy("Client_rowid", "Segment_Client", *held).agg(*sums))
    with_segment = per_customer.groupBy(*held, "Segment_Client").agg(
        F.sum((F.col("Client_rowid") != UNKNOWN).cast("bigint")).alias("customers"), *sums)
    # Each cell once with its segment, as it is, and once without.
    without = with_segment.groupBy(*held).agg(F.sum("customers").alias("customers"), *sums).withColumn(
        "Segment_Client", F.lit(None).cast("string"))
    cells = with_segment.withColumn("set", F.col("set") + (1 << len(_FACT_KEYS))).unionByName(without)
    named = lookup(cells, dims["dim_agence"].select("Agence_rowid", "ID_Agence"), "Agence_rowid")
    named = lookup(named, dims["dim_produit"].select("Produit_rowid", "ID_Produit"), "Produit_rowid")
    names = F.concat_ws("+", *(F.when(F.col("set").bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(FILTERS)))
    return named.select(F.when(names == "", F.lit("total")).otherwise(names).alias("Filtres"), *FILTERS.values(), F.col("n").alias("Nb_Tx"),
                        F.col("customers").alias("Nb_Clients"), F.col("amount").cast("double").alias("Montant_Total"),
                        F.col("revenue").cast("double").alias("Revenu"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------
_NAMES = ", ".join(f"CASE WHEN grouping({column}) = 0 THEN '{name}' END" for name, column in FILTERS.items())
DASHBOARD_CUBE_SQL = f"""
WITH s AS (SELECT date_trunc('month', Date_Transaction)::DATE AS YearMonth, * FROM ({STAR_SLICE_SQL}))
SELECT coalesce(nullif(concat_ws('+', {_NAMES}), ''), 'total') AS Filtres, {", ".join(FILTERS.values())}, count(*) AS Nb_Tx,
       count(DISTINCT ID_Client) AS Nb_Clients, CAST(sum(Montant) AS DOUBLE) AS Montant_Total, CAST(sum(Revenu) AS DOUBLE) AS Revenu
FROM s GROUP BY CUBE ({", ".join(FILTERS.values())})
"""
