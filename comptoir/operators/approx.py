"""Approximate aggregates for very large customer bases.

Exact distinct counts and exact quantiles need every value of a group in one
place; these versions keep a fixed-size sketch per group (HyperLogLog++ for
distinct customers, a Greenwald-Khanna summary for quantiles) that merges
across partitions, so a month or a transaction type of any size costs the
same memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.parse import month_start

# Relative standard error of the distinct-customer sketch (1%): the 5% tolerance
# is five standard errors.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_active_customers_monthly(activity: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (activity.groupBy(month_start("Date_Transaction").alias("YearMonth"))
            .agg(F.approx_count_distinct("ID_Client", rsd).cast("double").alias("Active_Clients"),
                 F.count(F.lit(1)).alias("Nb_Tx"))
            .orderBy("YearMonth"))


def approx_amount_quantiles(clean_tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = clean_tx.where(F.col("Type_Transaction").isNotNull() & F.col("Montant").isNotNull())
    q = F.percentile_approx(F.col("Montant").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("Type_Transaction").agg(F.count(F.lit(1)).alias("Nb_Values"), q.alias("q"))
            .select("Type_Transaction", "Nb_Values", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"),
                    F.col("q")[2].alias("P99")))
