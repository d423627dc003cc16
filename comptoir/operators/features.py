"""Customer features: recency, frequency and amount (RFM), monthly frequency,
and the shares of transaction types and product categories.

Activity rows are grouped by customer once: the per-customer totals and both
mixes come out of a single aggregation (the product categories arrive by a
size-checked broadcast of the product table), so a feature table over millions
of customers costs one shuffle of partially aggregated rows, whatever the skew.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.parse import exact_sum, month_start
from comptoir.functions.text import drop_accents
from comptoir.operators.cleaning import ACTIVITY_SQL, CLEAN_CUSTOMERS_SQL, CLEAN_PRODUCTS_SQL
from comptoir.operators.joins import bounded_broadcast
from comptoir.schemas import (
    LABEL_HIGH_TICKET,
    LABEL_INACTIVE,
    LABEL_PREMIUM,
    LABEL_REGULAR,
    PRODUCT_CATEGORIES,
    TRANSACTION_TYPES,
)

TYPE_COLUMNS = [f"Type__{drop_accents(t)}" for t in TRANSACTION_TYPES]
CATEGORY_COLUMNS = [f"Cat__{drop_accents(c)}" for c in PRODUCT_CATEGORIES]
RFM_COLUMNS = ["Tx_Count", "Tx_Sum", "Tx_Mean", "Recency_Jours", "Freq_Moy", "Freq_Max"]
FEATURE_COLUMNS = RFM_COLUMNS + TYPE_COLUMNS + CATEGORY_COLUMNS


def customer_totals(activity: DataFrame) -> DataFrame:
    """Per customer: count, exact total and mean amount, and last transaction date."""
    per = activity.groupBy("ID_Client").agg(F.count(F.lit(1)).alias("Tx_Count"),
                                            exact_sum("Montant").alias("Tx_Sum"),
                                            F.max("Date_Transaction").alias("Derniere_Tx"))
    return per.select("ID_Client", "Tx_Count", "Tx_Sum", (F.col("Tx_Sum") / F.col("Tx_Count")).alias("Tx_Mean"),
                      "Derniere_Tx")


def reference_day(activity: DataFrame):
    """The day after the latest activity date (a single value)."""
    latest = activity.agg(F.max("Date_Transaction")).collect()[0][0]
    return None if latest is None else latest + datetime.timedelta(days=1)


def customer_recency(activity: DataFrame) -> DataFrame:
    """Per customer: last date and the days from it to the reference day."""
    ref = reference_day(activity)
    last = activity.groupBy("ID_Client").agg(F.max("Date_Transaction").alias("Derniere_Tx"))
    return last.select("ID_Client", "Derniere_Tx",
                       F.datediff(F.lit(ref), F.col("Derniere_Tx")).cast("int").alias("Recency_Jours"))


def monthly_activity(activity: DataFrame) -> DataFrame:
    """Transactions per customer and active month (months without activity have no row)."""
    return (activity.groupBy("ID_Client", month_start("Date_Transaction").alias("YearMonth"))
            .agg(F.count(F.lit(1)).alias("Tx_Month_Count")))


def frequency_summary(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("ID_Client").agg(F.avg("Tx_Month_Count").cast("double").alias("Freq_Moy"),
                                            F.max("Tx_Month_Count").cast("double").alias("Freq_Max"))


def _share_columns(value: str, values: list[str], names: list[str]) -> list[Column]:
    """Aggregates giving, per value, its rows divided by the rows with a non-null
    ``value`` (0 when there are none)."""
    typed = F.count(F.col(value))
    out = []
    for v, name in zip(values, names):
        hits = F.count(F.when(F.col(value) == F.lit(v), F.lit(1)))
        out.append(F.when(typed > 0, hits / typed).otherwise(F.lit(0.0)).cast("double").alias(name))
    return out


def type_mix(activity: DataFrame) -> DataFrame:
    return activity.groupBy("ID_Client").agg(*_share_columns("Type_Transaction", TRANSACTION_TYPES, TYPE_COLUMNS))


def with_category(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Activity rows with the category of their product's latest delivery."""
    cats = bounded_broadcast(products.select("ID_Produit", "Categorie"))
    return activity.join(cats, "ID_Produit", "left")


def category_mix(activity: DataFrame, products: DataFrame) -> DataFrame:
    return (with_category(activity, products).groupBy("ID_Client")
            .agg(*_share_columns("Categorie", PRODUCT_CATEGORIES, CATEGORY_COLUMNS)))


def customer_features(customers: DataFrame, activity: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer of ``customers``: RFM, monthly frequency and both mixes,
    all double; a customer without activity gets 0 everywhere, recency included."""
    ref = reference_day(activity)
    per = (with_category(activity, products).groupBy("ID_Client")
           .agg(F.count(F.lit(1)).alias("Tx_Count"), exact_sum("Montant").alias("Tx_Sum"),
                F.max("Date_Transaction").alias("last"),
                *_share_columns("Type_Transaction", TRANSACTION_TYPES, TYPE_COLUMNS),
                *_share_columns("Categorie", PRODUCT_CATEGORIES, CATEGORY_COLUMNS)))
    per = per.withColumn("Tx_Mean", F.col("Tx_Sum") / F.col("Tx_Count")).withColumn(
        "Recency_Jours", F.datediff(F.lit(ref), F.col("last")))
    freq = frequency_summary(monthly_activity(activity))
    joined = (customers.select("ID_Client", "Segment_Client")
              .join(per, "ID_Client", "left").join(freq, "ID_Client", "left"))
    return joined.select("ID_Client", "Segment_Client",
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])


def standardize(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Population z-scores of ``columns``; a constant column gives 0.

    The means and deviations come from one aggregation and are applied as
    literals, so the scaling is a narrow projection.
    """
    columns = columns or FEATURE_COLUMNS
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).collect()[0]
    out = []
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return features.select("ID_Client", *out)


def cohort_retention(monthly: DataFrame) -> DataFrame:
    """Of the customers who became active in a month, how many are active in each month up to the latest one.

    Months in which none of them was active are kept.  Only counts per cohort and month are joined."""
    joined = monthly.withColumn("Cohorte", F.min("YearMonth").over(Window.partitionBy("ID_Client")))
    elapsed = F.months_between("YearMonth", "Cohorte").cast("int")
    active = joined.groupBy("Cohorte", elapsed.alias("Mois_Ecoules")).agg(F.count(F.lit(1)).alias("n"), F.max("YearMonth").alias("month"))
    cohorts = active.where("Mois_Ecoules = 0").select("Cohorte", F.col("n").alias("Nb_Clients"))
    last = active.agg(F.max("month")).first()[0]
    span = F.months_between(F.lit(last).cast("date"), "Cohorte").cast("int")
    grid = cohorts.select("Cohorte", "Nb_Clients", F.explode(F.sequence(F.lit(0), span)).alias("Mois_Ecoules"))
    counted = grid.join(active.drop("month"), ["Cohorte", "Mois_Ecoules"], "left").withColumn("Nb_Actifs", F.coalesce("n", F.lit(0)).cast("bigint"))
    return counted.select("Cohorte", "Mois_Ecoules", "Nb_Clients", "Nb_Actifs", (F.col("Nb_Actifs") / F.col("Nb_Clients")).alias("Part_Actifs"))


# Reference SQL (DuckDB) ----------------------------------------------------------------
_ACT = f"({ACTIVITY_SQL})"

CUSTOMER_TOTALS_SQL = f"""
SELECT ID_Client, count(*) AS Tx_Count, CAST(sum(Montant) AS DOUBLE) AS Tx_Sum,
       CAST(sum(Montant) AS DOUBLE) / count(*) AS Tx_Mean, max(Date_Transaction) AS Derniere_Tx
FROM {_ACT} GROUP BY ID_Client
"""

CUSTOMER_RECENCY_SQL = f"""
SELECT ID_Client, max(Date_Transaction) AS Derniere_Tx,
       CAST(date_diff('day', max(Date_Transaction), (SELECT max(Date_Transaction) FROM {_ACT}) + 1) AS INTEGER)
         AS Recency_Jours
FROM {_ACT} GROUP BY ID_Client
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT ID_Client, date_trunc('month', Date_Transaction)::DATE AS YearMonth, count(*) AS Tx_Month_Count
FROM {_ACT} GROUP BY 1, 2
"""

FREQUENCY_SUMMARY_SQL = f"""
SELECT ID_Client, avg(Tx_Month_Count)::DOUBLE AS Freq_Moy, max(Tx_Month_Count)::DOUBLE AS Freq_Max
FROM ({MONTHLY_ACTIVITY_SQL}) GROUP BY ID_Client
"""


def _shares_sql(value: str, values: list[str], names: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN count({value}) > 0 THEN count(*) FILTER (WHERE {value} = '{v}') / count({value}) "
        f"ELSE 0.0 END::DOUBLE AS {n}" for v, n in zip(values, names))


TYPE_MIX_SQL = f"""
SELECT ID_Client, {_shares_sql('Type_Transaction', TRANSACTION_TYPES, TYPE_COLUMNS)}
FROM {_ACT} GROUP BY ID_Client
"""

_ACT_CAT = f"(SELECT a.*, p.Categorie FROM {_ACT} a LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON a.ID_Produit = p.ID_Produit)"

CATEGORY_MIX_SQL = f"""
SELECT ID_Client, {_shares_sql('Categorie', PRODUCT_CATEGORIES, CATEGORY_COLUMNS)}
FROM {_ACT_CAT} GROUP BY ID_Client
"""

CUSTOMER_FEATURES_SQL = f"""
WITH t AS ({CUSTOMER_TOTALS_SQL}), r AS ({CUSTOMER_RECENCY_SQL}), f AS ({FREQUENCY_SUMMARY_SQL}),
     y AS ({TYPE_MIX_SQL}), k AS ({CATEGORY_MIX_SQL})
SELECT c.ID_Client, c.Segment_Client,
       {', '.join(f'coalesce({c}::DOUBLE, 0.0) AS {c}' for c in FEATURE_COLUMNS)}
FROM ({CLEAN_CUSTOMERS_SQL}) c
LEFT JOIN t USING (ID_Client) LEFT JOIN r USING (ID_Client) LEFT JOIN f USING (ID_Client)
LEFT JOIN y USING (ID_Client) LEFT JOIN k USING (ID_Client)
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH x AS ({CUSTOMER_FEATURES_SQL})
SELECT ID_Client,
       {', '.join(f'CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 '
                  f'ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}' for c in FEATURE_COLUMNS)}
FROM x
"""

SEGMENT_THRESHOLDS_SQL = f"""
SELECT coalesce(quantile_cont(Tx_Sum, 0.75), 0)::DOUBLE AS P75_Tx_Sum,
       coalesce(quantile_cont(Tx_Mean, 0.75), 0)::DOUBLE AS P75_Tx_Mean,
       coalesce(quantile_cont(Freq_Moy, 0.75), 0)::DOUBLE AS P75_Freq_Moy,
       coalesce(quantile_cont(Recency_Jours, 0.75), 0)::DOUBLE AS P75_Recency_Jours,
       coalesce(quantile_cont(Tx_Count, 0.25), 0)::DOUBLE AS P25_Tx_Count
FROM ({CUSTOMER_FEATURES_SQL})
"""

SEGMENT_LABELS_SQL = f"""
SELECT x.ID_Client,
       CASE WHEN x.Tx_Sum >= t.P75_Tx_Sum AND x.Freq_Moy >= t.P75_Freq_Moy THEN '{LABEL_PREMIUM}'
            WHEN x.Tx_Count <= t.P25_Tx_Count AND x.Recency_Jours >= t.P75_Recency_Jours THEN '{LABEL_INACTIVE}'
            WHEN x.Tx_Mean >= t.P75_Tx_Mean THEN '{LABEL_HIGH_TICKET}'
            ELSE '{LABEL_REGULAR}' END AS Segment_Label
FROM ({CUSTOMER_FEATURES_SQL}) x, ({SEGMENT_THRESHOLDS_SQL}) t
"""

LABEL_COUNTS_SQL = f"""
SELECT Segment_Label, count(*) AS Nb_Clients FROM ({SEGMENT_LABELS_SQL}) GROUP BY Segment_Label
ORDER BY Nb_Clients DESC, Segment_Label
"""

COHORT_RETENTION_SQL = f"""
WITH m AS ({MONTHLY_ACTIVITY_SQL}), c AS (SELECT ID_Client, min(YearMonth) AS c FROM m GROUP BY 1),
     n AS (SELECT c, count(*) AS n FROM c GROUP BY 1),
     g AS (SELECT c, n, unnest(generate_series(0, date_diff('month', c, (SELECT max(YearMonth) FROM m)))) AS k FROM n),
     a AS (SELECT c, date_diff('month', c, YearMonth) AS k, count(*) AS a FROM m JOIN c USING (ID_Client) GROUP BY ALL)
SELECT c AS Cohorte, CAST(k AS INTEGER) AS Mois_Ecoules, n AS Nb_Clients, coalesce(a, 0) AS Nb_Actifs, coalesce(a, 0) / n AS Part_Actifs
FROM g LEFT JOIN a USING (c, k)
"""
