"""Product analyses: what tariff changes did to revenue, and which products are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.parse import sql_parse_amount, sql_parse_rate
from comptoir.operators import cleaning
from comptoir.operators.joins import bounded_broadcast
from comptoir.operators.ods import ODS_PRODUIT_SQL, ODS_TRANSACTIONS_SQL
from comptoir.operators.warehouse import lookup, revenue


def tariff_change_impact(ods_tx: DataFrame, ods_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per product at the tariffs of the time and at the current one.

    ``catalog`` holds all deliveries of the product catalogue.  A transaction's tariff is that of the last delivery
    up to its month, or of the first one if it is older.  A product's few tariffs travel with it as a
    sorted array, so each transaction finds its own without a range join.
    """
    tariff = F.struct("batch_id", "Taux_Interet", "Frais_Gestion")
    tariffs = (cleaning.clean_product_columns(catalog).groupBy("ID_Produit")
               .agg(F.array_sort(F.collect_set(tariff)).alias("tarifs")))
    products = ods_products.select("ID_Produit", "Nom_Produit", "Taux_Interet", "Frais_Gestion").join(tariffs, "ID_Produit")
    tx = lookup(ods_tx.select("ID_Produit", "Date_Transaction", "Montant"), products, "ID_Produit").where(F.col("Nom_Produit").isNotNull())
    month = F.year("Date_Transaction") * 100 + F.month("Date_Transaction")
    upto = F.filter("tarifs", lambda t: t["batch_id"] <= F.col("month"))
    tx = tx.withColumn("month", month).withColumn("epoque", F.coalesce(F.try_element_at(upto, F.lit(-1)), F.col("tarifs")[0]))
    # The name is a key: as an aggregated text it would have every transaction sorted, with its tariffs.
    per_product = tx.groupBy("ID_Produit", "Nom_Produit").agg(
        F.count(F.lit(1)).alias("Nb_Tx"),
        F.sum(revenue(F.col("Montant"), F.col("epoque.Taux_Interet"), F.col("epoque.Frais_Gestion"))).alias("then"),
        F.sum(revenue(F.col("Montant"), F.col("Taux_Interet"), F.col("Frais_Gestion"))).alias("now"))
    return per_product.select("ID_Produit", "Nom_Produit", "Nb_Tx", F.col("then").cast("double").alias("Revenu_Epoque"),
                              F.col("now").cast("double").alias("Revenu_Actuel"), (F.col("now") - F.col("then")).cast("double").alias("Ecart"))


def product_baskets(ods_tx: DataFrame, ods_products: DataFrame) -> DataFrame:
    """The known products that each customer uses, as a sorted array.

    Sets are built before the shuffle, so a customer with very many transactions sends one set per task.
    """
    known = bounded_broadcast(ods_products.select("ID_Produit"))
    return (ods_tx.select("ID_Client", "ID_Produit").join(known, "ID_Produit", "left_semi")
            .groupBy("ID_Client").agg(F.array_sort(F.collect_set("ID_Produit")).alias("produits")))


def product_affinity(baskets: DataFrame) -> DataFrame:
    """Pairs of products used by the same customers, and how much more often than by chance."""
    following = F.transform("produits", lambda a, i: F.transform(
        F.filter("produits", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    # A product paired with itself counts its customers.
    pairs = baskets.select(F.explode(F.flatten(following)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n"))
    single = pairs.where("a = b")
    total = baskets.count()
    together = (pairs.where("a < b")
                .join(single.select("a", F.col("n").alias("Nb_Clients_A")), "a")
                .join(single.select("b", F.col("n").alias("Nb_Clients_B")), "b"))
    lift = F.col("n").cast("double") * F.lit(float(total)) / (F.col("Nb_Clients_A").cast("double") * F.col("Nb_Clients_B"))
    return together.select(F.col("a").alias("ID_Produit_A"), F.col("b").alias("ID_Produit_B"), "Nb_Clients_A", "Nb_Clients_B",
                           F.col("n").alias("Nb_Clients_Ensemble"), lift.alias("Lift"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------
def _revenue_sql(rate: str, fee: str) -> str:
    return f"(round(t.Montant * coalesce({rate}, 0) / 100, 2) + coalesce({fee}, 0))::DECIMAL(18,2)"


TARIFF_CHANGE_IMPACT_SQL = f"""
WITH c AS (SELECT DISTINCT ID_Produit, batch_id, {sql_parse_rate('Taux_Interet')} AS r, {sql_parse_amount('Frais_Gestion')} AS f
           FROM product_catalog),
     m AS (SELECT DISTINCT ID_Produit, year(Date_Transaction) * 100 + month(Date_Transaction) AS ym FROM ({ODS_TRANSACTIONS_SQL})),
     k AS (SELECT m.ID_Produit, ym, coalesce(max(batch_id) FILTER (WHERE batch_id <= ym), min(batch_id)) AS b
           FROM m JOIN c USING (ID_Produit) GROUP BY ALL),
     s AS (SELECT p.ID_Produit, Nom_Produit, count(*) AS n, sum({_revenue_sql('c.r', 'c.f')}) AS e,
                  sum({_revenue_sql('p.Taux_Interet', 'p.Frais_Gestion')}) AS a
           FROM ({ODS_TRANSACTIONS_SQL}) t JOIN ({ODS_PRODUIT_SQL}) p ON t.ID_Produit = p.ID_Produit
           JOIN k ON k.ID_Produit = t.ID_Produit AND k.ym = year(Date_Transaction) * 100 + month(Date_Transaction)
           JOIN c ON c.ID_Produit = t.ID_Produit AND c.batch_id = k.b GROUP BY ALL)
SELECT ID_Produit, Nom_Produit, n AS Nb_Tx, CAST(e AS DOUBLE) AS Revenu_Epoque, CAST(a AS DOUBLE) AS Revenu_Actuel,
       CAST(a - e AS DOUBLE) AS Ecart FROM s
"""

PRODUCT_AFFINITY_SQL = f"""
WITH u AS (SELECT DISTINCT ID_Client, ID_Produit FROM ({ODS_TRANSACTIONS_SQL}) WHERE ID_Produit IN (SELECT ID_Produit FROM ({ODS_PRODUIT_SQL}))),
     c AS (SELECT ID_Produit, count(*) AS n FROM u GROUP BY 1),
     p AS (SELECT x.ID_Produit AS a, y.ID_Produit AS b, count(*) AS n FROM u x JOIN u y ON x.ID_Client = y.ID_Client AND x.ID_Produit < y.ID_Produit
           GROUP BY ALL)
SELECT a AS ID_Produit_A, b AS ID_Produit_B, ca.n AS Nb_Clients_A, cb.n AS Nb_Clients_B, p.n AS Nb_Clients_Ensemble,
       p.n * (SELECT count(DISTINCT ID_Client) FROM u) / (ca.n * cb.n) AS Lift
FROM p JOIN c ca ON a = ca.ID_Produit JOIN c cb ON b = cb.ID_Produit
"""
