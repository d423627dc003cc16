"""Dashboard measures over the star schema.

Every measure aggregates the facts on surrogate keys first and only then joins
the (now small) aggregates to their dimensions.  The revenue of a transaction
needs its product's rate and fee, taken by a size-checked broadcast of the
product dimension, so the fact table itself is never shuffled for a join.
Expenses have no customer or product, so those filters narrow revenue only, and
the two facts are aggregated separately before they meet.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.parse import exact_sum
from comptoir.operators.warehouse import (
    DIM_AGENCE_SQL,
    DIM_CATEGORIE_DEPENSE_SQL,
    DIM_CLIENT_SQL,
    FACT_DEPENSES_SQL,
    STAR_SLICE_SQL,
    UNKNOWN,
    date_of,
    lookup,
    revenue,
)


def revenue_facts(fact_tx: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Transaction facts with their calendar date and revenue (no other attribute)."""
    products = dims["dim_produit"].select("Produit_rowid", "ID_Produit", "Taux_Interet", "Frais_Gestion")
    f = lookup(fact_tx, products, "Produit_rowid")
    rev = F.when(F.col("ID_Produit").isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(
        revenue(F.col("Montant"), F.col("Taux_Interet"), F.col("Frais_Gestion")))
    return f.select("ID_Transaction", "idDate", date_of(F.col("idDate")).alias("Date_Transaction"),
                    "Client_rowid", "Type_Transaction_rowid", "Agence_rowid", "Produit_rowid", "Montant",
                    rev.alias("Revenu"))


def kpi_totals(rf: DataFrame) -> DataFrame:
    return rf.agg(F.count(F.lit(1)).alias("Total_Transactions"), exact_sum("Montant").alias("Montant_Total"),
                  exact_sum("Revenu").alias("Revenu_Total"))


def _change(c: str, w: Window) -> F.Column:
    prev = F.lag(F.col(c)).over(w)
    return F.when(prev.isNotNull() & (prev != 0), (F.col(c) - prev) / prev).cast("double")


def _with_changes(per_period: DataFrame, key: str) -> DataFrame:
    # One row per period: the window runs over a handful of rows.
    w = Window.orderBy(key)
    return per_period.select(key, "Nb_Tx", "Montant_Total", _change("Nb_Tx", w).alias("Nb_Tx_Change"),
                             _change("Montant_Total", w).alias("Montant_Change"))


def activity_trend_monthly(rf: DataFrame) -> DataFrame:
    """Count and amount per month from the first to the last active month, with
    empty months as 0, and the change on the previous month."""
    per = (rf.where(F.col("Date_Transaction").isNotNull())
           .groupBy(F.trunc("Date_Transaction", "month").alias("YearMonth"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount")))
    months = (per.agg(F.min("YearMonth").alias("lo"), F.max("YearMonth").alias("hi"))
              .where(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("YearMonth")))
    filled = (months.join(per, "YearMonth", "left")
              .select("YearMonth", F.coalesce("n", F.lit(0)).cast("bigint").alias("Nb_Tx"),
                      F.coalesce("amount", F.lit(0)).cast("double").alias("Montant_Total")))
    return _with_changes(filled, "YearMonth").orderBy("YearMonth")


def activity_trend_yearly(rf: DataFrame) -> DataFrame:
    per = (rf.where(F.col("Date_Transaction").isNotNull())
           .groupBy(F.year("Date_Transaction").alias("Year"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount")))
    years = (per.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi")).alias("Year")))
    filled = (years.join(per, "Year", "left")
              .select(F.col("Year").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("Nb_Tx"),
                      F.coalesce("amount", F.lit(0)).cast("double").alias("Montant_Total")))
    return _with_changes(filled, "Year").orderBy("Year")


def most_used_products(rf: DataFrame, dims: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` products used in the most transactions, with their rank."""
    per = (rf.where(F.col("Produit_rowid") != UNKNOWN).groupBy("Produit_rowid")
           .agg(F.count(F.lit(1)).alias("Nb_Tx")))
    named = lookup(per, dims["dim_produit"].select("Produit_rowid", "ID_Produit", "Nom_Produit", "Categorie"),
                   "Produit_rowid")
    top = named.orderBy(F.col("Nb_Tx").desc(), F.col("ID_Produit").asc()).limit(n)
    return (top.withColumn("Rang", F.row_number().over(Window.orderBy(F.col("Nb_Tx").desc(),
                                                                       F.col("ID_Produit").asc())))
            .select("ID_Produit", "Nom_Produit", "Categorie", "Nb_Tx", F.col("Rang").cast("int")))


def top_clients(rf: DataFrame, dims: dict[str, DataFrame], n: int = 10, by: str = "revenue") -> DataFrame:
    """The ``n`` customers with the largest revenue (or amount); rank 1 is the top customer."""
    if by not in ("revenue", "amount"):
        raise ValueError("by must be 'revenue' or 'amount'")
    per = (rf.where(F.col("Client_rowid") != UNKNOWN).groupBy("Client_rowid")
           .agg(exact_sum("Revenu").alias("Revenu"), exact_sum("Montant").alias("Montant_Total")))
    named = lookup(per, dims["dim_client"].select("Client_rowid", "ID_Client", "Nom_Client", "Prenom_Client"),
                   "Client_rowid")
    measure = "Revenu" if by == "revenue" else "Montant_Total"
    order = [F.col(measure).desc(), F.col("ID_Client").asc()]
    top = named.orderBy(*order).limit(n)
    return (top.withColumn("Rang", F.row_number().over(Window.orderBy(*order)))
            .select("ID_Client", "Nom_Client", "Prenom_Client", "Revenu", "Montant_Total",
                    F.col("Rang").cast("int")))


def product_revenue(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    per = (rf.where(F.col("Produit_rowid") != UNKNOWN).groupBy("Produit_rowid")
           .agg(F.count(F.lit(1)).alias("Nb_Tx"), exact_sum("Revenu").alias("Revenu_Produit")))
    named = lookup(per, dims["dim_produit"].select("Produit_rowid", "ID_Produit", "Nom_Produit", "Categorie"),
                   "Produit_rowid")
    return named.select("ID_Produit", "Nom_Produit", "Categorie", "Nb_Tx", "Revenu_Produit")


def _branch_id(per: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Adds ID_Agence to rows keyed by Agence_rowid; the unknown member gives null."""
    return lookup(per, dims["dim_agence"].select("Agence_rowid", "ID_Agence"), "Agence_rowid")


def branch_expenses(fact_dep: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    per = (fact_dep.groupBy("Agence_rowid", "Categorie_Depense_rowid")
           .agg(F.count(F.lit(1)).alias("Nb_Depenses"), exact_sum("Montant").alias("Montant_Total")))
    per = lookup(_branch_id(per, dims), dims["dim_categorie_depense"], "Categorie_Depense_rowid")
    return per.select("ID_Agence", "Categorie_Depense", "Nb_Depenses", "Montant_Total")


def branch_margin(rf: DataFrame, fact_dep: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Revenue, expenses, net margin and margin rate per branch; the unknown
    branches form one row with a null id."""
    rev = rf.groupBy("Agence_rowid").agg(F.sum("Revenu").alias("rev"))
    dep = fact_dep.groupBy("Agence_rowid").agg(F.sum("Montant").alias("dep"))
    both = rev.join(dep, "Agence_rowid", "full")
    both = _branch_id(both, dims)
    revenu = F.coalesce(F.col("rev"), F.lit(0)).cast("double")
    depenses = F.coalesce(F.col("dep"), F.lit(0)).cast("double")
    marge = (F.coalesce(F.col("rev"), F.lit(0)) - F.coalesce(F.col("dep"), F.lit(0))).cast("double")
    return both.select("ID_Agence", revenu.alias("Revenu"), depenses.alias("Depenses"),
                       marge.alias("Marge_Nette"),
                       F.when(revenu != 0, marge / revenu).alias("Taux_Marge"))


def global_profit(rf: DataFrame, fact_dep: DataFrame) -> DataFrame:
    """Total revenue minus total expenses, unknown branches included."""
    signed = rf.select(F.col("Revenu").alias("v")).unionByName(fact_dep.select((-F.col("Montant")).alias("v")))
    return signed.agg(exact_sum("v").alias("Benefice_Global"))


def branch_ranking(margins: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Known branches ranked by net margin; equal margins share a rank."""
    known = margins.where(F.col("ID_Agence").isNotNull())
    named = lookup(known, dims["dim_agence"].select("ID_Agence", "Nom_Agence"), "ID_Agence")
    # One row per branch: a small, bounded window.
    w = Window.orderBy(F.col("Marge_Nette").desc())
    return (named.select("ID_Agence", "Nom_Agence", "Marge_Nette", F.rank().over(w).cast("int").alias("Rang"))
            .orderBy("Rang", "ID_Agence"))


def _level(gid: F.Column, names: list[str]) -> F.Column:
    expr = F.when(gid == 0, F.lit(names[0]))
    return expr.when(gid == 1, F.lit(names[1])).otherwise(F.lit(names[2]))


def branch_product_performance(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    per = (rf.groupBy("Agence_rowid", "Produit_rowid")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount"), F.sum("Revenu").alias("rev")))
    per = _branch_id(per, dims)
    per = lookup(per, dims["dim_produit"].select("Produit_rowid", "ID_Produit"), "Produit_rowid")
    rolled = (per.rollup("ID_Agence", "ID_Produit")
              .agg(F.grouping_id().alias("gid"), F.sum("n").cast("bigint").alias("Nb_Tx"),
                   exact_sum("amount").alias("Montant_Total"), exact_sum("rev").alias("Revenu")))
    return rolled.select(_level(F.col("gid"), ["branch_product", "branch", "total"]).alias("level"),
                         "ID_Agence", "ID_Produit", "Nb_Tx", "Montant_Total", "Revenu")


def _geo(per: DataFrame) -> DataFrame:
    rolled = (per.rollup("Pays", "Ville")
              .agg(F.grouping_id().alias("gid"), F.sum("n").cast("bigint").alias("Nb_Tx"),
                   exact_sum("amount").alias("Montant_Total")))
    return rolled.select(_level(F.col("gid"), ["city", "country", "total"]).alias("level"),
                         "Pays", "Ville", "Nb_Tx", "Montant_Total")


def geo_activity_branch(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    per = (rf.where(F.col("Agence_rowid") != UNKNOWN).groupBy("Agence_rowid")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount")))
    per = per.join(dims["dim_agence"].select("Agence_rowid", "Pays", "Ville"), "Agence_rowid")
    return _geo(per)


def geo_activity_customer(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    per = (rf.where(F.col("Client_rowid") != UNKNOWN).groupBy("Client_rowid")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount")))
    per = per.join(dims["dim_client"].select("Client_rowid", "Pays", "Ville"), "Client_rowid")
    return _geo(per)


def _revenue_and_expenses(rf: DataFrame, fact_dep: DataFrame, keys: list[str]) -> DataFrame:
    """Summed ``rev`` and ``dep`` per ``keys`` and month; facts outside the calendar have a null month."""
    rev = rf.select(*keys, F.trunc("Date_Transaction", "month").alias("YearMonth"), F.col("Revenu").alias("rev"),
                    F.lit(None).cast("decimal(18,2)").alias("dep"))
    dep = fact_dep.select(*keys, F.trunc(date_of(F.col("idDate")), "month").alias("YearMonth"),
                          F.lit(None).cast("decimal(18,2)").alias("rev"), F.col("Montant").alias("dep"))
    return rev.unionByName(dep).groupBy(*keys, "YearMonth").agg(F.sum("rev").alias("rev"), F.sum("dep").alias("dep"))


def revenue_vs_expenses_monthly(rf: DataFrame, fact_dep: DataFrame) -> DataFrame:
    """Revenue, expenses and margin per month, from the first month to the last.

    Facts outside the calendar add up in a further row without a month, so that all margins make up the profit."""
    per = _revenue_and_expenses(rf, fact_dep, [])
    months = (per.agg(F.min("YearMonth").alias("lo"), F.max("YearMonth").alias("hi"))
              .where(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("YearMonth")))
    filled = months.join(per, "YearMonth", "left").unionByName(per.where(F.col("YearMonth").isNull()))
    r = F.coalesce(F.col("rev"), F.lit(0))
    d = F.coalesce(F.col("dep"), F.lit(0))
    return filled.select("YearMonth", r.cast("double").alias("Revenu"), d.cast("double").alias("Depenses"),
                         (r - d).cast("double").alias("Marge")).orderBy(F.col("YearMonth").asc_nulls_last())


# Reference SQL (DuckDB) ------------------------------------------------------------------
_STAR = f"({STAR_SLICE_SQL})"
_DEP = f"""(SELECT f.Montant, a.ID_Agence, k.Categorie_Depense,
                  CASE WHEN f.idDate IS NOT NULL
                       THEN make_date(f.idDate // 10000, (f.idDate // 100) % 100, f.idDate % 100) END AS d
           FROM ({FACT_DEPENSES_SQL}) f
           LEFT JOIN ({DIM_AGENCE_SQL}) a ON f.Agence_rowid = a.Agence_rowid
           LEFT JOIN ({DIM_CATEGORIE_DEPENSE_SQL}) k ON f.Categorie_Depense_rowid = k.Categorie_Depense_rowid)"""

KPI_TOTALS_SQL = f"""
SELECT count(*) AS Total_Transactions, CAST(coalesce(sum(Montant), 0) AS DOUBLE) AS Montant_Total,
       CAST(coalesce(sum(Revenu), 0) AS DOUBLE) AS Revenu_Total
FROM {_STAR}
"""


def _trend_sql(period: str, step: str, key: str, key_type: str) -> str:
    return f"""
WITH per AS (SELECT {period} AS k, count(*) AS n, sum(Montant) AS a FROM {_STAR}
             WHERE Date_Transaction IS NOT NULL GROUP BY 1),
     ks AS (SELECT unnest(generate_series((SELECT min(k) FROM per), (SELECT max(k) FROM per){step})) AS k),
     f AS (SELECT CAST(ks.k AS {key_type}) AS {key}, coalesce(n, 0) AS Nb_Tx,
                  CAST(coalesce(a, 0) AS DOUBLE) AS Montant_Total
           FROM ks LEFT JOIN per ON ks.k = per.k)
SELECT {key}, Nb_Tx, Montant_Total,
       CASE WHEN lag(Nb_Tx) OVER w <> 0
            THEN CAST(Nb_Tx - lag(Nb_Tx) OVER w AS DOUBLE) / lag(Nb_Tx) OVER w END AS Nb_Tx_Change,
       CASE WHEN lag(Montant_Total) OVER w <> 0
            THEN (Montant_Total - lag(Montant_Total) OVER w) / lag(Montant_Total) OVER w END AS Montant_Change
FROM f WINDOW w AS (ORDER BY {key})
"""


ACTIVITY_TREND_MONTHLY_SQL = _trend_sql("date_trunc('month', Date_Transaction)::DATE", ", INTERVAL 1 MONTH",
                                        "YearMonth", "DATE")
ACTIVITY_TREND_YEARLY_SQL = _trend_sql("year(Date_Transaction)", "", "Year", "INTEGER")

MOST_USED_PRODUCTS_SQL = f"""
SELECT ID_Produit, Nom_Produit, Categorie, count(*) AS Nb_Tx,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ID_Produit) AS INTEGER) AS Rang
FROM {_STAR} WHERE ID_Produit IS NOT NULL
GROUP BY ID_Produit, Nom_Produit, Categorie
ORDER BY Rang LIMIT 10
"""

TOP_CLIENTS_SQL = f"""
SELECT s.ID_Client, c.Nom_Client, c.Prenom_Client, CAST(sum(Revenu) AS DOUBLE) AS Revenu,
       CAST(sum(Montant) AS DOUBLE) AS Montant_Total,
       CAST(row_number() OVER (ORDER BY sum(Revenu) DESC, s.ID_Client) AS INTEGER) AS Rang
FROM {_STAR} s JOIN ({DIM_CLIENT_SQL}) c ON s.ID_Client = c.ID_Client
GROUP BY s.ID_Client, c.Nom_Client, c.Prenom_Client
ORDER BY Rang LIMIT 10
"""

PRODUCT_REVENUE_SQL = f"""
SELECT ID_Produit, Nom_Produit, Categorie, count(*) AS Nb_Tx, CAST(sum(Revenu) AS DOUBLE) AS Revenu_Produit
FROM {_STAR} WHERE ID_Produit IS NOT NULL
GROUP BY ID_Produit, Nom_Produit, Categorie
"""

BRANCH_EXPENSES_SQL = f"""
SELECT ID_Agence, Categorie_Depense, count(*) AS Nb_Depenses, CAST(sum(Montant) AS DOUBLE) AS Montant_Total
FROM {_DEP} GROUP BY ID_Agence, Categorie_Depense
"""

BRANCH_MARGIN_SQL = f"""
WITH r AS (SELECT ID_Agence, sum(Revenu) AS rev FROM {_STAR} GROUP BY ID_Agence),
     d AS (SELECT ID_Agence, sum(Montant) AS dep FROM {_DEP} GROUP BY ID_Agence),
     j AS (SELECT coalesce(r.ID_Agence, d.ID_Agence) AS ID_Agence,
                  CAST(coalesce(rev, 0) AS DOUBLE) AS Revenu, CAST(coalesce(dep, 0) AS DOUBLE) AS Depenses,
                  CAST(coalesce(rev, 0) - coalesce(dep, 0) AS DOUBLE) AS Marge_Nette
           FROM r FULL JOIN d ON r.ID_Agence IS NOT DISTINCT FROM d.ID_Agence)
SELECT ID_Agence, Revenu, Depenses, Marge_Nette,
       CASE WHEN Revenu <> 0 THEN Marge_Nette / Revenu END AS Taux_Marge
FROM j
"""

GLOBAL_PROFIT_SQL = f"""
SELECT CAST((SELECT coalesce(sum(Revenu), 0) FROM {_STAR}) - (SELECT coalesce(sum(Montant), 0) FROM {_DEP})
            AS DOUBLE) AS Benefice_Global
"""

BRANCH_RANKING_SQL = f"""
SELECT m.ID_Agence, a.Nom_Agence, m.Marge_Nette,
       CAST(rank() OVER (ORDER BY m.Marge_Nette DESC) AS INTEGER) AS Rang
FROM ({BRANCH_MARGIN_SQL}) m JOIN ({DIM_AGENCE_SQL}) a ON m.ID_Agence = a.ID_Agence
"""

BRANCH_PRODUCT_PERFORMANCE_SQL = f"""
SELECT CASE grouping(ID_Agence, ID_Produit) WHEN 0 THEN 'branch_product' WHEN 1 THEN 'branch' ELSE 'total' END
         AS level,
       ID_Agence, ID_Produit, count(*) AS Nb_Tx, CAST(sum(Montant) AS DOUBLE) AS Montant_Total,
       CAST(sum(Revenu) AS DOUBLE) AS Revenu
FROM {_STAR} GROUP BY ROLLUP (ID_Agence, ID_Produit)
"""


def _geo_sql(pays: str, ville: str, known: str) -> str:
    return f"""
SELECT CASE grouping({pays}, {ville}) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       {pays} AS Pays, {ville} AS Ville, count(*) AS Nb_Tx, CAST(sum(Montant) AS DOUBLE) AS Montant_Total
FROM {_STAR} WHERE {known} IS NOT NULL GROUP BY ROLLUP ({pays}, {ville})
"""


GEO_ACTIVITY_BRANCH_SQL = _geo_sql("Pays_Agence", "Ville_Agence", "ID_Agence")
GEO_ACTIVITY_CUSTOMER_SQL = _geo_sql("Pays_Client", "Ville_Client", "ID_Client")

REVENUE_VS_EXPENSES_MONTHLY_SQL = f"""
WITH u AS (SELECT date_trunc('month', Date_Transaction)::DATE AS m, Revenu AS rev, 0 AS dep FROM {_STAR}
           UNION ALL SELECT date_trunc('month', d)::DATE, 0, Montant FROM {_DEP}),
     ms AS (SELECT unnest(generate_series((SELECT min(m) FROM u), (SELECT max(m) FROM u), INTERVAL 1 MONTH))::DATE AS m),
     g AS (SELECT * FROM u UNION ALL SELECT m, 0, 0 FROM ms)
SELECT m AS YearMonth, CAST(sum(rev) AS DOUBLE) AS Revenu, CAST(sum(dep) AS DOUBLE) AS Depenses,
       CAST(sum(rev) - sum(dep) AS DOUBLE) AS Marge
FROM g GROUP BY m
"""


# Added measures ----------------------------------------------------------------------------------
def branch_expense_trend_monthly(fact_dep: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Expenses per month and category, every month from the first to the last month
    with expenses (empty months 0), with the change on the category's previous month."""
    dated = fact_dep.where(F.col("idDate").isNotNull()).withColumn(
        "YearMonth", F.trunc(date_of(F.col("idDate")), "month"))
    per = (dated.groupBy("YearMonth", "Categorie_Depense_rowid")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount")))
    lo, hi = per.agg(F.min("YearMonth"), F.max("YearMonth")).collect()[0]
    if lo is None:
        lo = hi = datetime.date(1970, 1, 1)
    # Categories times months: a grid bounded by the calendar span.
    grid = (per.select("Categorie_Depense_rowid").distinct()
            .select("Categorie_Depense_rowid",
                    F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("YearMonth")))
    filled = grid.join(per, ["YearMonth", "Categorie_Depense_rowid"], "left")
    filled = lookup(filled, dims["dim_categorie_depense"], "Categorie_Depense_rowid")
    w = Window.partitionBy("Categorie_Depense").orderBy("YearMonth")   # one row per month
    total = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    prev = F.lag(total).over(w)
    return filled.select("YearMonth", "Categorie_Depense",
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("Nb_Depenses"),
                         total.alias("Montant_Total"),
                         F.when(prev.isNotNull() & (prev != 0), (total - prev) / prev).alias("Montant_Change"))


def customer_lifetime_summary(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per known customer: first and last active month, number of active months,
    months from the last active month to the latest month of all activity,
    transactions and revenue."""
    dated = rf.where((F.col("Client_rowid") != UNKNOWN) & F.col("Date_Transaction").isNotNull())
    monthly = (dated.groupBy("Client_rowid", F.trunc("Date_Transaction", "month").alias("m"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("Revenu").alias("rev")))
    latest = monthly.agg(F.max("m")).collect()[0][0]
    per = monthly.groupBy("Client_rowid").agg(
        F.min("m").alias("First_Month"), F.max("m").alias("Last_Month"),
        F.count(F.lit(1)).alias("Active_Months"), F.sum("n").cast("bigint").alias("Nb_Tx"),
        exact_sum("rev").alias("Revenu_Total"))
    per = per.withColumn("Months_Since_Last", F.months_between(F.lit(latest), F.col("Last_Month")).cast("int"))
    named = per.join(dims["dim_client"].select("Client_rowid", "ID_Client"), "Client_rowid")
    return named.select("ID_Client", "First_Month", "Last_Month", "Active_Months", "Months_Since_Last", "Nb_Tx",
                        "Revenu_Total")


BRANCH_EXPENSE_TREND_MONTHLY_SQL = f"""
WITH d AS (SELECT date_trunc('month', d)::DATE AS m, Categorie_Depense, Montant FROM {_DEP} WHERE d IS NOT NULL),
     per AS (SELECT m, Categorie_Depense, count(*) AS n, sum(Montant) AS a FROM d GROUP BY 1, 2),
     ms AS (SELECT unnest(generate_series((SELECT min(m) FROM per), (SELECT max(m) FROM per), INTERVAL 1 MONTH))::DATE
                   AS m),
     g AS (SELECT ms.m, c.Categorie_Depense FROM ms CROSS JOIN (SELECT DISTINCT Categorie_Depense FROM per) c),
     f AS (SELECT g.m AS YearMonth, g.Categorie_Depense, coalesce(n, 0) AS Nb_Depenses,
                  CAST(coalesce(a, 0) AS DOUBLE) AS Montant_Total
           FROM g LEFT JOIN per ON g.m = per.m AND g.Categorie_Depense = per.Categorie_Depense)
SELECT YearMonth, Categorie_Depense, Nb_Depenses, Montant_Total,
       CASE WHEN lag(Montant_Total) OVER w <> 0
            THEN (Montant_Total - lag(Montant_Total) OVER w) / lag(Montant_Total) OVER w END AS Montant_Change
FROM f WINDOW w AS (PARTITION BY Categorie_Depense ORDER BY YearMonth)
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH s AS (SELECT ID_Client, date_trunc('month', Date_Transaction)::DATE AS m, Revenu FROM {_STAR}
           WHERE ID_Client IS NOT NULL AND Date_Transaction IS NOT NULL),
     latest AS (SELECT max(m) AS l FROM s)
SELECT ID_Client, min(m) AS First_Month, max(m) AS Last_Month, count(DISTINCT m) AS Active_Months,
       CAST(date_diff('month', max(m), (SELECT l FROM latest)) AS INTEGER) AS Months_Since_Last,
       count(*) AS Nb_Tx, CAST(sum(Revenu) AS DOUBLE) AS Revenu_Total
FROM s GROUP BY ID_Client
"""


def branch_monthly_margin(rf: DataFrame, fact_dep: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Revenue, expenses and margin per branch and month; each fact is summed per
    (branch key, month) before the two meet, the unknown branches forming one
    branch with a null id and the facts outside the calendar one month without a date."""
    both = _branch_id(_revenue_and_expenses(rf, fact_dep, ["Agence_rowid"]), dims)
    r = F.coalesce(F.col("rev"), F.lit(0))
    d = F.coalesce(F.col("dep"), F.lit(0))
    return both.select("ID_Agence", "YearMonth", r.cast("double").alias("Revenu"), d.cast("double").alias("Depenses"),
                       (r - d).cast("double").alias("Marge_Nette"))


BRANCH_MONTHLY_MARGIN_SQL = f"""
WITH r AS (SELECT ID_Agence, date_trunc('month', Date_Transaction)::DATE AS m, sum(Revenu) AS rev FROM {_STAR}
           GROUP BY 1, 2),
     d AS (SELECT ID_Agence, date_trunc('month', d)::DATE AS m, sum(Montant) AS dep FROM {_DEP}
           GROUP BY 1, 2)
SELECT coalesce(r.ID_Agence, d.ID_Agence) AS ID_Agence, coalesce(r.m, d.m) AS YearMonth,
       CAST(coalesce(rev, 0) AS DOUBLE) AS Revenu, CAST(coalesce(dep, 0) AS DOUBLE) AS Depenses,
       CAST(coalesce(rev, 0) - coalesce(dep, 0) AS DOUBLE) AS Marge_Nette
FROM r FULL JOIN d ON r.ID_Agence IS NOT DISTINCT FROM d.ID_Agence AND r.m IS NOT DISTINCT FROM d.m
"""


def branch_customer_overlap(rf: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Known customers with transactions at two or more known branches: per
    (customer, branch) the transactions there and their share of the customer's
    transactions at known branches.  Rows are first summed per (customer, branch),
    so the per-customer window holds at most one row per branch."""
    per = (rf.where((F.col("Client_rowid") != UNKNOWN) & (F.col("Agence_rowid") != UNKNOWN))
           .groupBy("Client_rowid", "Agence_rowid").agg(F.count(F.lit(1)).alias("Nb_Tx")))
    w = Window.partitionBy("Client_rowid")
    shared = (per.withColumn("_branches", F.count(F.lit(1)).over(w))
              .withColumn("_total", F.sum("Nb_Tx").over(w))
              .where(F.col("_branches") >= 2))
    named = lookup(_branch_id(shared, dims), dims["dim_client"].select("Client_rowid", "ID_Client"), "Client_rowid")
    return named.select("ID_Client", "ID_Agence", "Nb_Tx", (F.col("Nb_Tx") / F.col("_total")).alias("Part"))


BRANCH_CUSTOMER_OVERLAP_SQL = f"""
WITH p AS (SELECT ID_Client, ID_Agence, count(*) AS Nb_Tx FROM {_STAR}
           WHERE ID_Client IS NOT NULL AND ID_Agence IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT *, count(*) OVER (PARTITION BY ID_Client) AS nb, sum(Nb_Tx) OVER (PARTITION BY ID_Client) AS tot FROM p)
SELECT ID_Client, ID_Agence, Nb_Tx, Nb_Tx / tot AS Part FROM w WHERE nb >= 2
"""
