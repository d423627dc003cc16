"""Star-schema warehouse: calendar, five dimensions, two facts and the star slice.

Dimensions carry surrogate keys from a register that never forgets a member
(``keys.extend_register``), so keys survive every reload.
Facts replace natural ids with surrogate keys through ``lookup``: a left join that
broadcasts a dimension only after checking its size and that serves the hottest
keys of a large dimension by broadcast too, so one customer holding a large share
of the transactions cannot overload a single join task.  Ids without a dimension
row map to the unknown member -1, so fact totals always reconcile with the ODS.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.joins import BROADCAST_ROW_LIMIT
from comptoir.operators.keys import extend_register, with_keys
from comptoir.operators.ods import (
    ODS_AGENCE_SQL,
    ODS_CLIENT_SQL,
    ODS_DEPENSES_SQL,
    ODS_PRODUIT_SQL,
    ODS_TRANSACTIONS_SQL,
)
from comptoir.schemas import CALENDAR, CALENDAR_END, CALENDAR_START

UNKNOWN = -1

# A key is served by broadcast when it holds at least this share of the fact rows;
# there are at most 1 / HOT_SHARE such keys.  Hot keys are found on a sample of
# this fraction of the rows.
HOT_SHARE = 0.001
HOT_SAMPLE = 0.01


def hot_keys(fact: DataFrame, on: str, hot_share: float = HOT_SHARE, fraction: float = HOT_SAMPLE) -> list:
    """Keys holding about ``hot_share`` of the rows or more, found on a seeded
    sample of the key column (at most ``1 / hot_share`` keys come back).  Only the
    choice of join path depends on the sample; the join result does not."""
    sample = fact.select(on).where(F.col(on).isNotNull()).sample(fraction=fraction, seed=17)
    counts = sample.groupBy(on).count()
    total = counts.agg(F.sum("count")).collect()[0][0] or 0
    if total == 0:
        return []
    threshold = max(2, int(total * hot_share))
    return [r[0] for r in counts.where(F.col("count") >= threshold).select(on).collect()]


def lookup(fact: DataFrame, dim: DataFrame, on: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
           hot_share: float = HOT_SHARE) -> DataFrame:
    """Left join of ``fact`` to ``dim`` (unique on ``on``), sized and skew-aware.

    * A dimension of at most ``max_broadcast_rows`` rows (checked by counting) is
      broadcast and the fact is not shuffled at all.
    * A larger dimension is joined by shuffle, except for the keys that hold at
      least ``hot_share`` of the fact rows: their few dimension rows (at most
      ``1 / hot_share``) are broadcast to the tasks that read those fact rows.
    """
    n_dim = dim.limit(max_broadcast_rows + 1).count()
    if n_dim <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, "left")
    hot = hot_keys(fact, on, hot_share)
    if not hot:
        return fact.join(dim, on, "left")
    is_hot = F.col(on).isin(hot)
    hot_rows = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), on, "left")
    cold_rows = fact.where(~is_hot | F.col(on).isNull()).join(dim, on, "left")
    return hot_rows.unionByName(cold_rows)


# Calendar ----------------------------------------------------------------------------
def week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January."""
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def id_date(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_span(clean_tx: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> tuple[str, str]:
    """The default span widened just enough to take in every transaction date."""
    row = clean_tx.agg(F.min("Date_Transaction").alias("lo"), F.max("Date_Transaction").alias("hi")).collect()[0]
    lo = min(start, row["lo"].isoformat()) if row["lo"] else start
    hi = max(end, row["hi"].isoformat()) if row["hi"] else end
    return lo, hi


def calendar_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                 holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, US-English names,
    Sunday = 1.  ``holidays`` (column ``date``) sets IsHoliday; none by default."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("d"))
    dow = F.dayofweek("d")
    cal = days.select(
        id_date(F.col("d")).alias("ID_Date"),
        F.col("d").alias("Date_calendrier"),
        F.year("d").alias("Year"),
        F.month("d").alias("Month"),
        F.dayofmonth("d").alias("Day"),
        week_of_year(F.col("d")).alias("Week"),
        F.quarter("d").alias("Quarter"),
        dow.alias("DayOfWeek"),
        F.date_format("d", "EEEE").alias("DayName"),
        F.date_format("d", "MMMM").alias("MonthName"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("IsWeekend"),
        F.lit(0).alias("IsHoliday"),
    )
    if holidays is not None:
        marks = F.broadcast(holidays.select(F.col("date").alias("Date_calendrier")).distinct()
                            .withColumn("_h", F.lit(1)))
        cal = (cal.join(marks, "Date_calendrier", "left")
               .withColumn("IsHoliday", F.coalesce(F.col("_h"), F.lit(0))).drop("_h"))
    return cal.select(*[F.col(f.name).cast(f.dataType) for f in CALENDAR.fields])


# Dimensions ------------------------------------------------------------------------------
# Dimension -> (ODS table, natural key, surrogate key).
DIMENSIONS = {"dim_client": ("client", "ID_Client", "Client_rowid"),
              "dim_produit": ("produit", "ID_Produit", "Produit_rowid"),
              "dim_agence": ("agence", "ID_Agence", "Agence_rowid"),
              "dim_type_transaction": ("transactions", "Type_Transaction", "Type_Transaction_rowid"),
              "dim_categorie_depense": ("depenses", "Categorie_Depense", "Categorie_Depense_rowid")}


def dimension_members(name: str, ods_rows: DataFrame) -> DataFrame:
    """The dimension's members, one row each: whole ODS rows of customers, products and
    branches, and the distinct types and categories."""
    table, key, _ = DIMENSIONS[name]
    return ods_rows.select(key).distinct() if table in ("transactions", "depenses") else ods_rows


def dimension_register(name: str, ods_rows: DataFrame, register: DataFrame | None = None) -> DataFrame:
    """The key register of a dimension after a load of ``ods_rows``."""
    _, key, rowid = DIMENSIONS[name]
    return extend_register(ods_rows, key, rowid, register)


def dimension(name: str, ods_rows: DataFrame, register: DataFrame) -> DataFrame:
    """The dimension table: current members with their keys from the register."""
    _, key, rowid = DIMENSIONS[name]
    return with_keys(dimension_members(name, ods_rows), key, rowid, register)


# Facts ------------------------------------------------------------------------------------
def _in_default_calendar(d: Column) -> Column:
    return F.when(d.between(F.to_date(F.lit(CALENDAR_START)), F.to_date(F.lit(CALENDAR_END))), id_date(d))


def _known(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(UNKNOWN)).cast("bigint").alias(c)


def fact_transactions(ods_tx: DataFrame, dims: dict[str, DataFrame], carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ODS transaction with surrogate keys; unknown members are -1.
    Columns of ``ods_tx`` named by ``carry`` follow unchanged."""
    f = ods_tx
    f = lookup(f, dims["dim_client"].select("ID_Client", "Client_rowid"), "ID_Client")
    f = lookup(f, dims["dim_type_transaction"], "Type_Transaction")
    f = lookup(f, dims["dim_agence"].select("ID_Agence", "Agence_rowid"), "ID_Agence")
    f = lookup(f, dims["dim_produit"].select("ID_Produit", "Produit_rowid"), "ID_Produit")
    return f.select("ID_Transaction", _in_default_calendar(F.col("Date_Transaction")).alias("idDate"),
                    _known("Client_rowid"), _known("Type_Transaction_rowid"), _known("Agence_rowid"),
                    _known("Produit_rowid"), "Montant", *carry)


def fact_depenses(ods_dep: DataFrame, dims: dict[str, DataFrame], carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ODS expense with branch, category and date keys."""
    f = lookup(ods_dep, dims["dim_agence"].select("ID_Agence", "Agence_rowid"), "ID_Agence")
    f = lookup(f, dims["dim_categorie_depense"], "Categorie_Depense")
    return f.select("ID_Depense", _in_default_calendar(F.col("Date_Depense")).alias("idDate"),
                    _known("Agence_rowid"), F.col("Categorie_Depense_rowid").cast("bigint"), "Montant", *carry)


def date_of(id_date_col: Column) -> Column:
    return F.make_date((id_date_col / 10000).cast("int"), ((id_date_col / 100) % 100).cast("int"),
                       (id_date_col % 100).cast("int"))


def revenue(amount: Column, rate: Column, fee: Column) -> Column:
    """Bank income of one transaction: the amount times the rate in percent,
    rounded to cents half away from zero, plus the fee; missing rate or fee is 0."""
    interest = F.round(amount * F.coalesce(rate, F.lit(0)) / F.lit(100), 2)
    return (interest + F.coalesce(fee, F.lit(0))).cast("decimal(18,2)")


STAR_COLUMNS = ["ID_Transaction", "Date_Transaction", "ID_Client", "Segment_Client", "Ville_Client",
                "Pays_Client", "ID_Produit", "Nom_Produit", "Categorie", "ID_Agence", "Nom_Agence",
                "Ville_Agence", "Pays_Agence", "Type_Transaction", "Montant", "Revenu"]


def star_slice(fact_tx: DataFrame, dims: dict[str, DataFrame], date_from: str | None = None,
               date_to: str | None = None, id_agence: int | None = None, id_produit: int | None = None,
               segment: str | None = None, ville: str | None = None) -> DataFrame:
    """Transaction facts with their customer, product, branch, type, date and revenue."""
    clients = dims["dim_client"].select("Client_rowid", "ID_Client", "Segment_Client",
                                        F.col("Ville").alias("Ville_Client"), F.col("Pays").alias("Pays_Client"))
    products = dims["dim_produit"].select("Produit_rowid", "ID_Produit", "Nom_Produit", "Categorie",
                                          "Taux_Interet", "Frais_Gestion")
    branches = dims["dim_agence"].select("Agence_rowid", "ID_Agence", "Nom_Agence",
                                         F.col("Ville").alias("Ville_Agence"), F.col("Pays").alias("Pays_Agence"))
    s = fact_tx
    if date_from is not None:
        s = s.where(F.col("idDate") >= int(date_from.replace("-", "")))
    if date_to is not None:
        s = s.where(F.col("idDate") <= int(date_to.replace("-", "")))
    s = lookup(s, clients, "Client_rowid")
    s = lookup(s, products, "Produit_rowid")
    s = lookup(s, branches, "Agence_rowid")
    s = lookup(s, dims["dim_type_transaction"], "Type_Transaction_rowid")
    s = s.withColumn("Date_Transaction", date_of(F.col("idDate")))
    s = s.withColumn("Revenu", F.when(F.col("ID_Produit").isNull(), F.lit(0).cast("decimal(18,2)"))
                     .otherwise(revenue(F.col("Montant"), F.col("Taux_Interet"), F.col("Frais_Gestion"))))
    if id_agence is not None:
        s = s.where(F.col("ID_Agence") == F.lit(id_agence))
    if id_produit is not None:
        s = s.where(F.col("ID_Produit") == F.lit(id_produit))
    if segment is not None:
        s = s.where(F.col("Segment_Client") == F.lit(segment))
    if ville is not None:
        s = s.where(F.col("Ville_Client") == F.lit(ville))
    return s.select(*STAR_COLUMNS)


# Reference SQL (DuckDB) -----------------------------------------------------------------------
CALENDAR_SQL = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS ID_Date, d::DATE AS Date_calendrier,
       year(d)::INT AS Year, month(d)::INT AS Month, day(d)::INT AS Day,
       CAST(floor((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) / 7) + 1 AS INT) AS Week,
       quarter(d)::INT AS Quarter, (dayofweek(d) + 1)::INT AS DayOfWeek,
       dayname(d) AS DayName, monthname(d) AS MonthName,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend, 0 AS IsHoliday
FROM (SELECT unnest(generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY))::DATE AS d)
"""

DIM_CLIENT_SQL = f"SELECT row_number() OVER (ORDER BY ID_Client) AS Client_rowid, * FROM ({ODS_CLIENT_SQL})"
DIM_PRODUIT_SQL = f"SELECT row_number() OVER (ORDER BY ID_Produit) AS Produit_rowid, * FROM ({ODS_PRODUIT_SQL})"
DIM_AGENCE_SQL = f"SELECT row_number() OVER (ORDER BY ID_Agence) AS Agence_rowid, * FROM ({ODS_AGENCE_SQL})"
DIM_TYPE_TRANSACTION_SQL = f"""
SELECT row_number() OVER (ORDER BY Type_Transaction) AS Type_Transaction_rowid, Type_Transaction
FROM (SELECT DISTINCT Type_Transaction FROM ({ODS_TRANSACTIONS_SQL}))
"""
DIM_CATEGORIE_DEPENSE_SQL = f"""
SELECT row_number() OVER (ORDER BY Categorie_Depense) AS Categorie_Depense_rowid, Categorie_Depense
FROM (SELECT DISTINCT Categorie_Depense FROM ({ODS_DEPENSES_SQL}))
"""

_ID_DATE_SQL = ("CASE WHEN {d} BETWEEN DATE '" + CALENDAR_START + "' AND DATE '" + CALENDAR_END +
                "' THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) END")

FACT_TRANSACTIONS_SQL = f"""
SELECT t.ID_Transaction, {_ID_DATE_SQL.format(d='t.Date_Transaction')} AS idDate,
       coalesce(c.Client_rowid, -1) AS Client_rowid, y.Type_Transaction_rowid,
       coalesce(a.Agence_rowid, -1) AS Agence_rowid, coalesce(p.Produit_rowid, -1) AS Produit_rowid, t.Montant
FROM ({ODS_TRANSACTIONS_SQL}) t
LEFT JOIN ({DIM_CLIENT_SQL}) c ON t.ID_Client = c.ID_Client
LEFT JOIN ({DIM_TYPE_TRANSACTION_SQL}) y ON t.Type_Transaction = y.Type_Transaction
LEFT JOIN ({DIM_AGENCE_SQL}) a ON t.ID_Agence = a.ID_Agence
LEFT JOIN ({DIM_PRODUIT_SQL}) p ON t.ID_Produit = p.ID_Produit
"""

FACT_DEPENSES_SQL = f"""
SELECT e.ID_Depense, {_ID_DATE_SQL.format(d='e.Date_Depense')} AS idDate,
       coalesce(a.Agence_rowid, -1) AS Agence_rowid, k.Categorie_Depense_rowid, e.Montant
FROM ({ODS_DEPENSES_SQL}) e
LEFT JOIN ({DIM_AGENCE_SQL}) a ON e.ID_Agence = a.ID_Agence
LEFT JOIN ({DIM_CATEGORIE_DEPENSE_SQL}) k ON e.Categorie_Depense = k.Categorie_Depense
"""

STAR_SLICE_SQL = f"""
SELECT f.ID_Transaction,
       CASE WHEN f.idDate IS NOT NULL THEN make_date(f.idDate // 10000, (f.idDate // 100) % 100, f.idDate % 100)
       END AS Date_Transaction,
       c.ID_Client, c.Segment_Client, c.Ville AS Ville_Client, c.Pays AS Pays_Client,
       p.ID_Produit, p.Nom_Produit, p.Categorie,
       a.ID_Agence, a.Nom_Agence, a.Ville AS Ville_Agence, a.Pays AS Pays_Agence,
       y.Type_Transaction, f.Montant,
       CASE WHEN p.ID_Produit IS NULL THEN 0::DECIMAL(18,2)
            ELSE CAST(round(f.Montant * coalesce(p.Taux_Interet, 0) / 100, 2) + coalesce(p.Frais_Gestion, 0)
                      AS DECIMAL(18,2)) END AS Revenu
FROM ({FACT_TRANSACTIONS_SQL}) f
LEFT JOIN ({DIM_CLIENT_SQL}) c ON f.Client_rowid = c.Client_rowid
LEFT JOIN ({DIM_PRODUIT_SQL}) p ON f.Produit_rowid = p.Produit_rowid
LEFT JOIN ({DIM_AGENCE_SQL}) a ON f.Agence_rowid = a.Agence_rowid
LEFT JOIN ({DIM_TYPE_TRANSACTION_SQL}) y ON f.Type_Transaction_rowid = y.Type_Transaction_rowid
"""
