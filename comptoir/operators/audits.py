"""Data-quality audits of the deliveries and of the operational store.

All audits group on record ids (unique per transaction, so no hot key) or on
small dimensions; comparisons of whole deliveries use ordered structs, so
"do the copies differ" is a min/max aggregate rather than a pairwise join.
"""

from __future__ import annotations

import decimal
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.parse import (
    exact_sum,
    month_start,
    parse_amount,
    parse_date,
    sql_parse_amount,
    sql_parse_date,
)
from comptoir.functions.text import sql_clean, sql_title
from comptoir.operators import ods
from comptoir.operators.cleaning import CUSTOMER_TEXT, clean_customer_columns, first_delivery
from comptoir.operators.ods import (
    ODS_AGENCE_SQL,
    ODS_CLIENT_SQL,
    ODS_DEPENSES_SQL,
    ODS_PRODUIT_SQL,
    ODS_TRANSACTIONS_SQL,
)
from comptoir.schemas import RECORD_ID

TX_VALUES = ["Date_Transaction", "ID_Client", "ID_Produit", "Type_Transaction", "Montant", "ID_Agence"]


def late_arrivals(account_tx: DataFrame) -> DataFrame:
    """Transactions by months between their date and their first delivery batch."""
    first = first_delivery(account_tx.select("ID_Transaction", "Date_Transaction", "Montant", "batch_id"),
                           "ID_Transaction")
    d = parse_date(F.col("Date_Transaction"))
    delay = ((F.floor(F.col("batch_id") / 100) * 12 + F.col("batch_id") % 100)
             - (F.year(d) * 12 + F.month(d))).cast("int")
    return (first.where(d.isNotNull())
            .select(delay.alias("delay_months"), F.coalesce(parse_amount(F.col("Montant")), F.lit(0)).alias("m"))
            .groupBy("delay_months").agg(F.count(F.lit(1)).alias("Nb_Tx"), exact_sum("m").alias("Montant_Total"))
            .orderBy("delay_months"))


def duplicate_deliveries(account_tx: DataFrame) -> DataFrame:
    """Transactions delivered more than once, and whether the copies differ in any
    raw value (null equal to null)."""
    values = F.struct(*TX_VALUES)
    per = account_tx.groupBy("ID_Transaction").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("batch_id").alias("n_batches"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return (per.where(F.col("n_rows") >= 2)
            .select("ID_Transaction", "n_rows", "n_batches", "first_batch", "last_batch",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def amount_corrections(account_tx: DataFrame) -> DataFrame:
    """Transactions whose raw amount text differs between the first and the last
    delivery, with the parsed change."""
    per = account_tx.groupBy("ID_Transaction").agg(
        F.min(F.struct("batch_id", "Montant")).alias("first"), F.max(F.struct("batch_id", "Montant")).alias("last"))
    rows = per.select("ID_Transaction", F.col("first.batch_id").alias("first_batch"),
                      F.col("first.Montant").alias("first_montant"), F.col("last.batch_id").alias("last_batch"),
                      F.col("last.Montant").alias("last_montant"))
    delta = (parse_amount(F.col("last_montant")) - parse_amount(F.col("first_montant"))).cast("decimal(19,2)")
    return (rows.where(~F.col("first_montant").eqNullSafe(F.col("last_montant")))
            .withColumn("delta", delta))


def customer_version_changes(bank_customer: DataFrame) -> DataFrame:
    """Per customer and delivery batch after the first: the cleaned attributes that
    differ from the previous delivered version (sorted names)."""
    versions = clean_customer_columns(bank_customer).dropDuplicates(["ID_Client", "batch_id"])
    w = Window.partitionBy("ID_Client").orderBy("batch_id")
    prev = {c: F.lag(c).over(w) for c in CUSTOMER_TEXT}
    with_prev = versions.select("ID_Client", "batch_id", F.lag("batch_id").over(w).alias("previous_batch"),
                                *CUSTOMER_TEXT, *[prev[c].alias(f"_p_{c}") for c in CUSTOMER_TEXT])
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in sorted(CUSTOMER_TEXT)])))
    return (with_prev.where(F.col("previous_batch").isNotNull())
            .select("ID_Client", "batch_id", "previous_batch", changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def orphan_references(ods: dict[str, DataFrame]) -> DataFrame:
    """Transactions whose customer, product or branch is null or has no ODS row.

    Transactions are first summed per referenced id, so a very active customer
    is one row when it meets the customer table."""
    tx = ods["transactions"]
    parts = []
    for reference, key, table in [("customer", "ID_Client", "client"), ("product", "ID_Produit", "produit"),
                                  ("branch", "ID_Agence", "agence")]:
        per = tx.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("Montant").alias("amount"))
        known = ods[table].select(key, F.lit(True).alias("_known"))
        j = per.join(known, key, "left")
        is_null = F.col(key).isNull()
        unknown = F.col(key).isNotNull() & F.col("_known").isNull()
        parts.append(j.agg(
            F.lit(reference).alias("reference"),
            F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint").alias("n_unknown"),
            exact_sum(F.when(is_null | unknown, F.col("amount"))).alias("Montant_Total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_load_check(landing: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct record ids and exact repeats per landing table and batch.

    Rows of one record within one batch are identical, so repeats are rows minus
    distinct ids; ids are counted with a two-step aggregation (exact, no
    per-group sets)."""
    out = None
    for table in ["bank_customer", "agency", "product_catalog", "account_tx", "branch_expense"]:
        key = RECORD_ID[table]
        per_id = landing[table].groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("n"))
        per_batch = per_id.groupBy("batch_id").agg(F.sum("n").cast("bigint").alias("row_count"),
                                                   F.count(F.lit(1)).alias("distinct_ids"))
        part = per_batch.select(F.lit(table).alias("table_name"), "batch_id", "row_count", "distinct_ids",
                                (F.col("row_count") - F.col("distinct_ids")).alias("repeated_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def delivery_quality_by_file(landing: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Rows and contract breaches per landed file; every delivered row is judged on its own values.

    Each table is reduced to one row per file before the tables and the manifest meet."""
    parts = [ods.checked_deliveries(table, landing[source]).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.size("reasons") > 0, 1)).alias("invalid")) for table, source in ods.LANDING_OF.items()]
    listed = manifest.groupBy("source_file").agg(F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("invalid"))
    every = functools.reduce(DataFrame.unionByName, [p.withColumn("listed", F.lit(False)) for p in parts], listed.withColumn("listed", F.lit(True)))
    per_file = every.groupBy("source_file").agg(F.max("listed").alias("Au_Manifeste"), F.sum("rows").alias("Nb_Lignes"), F.sum("invalid").alias("Nb_Invalides"))
    share = F.when(F.col("Nb_Lignes") > 0, F.col("Nb_Invalides") / F.col("Nb_Lignes"))
    return per_file.withColumn("Part_Invalides", share.cast("double"))


def expense_anomalies(ods_expenses: DataFrame, factor: float = 3) -> DataFrame:
    """Monthly totals of a branch and category above ``factor`` times their median.

    A branch and category has one total per month, so its sorted totals are a short array.  The comparison is exact."""
    totals = ods_expenses.groupBy("ID_Agence", "Categorie_Depense", month_start("Date_Depense").alias("YearMonth")).agg(F.sum("Montant").alias("total"))
    groups = totals.groupBy("ID_Agence", "Categorie_Depense").agg(F.array_sort(F.collect_list(F.struct("total", "YearMonth"))).alias("months"))
    n = F.size("months")
    middle = F.col("months")[F.floor((n - 1) / 2).cast("int")]["total"] + F.col("months")[F.floor(n / 2).cast("int")]["total"]
    rows = groups.withColumn("twice", middle).where("twice > 0").select("ID_Agence", "Categorie_Depense", "twice", F.inline("months"))
    median = F.col("twice").cast("double") / 2
    return (rows.where(F.col("total") * 2 > F.col("twice") * F.lit(decimal.Decimal(str(factor))))
            .select("ID_Agence", "Categorie_Depense", "YearMonth", F.col("total").cast("double").alias("Montant_Total"),
                    median.alias("Mediane_Mensuelle"), (F.col("total").cast("double") / median).alias("Ratio")))


# Reference SQL (DuckDB) ---------------------------------------------------------------------
LATE_ARRIVALS_SQL = f"""
WITH first AS (SELECT * FROM account_tx
               QUALIFY row_number() OVER (PARTITION BY ID_Transaction ORDER BY batch_id) = 1),
     p AS (SELECT batch_id, {sql_parse_date('Date_Transaction')} AS d, {sql_parse_amount('Montant')} AS m FROM first)
SELECT CAST((batch_id // 100) * 12 + batch_id % 100 - (year(d) * 12 + month(d)) AS INTEGER) AS delay_months,
       count(*) AS Nb_Tx, CAST(coalesce(sum(coalesce(m, 0)), 0) AS DOUBLE) AS Montant_Total
FROM p WHERE d IS NOT NULL GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT ID_Transaction, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT (Date_Transaction, ID_Client, ID_Produit, Type_Transaction, Montant, ID_Agence)) > 1
         AS conflicting
FROM account_tx GROUP BY ID_Transaction HAVING count(*) >= 2
"""

AMOUNT_CORRECTIONS_SQL = f"""
WITH f AS (SELECT ID_Transaction, batch_id AS first_batch, Montant AS first_montant FROM account_tx
           QUALIFY row_number() OVER (PARTITION BY ID_Transaction ORDER BY batch_id) = 1),
     l AS (SELECT ID_Transaction, batch_id AS last_batch, Montant AS last_montant FROM account_tx
           QUALIFY row_number() OVER (PARTITION BY ID_Transaction ORDER BY batch_id DESC) = 1)
SELECT f.ID_Transaction, first_batch, first_montant, last_batch, last_montant,
       CAST({sql_parse_amount('last_montant')} - {sql_parse_amount('first_montant')} AS DECIMAL(19,2)) AS delta
FROM f JOIN l USING (ID_Transaction)
WHERE first_montant IS DISTINCT FROM last_montant
"""

CUSTOMER_VERSIONS_SQL = f"""
SELECT DISTINCT ON (ID_Client, batch_id) ID_Client, batch_id,
       {sql_clean('Nom_Client')} AS Nom_Client, {sql_clean('Prenom_Client')} AS Prenom_Client,
       {sql_clean('Email')} AS Email, {sql_clean('Telephone')} AS Telephone,
       {sql_title(sql_clean('Ville'))} AS Ville, {sql_title(sql_clean('Pays'))} AS Pays,
       {sql_clean('Segment_Client')} AS Segment_Client
FROM bank_customer
"""

CUSTOMER_VERSION_CHANGES_SQL = f"""
WITH v AS ({CUSTOMER_VERSIONS_SQL}),
     p AS (SELECT *, lag(batch_id) OVER w AS previous_batch,
                  {', '.join(f'lag({c}) OVER w AS p_{c}' for c in CUSTOMER_TEXT)}
           FROM v WINDOW w AS (PARTITION BY ID_Client ORDER BY batch_id)),
     c AS (SELECT ID_Client, batch_id, previous_batch,
                  list_sort(list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END"
                                                     for c in sorted(CUSTOMER_TEXT))}], lambda x: x IS NOT NULL))
                    AS changed_columns
           FROM p WHERE previous_batch IS NOT NULL)
SELECT * FROM c WHERE len(changed_columns) > 0
"""


def _orphans_sql(reference: str, key: str, dim_sql: str) -> str:
    return f"""
SELECT '{reference}' AS reference,
       count(*) FILTER (WHERE t.{key} IS NULL) AS n_null,
       count(*) FILTER (WHERE t.{key} IS NOT NULL AND d.{key} IS NULL) AS n_unknown,
       CAST(coalesce(sum(t.Montant) FILTER (WHERE t.{key} IS NULL OR d.{key} IS NULL), 0) AS DOUBLE) AS Montant_Total
FROM ({ODS_TRANSACTIONS_SQL}) t LEFT JOIN ({dim_sql}) d ON t.{key} = d.{key}
"""


ORPHAN_REFERENCES_SQL = " UNION ALL ".join([
    _orphans_sql("customer", "ID_Client", ODS_CLIENT_SQL),
    _orphans_sql("product", "ID_Produit", ODS_PRODUIT_SQL),
    _orphans_sql("branch", "ID_Agence", ODS_AGENCE_SQL),
])

BATCH_LOAD_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_id, count(*) AS row_count, count(DISTINCT {k}) AS distinct_ids, "
    f"count(*) - count(DISTINCT {k}) AS repeated_rows FROM {t} GROUP BY batch_id"
    for t, k in RECORD_ID.items())

EXPENSE_ANOMALIES_SQL = f"""
WITH t AS (SELECT ID_Agence, Categorie_Depense, date_trunc('month', Date_Depense)::DATE AS m, sum(Montant) AS a
           FROM ({ODS_DEPENSES_SQL}) GROUP BY ALL),
     g AS (SELECT ID_Agence, Categorie_Depense, list_sort(list(a)) AS l FROM t GROUP BY ALL),
     h AS (SELECT ID_Agence, Categorie_Depense, l[(len(l) + 1) // 2] + l[len(l) // 2 + 1] AS twice FROM g)
SELECT ID_Agence, Categorie_Depense, m AS YearMonth, a::DOUBLE AS Montant_Total, twice::DOUBLE / 2 AS Mediane_Mensuelle,
       a::DOUBLE / (twice::DOUBLE / 2) AS Ratio
FROM t JOIN h USING (ID_Agence, Categorie_Depense) WHERE twice > 0 AND a * 2 > 3 * twice
"""


def _every_row_sql(table: str) -> str:
    """Rows and breaches per file; the file takes the place of the batch in the table's contract check."""
    source = ods.LANDING_OF[table]
    sql = ods.CHECKED_SQL[table].replace(f"QUALIFY row_number() OVER (PARTITION BY {ods.ID_COLUMN[table]} ORDER BY batch_id DESC) = 1", "")
    sql = sql.replace(f"FROM {source}", f"FROM (SELECT * REPLACE (source_file AS batch_id) FROM {source})")
    return f"SELECT batch_id AS source_file, count(*) AS n, count(*) FILTER (WHERE len(reasons) > 0) AS bad, false AS listed FROM ({sql}) GROUP BY 1"


DELIVERY_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, bool_or(listed) AS Au_Manifeste, CAST(sum(n) AS BIGINT) AS Nb_Lignes, CAST(sum(bad) AS BIGINT) AS Nb_Invalides,
       CASE WHEN sum(n) > 0 THEN sum(bad) / sum(n) END AS Part_Invalides
FROM ({" UNION ALL ".join(_every_row_sql(t) for t in ods.ODS_TABLES)} UNION ALL SELECT source_file, 0, 0, true FROM landing_file) GROUP BY 1
"""
