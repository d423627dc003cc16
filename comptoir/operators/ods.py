"""Operational data store: contract-checked current version of every record.

Each landing table gives one candidate per record (its latest delivery, cleaned).
The declared contract of the ODS table (required columns, parsable dates and
amounts, maximum lengths) is evaluated as an array of reasons in one projection;
candidates without reasons form the ODS table and the others the quarantine.
A record whose latest delivery fails is quarantined even if an older delivery
was valid: the store always reflects the latest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators import cleaning
from comptoir.operators.cleaning import (
    CLEAN_AGENCIES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_PRODUCTS_SQL,
)
from comptoir.functions.parse import sql_parse_amount, sql_parse_date
from comptoir.functions.text import sql_clean
from comptoir.schemas import MAX_LENGTH, ODS, REQUIRED

ID_COLUMN = {"client": "ID_Client", "agence": "ID_Agence", "produit": "ID_Produit",
             "transactions": "ID_Transaction", "depenses": "ID_Depense"}
ODS_TABLES = ["client", "agence", "produit", "transactions", "depenses"]

# Columns parsed from text: a null parse of present text is 'invalid', not 'missing'.
PARSED = {
    "transactions": {"Date_Transaction": "Date_Transaction_raw", "Montant": "Montant_raw"},
    "depenses": {"Date_Depense": "Date_Depense_raw", "Montant": "Montant_raw"},
}


def contract_reasons(df: DataFrame, table: str) -> Column:
    """Sorted array of broken rules: 'missing:COL', 'invalid:COL', 'too_long:COL'."""
    parsed = PARSED.get(table, {})
    checks = []
    for name in REQUIRED[table]:
        if name in parsed:
            raw = F.col(parsed[name])
            checks.append(F.when(raw.isNull(), F.lit(f"missing:{name}")))
            checks.append(F.when(raw.isNotNull() & F.col(name).isNull(), F.lit(f"invalid:{name}")))
        else:
            checks.append(F.when(F.col(name).isNull(), F.lit(f"missing:{name}")))
    for name, limit in MAX_LENGTH[table].items():
        checks.append(F.when(F.char_length(F.col(name)) > limit, F.lit(f"too_long:{name}")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def checked(candidates: DataFrame, table: str) -> DataFrame:
    """Candidates with their ``reasons`` column."""
    return candidates.withColumn("reasons", contract_reasons(candidates, table))


def valid_rows(checked_df: DataFrame, table: str) -> DataFrame:
    """The ODS table: candidates without reasons, under the declared schema."""
    schema = ODS[table]
    ok = checked_df.where(F.size("reasons") == 0)
    return ok.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def rejected_rows(checked_df: DataFrame, table: str, id_col: str) -> DataFrame:
    """Quarantine rows of one table: record id, failing batch and reasons."""
    return (checked_df.where(F.size("reasons") > 0)
            .select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("record_id"),
                    F.col("batch_id").cast("bigint").alias("batch_id"), "reasons"))


LANDING_OF = {"client": "bank_customer", "agence": "agency", "produit": "product_catalog",
              "transactions": "account_tx", "depenses": "branch_expense"}
_CLEANERS = {
    "client": cleaning.clean_customer_columns,
    "agence": cleaning.clean_agency_columns,
    "produit": cleaning.clean_product_columns,
    "transactions": cleaning.clean_transaction_columns,
    "depenses": cleaning.clean_expense_columns,
}


def candidates_of(table: str, landing_rows: DataFrame, key: str | None = None) -> DataFrame:
    """Checked candidates of one ODS table: the latest delivery per ``key``
    (the record id by default), cleaned, with its ``reasons``.  Extra columns
    named by ``key`` are carried through."""
    key = key or ID_COLUMN[table]
    current = cleaning.latest_delivery(landing_rows.drop("source_file", "loaded_at"), key)
    carry = (key,) if key != ID_COLUMN[table] else ()
    return checked(_CLEANERS[table](current, carry=carry), table)


def checked_deliveries(table: str, landing_rows: DataFrame) -> DataFrame:
    """Every delivered row of an ODS table's landing table with its ``reasons`` and file, replaced later or not."""
    return checked(_CLEANERS[table](landing_rows, carry=("source_file",)), table)


def rejects(checked_tables: dict[str, DataFrame]) -> DataFrame:
    """The quarantine over the checked candidates of all ODS tables."""
    parts = [rejected_rows(df, t, ID_COLUMN[t]) for t, df in checked_tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ods_client_as_of(bank_customer: DataFrame, as_of: int) -> DataFrame:
    """The ODS customer table as it stood after delivery batch ``as_of``.

    Every delivered version stays in the landing zone, appended by batch, so the
    table at any past batch is the same load restricted to ``batch_id <= as_of``
    (the filter reaches the Parquet scan).  ``valid_from_batch`` is the batch of
    the delivery in force.
    """
    upto = bank_customer.where(F.col("batch_id") <= F.lit(as_of))
    cands = checked(cleaning.clean_customers(upto), "client")
    ok = cands.where(F.size("reasons") == 0)
    cols = [f.name for f in ODS["client"].fields]
    return ok.select(*cols, F.col("batch_id").alias("valid_from_batch"))


# Reference SQL (DuckDB) ------------------------------------------------------------
def reasons_sql(table: str, source_sql: str, raw_cols: dict[str, str] | None = None) -> str:
    raw_cols = raw_cols or {}
    parts = []
    for name in REQUIRED[table]:
        if name in raw_cols:
            parts.append(f"CASE WHEN {raw_cols[name]} IS NULL THEN 'missing:{name}' END")
            parts.append(f"CASE WHEN {raw_cols[name]} IS NOT NULL AND {name} IS NULL THEN 'invalid:{name}' END")
        else:
            parts.append(f"CASE WHEN {name} IS NULL THEN 'missing:{name}' END")
    for name, limit in MAX_LENGTH[table].items():
        parts.append(f"CASE WHEN length({name}) > {limit} THEN 'too_long:{name}' END")
    return (f"SELECT *, list_sort(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)) AS reasons "
            f"FROM ({source_sql})")


def _latest(table: str, key: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC) = 1"


_TX_CANDIDATES_SQL = f"""
SELECT ID_Transaction, {sql_parse_date('Date_Transaction')} AS Date_Transaction, ID_Client, ID_Produit,
       {sql_clean('Type_Transaction')} AS Type_Transaction, {sql_parse_amount('Montant')} AS Montant, ID_Agence,
       batch_id, {sql_clean('Date_Transaction')} AS d_raw, {sql_clean('Montant')} AS m_raw
FROM ({_latest('account_tx', 'ID_Transaction')})
"""

_EXPENSE_CANDIDATES_SQL = f"""
SELECT ID_Depense, {sql_parse_date('Date_Depense')} AS Date_Depense,
       {sql_clean('Categorie_Depense')} AS Categorie_Depense, {sql_parse_amount('Montant')} AS Montant, ID_Agence,
       batch_id, {sql_clean('Date_Depense')} AS d_raw, {sql_clean('Montant')} AS m_raw
FROM ({_latest('branch_expense', 'ID_Depense')})
"""

CHECKED_SQL = {
    "client": reasons_sql("client", CLEAN_CUSTOMERS_SQL),
    "agence": reasons_sql("agence", CLEAN_AGENCIES_SQL),
    "produit": reasons_sql("produit", CLEAN_PRODUCTS_SQL),
    "transactions": reasons_sql("transactions", _TX_CANDIDATES_SQL,
                                 {"Date_Transaction": "d_raw", "Montant": "m_raw"}),
    "depenses": reasons_sql("depenses", _EXPENSE_CANDIDATES_SQL, {"Date_Depense": "d_raw", "Montant": "m_raw"}),
}


def _ods_sql(table: str) -> str:
    cols = ", ".join(f.name for f in ODS[table].fields)
    return f"SELECT {cols} FROM ({CHECKED_SQL[table]}) WHERE len(reasons) = 0"


ODS_CLIENT_SQL = _ods_sql("client")
ODS_AGENCE_SQL = _ods_sql("agence")
ODS_PRODUIT_SQL = _ods_sql("produit")
ODS_TRANSACTIONS_SQL = _ods_sql("transactions")
ODS_DEPENSES_SQL = _ods_sql("depenses")

ODS_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {ID_COLUMN[t]} AS record_id, batch_id, reasons "
    f"FROM ({CHECKED_SQL[t]}) WHERE len(reasons) > 0" for t in ODS_TABLES)

ODS_LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE len(reasons) = 0) AS rows_loaded, "
    f"count(*) FILTER (WHERE len(reasons) > 0) AS rows_rejected FROM ({CHECKED_SQL[t]})" for t in ODS_TABLES)

_CLIENT_UP_TO_202406_SQL = CLEAN_CUSTOMERS_SQL.replace(
    "FROM bank_customer", "FROM (SELECT * FROM bank_customer WHERE batch_id <= 202406)")
ODS_CLIENT_AS_OF_202406_SQL = f"""
SELECT ID_Client, Nom_Client, Prenom_Client, Email, Telephone, Ville, Pays, Segment_Client,
       batch_id AS valid_from_batch
FROM ({reasons_sql("client", _CLIENT_UP_TO_202406_SQL)})
WHERE len(reasons) = 0
"""
