"""Cleaning of landing rows into the current version of each record.

A record may be delivered several times (re-sent, corrected, new version).  The
current version is the row of the greatest ``batch_id``; rows of one record in one
batch are identical, so which of them is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.parse import (
    parse_amount,
    parse_rate,
    sql_parse_amount,
    sql_parse_date,
    sql_parse_rate,
    stripped_amount,
    stripped_date,
)
from comptoir.functions.text import clean_text, null_if_empty, sql_clean, sql_title, strip_text, title_case


def latest_delivery(df: DataFrame, key: str, order: str = "batch_id") -> DataFrame:
    """The row with the greatest ``order`` value per ``key``.

    It is the row that no other precedes.  Unlike a limit on ``row_number()``, this is planned without a sort of
    each scanned split before the shuffle: few records are delivered twice, so that sort costs memory and saves nothing.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_newer", F.lag(F.lit(True)).over(w)).where(F.col("_newer").isNull()).drop("_newer")


def first_delivery(df: DataFrame, key: str, order: str = "batch_id") -> DataFrame:
    """The row with the smallest ``order`` value per ``key``."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_transaction_columns(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-row cleaning of transaction deliveries: text stripped (empty -> null),
    dates and amounts parsed, bad values null.  Raw texts are kept as ``*_raw``
    so contracts can tell a missing value from an invalid one; ``carry`` columns
    pass through unchanged."""
    # Stripped in a projection of their own, so that each text is stripped once and not in every expression below.
    stripped = raw.withColumns({c: strip_text(c) for c in ("Date_Transaction", "Type_Transaction", "Montant")})
    return stripped.select(
        *carry,
        "ID_Transaction",
        stripped_date(F.col("Date_Transaction")).alias("Date_Transaction"),
        "ID_Client",
        "ID_Produit",
        null_if_empty("Type_Transaction").alias("Type_Transaction"),
        stripped_amount(F.col("Montant")).alias("Montant"),
        "ID_Agence",
        "batch_id",
        null_if_empty("Date_Transaction").alias("Date_Transaction_raw"),
        null_if_empty("Montant").alias("Montant_raw"),
    )


CLEAN_TX_COLUMNS = ["ID_Transaction", "Date_Transaction", "ID_Client", "ID_Produit", "Type_Transaction",
                    "Montant", "ID_Agence", "batch_id"]


def clean_transactions(account_tx: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Current transactions: latest delivery per id, cleaned; no row dropped for bad values."""
    current = latest_delivery(account_tx.drop("source_file", "loaded_at"), "ID_Transaction")
    cleaned = clean_transaction_columns(current)
    return cleaned if keep_raw else cleaned.select(*CLEAN_TX_COLUMNS)


CUSTOMER_TEXT = ["Nom_Client", "Prenom_Client", "Email", "Telephone", "Ville", "Pays", "Segment_Client"]


def clean_customer_columns(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-row cleaning of customer deliveries: text stripped (empty -> null), city
    and country title-cased; phones keep their leading '+'."""
    cols = [F.col("ID_Client")]
    for name in CUSTOMER_TEXT:
        value = clean_text(name)
        if name in ("Ville", "Pays"):
            value = title_case(value)
        cols.append(value.alias(name))
    return raw.select(*carry, *cols, "batch_id")


def clean_customers(bank_customer: DataFrame) -> DataFrame:
    """Current customers: latest delivery per customer, cleaned; every customer kept."""
    current = latest_delivery(bank_customer.drop("source_file", "loaded_at"), "ID_Client")
    return clean_customer_columns(current)


def clean_agency_columns(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *carry,
        "ID_Agence",
        clean_text("Nom_Agence").alias("Nom_Agence"),
        title_case(clean_text("Ville")).alias("Ville"),
        title_case(clean_text("Pays")).alias("Pays"),
        "batch_id",
    )


def clean_agencies(agency: DataFrame) -> DataFrame:
    return clean_agency_columns(latest_delivery(agency.drop("source_file", "loaded_at"), "ID_Agence"))


def clean_product_columns(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *carry,
        "ID_Produit",
        clean_text("Nom_Produit").alias("Nom_Produit"),
        clean_text("Categorie").alias("Categorie"),
        parse_rate(F.col("Taux_Interet")).alias("Taux_Interet"),
        parse_amount(F.col("Frais_Gestion")).alias("Frais_Gestion"),
        "batch_id",
    )


def clean_products(product_catalog: DataFrame) -> DataFrame:
    """Current products: latest delivery per product, text stripped, rate and fee parsed."""
    return clean_product_columns(latest_delivery(product_catalog.drop("source_file", "loaded_at"), "ID_Produit"))


def clean_expense_columns(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    stripped = raw.withColumns({c: strip_text(c) for c in ("Date_Depense", "Categorie_Depense", "Montant")})
    return stripped.select(
        *carry,
        "ID_Depense",
        stripped_date(F.col("Date_Depense")).alias("Date_Depense"),
        null_if_empty("Categorie_Depense").alias("Categorie_Depense"),
        stripped_amount(F.col("Montant")).alias("Montant"),
        "ID_Agence",
        "batch_id",
        null_if_empty("Date_Depense").alias("Date_Depense_raw"),
        null_if_empty("Montant").alias("Montant_raw"),
    )


def clean_expenses(branch_expense: DataFrame) -> DataFrame:
    return clean_expense_columns(latest_delivery(branch_expense.drop("source_file", "loaded_at"), "ID_Depense"))


def activity_rows(clean_tx: DataFrame, missing_amounts: str = "zero") -> DataFrame:
    """Transactions usable for customer analytics: known customer and date.

    A missing amount counts as 0 under the rule ``zero``; ``drop`` leaves its transaction out."""
    usable = clean_tx.where(F.col("ID_Client").isNotNull() & F.col("Date_Transaction").isNotNull())
    if missing_amounts == "drop":
        return usable.where(F.col("Montant").isNotNull())
    return (usable.withColumn("Montant", F.coalesce(F.col("Montant"), F.lit(0).cast("decimal(18,2)"))))


# Reference SQL (DuckDB) of the cleaned current versions, used as building blocks
# of the queries' reference SQL.
def _latest_sql(table: str, key: str) -> str:
    return (f"SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC) = 1")


CLEAN_TRANSACTIONS_SQL = f"""
SELECT ID_Transaction,
       {sql_parse_date('Date_Transaction')} AS Date_Transaction,
       ID_Client, ID_Produit,
       {sql_clean('Type_Transaction')} AS Type_Transaction,
       {sql_parse_amount('Montant')} AS Montant,
       ID_Agence, batch_id
FROM ({_latest_sql('account_tx', 'ID_Transaction')})
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT ID_Client,
       {sql_clean('Nom_Client')} AS Nom_Client,
       {sql_clean('Prenom_Client')} AS Prenom_Client,
       {sql_clean('Email')} AS Email,
       {sql_clean('Telephone')} AS Telephone,
       {sql_title(sql_clean('Ville'))} AS Ville,
       {sql_title(sql_clean('Pays'))} AS Pays,
       {sql_clean('Segment_Client')} AS Segment_Client,
       batch_id
FROM ({_latest_sql('bank_customer', 'ID_Client')})
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT ID_Produit,
       {sql_clean('Nom_Produit')} AS Nom_Produit,
       {sql_clean('Categorie')} AS Categorie,
       {sql_parse_rate('Taux_Interet')} AS Taux_Interet,
       {sql_parse_amount('Frais_Gestion')} AS Frais_Gestion,
       batch_id
FROM ({_latest_sql('product_catalog', 'ID_Produit')})
"""

CLEAN_AGENCIES_SQL = f"""
SELECT ID_Agence,
       {sql_clean('Nom_Agence')} AS Nom_Agence,
       {sql_title(sql_clean('Ville'))} AS Ville,
       {sql_title(sql_clean('Pays'))} AS Pays,
       batch_id
FROM ({_latest_sql('agency', 'ID_Agence')})
"""

CLEAN_EXPENSES_SQL = f"""
SELECT ID_Depense,
       {sql_parse_date('Date_Depense')} AS Date_Depense,
       {sql_clean('Categorie_Depense')} AS Categorie_Depense,
       {sql_parse_amount('Montant')} AS Montant,
       ID_Agence, batch_id
FROM ({_latest_sql('branch_expense', 'ID_Depense')})
"""

ACTIVITY_SQL = f"""
SELECT * REPLACE (coalesce(Montant, 0::DECIMAL(18,2)) AS Montant)
FROM ({CLEAN_TRANSACTIONS_SQL})
WHERE ID_Client IS NOT NULL AND Date_Transaction IS NOT NULL
"""
ACTIVITY_WITH_AMOUNT_SQL = ACTIVITY_SQL + "AND Montant IS NOT NULL"
