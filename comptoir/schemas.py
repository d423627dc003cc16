"""Table schemas, contract limits and the business vocabulary of the bank."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE = [
    StructField("batch_id", LongType()),
    StructField("source_file", StringType()),
    StructField("loaded_at", TimestampType()),
]


def _landing(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields] + LINEAGE)


# Landing zone: values exactly as delivered, text untyped, plus delivery lineage.
LANDING = {
    "bank_customer": _landing(
        ("ID_Client", LongType()), ("Nom_Client", StringType()), ("Prenom_Client", StringType()),
        ("Email", StringType()), ("Telephone", StringType()), ("Ville", StringType()),
        ("Pays", StringType()), ("Segment_Client", StringType())),
    "agency": _landing(
        ("ID_Agence", LongType()), ("Nom_Agence", StringType()), ("Ville", StringType()),
        ("Pays", StringType())),
    "product_catalog": _landing(
        ("ID_Produit", LongType()), ("Nom_Produit", StringType()), ("Categorie", StringType()),
        ("Taux_Interet", StringType()), ("Frais_Gestion", StringType())),
    "account_tx": _landing(
        ("ID_Transaction", LongType()), ("Date_Transaction", StringType()), ("ID_Client", LongType()),
        ("ID_Produit", LongType()), ("Type_Transaction", StringType()), ("Montant", StringType()),
        ("ID_Agence", LongType())),
    "branch_expense": _landing(
        ("ID_Depense", LongType()), ("Date_Depense", StringType()), ("Categorie_Depense", StringType()),
        ("Montant", StringType()), ("ID_Agence", LongType())),
}

LANDING_FILE = StructType([
    StructField("entry_id", LongType()),
    StructField("source_file", StringType()),
    StructField("source_name", StringType()),
    StructField("sheet_name", StringType()),
    StructField("batch_id", LongType()),
    StructField("loaded_at", TimestampType()),
    StructField("size_bytes", LongType()),
])

# Record id column of each landing table.
RECORD_ID = {
    "bank_customer": "ID_Client",
    "agency": "ID_Agence",
    "product_catalog": "ID_Produit",
    "account_tx": "ID_Transaction",
    "branch_expense": "ID_Depense",
}

# ODS table name of each landing table.
ODS_NAME = {
    "bank_customer": "client",
    "agency": "agence",
    "product_catalog": "produit",
    "account_tx": "transactions",
    "branch_expense": "depenses",
}

# Declared ODS schemas.
ODS = {
    "client": StructType([
        StructField("ID_Client", LongType(), False), StructField("Nom_Client", StringType(), False),
        StructField("Prenom_Client", StringType(), False), StructField("Email", StringType(), False),
        StructField("Telephone", StringType(), False), StructField("Ville", StringType(), False),
        StructField("Pays", StringType(), False), StructField("Segment_Client", StringType(), False)]),
    "agence": StructType([
        StructField("ID_Agence", LongType(), False), StructField("Nom_Agence", StringType(), False),
        StructField("Ville", StringType(), False), StructField("Pays", StringType(), False)]),
    "produit": StructType([
        StructField("ID_Produit", LongType(), False), StructField("Nom_Produit", StringType(), False),
        StructField("Categorie", StringType(), False), StructField("Taux_Interet", DecimalType(9, 4)),
        StructField("Frais_Gestion", DecimalType(18, 2))]),
    "transactions": StructType([
        StructField("ID_Transaction", LongType(), False), StructField("Date_Transaction", DateType(), False),
        StructField("ID_Client", LongType(), False), StructField("ID_Produit", LongType(), False),
        StructField("Type_Transaction", StringType(), False), StructField("Montant", DecimalType(18, 2), False),
        StructField("ID_Agence", LongType())]),
    "depenses": StructType([
        StructField("ID_Depense", LongType(), False), StructField("Date_Depense", DateType(), False),
        StructField("Categorie_Depense", StringType(), False), StructField("Montant", DecimalType(18, 2), False),
        StructField("ID_Agence", LongType(), False)]),
}

# Required (NOT NULL) columns and maximum lengths in characters, per ODS table.
REQUIRED = {
    "client": ["ID_Client", "Nom_Client", "Prenom_Client", "Email", "Telephone", "Ville", "Pays",
               "Segment_Client"],
    "agence": ["ID_Agence", "Nom_Agence", "Ville", "Pays"],
    "produit": ["ID_Produit", "Nom_Produit", "Categorie"],
    "transactions": ["ID_Transaction", "Date_Transaction", "ID_Client", "ID_Produit", "Type_Transaction",
                     "Montant"],
    "depenses": ["ID_Depense", "Date_Depense", "Categorie_Depense", "Montant", "ID_Agence"],
}
MAX_LENGTH = {
    "client": {"Nom_Client": 50, "Prenom_Client": 50, "Email": 100, "Telephone": 20, "Ville": 100,
               "Pays": 20, "Segment_Client": 20},
    "agence": {"Nom_Agence": 50, "Ville": 20, "Pays": 20},
    "produit": {"Nom_Produit": 50, "Categorie": 20},
    "transactions": {"Type_Transaction": 50},
    "depenses": {"Categorie_Depense": 50},
}

# Transaction types and product categories that get a share column in the
# customer mixes, in column order.
TRANSACTION_TYPES = ["Dépôt", "Paiement_CB", "Prélèvement", "Retrait", "Virement"]
PRODUCT_CATEGORIES = ["Assurance", "Carte", "Compte", "Crédit", "Épargne"]

# Segment labels of the quartile rules, in rule order.
LABEL_PREMIUM = "Premium (valeur & frequence elevees)"
LABEL_INACTIVE = "Inactif / A reactiver"
LABEL_HIGH_TICKET = "Ticket moyen eleve"
LABEL_REGULAR = "Regulier"

# Inactivity-risk classes.
RISK_HIGH = "Eleve"
RISK_NORMAL = "Normal"

# Default calendar span of the warehouse.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2027-12-31"

CALENDAR = StructType([
    StructField("ID_Date", IntegerType(), False), StructField("Date_calendrier", DateType()),
    StructField("Year", IntegerType()), StructField("Month", IntegerType()), StructField("Day", IntegerType()),
    StructField("Week", IntegerType()), StructField("Quarter", IntegerType()),
    StructField("DayOfWeek", IntegerType()), StructField("DayName", StringType()),
    StructField("MonthName", StringType()), StructField("IsWeekend", IntegerType()),
    StructField("IsHoliday", IntegerType()),
])
