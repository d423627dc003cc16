"""A bank of a few rows, made up for the tests, on which every result can be worked out by hand."""

from __future__ import annotations

import datetime

from comptoir.schemas import LANDING, LANDING_FILE

LOADED = (202404, "a file", datetime.datetime(2024, 5, 1))
ROWS = {
    # The third city has more than 20 characters, so its branch is rejected and unknown to the warehouse.
    "agency": [(1, " Siège", "paris", "france"), (2, "Sud", "NICE", "France"), (3, "Marne", "Saint-Remy-en-Bouzemont", "France")],
    "product_catalog": [(101, "Carte Bleue", "Carte", "1.5", "0.10"), (102, "Livret", "Épargne ", None, None)],
    "bank_customer": [(1, "Roy", "Ana", "ana@example.org", "+331", "lyon", "France", "Particulier"),
                      (2, "Diallo", "Bo", "bo@example.org", "+332", "nice", "France", "Professionnel"),
                      (3, "Petit", "Cy", None, "", "Metz", "France", "Particulier")],
    "account_tx": [(1, "2024-01-05", 1, 101, "Dépôt", "100.00", 1), (2, "05/01/2024", 1, 101, " Retrait", "1.00", 2),
                   (3, "2024-03-10 08:00:00", 2, 102, "Virement", "50.00", None), (4, "2024-03-11", 3, 999, "Dépôt", "10.00", 3),
                   (5, "2022-06-01", 2, 101, "Dépôt", "-1.00", 1), (6, "2023-02-30", 1, 101, "Retrait", "7.00", 1)],
    "branch_expense": [(1, "2024-02-01", "Loyer", "10.00", 1), (2, "2022-12-31", "Loyer", "3.00", 2), (3, "2024-02-15", "Salaires", "5.00", 3)],
}


def write_small_bank(spark, folder: str) -> str:
    for name, rows in ROWS.items():
        spark.createDataFrame([(*r, *LOADED) for r in rows], LANDING[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, "a file", "notes", None, 202404, LOADED[2], 1)], LANDING_FILE).write.parquet(f"{folder}/landing_file.parquet")
    return folder
