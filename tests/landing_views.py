"""The test-data folders and DuckDB views of the landing tables."""

from __future__ import annotations

import os

LANDING_TABLES = ["bank_customer", "agency", "product_catalog", "account_tx", "branch_expense", "landing_file"]


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or 'odd' under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(lake_dir: str):
    """A DuckDB connection with the landing tables of ``lake_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDING_TABLES:
        path = os.path.join(lake_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
