"""Warehouse jobs: reruns keep surrogate keys, a stopped run resumes to the same
tables, earlier runs stay untouched; report exports are written."""

from __future__ import annotations

import os
import tempfile

from compare import assert_same_rows, rows_of
from landing_views import data_dir

from comptoir.plans import jobs
from comptoir.plans.lake import Lake


def _dims(spark, run):
    return {d: sorted(rows_of(spark.read.parquet(os.path.join(run, "dwh", d))))
            for d in ["dim_client", "dim_produit", "dim_agence", "dim_type_transaction", "dim_categorie_depense"]}


def test_rerun_and_resume(spark):
    lake = Lake.open(spark, data_dir("odd"))
    target = tempfile.mkdtemp(prefix="warehouse-")
    first = sorted(rows_of(jobs.master_warehouse_job(lake, target)))
    run1 = jobs.latest_run(spark, target)
    second = sorted(rows_of(jobs.master_warehouse_job(lake, target)))
    run2 = jobs.latest_run(spark, target)
    assert run1 != run2 and first == second
    assert _dims(spark, run1) == _dims(spark, run2)
    assert dict(first)["fact_transactions"] == lake.ods("transactions").count()

    # A run stopped after its ODS stage resumes and ends with the same tables.
    other = tempfile.mkdtemp(prefix="warehouse-")
    opened = jobs.open_run(spark, other)
    jobs._load_ods(lake, opened)
    run = opened.path
    resumed = sorted(rows_of(jobs.master_warehouse_job(lake, other)))
    assert resumed == first
    assert jobs.latest_run(spark, other) == run
    assert _dims(spark, run) == _dims(spark, run1)
    assert_same_rows(rows_of(spark.read.parquet(os.path.join(run, "dwh", "fact_transactions"))),
                     rows_of(spark.read.parquet(os.path.join(run1, "dwh", "fact_transactions"))))


def test_ods_load_counts_reconcile(spark):
    lake = Lake.open(spark, data_dir("odd"))
    counts = {r[0]: (r[1], r[2]) for r in rows_of(jobs.ods_load_job(lake, tempfile.mkdtemp(prefix="ods-")))}
    distinct = {"client": ("bank_customer", "ID_Client"), "agence": ("agency", "ID_Agence"),
                "produit": ("product_catalog", "ID_Produit"), "transactions": ("account_tx", "ID_Transaction"),
                "depenses": ("branch_expense", "ID_Depense")}
    for table, (landing, key) in distinct.items():
        assert sum(counts[table]) == lake.landing(landing).select(key).distinct().count()


def test_eda_report_exports(spark):
    lake = Lake.open(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="eda-")
    rows = {r[0]: r[1] for r in rows_of(jobs.eda_report_job(lake, out))}
    assert set(rows) == {"tx_by_type", "tx_monthly", "tx_by_segment", "top_products"}
    header = spark.read.option("header", True).csv(os.path.join(out, "top_products")).columns
    assert header == ["ID_Produit", "Nom_Produit", "Catégorie", "Recette"]
