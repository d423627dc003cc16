"""Batch-by-batch load: keys follow the first batch in which a customer is valid,
and a stopped load resumes to the same result as an uninterrupted one."""

from __future__ import annotations

import datetime
import os
import tempfile

from compare import assert_same_rows, rows_of
from landing_views import duck

from comptoir.plans import incremental, jobs
from comptoir.plans.lake import Lake
from comptoir.schemas import LANDING, LANDING_FILE

WHEN = datetime.datetime(2023, 2, 3, 10, 0, 0)


def _customer(cid, batch, city="Paris", email="x@example.org"):
    # Made-up customer rows for the test.
    return (cid, "Nom", "Prenom", email, "+33100000000", city, "France", "Particulier", batch, "c.csv", WHEN)


def _lake(spark) -> str:
    lake_dir = tempfile.mkdtemp(prefix="incremental-lake-")
    customers = [_customer(5, 202301), _customer(9, 202301), _customer(2, 202302), _customer(5, 202302, "lyon"),
                 _customer(7, 202302, city=None), _customer(7, 202303), _customer(9, 202303, email=None),
                 _customer(9, 202303, email=None)]
    tables = {
        "bank_customer": customers,
        "agency": [(1, "Agence Paris", "paris", "FRANCE", 202301, "a.txt", WHEN)],
        "product_catalog": [(101, "Compte", "Compte", "0.5", "1,5", 202301, "p.csv", WHEN)],
        "account_tx": [(1, "2023-01-10", 5, 101, "Dépôt", "10.00", 1, 202302, "t.xlsx", WHEN),
                       (2, "2023-02-10", 2, 101, "Retrait", "5.00", None, 202303, "t.xlsx", WHEN),
                       (1, "2023-01-10", 5, 101, "Dépôt", "12.00", 1, 202303, "t.xlsx", WHEN)],
        "branch_expense": [(1, "2023-01-31", "Loyer", "100.00", 1, 202302, "t.xlsx", WHEN)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDING[name]).write.parquet(os.path.join(lake_dir, f"{name}.parquet"))
    manifest = [(1, "t.xlsx", "transactions", "Transactions", 202302, WHEN, 10),
                (2, "t.xlsx", "depenses", "Depenses", 202302, WHEN, 10),
                (3, "u.xlsx", "transactions", "Transactions", 202303, WHEN, 10)]
    spark.createDataFrame(manifest, LANDING_FILE).write.parquet(os.path.join(lake_dir, "landing_file.parquet"))
    return lake_dir


def test_keys_follow_first_valid_batch_and_resume(spark):
    lake_dir = _lake(spark)
    lake = Lake(spark, lake_dir)
    one_shot = rows_of(incremental.incremental_batch_load(lake, tempfile.mkdtemp(prefix="inc-a-")))
    keys = {r[1]: r[0] for r in one_shot}
    # 5 and 9 arrive first, then 2; 7 is first valid only in the third batch.
    assert keys == {5: 1, 9: 2, 2: 3, 7: 4}
    by_id = {r[1]: r for r in one_shot}
    assert by_id[5][6] == "Lyon"            # latest valid attributes
    assert by_id[9][4] == "x@example.org"   # invalid later delivery keeps the last valid one
    assert_same_rows(one_shot, duck(lake_dir).execute(incremental.INCREMENTAL_DIM_CLIENT_SQL).fetchall())

    target = tempfile.mkdtemp(prefix="inc-b-")
    incremental.incremental_batch_load(lake, target, stop_after=202301)
    assert incremental.committed_batches(spark, os.path.join(target, "incremental")) == [202301]
    resumed = rows_of(incremental.incremental_batch_load(lake, target))
    assert_same_rows(resumed, one_shot)
    # Applying again changes nothing.
    assert_same_rows(rows_of(incremental.incremental_batch_load(lake, target)), one_shot)
    root = os.path.join(target, "incremental")
    report = rows_of(spark.read.parquet(os.path.join(root, "completeness")).select("source_file", "missing_sheet"))
    assert report == [("u.xlsx", "Depenses")]
    ods_tx = rows_of(incremental.ods_after(spark, root, "transactions", 202303).select("ID_Transaction", "Montant"))
    assert sorted((r[0], float(r[1])) for r in ods_tx) == [(1, 12.0), (2, 5.0)]
    fact = rows_of(incremental.fact_after(spark, root, "fact_transactions", 202303)
                   .select("ID_Transaction", "Client_rowid", "Agence_rowid"))
    assert sorted(fact) == [(1, 1, 1), (2, 3, -1)]


def _deliver(spark, lake_dir, table, rows):
    spark.createDataFrame(rows, LANDING[table]).write.mode("append").parquet(
        os.path.join(lake_dir, f"{table}.parquet"))


def _same_ods_as_full_load(spark, lake_dir, root):
    lake = Lake(spark, lake_dir)
    for table in ("client", "agence", "produit", "transactions", "depenses"):
        assert_same_rows(rows_of(incremental.ods_after(spark, root, table, 999912)), rows_of(lake.ods(table)))


def test_half_written_commit_is_applied_again(spark):
    lake_dir, target = _lake(spark), tempfile.mkdtemp(prefix="inc-c-")
    lake, root = Lake(spark, lake_dir), os.path.join(target, "incremental")
    incremental.incremental_batch_load(lake, target, stop_after=202301)
    os.makedirs(os.path.join(root, "commits", "batch_id=202302", "_temporary"))
    assert incremental.committed_batches(spark, root) == [202301]
    resumed = incremental.incremental_batch_load(lake, target)
    assert {r["ID_Client"]: r["Client_rowid"] for r in resumed.collect()} == {5: 1, 9: 2, 2: 3, 7: 4}
    _same_ods_as_full_load(spark, lake_dir, root)


def test_late_lower_batch_and_customer_valid_after_its_transaction(spark):
    lake_dir, target = _lake(spark), tempfile.mkdtemp(prefix="inc-d-")
    lake, root = Lake(spark, lake_dir), os.path.join(target, "incremental")
    _deliver(spark, lake_dir, "account_tx", [(3, "2023-02-11", 11, 101, "Retrait", "7.00", 1, 202303, "t.xlsx", WHEN)])
    incremental.incremental_batch_load(lake, target)

    def keyed():
        rows = incremental.fact_after(spark, root, "fact_transactions", 999912)
        return {r["ID_Transaction"]: r["Client_rowid"] for r in rows.collect()}

    assert keyed() == {1: 1, 2: 3, 3: -1}
    # Batch 202212 arrives after its successors: customer 5 keeps its newer city, 11 is new.
    _deliver(spark, lake_dir, "bank_customer", [_customer(5, 202212, "nice"), _customer(11, 202212)])
    after = {r["ID_Client"]: (r["Client_rowid"], r["Ville"])
             for r in incremental.incremental_batch_load(lake, target).collect()}
    assert after == {5: (1, "Lyon"), 9: (2, "Paris"), 2: (3, "Paris"), 7: (4, "Paris"), 11: (5, "Paris")}
    assert keyed() == {1: 1, 2: 3, 3: 5}
    _same_ods_as_full_load(spark, lake_dir, root)


def test_new_delivery_in_the_same_session_changes_results(spark):
    lake_dir, target = _lake(spark), tempfile.mkdtemp(prefix="inc-e-")
    lake = Lake.open(spark, lake_dir)
    before = {r[0]: r[1] for r in rows_of(jobs.ods_load_job(lake, target))}
    jobs.dwh_load_job(lake, target)
    jobs.ods_load_job(lake, target)
    _deliver(spark, lake_dir, "bank_customer", [_customer(1, 202304)])
    after = {r[0]: r[1] for r in rows_of(jobs.ods_load_job(lake, target))}
    assert after["client"] == before["client"] + 1
    # The runs between that hold no dimension don't lose the keys.
    jobs.dwh_load_job(lake, target)
    keys = rows_of(spark.read.parquet(os.path.join(jobs.latest_run(spark, target), "dwh", "dim_client"))
                   .select("ID_Client", "Client_rowid"))
    assert sorted(keys) == [(1, 4), (2, 1), (5, 2), (7, 3)]
