"""Streamed tables: same results as the batch queries, whatever the
micro-batch size, and no double counting after a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import assert_matches_sql, assert_same_rows, rows_of
from landing_views import data_dir, duck

from comptoir.operators import features, ods
from comptoir.plans import runs
from comptoir.plans.lake import BACKLOG_MICRO_BATCHES, Lake
from comptoir.sources.files import count_files
from comptoir.sources.landing import land_raw, read_landing
from comptoir.streaming import deliveries


@pytest.mark.parametrize("name, sql", [
    ("stream_ods_transactions", ods.ODS_TRANSACTIONS_SQL),
    ("stream_monthly_activity", features.MONTHLY_ACTIVITY_SQL),
])
def test_stream_results_equal_batch(spark, name, sql):
    lake_dir = data_dir("odd")
    assert_matches_sql(getattr(runs, name)(spark, lake_dir), duck(lake_dir), sql)


def test_restart_resumes_without_double_counting(spark):
    lake_dir = data_dir("sf0.001")
    tx = read_landing(spark, lake_dir, "account_tx")
    batches = sorted(r[0] for r in tx.select("batch_id").distinct().collect())
    cut = batches[len(batches) // 2]
    run = tempfile.mkdtemp(prefix="stream-test-")
    lake, tables = os.path.join(run, "lake"), os.path.join(run, "tables")
    # First half of the deliveries, then a stop.
    land_raw(tx.where(f"batch_id <= {cut}"), lake)
    deliveries.load_deliveries(spark, lake, tables, files_per_trigger=10)
    # The other half lands; the restarted stream picks up only the new batches.
    land_raw(tx.where(f"batch_id > {cut}"), lake)
    deliveries.load_deliveries(spark, lake, tables, files_per_trigger=9)
    # A third run with nothing new changes nothing.
    deliveries.load_deliveries(spark, lake, tables)
    con = duck(lake_dir)
    streamed = deliveries.streamed_transactions(spark, tables)
    assert_same_rows(rows_of(streamed["transactions"]), con.execute(ods.ODS_TRANSACTIONS_SQL).fetchall())
    assert streamed["rejects"].count() == con.execute(
        f"SELECT count(*) FROM ({ods.ODS_REJECTS_SQL}) WHERE table_name = 'transactions'").fetchone()[0]
    assert_same_rows(rows_of(deliveries.streamed_monthly_activity(spark, tables)),
                     con.execute(features.MONTHLY_ACTIVITY_SQL).fetchall())


def test_micro_batches_withdraw_what_they_replace(spark, tmp_path):
    # Made-up deliveries: (id, day, customer, type, amount, batch).
    def apply(number: int, *rows: tuple) -> None:
        frame = spark.createDataFrame(
            [(i, day, who, 1, kind, amount, 1, batch) for i, day, who, kind, amount, batch in rows],
            "ID_Transaction bigint, Date_Transaction string, ID_Client bigint, ID_Produit bigint, Type_Transaction string, "
            "Montant string, ID_Agence bigint, batch_id bigint")
        deliveries.apply_micro_batch(frame, number, str(tmp_path), part_ids=10)

    def state() -> tuple:
        kept = deliveries.streamed_transactions(spark, str(tmp_path))
        return (sorted(r["ID_Transaction"] for r in kept["transactions"].collect()),
                sorted((r["record_id"], r["batch_id"]) for r in kept["rejects"].collect()),
                sorted((r[0], r[1].isoformat()[:7], r[2]) for r in deliveries.streamed_monthly_activity(spark, str(tmp_path)).collect()),
                [tuple(r) for r in deliveries.streamed_tx_by_type(spark, str(tmp_path)).collect()])

    apply(0, (1, "2024-01-05", 7, "Retrait", "10.50", 2), (1, "2024-01-05", 7, "Retrait", "10.50", 2), (25, "2024-01-09", 7, "Retrait", "1", 2))
    first = ([1, 25], [], [(7, "2024-01", 2)], [("Retrait", 2, 11.5)])
    assert state() == first
    # An older delivery of 1 comes late, and 25 comes again unchanged.
    apply(1, (1, "2023-12-01", 8, "Virement", "99", 1), (25, "2024-01-09", 7, "Retrait", "1", 3))
    assert state() == first
    # 1 moves to another customer, month and type; 25 turns invalid, twice in one micro-batch; the same micro-batch is then repeated.
    for _ in range(2):
        apply(2, (1, "2024-02-01", 8, "Virement", "4", 4), (25, "2024-01-09", 7, "Retrait", "2", 4), (25, "soon", 7, None, "1", 5))
        assert state() == ([1], [(25, 5)], [(8, "2024-02", 1)], [("Virement", 1, 4.0)])


def test_land_raw_is_idempotent(spark):
    """Landing everything twice, or one batch again, leaves the lake unchanged."""
    lake_dir = data_dir("odd")
    tx = read_landing(spark, lake_dir, "account_tx")
    path = os.path.join(tempfile.mkdtemp(prefix="land-test-"), "account_tx")
    land_raw(tx, path)
    landed = land_raw(tx, path)
    assert_same_rows(rows_of(landed), rows_of(tx))
    one = tx.select("batch_id").first()[0]
    relanded = land_raw(tx.where(f"batch_id = {one}"), path)
    assert_same_rows(rows_of(relanded), rows_of(tx))


def test_land_raw_gathers_each_batch(spark):
    """Rows of a batch that lie in many partitions end up in one file while they are few."""
    tx = read_landing(spark, data_dir("odd"), "account_tx")
    path = os.path.join(tempfile.mkdtemp(prefix="land-test-"), "account_tx")
    land_raw(tx.repartition(6), path)
    assert count_files(spark, path) == tx.select("batch_id").distinct().count()


def test_backlog_of_many_files_takes_few_micro_batches(spark):
    lake = Lake(spark, data_dir("odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="backlog-test-"), "account_tx")
    lake.landing("account_tx").repartition(3).write.partitionBy("batch_id").parquet(path)
    assert count_files(spark, path) > 4 * BACKLOG_MICRO_BATCHES
    lake.memo("landed-transactions", lambda: path)
    commits = os.path.join(lake.streamed_tables().removeprefix("file:"), "checkpoint", "commits")
    assert len([f for f in os.listdir(commits) if f.isdigit()]) <= BACKLOG_MICRO_BATCHES
