"""Customer history, restated months, tariffs, affinity and the filter cube: reference SQL, hand-worked rows and laws."""

from __future__ import annotations

import datetime

import pytest
from compare import assert_matches_sql, assert_same_rows, rows_of
from landing_views import data_dir, duck
from pyspark.sql import functions as F

from comptoir.operators import cleaning, cube, history, products
from comptoir.plans import jobs, runs
from comptoir.plans.lake import Lake

CASES = [
    ("client_history_load", history.CLIENT_HISTORY_SQL),
    ("monthly_restatements", history.MONTHLY_RESTATEMENTS_SQL),
    ("tariff_change_impact", products.TARIFF_CHANGE_IMPACT_SQL),
    ("product_affinity", products.PRODUCT_AFFINITY_SQL),
    ("dashboard_cube_job", cube.DASHBOARD_CUBE_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    lake_dir = data_dir(scale)
    assert_matches_sql(getattr(runs, name)(spark, lake_dir), duck(lake_dir), sql)


# Made-up deliveries below.
CUSTOMER = "ID_Client bigint, Nom_Client string, Prenom_Client string, Email string, Telephone string, Ville string, Pays string, Segment_Client string, batch_id bigint"


def _customer(key, city, batch, name="Roy"):
    return key, name, "Ana", "a@example.org", "+331", city, "France", "Particulier", batch


def test_versions_follow_changes_and_invalid_deliveries(spark):
    rows = [_customer(1, "Lyon", 1), _customer(1, "  lyon", 2), _customer(1, "Nice", 3), _customer(1, "Nice", 3), _customer(1, "Nice", 4, None),
            _customer(1, "Nice", 6), _customer(2, "Metz", 2, ""), _customer(3, "Metz", 5), _customer(3, "Metz", 6, None)]
    versions = history.customer_versions(spark.createDataFrame(rows, CUSTOMER))
    assert sorted(rows_of(versions.select("ID_Client", "Ville", "valid_from_batch", "valid_to_batch", "is_current"))) == [
        (1, "Lyon", 1, 3, False), (1, "Nice", 3, 4, False), (1, "Nice", 6, None, True), (3, "Metz", 5, 6, False)]


def test_history_loaded_by_batch_equals_one_load_and_the_store(spark, small_dir, tmp_path):
    lake = Lake.open(spark, small_dir)
    whole = rows_of(jobs.client_history_load(lake, str(tmp_path / "whole")))
    batches = [r[0] for r in lake.landing("bank_customer").select("batch_id").distinct().orderBy("batch_id").collect()]
    third = len(batches) // 3
    for part in (batches[:third], batches[third:2 * third], batches[third:third + 3], batches[2 * third:], batches[-1:]):
        stepwise = jobs.client_history_load(lake, str(tmp_path / "steps"), part)
    assert_same_rows(rows_of(stepwise), whole)
    held = stepwise.where("valid_from_batch <= 202406 and (valid_to_batch is null or valid_to_batch > 202406)")
    fields = history.CLIENT_FIELDS
    assert_same_rows(rows_of(held.select(*fields)), rows_of(runs.ods_client_as_of(spark, small_dir).select(*fields)))
    assert_same_rows(rows_of(stepwise.where("is_current").select(*fields)), rows_of(runs.ods_client(spark, small_dir).select(*fields)))


def test_restated_months_by_hand(spark):
    rows = [(1, "2024-01-05", "10.00", 1), (2, "2024-01-06", "5.00", 1), (1, "2024-01-05", "10.00", 2), (1, "2024-01-05", "12.50", 3),
            (2, "2024-02-06", "5.00", 4), (3, "n/a", "7", 4), (3, "2024-01-31", "abc", 5), (1, None, "12.50", 6), (3, "", "", 6)]
    found = history.monthly_restatements(spark.createDataFrame(rows, "ID_Transaction bigint, Date_Transaction string, Montant string, batch_id bigint"))
    january, february = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert sorted(rows_of(found)) == [
        (january, 1, 2, 15.0, 2, 15.0), (january, 3, 2, 17.5, 0, 2.5), (january, 4, 1, 12.5, -1, -5.0), (january, 5, 2, 12.5, 1, 0.0),
        (january, 6, 0, 0.0, -2, -12.5), (february, 4, 1, 5.0, 1, 5.0)]


def test_tariffs_of_the_time_by_hand(spark):
    catalog = spark.createDataFrame([(1, "Carte", "Carte", "1.5", "0.10", 202402), (1, "Carte", "Carte", "2", None, 202404), (1, None, "Carte", "3", "1", 202405),
                                     (1, "Carte", "Carte", "4", "1", 202406), (2, "Prêt", "Crédit", None, "2", 202401)],
                                    "ID_Produit bigint, Nom_Produit string, Categorie string, Taux_Interet string, Frais_Gestion string, batch_id bigint")
    current = spark.createDataFrame([(1, "Carte"), (2, "Prêt")], "ID_Produit bigint, Nom_Produit string").join(
        spark.createDataFrame([(1, 4.0, 1.0), (2, None, 2.0)], "ID_Produit bigint, t double, f double"), "ID_Produit").select(
        "ID_Produit", "Nom_Produit", F.col("t").cast("decimal(9,4)").alias("Taux_Interet"), F.col("f").cast("decimal(18,2)").alias("Frais_Gestion"))
    tx = spark.createDataFrame([(1, "2024-01-15", "1.00"), (1, "2024-03-31", "1.00"), (1, "2024-04-01", "0.25"), (1, "2024-05-01", "-0.50"), (2, "2024-01-01", "9"), (3, "2024-01-01", "9")],
                               "ID_Produit bigint, d string, m string").select("ID_Produit", F.to_date("d").alias("Date_Transaction"), F.col("m").cast("decimal(18,2)").alias("Montant"))
    # Product 1: the first two at 1.5 % (0.015, half a cent up: 0.02) plus 0.10; 0.25 at 2 % (0.005 -> 0.01); -0.50 at 3 % (-0.015 -> -0.02) plus 1.
    assert sorted(rows_of(products.tariff_change_impact(tx, current, catalog))) == [(1, "Carte", 4, 1.23, 4.07, 2.84), (2, "Prêt", 1, 2.0, 2.0, 0.0)]


def test_affinity_by_hand(spark):
    tx = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 11), (2, 10), (3, 12), (3, 99), (4, 10), (4, 12)], "ID_Client bigint, ID_Produit bigint")
    baskets = products.product_baskets(tx, spark.createDataFrame([(10,), (11,), (12,)], "ID_Produit bigint"))
    assert sorted(rows_of(products.product_affinity(baskets))) == [(10, 11, 3, 2, 2, 2 * 4 / 6), (10, 12, 3, 2, 1, 4 / 6)]


def test_cube_adds_up(spark, small_dir):
    found = runs.dashboard_cube_job(spark, small_dir)
    sums = {r[0]: (r[1], round(r[2], 2), round(r[3], 2)) for r in found.groupBy("Filtres").agg(F.sum("Nb_Tx"), F.sum("Montant_Total"), F.sum("Revenu")).collect()}
    total = runs.kpi_totals(spark, small_dir).first()
    assert len(sums) == 16 and set(sums.values()) == {(total[0], round(total[1], 2), round(total[2], 2))}


def _executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tariffs_are_summed_without_sorting_the_transactions(spark, small_dir):
    assert "SortAggregate" not in _executed_plan(runs.tariff_change_impact(spark, small_dir))


def test_latest_delivery_sorts_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 202401, "a"), (1, 202403, "c"), (1, 202402, "b"), (2, 202401, "d"), (2, 202401, "d"), (None, 202401, "e")],
                                 "id long, batch_id long, text string")
    latest = cleaning.latest_delivery(rows, "id")
    assert sorted(rows_of(latest.select("text"))) == [("c",), ("d",), ("e",)]
    assert _executed_plan(latest).count("Sort [") == 1


def test_cube_is_the_same_in_more_parts(spark, small_dir, monkeypatch):
    lake = Lake.open(spark, small_dir)
    whole = rows_of(cube.dashboard_cube(lake.revenue_facts(), lake.dimensions()))
    monkeypatch.setattr(cube, "CUBE_PART", 500)
    parts = cube.dashboard_cube(lake.revenue_facts(), lake.dimensions())
    assert_same_rows(rows_of(parts), whole)
