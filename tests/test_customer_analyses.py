"""Retention, label changes, delivery quality, expense anomalies and the next-month forecast: reference SQL, hand-worked rows and laws."""

from __future__ import annotations

import datetime
import os

import pytest
from compare import assert_matches_sql, assert_same_rows, rows_of
from landing_views import data_dir, duck
from pyspark.sql import functions as F

from comptoir.operators import audits, features, forecast, segmentation
from comptoir.plans import jobs, runs
from comptoir.plans.lake import Lake

CASES = [
    ("cohort_retention", features.COHORT_RETENTION_SQL),
    ("segment_migration", segmentation.SEGMENT_MIGRATION_202406_202601_SQL),
    ("missing_amount_impact", segmentation.MISSING_AMOUNT_IMPACT_SQL),
    ("delivery_quality_by_file", audits.DELIVERY_QUALITY_BY_FILE_SQL),
    ("expense_anomalies", audits.EXPENSE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    lake_dir = data_dir(scale)
    assert_matches_sql(getattr(runs, name)(spark, lake_dir), duck(lake_dir), sql)


# Made-up rows below.
def _month(number: int) -> datetime.date:
    return datetime.date(2024, number, 1)


def test_retention_keeps_months_without_activity(spark):
    monthly = spark.createDataFrame([(1, _month(1), 2), (1, _month(4), 1), (2, _month(1), 5), (3, _month(3), 1)], "ID_Client bigint, YearMonth date, Tx_Month_Count bigint")
    assert sorted(rows_of(features.cohort_retention(monthly))) == [
        (_month(1), 0, 2, 2, 1.0), (_month(1), 1, 2, 0, 0.0), (_month(1), 2, 2, 0, 0.0), (_month(1), 3, 2, 1, 0.5), (_month(3), 0, 1, 1, 1.0), (_month(3), 1, 1, 0, 0.0)]
    assert rows_of(features.cohort_retention(monthly.limit(0))) == []


def test_label_changes_are_mirrored_when_batches_are_exchanged(spark, small_dir):
    there = rows_of(runs.segment_migration(spark, small_dir, 202406, 202503))
    back = rows_of(runs.segment_migration(spark, small_dir, 202503, 202406))
    assert there and sorted(there) == sorted((key, b, a) for key, a, b in back)
    assert rows_of(runs.segment_migration(spark, small_dir, 202503, 202503)) == []


def test_anomalies_compare_exactly(spark):
    rows = [(1, "Loyer", "2024-01-03", "10.00"), (1, "Loyer", "2024-02-03", "20.00"), (1, "Loyer", "2024-02-09", "25.00"), (1, "Loyer", "2024-03-01", "20.00"),
            (1, "Loyer", "2024-04-01", "10.01"), (2, "Loyer", "2024-01-01", "-5"), (2, "Loyer", "2024-02-01", "-5"), (2, "Loyer", "2024-03-01", "90")]
    expenses = spark.createDataFrame(rows, "ID_Agence bigint, Categorie_Depense string, d string, m string").select(
        "ID_Agence", "Categorie_Depense", F.to_date("d").alias("Date_Depense"), F.col("m").cast("decimal(18,2)").alias("Montant"))
    # Totals 10, 45, 20, 10.01: the median is 15.005, and 45 is just below three times that.
    assert rows_of(audits.expense_anomalies(expenses)) == []
    assert rows_of(audits.expense_anomalies(expenses, 2.9)) == [(1, "Loyer", _month(2), 45.0, 15.005, 45 / 15.005)]


def test_forecast_predicts_the_month_after_the_panel(spark):
    rows = [(c, _month(m), (c + m) % 4 + 1) for c in range(1, 9) for m in range(1, 9) if c != 8 or m < 4]
    monthly = spark.createDataFrame(rows, "ID_Client bigint, YearMonth date, Tx_Month_Count bigint")
    panel = forecast.next_month_panel(monthly)
    scored, errors = forecast.next_month_forecast(panel, trees=5)
    found = scored.collect()
    assert {r["ID_Client"] for r in found} == set(range(1, 9)) and {r["Mois_Predit"] for r in found} == {_month(9)}
    assert all(0 <= r["Pred_Next_Month_Tx"] <= 4 for r in found)
    assert {r["Risque_Inactivite_Prochain_Mois"] == "Eleve" for r in found if r["Pred_Next_Month_Tx"] <= 1} <= {True}
    assert errors.first()["Nb_Mois_Test"] == 2
    with pytest.raises(forecast.InsufficientData):
        forecast.next_month_forecast(panel.where(F.col("YearMonth") >= F.lit(_month(5))), trees=5)


def test_campaign_list_follows_labels_and_risk(spark, tmp_path):
    labels = spark.createDataFrame([(1, "Premium (valeur & frequence elevees)"), (2, "Inactif / A reactiver"), (3, "Regulier"), (4, "Regulier"), (5, "Regulier")],
                                   "ID_Client bigint, Segment_Label string")
    customers = spark.createDataFrame([(1, "a@example.org", "+331"), (2, None, None), (3, "c", "+333"), (4, "d", "+334"), (5, "d", "+334")], "ID_Client bigint, Email string, Telephone string")
    risk = spark.createDataFrame([(1, "Eleve"), (3, "Eleve"), (4, "Normal"), (9, "Eleve")], "ID_Client bigint, Risque_Inactivite_Prochain_Mois string")
    found = segmentation.campaign_list(labels, customers, risk).select("ID_Client", "Email", "Risque", "Campagne")
    assert_same_rows(rows_of(found), [(1, "a@example.org", "Eleve", "Fidelisation"), (2, None, None, "Reactivation"), (3, "c", "Eleve", "Relance"),
                                      (4, "d", "Normal", None), (5, "d", None, None)])


def test_forecast_and_campaign_jobs_write_their_files(spark, small_dir, tmp_path):
    lake = Lake.open(spark, small_dir)
    predicted = jobs.next_month_forecast_job(lake, str(tmp_path / "forecast"))
    campaigns = jobs.campaign_export_job(lake, str(tmp_path / "campaigns"))
    assert predicted.count() > 0 and spark.read.parquet(str(tmp_path / "forecast" / "next_month_errors")).count() == 1
    assert campaigns.count() == lake.labels().count()
    assert os.listdir(tmp_path / "campaigns" / "campaigns")
