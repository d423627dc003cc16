"""Risk measures on declared predictions (their real input comes from the model)."""

from __future__ import annotations

import datetime

import pytest
from compare import rows_of

from comptoir.operators import forecast, segmentation


@pytest.fixture()
def inputs(spark):
    preds = spark.createDataFrame(
        [(1, datetime.date(2025, 11, 1), 1.0, 1.0, 1.0), (2, datetime.date(2025, 12, 1), 3.0, 3.0, 2.5),
         (3, datetime.date(2025, 12, 1), 1.0, 1.3, 0.9), (4, datetime.date(2025, 10, 1), 1.0, 1.0, 1.0)],
        "ID_Client long, Dernier_Mois_Observe date, Lag1 double, RollMean3 double, Pred_Next_Month_Tx double")
    customers = spark.createDataFrame(
        [(1, "Particulier", "Paris"), (2, "Entreprise", "Paris"), (3, "Particulier", "Lyon")],
        "ID_Client long, Segment_Client string, Ville string")   # customer 4 is not in the customer table
    tx = spark.createDataFrame([(10, 1, 7), (11, 3, 8), (12, 3, 7)], "ID_Transaction long, ID_Client long, ID_Agence long")
    return preds, customers, tx


def test_at_risk_filters(spark, inputs):
    preds, customers, tx = inputs
    ids = lambda df: sorted(r[0] for r in rows_of(df))
    assert ids(forecast.at_risk_customers(preds, customers, tx)) == [1, 3, 4]
    assert ids(forecast.at_risk_customers(preds, customers, tx, segment="Particulier")) == [1, 3]
    assert ids(forecast.at_risk_customers(preds, customers, tx, ville="Lyon")) == [3]
    assert ids(forecast.at_risk_customers(preds, customers, tx, id_agence=8)) == [3]
    assert ids(forecast.at_risk_customers(preds, customers, tx, id_agence=7)) == [1, 3]


def test_risk_share_city_and_month(spark, inputs):
    preds, customers, _ = inputs
    risk = forecast.inactivity_risk(preds)
    share = {r[0]: (r[1], r[2]) for r in rows_of(forecast.risk_share(risk))}
    assert share == {"Eleve": (3, 0.75), "Normal": (1, 0.25)}
    by_city = {r[0]: (r[1], r[2], r[3]) for r in rows_of(forecast.risk_by_city(risk, customers))}
    assert by_city == {"Paris": (2, 1, 0.5), "Lyon": (1, 1, 1.0), None: (1, 1, 1.0)}
    months = {r[0]: (r[1], r[2]) for r in rows_of(forecast.predicted_by_month(preds))}
    assert months == {datetime.date(2025, 12, 1): (1, 1.0), datetime.date(2026, 1, 1): (2, 3.4),
                      datetime.date(2025, 11, 1): (1, 1.0)}


def test_segment_kpis_shares(spark):
    feats = spark.createDataFrame([(i, float(i), float(i * 10), float(i % 3), float(i % 2 + 1)) for i in range(1, 9)],
                                  "ID_Client long, Tx_Count double, Tx_Sum double, Recency_Jours double, Freq_Moy double")
    labels = spark.createDataFrame([(i, "A" if i < 4 else "B") for i in range(1, 9)], "ID_Client long, Segment_Label string")
    customers = spark.createDataFrame([(i, "S1" if i % 2 else "S2", "Paris") for i in range(1, 9)],
                                      "ID_Client long, Segment_Client string, Ville string")
    rows = {r[0]: r for r in rows_of(segmentation.segment_kpis(feats, labels, customers))}
    assert rows["A"][1] == 3 and rows["B"][1] == 5 and rows["A"][2] + rows["B"][2] == pytest.approx(1.0)
    filtered = {r[0]: r for r in rows_of(segmentation.segment_kpis(feats, labels, customers, segment="S1"))}
    assert filtered["A"][1] == 2 and filtered["B"][1] == 2 and filtered["A"][2] == 0.5
