"""Customer features, thresholds and labels against their reference SQL, plus
hand-checked fixture rows."""

from __future__ import annotations

import datetime

import pytest
from compare import assert_matches_sql, rows_of
from landing_views import data_dir, duck

from comptoir.operators import features, segmentation
from comptoir.operators.cleaning import activity_rows, clean_transactions
from comptoir.plans import runs

CASES = [
    ("customer_totals", features.CUSTOMER_TOTALS_SQL),
    ("customer_recency", features.CUSTOMER_RECENCY_SQL),
    ("monthly_activity", features.MONTHLY_ACTIVITY_SQL),
    ("frequency_summary", features.FREQUENCY_SUMMARY_SQL),
    ("type_mix", features.TYPE_MIX_SQL),
    ("category_mix", features.CATEGORY_MIX_SQL),
    ("customer_features", features.CUSTOMER_FEATURES_SQL),
    ("standardize_features", features.STANDARDIZE_FEATURES_SQL),
    ("segment_thresholds", features.SEGMENT_THRESHOLDS_SQL),
    ("segment_labels", features.SEGMENT_LABELS_SQL),
    ("label_counts", features.LABEL_COUNTS_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    lake_dir = data_dir(scale)
    assert_matches_sql(getattr(runs, name)(spark, lake_dir), duck(lake_dir), sql)


TX_SCHEMA = ("ID_Transaction long, Date_Transaction string, ID_Client long, ID_Produit long, "
             "Type_Transaction string, Montant string, ID_Agence long, batch_id long, source_file string, "
             "loaded_at timestamp")


def _fixture_activity(spark):
    when = datetime.datetime(2023, 7, 1)
    rows = [
        (1, "2023-01-10", 1, 10, " Retrait ", "100.00", 1, 202302, "f", when),
        (2, "2023-01-20", 1, 20, "Dépôt", "50.00", 1, 202302, "f", when),
        (3, "2023-03-05", 1, 10, "Retrait", "abc", 1, 202304, "f", when),
        (4, "2023-06-30", 1, 99, "Virement", "30.00", None, 202307, "f", when),
        (5, "2023-02-30", 2, 20, "Dépôt", "70.00", 2, 202303, "f", when),
        (6, "2023-06-01", 2, 20, "Dépôt", "20.00", 2, 202307, "f", when),
        (7, "2023-06-15", 9, 10, "Paiement_CB", "10.00", 2, 202307, "f", when),
    ]
    return activity_rows(clean_transactions(spark.createDataFrame(rows, TX_SCHEMA)))


def test_fixture_totals_recency_and_frequency(spark):
    act = _fixture_activity(spark)
    totals = {r["ID_Client"]: r for r in features.customer_totals(act).collect()}
    assert (totals[1]["Tx_Count"], totals[1]["Tx_Sum"], totals[1]["Tx_Mean"]) == (4, 180.0, 45.0)
    recency = {r["ID_Client"]: r["Recency_Jours"] for r in features.customer_recency(act).collect()}
    assert recency == {1: 1, 2: 30, 9: 16}
    freq = {r["ID_Client"]: (r["Freq_Moy"], r["Freq_Max"])
            for r in features.frequency_summary(features.monthly_activity(act)).collect()}
    assert freq[1] == (pytest.approx(4 / 3), 2.0)
    mix = {r["ID_Client"]: r for r in features.type_mix(act).collect()}
    assert (mix[1]["Type__Depot"], mix[1]["Type__Retrait"], mix[1]["Type__Virement"]) == (0.25, 0.5, 0.25)


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "x double")
    specs = [("p25", "x", 0.25), ("p50", "x", 0.5), ("p75", "x", 0.75)]
    expected = {"p25": 1.75, "p50": 3.0, "p75": 5.5}
    assert segmentation.exact_quantiles(df, specs) == expected
    assert segmentation.exact_quantiles(df.where("x > 99"), specs) == {"p25": 0.0, "p50": 0.0, "p75": 0.0}


def test_quantiles_of_several_columns_with_ties_and_nulls(spark):
    df = spark.range(0, 5003).selectExpr("cast((id * 7919) % 1013 as double) as x",
                                         "if(id % 3 = 0, 7, id % 50) as y", "if(id % 5 = 0, null, id) as z")
    specs = [("q", "x", 0.75), ("r", "x", 0.25), ("s", "y", 0.5), ("t", "z", 0.9), ("u", "z", 1.0)]
    values = df.toPandas()
    assert segmentation.exact_quantiles(df, specs) == pytest.approx({n: values[c].quantile(p) for n, c, p in specs})


def test_grouped_median(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("b", 5.0), ("b", 5.0),
                                ("b", 7.0)], "g string, v double")
    got = dict(rows_of(segmentation.grouped_median(df, ["g"], "v", "m")))
    assert got == {"a": 3.0, "b": 5.0}
