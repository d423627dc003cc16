"""Reports, warehouse tables and measures on the rows of ``small_bank``, with results worked out by hand.

Revenue: 100.00 at 1.5 % and a fee of 0.10 is 1.60; 1.00 gives half a cent, rounded up, so 0.12; -1.00 gives 0.08.
Transaction 5 lies before the calendar, 6 has an impossible date, 3 and 4 have no known branch, 4 no known customer or product.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from compare import assert_same_rows, rows_of
from small_bank import write_small_bank

from comptoir.plans import runs
from comptoir.plans.lake import Lake

JANUARY, FEBRUARY, MARCH = (datetime.date(2024, m, 1) for m in (1, 2, 3))
PREMIUM = "Premium (valeur & frequence elevees)"

EXPECTED = {
    "ods_rejects": [("transactions", 6, 202404, ["invalid:Date_Transaction"]), ("agence", 3, 202404, ["too_long:Ville"]),
                    ("client", 3, 202404, ["missing:Email", "missing:Telephone"])],
    "fact_transactions": [(1, 20240105, 1, 1, 1, 1, Decimal(100)), (2, 20240105, 1, 2, 2, 1, Decimal(1)), (3, 20240310, 2, 3, -1, 2, Decimal(50)),
                          (4, 20240311, -1, 1, -1, -1, Decimal(10)), (5, None, 2, 1, 1, 1, Decimal(-1))],
    "fact_depenses": [(1, 20240201, 1, 1, Decimal(10)), (2, None, 2, 1, Decimal(3)), (3, 20240215, -1, 2, Decimal(5))],
    "tx_by_type": [("Dépôt", 3, 109.0), ("Retrait", 2, 8.0), ("Virement", 1, 50.0)],
    "tx_monthly": [(datetime.date(2022, 6, 1), 1, -1.0), (JANUARY, 2, 101.0), (MARCH, 2, 60.0)],
    "tx_by_segment": [("Particulier", 4, 118.0), ("Professionnel", 2, 49.0)],
    "top_products": [(101, "Carte Bleue", "Carte", 107.0), (102, "Livret", "Épargne", 50.0)],
    "category_mix": [(1, 0.0, 1.0, 0.0, 0.0, 0.0), (2, 0.0, 0.5, 0.0, 0.0, 0.5), (3, 0.0, 0.0, 0.0, 0.0, 0.0)],
    "kpi_totals": [(5, 160.0, 1.8)],
    "activity_trend_monthly": [(JANUARY, 2, 101.0, None, None), (FEBRUARY, 0, 0.0, -1.0, -1.0), (MARCH, 2, 60.0, None, None)],
    "activity_trend_yearly": [(2024, 4, 161.0, None, None)],
    "most_used_products": [(101, "Carte Bleue", "Carte", 3, 1), (102, "Livret", "Épargne", 1, 2)],
    "top_clients": [(1, "Roy", "Ana", 1.72, 101.0, 1), (2, "Diallo", "Bo", 0.08, 49.0, 2)],
    "product_revenue": [(101, "Carte Bleue", "Carte", 3, 1.8), (102, "Livret", "Épargne", 1, 0.0)],
    "branch_expenses": [(1, "Loyer", 1, 10.0), (2, "Loyer", 1, 3.0), (None, "Salaires", 1, 5.0)],
    "branch_margin": [(1, 1.68, 10.0, -8.32, -8.32 / 1.68), (2, 0.12, 3.0, -2.88, -24.0), (None, 0.0, 5.0, -5.0, None)],
    "global_profit": [(-16.2,)],
    "branch_ranking": [(2, "Sud", -2.88, 1), (1, "Siège", -8.32, 2)],
    "branch_product_performance": [
        ("total", None, None, 5, 160.0, 1.8), ("branch", 1, None, 2, 99.0, 1.68), ("branch", 2, None, 1, 1.0, 0.12), ("branch", None, None, 2, 60.0, 0.0),
        ("branch_product", 1, 101, 2, 99.0, 1.68), ("branch_product", 2, 101, 1, 1.0, 0.12), ("branch_product", None, 102, 1, 50.0, 0.0),
        ("branch_product", None, None, 1, 10.0, 0.0)],
    "geo_activity_branch": [("city", "France", "Paris", 2, 99.0), ("city", "France", "Nice", 1, 1.0), ("country", "France", None, 3, 100.0), ("total", None, None, 3, 100.0)],
    "geo_activity_customer": [("city", "France", "Lyon", 2, 101.0), ("city", "France", "Nice", 2, 49.0), ("country", "France", None, 4, 150.0), ("total", None, None, 4, 150.0)],
    "revenue_vs_expenses_monthly": [(JANUARY, 1.72, 0.0, 1.72), (FEBRUARY, 0.0, 15.0, -15.0), (MARCH, 0.0, 0.0, 0.0), (None, 0.08, 3.0, -2.92)],
    "branch_monthly_margin": [(1, JANUARY, 1.6, 0.0, 1.6), (1, FEBRUARY, 0.0, 10.0, -10.0), (1, None, 0.08, 0.0, 0.08), (2, JANUARY, 0.12, 0.0, 0.12),
                              (2, None, 0.0, 3.0, -3.0), (None, FEBRUARY, 0.0, 5.0, -5.0), (None, MARCH, 0.0, 0.0, 0.0)],
    # Thresholds: 75 for the summed amount and 1.5 for the monthly frequency, which only customer 1 passes.
    "segment_labels": [(1, PREMIUM), (2, "Regulier"), (3, "Regulier")],
    "label_counts": [(PREMIUM, 1), ("Regulier", 2)],
}


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    return write_small_bank(spark, str(tmp_path_factory.mktemp("bank")))


@pytest.mark.parametrize("name", EXPECTED)
def test_results_by_hand(spark, bank, name):
    assert_same_rows(rows_of(getattr(runs, name)(spark, bank)), EXPECTED[name])


def test_features_by_hand(spark, bank):
    columns = ["ID_Client", "Tx_Count", "Tx_Sum", "Tx_Mean", "Recency_Jours", "Freq_Moy", "Freq_Max", "Type__Depot", "Cat__Carte"]
    found = runs.customer_features(spark, bank).select(columns)
    # Recency counts the days to 12 March 2024, the day after the last transaction of all.
    assert_same_rows(rows_of(found), [(1, 2.0, 101.0, 50.5, 67.0, 2.0, 2.0, 0.5, 1.0), (2, 2.0, 49.0, 24.5, 2.0, 1.0, 1.0, 0.5, 0.5),
                                      (3, 1.0, 10.0, 10.0, 1.0, 1.0, 1.0, 1.0, 0.0)])


def test_star_slice_filters_by_hand(spark, bank):
    lake = Lake.open(spark, bank)

    def ids(**filters):
        return sorted(r["ID_Transaction"] for r in lake.star_slice(**filters).collect())

    assert ids() == [1, 2, 3, 4, 5]
    assert ids(date_from="2024-01-06") == [3, 4] and ids(date_to="2024-03-10") == [1, 2, 3]
    assert ids(id_agence=1) == [1, 5] and ids(id_produit=101) == [1, 2, 5]
    assert ids(segment="Professionnel") == [3, 5] and ids(ville="Lyon") == [1, 2]
