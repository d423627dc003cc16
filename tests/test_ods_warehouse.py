"""Operational store, warehouse and dashboard measures against their reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, rows_of
from landing_views import data_dir, duck

from comptoir.operators import measures, ods, warehouse
from comptoir.plans import runs

CASES = [
    ("ods_client", ods.ODS_CLIENT_SQL),
    ("ods_agence", ods.ODS_AGENCE_SQL),
    ("ods_produit", ods.ODS_PRODUIT_SQL),
    ("ods_transactions", ods.ODS_TRANSACTIONS_SQL),
    ("ods_depenses", ods.ODS_DEPENSES_SQL),
    ("ods_rejects", ods.ODS_REJECTS_SQL),
    ("ods_client_as_of", ods.ODS_CLIENT_AS_OF_202406_SQL),
    ("calendar_dim", warehouse.CALENDAR_SQL),
    ("dim_client", warehouse.DIM_CLIENT_SQL),
    ("dim_produit", warehouse.DIM_PRODUIT_SQL),
    ("dim_agence", warehouse.DIM_AGENCE_SQL),
    ("dim_type_transaction", warehouse.DIM_TYPE_TRANSACTION_SQL),
    ("dim_categorie_depense", warehouse.DIM_CATEGORIE_DEPENSE_SQL),
    ("fact_transactions", warehouse.FACT_TRANSACTIONS_SQL),
    ("fact_depenses", warehouse.FACT_DEPENSES_SQL),
    ("star_slice", warehouse.STAR_SLICE_SQL),
    ("kpi_totals", measures.KPI_TOTALS_SQL),
    ("activity_trend_monthly", measures.ACTIVITY_TREND_MONTHLY_SQL),
    ("activity_trend_yearly", measures.ACTIVITY_TREND_YEARLY_SQL),
    ("most_used_products", measures.MOST_USED_PRODUCTS_SQL),
    ("top_clients", measures.TOP_CLIENTS_SQL),
    ("product_revenue", measures.PRODUCT_REVENUE_SQL),
    ("branch_expenses", measures.BRANCH_EXPENSES_SQL),
    ("branch_margin", measures.BRANCH_MARGIN_SQL),
    ("global_profit", measures.GLOBAL_PROFIT_SQL),
    ("branch_ranking", measures.BRANCH_RANKING_SQL),
    ("branch_product_performance", measures.BRANCH_PRODUCT_PERFORMANCE_SQL),
    ("geo_activity_branch", measures.GEO_ACTIVITY_BRANCH_SQL),
    ("geo_activity_customer", measures.GEO_ACTIVITY_CUSTOMER_SQL),
    ("revenue_vs_expenses_monthly", measures.REVENUE_VS_EXPENSES_MONTHLY_SQL),
    ("branch_expense_trend_monthly", measures.BRANCH_EXPENSE_TREND_MONTHLY_SQL),
    ("customer_lifetime_summary", measures.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("branch_monthly_margin", measures.BRANCH_MONTHLY_MARGIN_SQL),
    ("branch_customer_overlap", measures.BRANCH_CUSTOMER_OVERLAP_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    lake_dir = data_dir(scale)
    assert_matches_sql(getattr(runs, name)(spark, lake_dir), duck(lake_dir), sql)


def test_ods_counts_reconcile(spark, small_dir):
    """ODS rows plus quarantined records equal distinct record ids of each landing table."""
    con = duck(small_dir)
    rejects = runs.ods_rejects(spark, small_dir)
    for table, landing, key in [("client", "bank_customer", "ID_Client"), ("agence", "agency", "ID_Agence"),
                                ("produit", "product_catalog", "ID_Produit"),
                                ("transactions", "account_tx", "ID_Transaction"),
                                ("depenses", "branch_expense", "ID_Depense")]:
        loaded = getattr(runs, f"ods_{table}")(spark, small_dir).count()
        rejected = rejects.where(f"table_name = '{table}'").count()
        distinct = con.execute(f"SELECT count(DISTINCT {key}) FROM {landing}").fetchone()[0]
        assert loaded + rejected == distinct


def test_fact_totals_reconcile(spark, small_dir):
    ods_tx = runs.ods_transactions(spark, small_dir)
    fact = runs.fact_transactions(spark, small_dir)
    a = rows_of(ods_tx.selectExpr("count(*)", "sum(Montant)"))
    b = rows_of(fact.selectExpr("count(*)", "sum(Montant)"))
    assert a == b


def test_branch_margins_sum_to_global_profit(spark, small_dir):
    total = rows_of(runs.branch_margin(spark, small_dir).selectExpr("sum(Marge_Nette)"))[0][0]
    profit = rows_of(runs.global_profit(spark, small_dir))[0][0]
    assert total == pytest.approx(profit, rel=1e-9)
