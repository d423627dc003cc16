"""Audits, manifest checks and approximate aggregates."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, rows_of
from landing_views import data_dir, duck

from comptoir.operators import audits
from comptoir.plans import runs
from comptoir.sources import manifest

CASES = [
    ("late_arrivals", audits.LATE_ARRIVALS_SQL),
    ("duplicate_deliveries", audits.DUPLICATE_DELIVERIES_SQL),
    ("amount_corrections", audits.AMOUNT_CORRECTIONS_SQL),
    ("customer_version_changes", audits.CUSTOMER_VERSION_CHANGES_SQL),
    ("orphan_references", audits.ORPHAN_REFERENCES_SQL),
    ("batch_load_check", audits.BATCH_LOAD_CHECK_SQL),
    ("source_completeness", manifest.SOURCE_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    lake_dir = data_dir(scale)
    assert_matches_sql(getattr(runs, name)(spark, lake_dir), duck(lake_dir), sql)


def test_orphans_equal_unknown_fact_keys(spark, small_dir):
    orphans = {r["reference"]: r["n_null"] + r["n_unknown"] for r in runs.orphan_references(spark, small_dir).collect()}
    fact = runs.fact_transactions(spark, small_dir)
    for reference, key in [("customer", "Client_rowid"), ("product", "Produit_rowid"), ("branch", "Agence_rowid")]:
        assert orphans[reference] == fact.where(f"{key} = -1").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_customers_within_five_percent(spark, scale):
    lake_dir = data_dir(scale)
    con = duck(lake_dir)
    from comptoir.operators.features import MONTHLY_ACTIVITY_SQL
    exact = dict(con.execute(f"SELECT YearMonth, count(DISTINCT ID_Client) FROM ({MONTHLY_ACTIVITY_SQL}) GROUP BY 1")
                 .fetchall())
    rows = rows_of(runs.approx_active_customers_monthly(spark, lake_dir))
    assert {r[0] for r in rows} == set(exact)
    for month, estimate, _ in rows:
        assert abs(estimate - exact[month]) <= 0.05 * exact[month]


def test_approx_quantiles_rank_error(spark):
    lake_dir = data_dir("sf0.01")
    con = duck(lake_dir)
    from comptoir.operators.cleaning import CLEAN_TRANSACTIONS_SQL
    values = {}
    for t, m in con.execute(f"SELECT Type_Transaction, CAST(Montant AS DOUBLE) FROM ({CLEAN_TRANSACTIONS_SQL}) "
                            "WHERE Type_Transaction IS NOT NULL AND Montant IS NOT NULL").fetchall():
        values.setdefault(t, []).append(m)
    for t, n, p50, p90, p99 in rows_of(runs.approx_amount_quantiles(spark, lake_dir)):
        vs = sorted(values[t])
        assert n == len(vs)
        for p, got in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            ranks = [i for i, v in enumerate(vs) if v == got]
            assert ranks, (t, p, got)
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approx_thresholds_rank_error(spark, small_dir):
    feats = runs.customer_features(spark, small_dir).toPandas()
    n = len(feats)
    got = rows_of(runs.approx_segment_thresholds(spark, small_dir))[0]
    for value, (col, p) in zip(got, [("Tx_Sum", .75), ("Tx_Mean", .75), ("Freq_Moy", .75),
                                     ("Recency_Jours", .75), ("Tx_Count", .25)]):
        vs = sorted(feats[col])
        ranks = [i for i, v in enumerate(vs) if v == value]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= n / 1000 + 1
