"""Query runners: each takes ``(spark, lake_dir)`` and returns a DataFrame.

``lake_dir`` is a folder holding the landing tables as ``<table>.parquet``.  These
functions are the command-line and scheduler entry points; the logic lives in
``comptoir.operators`` and ``comptoir.plans.jobs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from comptoir.operators import (
    approx,
    audits,
    features,
    forecast,
    history,
    measures,
    products,
    reports,
    segmentation,
    warehouse,
)
from comptoir.operators import ods as ods_ops
from comptoir.plans import incremental, jobs
from comptoir.plans.lake import Lake
from comptoir.session import new_run_dir
from comptoir.streaming import deliveries
from comptoir.sources import manifest


# Exploratory reports ---------------------------------------------------------------
def tx_by_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.tx_by_type(Lake.open(spark, lake_dir).clean_transactions())


def tx_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reports.tx_monthly(Lake.open(spark, lake_dir).clean_transactions())


def tx_by_segment(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return reports.tx_by_segment(lake.clean_transactions(), lake.clean_customers())


def top_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return reports.top_products(lake.clean_transactions(), lake.clean_products())


def clean_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).clean_transactions()


def clean_customers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).clean_customers()


# Operational store -------------------------------------------------------------------
def ods_client(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).ods_table("client")


def ods_agence(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).ods_table("agence")


def ods_produit(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).ods_table("produit")


def ods_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).ods_table("transactions")


def ods_depenses(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).ods_table("depenses")


def ods_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).ods_table("rejects")


def ods_client_as_of(spark: SparkSession, lake_dir: str, as_of: int = 202406) -> DataFrame:
    return ods_ops.ods_client_as_of(Lake.open(spark, lake_dir).landing("bank_customer"), as_of)


# Warehouse ----------------------------------------------------------------------------
def calendar_dim(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The calendar over the default span widened to every transaction date,
    written as the table CALENDRIER of a run folder."""
    lake = Lake.open(spark, lake_dir)
    start, end = warehouse.calendar_span(lake.clean_transactions())
    path = os.path.join(new_run_dir(spark, "calendar"), "CALENDRIER")
    warehouse.calendar_dim(spark, start, end).write.parquet(path)
    return spark.read.parquet(path)


def dim_client(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).dimensions()["dim_client"]


def dim_produit(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).dimensions()["dim_produit"]


def dim_agence(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).dimensions()["dim_agence"]


def dim_type_transaction(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).dimensions()["dim_type_transaction"]


def dim_categorie_depense(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).dimensions()["dim_categorie_depense"]


def fact_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).fact_transactions()


def fact_depenses(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).fact_depenses()


def star_slice(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).star_slice()


# Dashboard measures ----------------------------------------------------------------------
def kpi_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measures.kpi_totals(Lake.open(spark, lake_dir).revenue_facts())


def activity_trend_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measures.activity_trend_monthly(Lake.open(spark, lake_dir).revenue_facts())


def activity_trend_yearly(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measures.activity_trend_yearly(Lake.open(spark, lake_dir).revenue_facts())


def most_used_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.most_used_products(lake.revenue_facts(), lake.dimensions())


def top_clients(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.top_clients(lake.revenue_facts(), lake.dimensions())


def product_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.product_revenue(lake.revenue_facts(), lake.dimensions())


def branch_expenses(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_expenses(lake.fact_depenses(), lake.dimensions())


def branch_margin(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_margin(lake.revenue_facts(), lake.fact_depenses(), lake.dimensions())


def global_profit(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.global_profit(lake.revenue_facts(), lake.fact_depenses())


def branch_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_ranking(branch_margin(spark, lake_dir), lake.dimensions())


def branch_product_performance(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_product_performance(lake.revenue_facts(), lake.dimensions())


def geo_activity_branch(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.geo_activity_branch(lake.revenue_facts(), lake.dimensions())


def geo_activity_customer(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.geo_activity_customer(lake.revenue_facts(), lake.dimensions())


def revenue_vs_expenses_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.revenue_vs_expenses_monthly(lake.revenue_facts(), lake.fact_depenses())


# Customer features ---------------------------------------------------------------------------
def customer_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.customer_totals(Lake.open(spark, lake_dir).activity())


def customer_recency(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.customer_recency(Lake.open(spark, lake_dir).activity())


def monthly_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.monthly_activity(Lake.open(spark, lake_dir).activity())


def frequency_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.frequency_summary(features.monthly_activity(Lake.open(spark, lake_dir).activity()))


def type_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.type_mix(Lake.open(spark, lake_dir).activity())


def category_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return features.category_mix(lake.activity(), lake.clean_products())


def customer_features(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).features()


def standardize_features(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).standardized()


# Segmentation ----------------------------------------------------------------------------------
def segment_thresholds(spark: SparkSession, lake_dir: str) -> DataFrame:
    return segmentation.segment_thresholds(Lake.open(spark, lake_dir).features())


def approx_segment_thresholds(spark: SparkSession, lake_dir: str) -> DataFrame:
    return segmentation.approx_segment_thresholds(Lake.open(spark, lake_dir).features())


def segment_labels(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).labels()


def label_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return segmentation.label_counts(Lake.open(spark, lake_dir).labels())


def kmeans_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).clusters(k=4)


def kmeans_by_size(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    k = 4 if lake.features().count() >= 40 else 3
    return lake.clusters(k=k)


# Monthly activity model ----------------------------------------------------------------------
def training_panel(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).panel()


def next_month_panel(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.next_month_panel(Lake.open(spark, lake_dir).monthly())


def latest_per_customer(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.latest_per_customer(Lake.open(spark, lake_dir).panel())


def temporal_split(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.temporal_split(Lake.open(spark, lake_dir).panel())


def data_sufficiency(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return forecast.data_sufficiency(lake.monthly(), lake.features(), lake.panel())


def forest_predictions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).test_predictions()


def model_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.model_kpis(Lake.open(spark, lake_dir).test_predictions())


def feature_importances(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.feature_importances(Lake.open(spark, lake_dir).forest(), spark)


def actual_vs_predicted(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.actual_vs_predicted(Lake.open(spark, lake_dir).test_predictions())


def predict_next_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake.open(spark, lake_dir).next_month_predictions()


def inactivity_risk(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.inactivity_risk(Lake.open(spark, lake_dir).next_month_predictions())


def predicted_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.predicted_by_month(Lake.open(spark, lake_dir).next_month_predictions())


def risk_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.risk_share(inactivity_risk(spark, lake_dir))


def risk_by_city(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecast.risk_by_city(inactivity_risk(spark, lake_dir), Lake.open(spark, lake_dir).clean_customers())


def at_risk_customers(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return forecast.at_risk_customers(lake.next_month_predictions(), lake.clean_customers(),
                                      lake.clean_transactions())


# Audits and approximate aggregates ------------------------------------------------------------
def late_arrivals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.late_arrivals(Lake.open(spark, lake_dir).landing("account_tx"))


def duplicate_deliveries(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.duplicate_deliveries(Lake.open(spark, lake_dir).landing("account_tx"))


def amount_corrections(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.amount_corrections(Lake.open(spark, lake_dir).landing("account_tx"))


def customer_version_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.customer_version_changes(Lake.open(spark, lake_dir).landing("bank_customer"))


def orphan_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return audits.orphan_references({t: lake.ods(t) for t in ods_ops.ODS_TABLES})


def batch_load_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.batch_load_check(Lake.open(spark, lake_dir).landing_tables())


def source_completeness(spark: SparkSession, lake_dir: str) -> DataFrame:
    return manifest.source_completeness(Lake.open(spark, lake_dir).landing("landing_file"))


def approx_active_customers_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    return approx.approx_active_customers_monthly(Lake.open(spark, lake_dir).activity())


def approx_amount_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(Lake.open(spark, lake_dir).clean_transactions())


# Segmentation results ----------------------------------------------------------------------------
SILHOUETTE_SCHEMA = StructType([StructField("k", IntegerType()), StructField("silhouette", DoubleType())])
CHOOSE_K_SCHEMA = StructType([StructField("k", IntegerType()), StructField("silhouette", DoubleType()),
                              StructField("chosen", BooleanType())])
SAMPLED_SCHEMA = StructType([StructField("k", IntegerType()), StructField("customers", LongType()),
                             StructField("sample_size", LongType()), StructField("silhouette", DoubleType()),
                             StructField("exact", BooleanType())])


def silhouette_score(spark: SparkSession, lake_dir: str, k: int = 4) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    score = segmentation.silhouette(lake.standardized(), lake.clusters(k))
    return spark.createDataFrame([(k, score)], SILHOUETTE_SCHEMA)


def sampled_silhouette(spark: SparkSession, lake_dir: str, k: int = 4,
                       sample_size: int = segmentation.SILHOUETTE_SAMPLE) -> DataFrame:
    """Silhouette estimated from a hashed sample of customers scored against all customers."""
    lake = Lake.open(spark, lake_dir)
    z = lake.standardized()
    score = segmentation.silhouette(z, lake.clusters(k), sample_size=sample_size)
    n = z.count()
    return spark.createDataFrame([(k, n, min(n, sample_size), score, n <= sample_size)], SAMPLED_SCHEMA)


def choose_k(spark: SparkSession, lake_dir: str) -> DataFrame:
    table, _ = Lake.open(spark, lake_dir).k_choice()
    return spark.createDataFrame(table, CHOOSE_K_SCHEMA)


def segmentation_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.segmentation_job(Lake.open(spark, lake_dir), new_run_dir(spark, "segmentation"))


def pca_coordinates(spark: SparkSession, lake_dir: str) -> DataFrame:
    result = jobs.segmentation_result(Lake.open(spark, lake_dir))
    return result.select("ID_Client", "Cluster", "PC1", "PC2")


def segment_overview(spark: SparkSession, lake_dir: str) -> DataFrame:
    return segmentation.segment_overview(jobs.segmentation_result(Lake.open(spark, lake_dir)))


def segment_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return segmentation.segment_kpis(lake.features(), lake.labels(), lake.clean_customers())


# Jobs ------------------------------------------------------------------------------------------------
def prediction_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.prediction_job(Lake.open(spark, lake_dir), new_run_dir(spark, "prediction"))


def eda_report_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.eda_report_job(Lake.open(spark, lake_dir), new_run_dir(spark, "eda-report"))


def export_report_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.export_report_files(Lake.open(spark, lake_dir), new_run_dir(spark, "exports"))


def dashboard_refresh_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.dashboard_refresh_job(Lake.open(spark, lake_dir), new_run_dir(spark, "dashboard"))


def ods_load_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.ods_load_job(Lake.open(spark, lake_dir), new_run_dir(spark, "warehouse"))


def dwh_load_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.dwh_load_job(Lake.open(spark, lake_dir), new_run_dir(spark, "warehouse"))


def master_warehouse_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.master_warehouse_job(Lake.open(spark, lake_dir), new_run_dir(spark, "warehouse"))


# Raw lake and streaming --------------------------------------------------------------------------
def land_raw_batches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transaction deliveries landed unmodified in the lake, partitioned by batch."""
    lake = Lake.open(spark, lake_dir)
    return spark.read.schema(lake.landing("account_tx").schema).parquet(lake.landed_transactions()).select(
        *lake.landing("account_tx").columns)


def stream_ods_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return deliveries.streamed_transactions(spark, Lake.open(spark, lake_dir).streamed_tables())["transactions"]


def stream_monthly_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    return deliveries.streamed_monthly_activity(spark, Lake.open(spark, lake_dir).streamed_tables())


def stream_tx_by_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    return deliveries.streamed_tx_by_type(spark, Lake.open(spark, lake_dir).streamed_tables())


def incremental_batch_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    return incremental.incremental_batch_load(Lake.open(spark, lake_dir), new_run_dir(spark, "incremental"))


# Added measures ----------------------------------------------------------------------------------
def branch_expense_trend_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_expense_trend_monthly(lake.fact_depenses(), lake.dimensions())


def customer_lifetime_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.customer_lifetime_summary(lake.revenue_facts(), lake.dimensions())


def branch_monthly_margin(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_monthly_margin(lake.revenue_facts(), lake.fact_depenses(), lake.dimensions())


def branch_customer_overlap(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return measures.branch_customer_overlap(lake.revenue_facts(), lake.dimensions())


# History and product analyses ---------------------------------------------------------------------
def client_history_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.client_history_load(Lake.open(spark, lake_dir), new_run_dir(spark, "client-history"))


def monthly_restatements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.monthly_restatements(Lake.open(spark, lake_dir).landing("account_tx"))


def tariff_change_impact(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return products.tariff_change_impact(lake.ods_table("transactions"), lake.ods_table("produit"), lake.landing("product_catalog"))


def product_affinity(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return products.product_affinity(lake.pin(products.product_baskets(lake.ods_table("transactions"), lake.ods_table("produit"))))


def dashboard_cube_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.dashboard_cube_job(Lake.open(spark, lake_dir), new_run_dir(spark, "dashboard-cube"))


def cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.cohort_retention(Lake.open(spark, lake_dir).monthly())


def segment_migration(spark: SparkSession, lake_dir: str, from_batch: int = 202406, to_batch: int = 202601) -> DataFrame:
    """Customers whose rule label changed between the lake's state after two delivery batches."""
    lake = Lake.open(spark, lake_dir)
    return segmentation.label_changes(lake.variant(upto=from_batch).labels(), lake.variant(upto=to_batch).labels(), ("Label_Avant", "Label_Apres"))


def missing_amount_impact(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return segmentation.missing_amount_impact(lake.labels(), lake.variant(missing_amounts="drop").labels(), lake.clean_transactions())


def delivery_quality_by_file(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.open(spark, lake_dir)
    return audits.delivery_quality_by_file(lake.landing_tables(), lake.landing("landing_file"))


def expense_anomalies(spark: SparkSession, lake_dir: str) -> DataFrame:
    return audits.expense_anomalies(Lake.open(spark, lake_dir).ods_table("depenses"))


def next_month_forecast_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.next_month_forecast_job(Lake.open(spark, lake_dir), new_run_dir(spark, "next-month"))


def campaign_export_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return jobs.campaign_export_job(Lake.open(spark, lake_dir), new_run_dir(spark, "campaigns"))
