"""End-to-end jobs: operational-store load, warehouse load, the full warehouse
run, the exploratory report, segmentation, prediction, exports and the dashboard
refresh.

Warehouse jobs write Parquet tables in run folders under a target folder
(``<target>/runs/<run>/ods/<table>``, ``<target>/runs/<run>/dwh/<table>``); a
run ends by writing its ``_COMPLETE`` marker.  A job started while the latest run
is incomplete resumes that run: tables holding Spark's ``_SUCCESS`` marker are
reused and only the missing ones are written.  Otherwise a new run starts.  Each run
that builds a dimension also writes the dimension's key register
(``<target>/runs/<run>/keys/<dimension>``), which extends the newest earlier one, so a
surrogate key never changes and is never given to another member.  Earlier runs are
never modified.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from comptoir.operators import features as feats
from comptoir.operators import forecast, measures, reports, segmentation, warehouse
from comptoir.operators.cube import dashboard_cube
from comptoir.operators.history import customer_versions
from comptoir.plans.lake import Lake
from comptoir.schemas import CALENDAR_END, CALENDAR_START, ODS
from comptoir.sources.files import export_csv, is_complete, list_dirs

ODS_TABLES = ["client", "agence", "produit", "transactions", "depenses"]
DWH_TABLES = ["CALENDRIER", "dim_client", "dim_produit", "dim_agence", "dim_type_transaction",
              "dim_categorie_depense", "fact_transactions", "fact_depenses"]

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
ODS_COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_loaded", LongType()),
                               StructField("rows_rejected", LongType())])


def _write(df: DataFrame, path: str) -> DataFrame:
    # Only paths of the open run are written; a partial table of an interrupted
    # attempt of this run is replaced.
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _table(spark: SparkSession, path: str, build, schema=None) -> DataFrame:
    """The complete table at ``path``, building and writing it when missing."""
    if is_complete(spark, path):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    return _write(build(), path)


def _runs(spark: SparkSession, target: str) -> list[str]:
    return [d for d in list_dirs(spark, os.path.join(target, "runs")) if d.startswith("run-")]


def _complete(spark: SparkSession, run_path: str) -> bool:
    return is_complete(spark, os.path.join(run_path, "_COMPLETE"))


class Run(NamedTuple):
    """The folder of the run to write and those of the earlier runs, oldest first."""

    path: str
    earlier: list[str]


def open_run(spark: SparkSession, target: str) -> Run:
    """The latest run when it is incomplete, so that it is resumed; else a new one."""
    runs = _runs(spark, target)
    paths = [os.path.join(target, "runs", r) for r in runs]
    if paths and not _complete(spark, paths[-1]):
        return Run(paths[-1], paths[:-1])
    number = int(runs[-1].split("-")[1]) + 1 if runs else 1
    return Run(os.path.join(target, "runs", f"run-{number:06d}"), paths)


def close_run(spark: SparkSession, run: str) -> None:
    marker = spark.createDataFrame([(os.path.basename(run),)], "run string")
    marker.coalesce(1).write.mode("overwrite").parquet(os.path.join(run, "_COMPLETE"))


def latest_run(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest complete run."""
    done = [r for r in _runs(spark, target) if _complete(spark, os.path.join(target, "runs", r))]
    return os.path.join(target, "runs", done[-1]) if done else None


# Tables of a run --------------------------------------------------------------------------------
def warehouse_table(lake: Lake, run: Run, name: str) -> DataFrame:
    """One table of the run; it and the tables it needs are written unless already complete."""
    spark = lake.spark

    def build() -> DataFrame:
        if name in ODS_TABLES or name == "rejects":
            return lake.ods(name)
        if name == "CALENDRIER":
            return warehouse.calendar_dim(spark, CALENDAR_START, CALENDAR_END)
        if name in warehouse.DIMENSIONS:
            rows = warehouse_table(lake, run, warehouse.DIMENSIONS[name][0])
            return warehouse.dimension(name, rows, key_register(lake, run, name))
        if name == "fact_transactions":
            dims = {d: warehouse_table(lake, run, d) for d in warehouse.DIMENSIONS if d != "dim_categorie_depense"}
            return warehouse.fact_transactions(warehouse_table(lake, run, "transactions"), dims)
        if name == "fact_depenses":
            dims = {d: warehouse_table(lake, run, d) for d in ("dim_agence", "dim_categorie_depense")}
            return warehouse.fact_depenses(warehouse_table(lake, run, "depenses"), dims)
        raise KeyError(name)

    layer = "dwh" if name in DWH_TABLES else "ods"
    return _table(spark, os.path.join(run.path, layer, name), build, ODS.get(name))


def key_register(lake: Lake, run: Run, name: str) -> DataFrame:
    """The dimension's key register after this run, extending the newest one of earlier runs."""
    spark = lake.spark

    def build() -> DataFrame:
        before = [p for p in (os.path.join(r, "keys", name) for r in run.earlier) if is_complete(spark, p)]
        rows = warehouse_table(lake, run, warehouse.DIMENSIONS[name][0])
        return warehouse.dimension_register(name, rows, spark.read.parquet(before[-1]) if before else None)
    return _table(spark, os.path.join(run.path, "keys", name), build)


# Operational store ------------------------------------------------------------------------------
def _load_ods(lake: Lake, run: Run) -> dict[str, DataFrame]:
    return {name: warehouse_table(lake, run, name) for name in ODS_TABLES + ["rejects"]}


def ods_load_job(lake: Lake, target: str) -> DataFrame:
    """Loads the five ODS tables and the quarantine in a run under ``target`` and
    returns rows loaded and rejected per table.  Rerunning on unchanged landing
    data gives identical tables."""
    spark = lake.spark
    lake.refresh()
    run = open_run(spark, target)
    written = _load_ods(lake, run)
    close_run(spark, run.path)
    rejected = {r["table_name"]: r["count"] for r in written["rejects"].groupBy("table_name").count().collect()}
    rows = [(t, written[t].count(), rejected.get(t, 0)) for t in ODS_TABLES]
    return spark.createDataFrame(rows, ODS_COUNT_SCHEMA)


# Warehouse ------------------------------------------------------------------------------------------
def dwh_load_job(lake: Lake, target: str, register: bool = True) -> DataFrame:
    """Builds the calendar, five dimensions and two facts from the ODS tables of
    the run (loading them first when absent), registers them as SQL views and
    returns their row counts."""
    spark = lake.spark
    lake.refresh()
    run = open_run(spark, target)
    tables = {name: warehouse_table(lake, run, name) for name in DWH_TABLES}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    close_run(spark, run.path)
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], COUNT_SCHEMA)


def master_warehouse_job(lake: Lake, target: str) -> DataFrame:
    """Landing -> ODS -> warehouse in one run, then a load check of every written
    table.  A run restarted after a stop reuses the tables already complete and
    finishes with the same tables, counts and surrogate keys as an uninterrupted
    run."""
    spark = lake.spark
    lake.refresh()
    run = open_run(spark, target)
    tables = _load_ods(lake, run)
    for name in DWH_TABLES:
        tables[name] = warehouse_table(lake, run, name)
        tables[name].createOrReplaceTempView(name)
    rows = [(name, df.count()) for name, df in tables.items()]
    close_run(spark, run.path)
    return spark.createDataFrame(rows, COUNT_SCHEMA)


# Customer history -----------------------------------------------------------------------------------
def client_history_load(lake: Lake, target: str, batches: list[int] | None = None) -> DataFrame:
    """Extends the customer history under ``target`` by the deliveries of ``batches`` (all by default) and returns it.

    Each load writes a new run and starts from the latest complete one; loading a batch again changes nothing."""
    spark = lake.spark
    lake.refresh()
    before = latest_run(spark, target)
    history = spark.read.parquet(os.path.join(before, "client_history")) if before else None
    deliveries = lake.landing("bank_customer")
    if batches is not None:
        deliveries = deliveries.where(F.col("batch_id").isin(batches))
    run = open_run(spark, target)
    written = _write(customer_versions(deliveries, history), os.path.join(run.path, "client_history"))
    close_run(spark, run.path)
    return written


# Exploratory report ---------------------------------------------------------------------------------
REPORT_SCHEMA = StructType([StructField("report", StringType()), StructField("rows", LongType()),
                            StructField("path", StringType())])


def eda_report_job(lake: Lake, export_dir: str) -> DataFrame:
    """Cleans customers and transactions, produces the four activity summaries and
    exports each as a CSV file; returns (report, rows, path)."""
    tx = lake.clean_transactions()
    customers = lake.clean_customers()
    results = {
        "tx_by_type": reports.tx_by_type(tx),
        "tx_monthly": reports.tx_monthly(tx),
        "tx_by_segment": reports.tx_by_segment(tx, customers),
        "top_products": reports.top_products(tx, lake.clean_products()).withColumnRenamed("Categorie", "Catégorie"),
    }
    rows = []
    for name, df in results.items():
        path = os.path.join(export_dir, name)
        export_csv(df, path, single_file=True)
        rows.append((name, lake.spark.read.option("header", True).csv(path).count(), path))
    return lake.spark.createDataFrame(rows, REPORT_SCHEMA)


# Segmentation -----------------------------------------------------------------------------------------
SEGMENT_COLUMNS = ["ID_Client", "Segment_Client", "Cluster", "Segment_Label", "PC1", "PC2"] + feats.FEATURE_COLUMNS


def segmentation_result(lake: Lake, starts: int = 20) -> DataFrame:
    """Every customer with its cluster (k chosen by silhouette), rule label,
    principal components and features."""
    def build():
        checks = forecast.data_sufficiency(lake.monthly(), lake.features(), lake.panel())
        forecast.require(checks, ["feature_customers"])
        _, k = lake.k_choice(starts)
        clusters = lake.clusters(k, starts)
        coords = segmentation.pca_coordinates(lake.standardized(), clusters)
        out = (lake.features().join(lake.labels(), "ID_Client")
               .join(coords.select("ID_Client", "Cluster", "PC1", "PC2"), "ID_Client"))
        return lake.pin(out.select(*SEGMENT_COLUMNS))
    return lake.memo(f"segmentation-{starts}", build)


def segmentation_job(lake: Lake, export_dir: str | None = None, starts: int = 20) -> DataFrame:
    result = segmentation_result(lake, starts)
    if export_dir is not None:
        export_csv(result, os.path.join(export_dir, "clients_clusters"))
        export_csv(segmentation.segment_overview(result), os.path.join(export_dir, "segmentation_overview"),
                   single_file=True)
        export_csv(result.select("ID_Client", "Cluster", "PC1", "PC2"), os.path.join(export_dir, "pca_coordinates"))
    return result


# Prediction -------------------------------------------------------------------------------------------
PREDICTION_COLUMNS = ["ID_Client", "Dernier_Mois_Observe", "Lag1", "RollMean3", "Pred_Next_Month_Tx",
                      "Risque_Inactivite_Prochain_Mois"]


def prediction_job(lake: Lake, export_dir: str | None = None, threshold: float = 1.0) -> DataFrame:
    """Panel, split, forest, hold-out metrics and the inactivity risk of each
    customer's latest panel month.  Stops when the sufficiency checks fail."""
    checks = forecast.data_sufficiency(lake.monthly(), lake.features(), lake.panel())
    forecast.require(checks)
    preds = lake.next_month_predictions()
    result = preds.withColumn("Risque_Inactivite_Prochain_Mois",
                              forecast.risk_label(F.col("Pred_Next_Month_Tx"), threshold)).select(*PREDICTION_COLUMNS)
    if export_dir is not None:
        export_csv(result, os.path.join(export_dir, "predictions_clients"))
        export_csv(forecast.model_kpis(lake.test_predictions()), os.path.join(export_dir, "kpi_modele_pred"),
                   single_file=True)
    return result


# Exports and dashboard ----------------------------------------------------------------------------------
def export_report_files(lake: Lake, export_dir: str, starts: int = 20) -> DataFrame:
    """Writes the nine result files: four reports, three segmentation outputs and
    two prediction outputs; returns (report, rows, path)."""
    eda_report_job(lake, export_dir)
    segmentation_job(lake, export_dir, starts)
    prediction_job(lake, export_dir)
    names = ["tx_by_type", "tx_monthly", "tx_by_segment", "top_products", "clients_clusters",
             "segmentation_overview", "pca_coordinates", "predictions_clients", "kpi_modele_pred"]
    rows = [(n, lake.spark.read.option("header", True).csv(os.path.join(export_dir, n)).count(),
             os.path.join(export_dir, n)) for n in names]
    return lake.spark.createDataFrame(rows, REPORT_SCHEMA)


def dashboard_cube_job(lake: Lake, export_dir: str) -> DataFrame:
    """Writes the headline figures of every filter combination for the reporting tool and returns them."""
    return _write(dashboard_cube(lake.revenue_facts(), lake.dimensions()), os.path.join(export_dir, "dashboard_cube"))


def next_month_forecast_job(lake: Lake, export_dir: str) -> DataFrame:
    """Writes each customer's forecast for the coming month and the model's errors over its test months."""
    predictions, errors = lake.next_month_forecast()
    _write(errors, os.path.join(export_dir, "next_month_errors"))
    return _write(predictions, os.path.join(export_dir, "next_month_forecast"))


def campaign_export_job(lake: Lake, export_dir: str) -> DataFrame:
    """Writes the marketing list as CSV for the campaign tool and returns it."""
    rows = lake.pin(segmentation.campaign_list(lake.labels(), lake.clean_customers(), lake.next_month_forecast()[0]))
    export_csv(rows, os.path.join(export_dir, "campaigns"))
    return rows


def dashboard_measures(lake: Lake) -> dict[str, DataFrame]:
    """Every dashboard measure, from the warehouse and the model outputs."""
    rf = lake.revenue_facts()
    dims, dep = lake.dimensions(), lake.fact_depenses()
    margins = measures.branch_margin(rf, dep, dims)
    risk = forecast.inactivity_risk(lake.next_month_predictions())
    return {
        "kpi_totals": measures.kpi_totals(rf),
        "activity_trend_monthly": measures.activity_trend_monthly(rf),
        "activity_trend_yearly": measures.activity_trend_yearly(rf),
        "most_used_products": measures.most_used_products(rf, dims),
        "top_clients": measures.top_clients(rf, dims),
        "product_revenue": measures.product_revenue(rf, dims),
        "branch_expenses": measures.branch_expenses(dep, dims),
        "branch_margin": margins,
        "global_profit": measures.global_profit(rf, dep),
        "branch_ranking": measures.branch_ranking(margins, dims),
        "branch_product_performance": measures.branch_product_performance(rf, dims),
        "geo_activity_branch": measures.geo_activity_branch(rf, dims),
        "geo_activity_customer": measures.geo_activity_customer(rf, dims),
        "revenue_vs_expenses_monthly": measures.revenue_vs_expenses_monthly(rf, dep),
        "risk_share": forecast.risk_share(risk),
        "risk_by_city": forecast.risk_by_city(risk, lake.clean_customers()),
        "at_risk_customers": forecast.at_risk_customers(lake.next_month_predictions(), lake.clean_customers(),
                                                        lake.clean_transactions()),
        "model_kpis": forecast.model_kpis(lake.test_predictions()),
        "predicted_by_month": forecast.predicted_by_month(lake.next_month_predictions()),
        "segment_kpis": segmentation.segment_kpis(lake.features(), lake.labels(), lake.clean_customers()),
    }


def dashboard_refresh_job(lake: Lake, export_dir: str) -> DataFrame:
    """Refreshes every dashboard measure as a file set for the reporting tool;
    returns (measure, rows, path)."""
    rows = []
    for name, df in dashboard_measures(lake).items():
        path = os.path.join(export_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, lake.spark.read.parquet(path).count(), path))
    return lake.spark.createDataFrame(rows, REPORT_SCHEMA)
