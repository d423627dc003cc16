"""One landing zone and the frames derived from it.

``Lake.open(spark, lake_dir)`` returns the same object for the same session and
folder, so a dashboard refresh or a test suite that runs many queries builds the
operational store, the warehouse and the feature table once, and each only when it
is asked for.  Results are remembered for one state of the landing files: when a file
is added, removed or rewritten, ``refresh`` forgets them.  Derived frames are written as
Parquet below the shared checkpoint folder, so that later scans read only the columns
and rows they need and a lost executor cannot change them.
"""

from __future__ import annotations

import os
from typing import Any, Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import cleaning, features, forecast, measures, segmentation, warehouse
from comptoir.operators import ods as ods_ops
from comptoir.schemas import LANDING
from comptoir.session import new_run_dir
from comptoir.sources.files import count_files, exists
from comptoir.sources.landing import land_raw, landing_path, read_landing
from comptoir.streaming import deliveries

#: Micro-batches, at most, in which the stream takes in the deliveries that have landed before it starts.
BACKLOG_MICRO_BATCHES = 10

_OPEN: dict[tuple[str, str], "Lake"] = {}


class Lake:
    def __init__(self, spark: SparkSession, lake_dir: str, upto: int | None = None, missing_amounts: str = "zero"):
        self.spark = spark
        self.lake_dir = lake_dir
        self.upto = upto
        self.missing_amounts = missing_amounts
        self._memo: dict[str, Any] = {}
        self._files: tuple | None = None
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, lake_dir: str) -> "Lake":
        key = (spark.sparkContext.applicationId, lake_dir)
        lake = _OPEN.get(key)
        if lake is None or lake.spark is not spark:
            lake = cls(spark, lake_dir)
            _OPEN[key] = lake
        else:
            lake.refresh()
        return lake

    def refresh(self) -> None:
        """Forgets remembered results when the landing files have changed since they were built.
        Files are compared by path, size and modification time, without reading them."""
        paths = [landing_path(self.lake_dir, t) for t in [*LANDING, "landing_file"]]
        paths = [p for p in paths if exists(self.spark, p)]
        files = None
        if paths:
            listed = self.spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
            files = tuple(listed.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*listed.columns).cast("decimal(20,0)")))
                          .collect()[0])
        if files != self._files:
            self.forget()
            self._files = files

    def memo(self, name: str, build: Callable[[], Any]) -> Any:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def forget(self) -> None:
        """Drops memoised frames and models, e.g. after new batches landed."""
        self._memo.clear()

    def variant(self, upto: int | None = None, missing_amounts: str = "zero") -> "Lake":
        """The same lake as it stood after delivery batch ``upto``, or under another rule for missing
        amounts (``activity_rows``); what is derived from it is remembered apart."""
        def build():
            lake = Lake(self.spark, self.lake_dir, upto, missing_amounts)
            if upto is None:
                lake._memo["clean-transactions"] = self.clean_transactions_full()
            return lake
        return self.memo(f"variant-{upto}-{missing_amounts}", build)

    # Landing tables ------------------------------------------------------------
    def landing(self, table: str) -> DataFrame:
        rows = read_landing(self.spark, self.lake_dir, table)
        return rows if self.upto is None else rows.where(F.col("batch_id") <= self.upto)

    # Cleaned current versions ------------------------------------------------------
    def clean_transactions_full(self) -> DataFrame:
        """Current transactions with their raw date and amount texts, materialised
        once: reports, features and the ODS all start from it, so the shuffle that
        picks each transaction's latest delivery runs once per lake."""
        return self.memo("clean-transactions", lambda: self.pin(
            cleaning.clean_transactions(self.landing("account_tx"), keep_raw=True)))

    def clean_transactions(self) -> DataFrame:
        return self.clean_transactions_full().select(*cleaning.CLEAN_TX_COLUMNS)

    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.landing("bank_customer"))

    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.landing("product_catalog"))

    def activity(self) -> DataFrame:
        return cleaning.activity_rows(self.clean_transactions(), self.missing_amounts)

    def landing_tables(self) -> dict[str, DataFrame]:
        return {t: self.landing(t) for t in LANDING}

    def pin(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` as Parquet in a run folder and reads it back."""
        path = new_run_dir(self.spark, "frames")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Operational store --------------------------------------------------------------
    def checked(self, table: str) -> DataFrame:
        """Checked candidates of one ODS table, from its own landing table; its valid rows and
        its part of the quarantine both come from them."""
        if table == "transactions":
            return ods_ops.checked(self.clean_transactions_full(), table)
        return self.memo(f"checked-{table}", lambda: self.pin(
            ods_ops.candidates_of(table, self.landing(ods_ops.LANDING_OF[table]))))

    def ods(self, table: str) -> DataFrame:
        """One ODS table, or the quarantine (``rejects``)."""
        if table == "rejects":
            return ods_ops.rejects({t: self.checked(t) for t in ods_ops.ODS_TABLES})
        return ods_ops.valid_rows(self.checked(table), table)

    # Warehouse ------------------------------------------------------------------------
    def warehouse_table(self, table: str) -> DataFrame:
        """A table of this lake's own warehouse load; it and what it needs are written when
        first asked for."""
        from comptoir.plans import jobs

        run = self.memo("warehouse-run", lambda: jobs.open_run(self.spark, new_run_dir(self.spark, "warehouse")))
        return jobs.warehouse_table(self, run, table)

    def ods_table(self, table: str) -> DataFrame:
        return self.warehouse_table(table)

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: self.warehouse_table(name) for name in warehouse.DIMENSIONS}

    def fact_transactions(self) -> DataFrame:
        return self.warehouse_table("fact_transactions")

    def fact_depenses(self) -> DataFrame:
        return self.warehouse_table("fact_depenses")

    def revenue_facts(self) -> DataFrame:
        return measures.revenue_facts(self.fact_transactions(), self.dimensions())

    def star_slice(self, **filters) -> DataFrame:
        return warehouse.star_slice(self.fact_transactions(), self.dimensions(), **filters)

    # Customer features and segments ------------------------------------------------------
    def features(self) -> DataFrame:
        """One feature row per customer, persisted for the model runs."""
        return self.memo("features", lambda: self.pin(features.customer_features(
            self.clean_customers(), self.activity(), self.clean_products())))

    def standardized(self) -> DataFrame:
        return self.memo("standardized", lambda: self.pin(features.standardize(self.features())))

    def thresholds(self) -> dict[str, float]:
        return self.memo("thresholds", lambda: segmentation.exact_quantiles(self.features(),
                                                                           segmentation.THRESHOLDS))

    def labels(self) -> DataFrame:
        return segmentation.segment_labels(self.features(), self.thresholds())

    def clusters(self, k: int = 4, starts: int = 20) -> DataFrame:
        """K-Means assignment for ``k`` (best of ``starts`` seeded fits)."""
        return self.memo(f"clusters-{k}-{starts}", lambda: self.pin(
            segmentation.kmeans_clusters(self.standardized(), k, starts)))

    def k_choice(self, starts: int = 20):
        """(rows of the k search, chosen k); the winning assignment is kept for reuse."""
        def build():
            table, chosen, assigned = segmentation.choose_k(self.standardized(), starts=starts)
            if chosen in assigned:
                self._memo[f"clusters-{chosen}-{starts}"] = self.pin(assigned[chosen])
            return table, chosen
        return self.memo(f"k-choice-{starts}", build)

    # Monthly activity model ------------------------------------------------------------
    def monthly(self) -> DataFrame:
        return self.memo("monthly", lambda: self.pin(features.monthly_activity(self.activity())))

    def panel(self) -> DataFrame:
        return self.memo("panel", lambda: self.pin(forecast.training_panel(self.monthly())))

    def panel_split(self) -> DataFrame:
        return forecast.with_split(self.panel())

    def forest(self):
        """The random forest fitted on the training months (fitted once)."""
        def build():
            train = self.panel_split().where("split = 'train'")
            return forecast.fit_forest(train)
        return self.memo("forest", build)

    def test_predictions(self) -> DataFrame:
        return self.memo("test-predictions", lambda: self.pin(forecast.forest_predictions(
            self.forest(), self.panel_split().where("split = 'test'"))))

    def next_month_predictions(self) -> DataFrame:
        return self.memo("next-month", lambda: self.pin(forecast.predict_next_month(
            self.forest(), forecast.latest_per_customer(self.panel()))))

    def next_month_forecast(self) -> tuple[DataFrame, DataFrame]:
        """Next month's activity by the calendar panel, and the model's errors over its test months."""
        return self.memo("next-month-forecast", lambda: tuple(
            self.pin(df) for df in forecast.next_month_forecast(self.pin(forecast.next_month_panel(self.monthly())))))

    # Raw lake and streamed tables ---------------------------------------------------------
    def landed_transactions(self) -> str:
        """Transaction deliveries landed unmodified under a run folder, one folder per batch."""
        def build():
            path = os.path.join(new_run_dir(self.spark, "lake"), "account_tx")
            land_raw(self.landing("account_tx"), path)
            return path
        return self.memo("landed-transactions", build)

    def streamed_tables(self) -> str:
        """The folder of the tables that a stream of the transaction deliveries keeps up to date (built once)."""
        def build():
            folder = new_run_dir(self.spark, "delivery-stream")
            landed = self.landed_transactions()
            # Each micro-batch rewrites the parts that it touches, so a larger backlog comes in larger micro-batches, not in more.
            files = -(-count_files(self.spark, landed) // BACKLOG_MICRO_BATCHES)
            deliveries.load_deliveries(self.spark, landed, folder, files_per_trigger=max(files, 1))
            return folder
        return self.memo("streamed-tables", build)
