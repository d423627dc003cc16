"""Monthly activity model: customer-month panels, temporal split, random forest,
hold-out metrics and inactivity risk.

All windows run per customer over monthly counts, so a window partition holds at
most one row per calendar month whatever the customer's transaction volume.
Only the list of panel months reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from comptoir.operators import forest
from comptoir.schemas import RISK_HIGH, RISK_NORMAL

FEATURES = ["Lag1", "RollMean3"]
PANEL_COLUMNS = ["ID_Client", "YearMonth", "Tx_Month_Count", "Lag1", "RollMean3", "Target"]


def training_panel(monthly: DataFrame) -> DataFrame:
    """Active months only: Lag1 is the previous active month's count, RollMean3 the
    mean of the current and two previous active months, Target the current count
    (so it also enters RollMean3).  Each customer's first two active months drop."""
    w = Window.partitionBy("ID_Client").orderBy("YearMonth")
    frame = w.rowsBetween(-2, 0)
    panel = monthly.select(
        "ID_Client", "YearMonth", "Tx_Month_Count",
        F.lag("Tx_Month_Count", 1).over(w).cast("double").alias("Lag1"),
        F.when(F.count("Tx_Month_Count").over(frame) == 3, F.avg("Tx_Month_Count").over(frame)).alias("RollMean3"),
        F.col("Tx_Month_Count").cast("double").alias("Target"))
    return panel.where(F.col("Lag1").isNotNull() & F.col("RollMean3").isNotNull())


def next_month_panel(monthly: DataFrame) -> DataFrame:
    """Every calendar month from a customer's first active month to the latest month
    of all activity, empty months as 0; features from the previous calendar months
    and Target the next month's count (null on the latest month, kept for scoring)."""
    last = monthly.agg(F.max("YearMonth")).collect()[0][0]
    if last is None:
        return monthly.sparkSession.createDataFrame([], PANEL_SCHEMA)
    first = monthly.groupBy("ID_Client").agg(F.min("YearMonth").alias("first"))
    months = first.select("ID_Client", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH")))
                          .alias("YearMonth"))
    dense = (months.join(monthly, ["ID_Client", "YearMonth"], "left")
             .withColumn("Tx_Month_Count", F.coalesce("Tx_Month_Count", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("ID_Client").orderBy("YearMonth")
    panel = dense.select(
        "ID_Client", "YearMonth", "Tx_Month_Count",
        F.lag("Tx_Month_Count", 1).over(w).cast("double").alias("Lag1"),
        F.avg("Tx_Month_Count").over(w.rowsBetween(-2, 0)).cast("double").alias("RollMean3"),
        F.lead("Tx_Month_Count", 1).over(w).cast("double").alias("Target"),
        F.row_number().over(w).alias("_i"))
    return panel.where(F.col("_i") >= 3).drop("_i")


PANEL_SCHEMA = StructType([
    StructField("ID_Client", LongType()), StructField("YearMonth", DateType()),
    StructField("Tx_Month_Count", LongType()), StructField("Lag1", DoubleType()),
    StructField("RollMean3", DoubleType()), StructField("Target", DoubleType())])


def latest_per_customer(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("ID_Client").orderBy(F.col("YearMonth").desc())
    return (panel.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("ID_Client", "YearMonth", "Lag1", "RollMean3"))


class InsufficientData(ValueError):
    """Raised when a job's minimum-size checks fail."""


def split_months(panel: DataFrame, min_months: int = 2) -> list[tuple]:
    """(YearMonth, 'train' | 'test') for each distinct panel month: the last three
    of four or more months are test; with two or three only the first trains.
    Fewer than ``min_months`` months (never below 2) are refused; 4 asks for a full test period."""
    months = sorted(r[0] for r in panel.select("YearMonth").distinct().collect())
    m = len(months)
    if m < max(2, min_months):
        raise InsufficientData(f"temporal split needs at least {max(2, min_months)} panel months, found {m}")
    n_train = m - 3 if m >= 4 else 1
    return [(ym, "train" if i < n_train else "test") for i, ym in enumerate(months)]


SPLIT_SCHEMA = StructType([StructField("YearMonth", DateType()), StructField("split", StringType())])


def temporal_split(panel: DataFrame) -> DataFrame:
    return panel.sparkSession.createDataFrame(split_months(panel), SPLIT_SCHEMA)


def with_split(panel: DataFrame) -> DataFrame:
    split = F.broadcast(temporal_split(panel))   # one row per month
    return panel.join(split, "YearMonth")


SUFFICIENCY_SCHEMA = StructType([StructField("check_name", StringType()), StructField("value", LongType()),
                                 StructField("passed", BooleanType())])


def data_sufficiency(monthly: DataFrame, features: DataFrame, panel: DataFrame) -> DataFrame:
    activity_months = monthly.select("YearMonth").distinct().count()
    feature_customers = features.count()
    panel_months = panel.select("YearMonth").distinct().count()
    try:
        counts = {r["split"]: r["count"] for r in with_split(panel).groupBy("split").count().collect()}
    except InsufficientData:
        counts = {}
    train, test = counts.get("train", 0), counts.get("test", 0)
    rows = [("activity_months", activity_months, activity_months >= 3),
            ("feature_customers", feature_customers, feature_customers >= 5),
            ("panel_months", panel_months, panel_months >= 2),
            ("train_rows", train, train > 0),
            ("test_rows", test, test > 0)]
    return monthly.sparkSession.createDataFrame(rows, SUFFICIENCY_SCHEMA)


def require(checks: DataFrame, names: list[str] | None = None) -> None:
    """Stops a job with an error naming the failed checks."""
    failed = [r["check_name"] for r in checks.collect()
              if not r["passed"] and (names is None or r["check_name"] in names)]
    if failed:
        raise InsufficientData("data sufficiency checks failed: " + ", ".join(failed))


def fit_forest(train: DataFrame, trees: int = 300, seed: int = 42) -> forest.Forest:
    """Random forest of fully grown trees on Lag1 and RollMean3."""
    return forest.fit_forest(train, FEATURES, "Target", trees, seed)


def forest_predictions(model, test: DataFrame) -> DataFrame:
    return model.predict(test).select("ID_Client", "YearMonth", "Target", "Pred")


def model_kpis(scored: DataFrame) -> DataFrame:
    """MAE, R2 (1 for a perfect fit on a constant target, else 0 there) and test sizes."""
    err = F.col("Target") - F.col("Pred")
    stats = scored.agg(F.avg(F.abs(err)).alias("MAE"), F.sum(err * err).alias("ss_res"),
                       F.var_pop("Target").alias("var"), F.count(F.lit(1)).alias("n"),
                       F.countDistinct("ID_Client").alias("Nb_Clients_Test"),
                       F.countDistinct("YearMonth").alias("Nb_Mois_Test"))
    ss_tot = F.col("var") * F.col("n")
    r2 = (F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot)
          .when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return stats.select(F.col("MAE").cast("double"), r2.cast("double").alias("R2"),
                        F.col("Nb_Clients_Test").cast("bigint"), F.col("Nb_Mois_Test").cast("bigint"))


IMPORTANCE_SCHEMA = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])


def feature_importances(model, spark) -> DataFrame:
    rows = sorted(model.importances().items(), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("YearMonth").agg(F.sum("Target").cast("double").alias("Target"),
                                            F.sum("Pred").cast("double").alias("Pred"))
            .orderBy("YearMonth"))


def predict_next_month(model, latest: DataFrame) -> DataFrame:
    return model.predict(latest, "Pred_Next_Month_Tx").select(
        "ID_Client", F.col("YearMonth").alias("Dernier_Mois_Observe"), "Lag1", "RollMean3", "Pred_Next_Month_Tx")


def risk_label(pred: F.Column, threshold: float = 1.0) -> F.Column:
    return F.when(pred <= F.lit(threshold + 1e-9), F.lit(RISK_HIGH)).otherwise(F.lit(RISK_NORMAL))


def inactivity_risk(predictions: DataFrame, threshold: float = 1.0) -> DataFrame:
    return predictions.select("ID_Client", "Pred_Next_Month_Tx",
                              risk_label(F.col("Pred_Next_Month_Tx"), threshold)
                              .alias("Risque_Inactivite_Prochain_Mois"))


def predicted_by_month(predictions: DataFrame) -> DataFrame:
    return (predictions.groupBy(F.add_months("Dernier_Mois_Observe", 1).alias("Mois_Predit"))
            .agg(F.count(F.lit(1)).alias("Nb_Clients"), F.sum("Pred_Next_Month_Tx").cast("double")
                 .alias("Pred_Total")))


def risk_share(risk: DataFrame) -> DataFrame:
    per = risk.groupBy("Risque_Inactivite_Prochain_Mois").agg(F.count(F.lit(1)).alias("Nb_Clients"))
    # One row per risk class: a two-row window.
    total = F.sum("Nb_Clients").over(Window.partitionBy())
    return per.select("Risque_Inactivite_Prochain_Mois", "Nb_Clients",
                      (F.col("Nb_Clients") / total).cast("double").alias("Part"))


def risk_by_city(risk: DataFrame, customers: DataFrame) -> DataFrame:
    joined = risk.join(customers.select("ID_Client", "Ville"), "ID_Client", "left")
    per = joined.groupBy("Ville").agg(
        F.count(F.lit(1)).alias("Nb_Clients"),
        F.count(F.when(F.col("Risque_Inactivite_Prochain_Mois") == RISK_HIGH, F.lit(1))).alias("Nb_Eleve"))
    return per.select("Ville", "Nb_Clients", "Nb_Eleve", (F.col("Nb_Eleve") / F.col("Nb_Clients")).alias("Part_Eleve"))


def at_risk_customers(predictions: DataFrame, customers: DataFrame, clean_tx: DataFrame,
                      segment: str | None = None, ville: str | None = None,
                      id_agence: int | None = None, threshold: float = 1.0) -> DataFrame:
    """Customers labelled high risk, optionally only those of a segment, a city, or
    with at least one transaction at a branch."""
    high = predictions.where(risk_label(F.col("Pred_Next_Month_Tx"), threshold) == RISK_HIGH)
    rows = high.join(customers.select("ID_Client", "Segment_Client", "Ville"), "ID_Client", "left")
    if segment is not None:
        rows = rows.where(F.col("Segment_Client") == F.lit(segment))
    if ville is not None:
        rows = rows.where(F.col("Ville") == F.lit(ville))
    if id_agence is not None:
        at_branch = clean_tx.where(F.col("ID_Agence") == F.lit(id_agence)).select("ID_Client").distinct()
        rows = rows.join(at_branch, "ID_Client", "left_semi")
    return rows.select("ID_Client", "Segment_Client", "Ville", "Dernier_Mois_Observe", "Pred_Next_Month_Tx")


FORECAST_TEST_MONTHS = 2
FORECAST_MIN_MONTHS = 4


def next_month_forecast(panel: DataFrame, trees: int = 300) -> tuple[DataFrame, DataFrame]:
    """Forecasts of the month after the latest one, and the model's errors over held-out months.

    ``panel`` is the calendar panel of ``next_month_panel``, whose target is the month after its features, so the forest
    never sees what it predicts.  The last two months with a target test the model.
    """
    known = panel.where(F.col("Target").isNotNull())
    months = sorted(r[0] for r in known.select("YearMonth").distinct().collect())
    if len(months) < FORECAST_MIN_MONTHS:
        raise InsufficientData(f"the forecast needs {FORECAST_MIN_MONTHS} months with a following month, found {len(months)}")
    held_out = F.col("YearMonth") >= F.lit(months[-FORECAST_TEST_MONTHS])
    model = fit_forest(known.where(~held_out), trees)
    errors = model_kpis(forest_predictions(model, known.where(held_out)))
    scored = predict_next_month(model, panel.where(F.col("Target").isNull()))
    return scored.select("ID_Client", F.add_months("Dernier_Mois_Observe", 1).alias("Mois_Predit"), "Lag1", "RollMean3", "Pred_Next_Month_Tx",
                         risk_label(F.col("Pred_Next_Month_Tx")).alias("Risque_Inactivite_Prochain_Mois")), errors
