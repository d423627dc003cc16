"""What the lake said earlier: customer versions with validity intervals, and restated months.

Both follow each record through its deliveries in batch order.  A window holds one
record's deliveries, so it is bounded by the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.parse import month_start, parse_amount, parse_date, sql_parse_amount, sql_parse_date
from comptoir.operators import cleaning, ods
from comptoir.schemas import ODS

CLIENT_FIELDS = [f.name for f in ODS["client"].fields]


def _recorded(history: DataFrame) -> DataFrame:
    """A stored history as deliveries: one where each version starts, and an invalid one where it ended without a successor."""
    after = F.lead("valid_from_batch").over(Window.partitionBy("ID_Client").orderBy("valid_from_batch"))
    lapsed = F.col("valid_to_batch").isNotNull() & ~F.col("valid_to_batch").eqNullSafe(after)
    rows = history.withColumn("_lapsed", lapsed)
    starts = rows.select(*CLIENT_FIELDS, F.col("valid_from_batch").alias("batch_id"), F.lit(True).alias("valid"))
    ends = rows.where("_lapsed").select(*CLIENT_FIELDS, F.col("valid_to_batch").alias("batch_id"), F.lit(False).alias("valid"))
    return starts.unionByName(ends)


def customer_versions(deliveries: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Every valid version of each customer with the batches between which it held.

    A version starts at a valid delivery that is the customer's first, follows an invalid one or
    differs from the one before; it ends at the next delivery that differs or is invalid.
    ``history`` is the result of an earlier load, which the new ``deliveries`` extend.  Batches are loaded
    in ascending order; loading one again changes nothing.
    """
    checked = ods.checked(cleaning.clean_customer_columns(deliveries), "client")
    events = checked.select(*CLIENT_FIELDS, "batch_id", (F.size("reasons") == 0).alias("valid"))
    if history is not None:
        events = events.unionByName(_recorded(history))
    deliveries_of = Window.partitionBy("ID_Client").orderBy("batch_id", "valid")
    version = F.when(F.col("valid"), F.struct(*CLIENT_FIELDS))
    before = F.lag(version).over(deliveries_of)
    starts = events.withColumn("_starts", F.col("valid") & (before.isNull() | (before != version)))
    later = deliveries_of.rowsBetween(1, Window.unboundedFollowing)
    ended = F.min(F.when(F.col("_starts") | ~F.col("valid"), F.col("batch_id"))).over(later)
    return (starts.withColumn("valid_to_batch", ended).where("_starts")
            .select(*CLIENT_FIELDS, F.col("batch_id").alias("valid_from_batch"), "valid_to_batch",
                    F.col("valid_to_batch").isNull().alias("is_current")))


def monthly_restatements(account_tx: DataFrame) -> DataFrame:
    """Each month's transaction count and amount after every batch that changed them.

    A delivery takes the transaction's previous state out of its month and puts the new one in; summed
    per month and batch, these changes are small, and running sums over them give every state.
    """
    rows = account_tx.select("ID_Transaction", "batch_id", month_start(parse_date(F.col("Date_Transaction"))).alias("month"),
                             F.coalesce(parse_amount(F.col("Montant")), F.lit(0).cast("decimal(18,2)")).alias("amount"))
    w = Window.partitionBy("ID_Transaction").orderBy("batch_id")
    moved = (rows.withColumn("old_month", F.lag("month").over(w)).withColumn("old_amount", F.lag("amount").over(w))
             .where(~F.col("month").eqNullSafe(F.col("old_month")) | ~F.col("amount").eqNullSafe(F.col("old_amount"))))
    changes = moved.select("batch_id", F.explode(F.array(
        F.struct(F.col("month").alias("YearMonth"), F.lit(1).alias("n"), F.col("amount").alias("amount")),
        F.struct(F.col("old_month").alias("YearMonth"), F.lit(-1).alias("n"), (-F.col("old_amount")).alias("amount")))).alias("c"))
    per_batch = (changes.select("batch_id", "c.*").where(F.col("YearMonth").isNotNull()).groupBy("YearMonth", "batch_id")
                 .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")).where((F.col("n") != 0) | (F.col("amount") != 0)))
    upto = Window.partitionBy("YearMonth").orderBy("batch_id")
    return per_batch.select("YearMonth", "batch_id", F.sum("n").over(upto).alias("Nb_Tx"),
                            F.sum("amount").over(upto).cast("double").alias("Montant_Total"),
                            F.col("n").alias("Nb_Tx_Change"), F.col("amount").cast("double").alias("Montant_Change"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------
_EVERY_DELIVERY = cleaning.CLEAN_CUSTOMERS_SQL.replace(
    "QUALIFY row_number() OVER (PARTITION BY ID_Client ORDER BY batch_id DESC) = 1",
    "QUALIFY row_number() OVER (PARTITION BY ID_Client, batch_id) = 1")
_FIELDS = ", ".join(CLIENT_FIELDS)
CLIENT_HISTORY_SQL = f"""
WITH d AS (SELECT {_FIELDS}, batch_id, len(reasons) = 0 AS ok FROM ({ods.reasons_sql("client", _EVERY_DELIVERY)})),
     s AS (SELECT *, CASE WHEN ok THEN hash({_FIELDS}) END AS v FROM d),
     b AS (SELECT *, ok AND v IS DISTINCT FROM lag(v) OVER (PARTITION BY ID_Client ORDER BY batch_id) AS starts FROM s),
     e AS (SELECT *, min(CASE WHEN starts OR NOT ok THEN batch_id END) OVER (
             PARTITION BY ID_Client ORDER BY batch_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended FROM b)
SELECT {_FIELDS}, batch_id AS valid_from_batch, ended AS valid_to_batch, ended IS NULL AS is_current FROM e WHERE starts
"""

MONTHLY_RESTATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT ID_Transaction, batch_id, date_trunc('month', {sql_parse_date('Date_Transaction')})::DATE AS m,
                  coalesce({sql_parse_amount('Montant')}, 0) AS a FROM account_tx),
     b AS (SELECT DISTINCT batch_id FROM account_tx),
     latest AS (SELECT b.batch_id, t.ID_Transaction, max_by(struct_pack(m := t.m, a := t.a), t.batch_id) AS r
                FROM b JOIN t ON t.batch_id <= b.batch_id GROUP BY ALL),
     state AS (SELECT r.m AS m, batch_id, count(*) AS n, sum(r.a) AS a FROM latest WHERE r.m IS NOT NULL GROUP BY ALL),
     months AS (SELECT DISTINCT m FROM state),
     filled AS (SELECT months.m, b.batch_id, coalesce(n, 0) AS n, coalesce(a, 0) AS a
                FROM months CROSS JOIN b LEFT JOIN state ON state.m = months.m AND state.batch_id = b.batch_id),
     diff AS (SELECT *, n - coalesce(lag(n) OVER w, 0) AS dn, a - coalesce(lag(a) OVER w, 0) AS da
              FROM filled WINDOW w AS (PARTITION BY m ORDER BY batch_id))
SELECT m AS YearMonth, batch_id, n AS Nb_Tx, CAST(a AS DOUBLE) AS Montant_Total, dn AS Nb_Tx_Change, CAST(da AS DOUBLE) AS Montant_Change
FROM diff WHERE dn <> 0 OR da <> 0
"""
