"""Checks over the manifest of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import sql_strip, strip_text

# Sheets every delivered workbook must contain.
REQUIRED_SHEETS = ["Transactions", "Depenses"]


def source_completeness(landing_file: DataFrame, required: list[str] | None = None) -> DataFrame:
    """One row per landed workbook (``.xlsx``) and required sheet it lacks.

    Sheet names are compared exactly after stripping white space; extra sheets
    are ignored and plain files produce no row.  Run it before loading a batch.
    """
    required = required or REQUIRED_SHEETS
    books = landing_file.where(F.col("source_file").endswith(".xlsx"))
    wanted = (books.groupBy("source_file").agg(F.min("batch_id").alias("batch_id"))
              .select("source_file", "batch_id",
                      F.explode(F.array(*[F.lit(s) for s in required])).alias("missing_sheet")))
    present = books.select("source_file", strip_text("sheet_name").alias("missing_sheet")).distinct()
    return wanted.join(present, ["source_file", "missing_sheet"], "left_anti").select(
        "source_file", "batch_id", "missing_sheet")


SOURCE_COMPLETENESS_SQL = f"""
WITH b AS (SELECT source_file, min(batch_id) AS batch_id FROM landing_file
           WHERE source_file LIKE '%.xlsx' GROUP BY source_file),
     r AS (SELECT unnest({REQUIRED_SHEETS!r}) AS missing_sheet),
     s AS (SELECT DISTINCT source_file, {sql_strip('sheet_name')} AS sheet FROM landing_file)
SELECT b.source_file, b.batch_id, r.missing_sheet
FROM b CROSS JOIN r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.source_file = b.source_file AND s.sheet = r.missing_sheet)
"""
