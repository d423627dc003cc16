"""comptoir: retail-banking analytics on Spark.

The package turns the monthly deliveries of a bank's landing zone (customers,
branches, products, transactions, branch expenses) into a cleaned operational
store, a star-schema warehouse, activity and profitability reports, customer
segments and a monthly-activity forecast.  Every job is a composition of
DataFrame operations; MLlib fits the models.

Layout:

* ``functions`` - column expressions (text cleaning, parsing, calendar parts).
* ``sources``   - landing-table readers, raw-file ingest, CSV export, manifests.
* ``operators`` - DataFrame -> DataFrame building blocks, grouped by subject.
* ``plans``     - end-to-end jobs and the ``(spark, lake_dir)`` query runners.
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
