"""mercadia: a Spark-native warehouse for marketplace order data.

The package turns nine raw marketplace tables (customers, sellers, products,
category translation, order headers, items, payments, reviews and geolocation)
into typed operational tables, cleaned tables, two star schemas (order grain
and item grain), stored marts, business reports and data-quality checks.

Every step is a plain function over Spark DataFrames built from native
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan joins and aggregations with partial (map-side) combining.

Subpackages:

* ``sources``   - declared schemas, readers and writers (Parquet, CSV, JDBC).
* ``functions`` - column expressions: time parsing, text normalisation,
  regions, exact rounding and number formatting.
* ``operators`` - reusable DataFrame operators: first row per key, dense
  surrogate keys, shares of a total, top-k, anti-join orphan counts.
* ``plans``     - the warehouse itself: ingestion, cleaning, both stars,
  marts, reports, quality checks and the stored-table jobs.
"""

__version__ = "0.1.0"
