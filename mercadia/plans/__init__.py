"""The warehouse's plans: each module turns DataFrames into DataFrames.

* ``ingest``        - typed operational tables from raw tables.
* ``cleaning``      - the seven cleaned tables.
* ``star_orders``   - order-grain star: four dimensions, rollups, fct_orders.
* ``star_items``    - item-grain star: calendar, versioned dimensions,
  geolocation, fct_order_items and two summaries; SCD type 2 merge.
* ``marts``         - the nine order-grain marts.
* ``item_reports``  - item-grain views and business analyses.
* ``order_reports`` - order-grain KPIs, profiles and distributions.
* ``views``         - operational views over the typed source tables.
* ``quality``       - constraint, integrity, orphan and null checks, profiles.
* ``runlog``        - the run log: history, start and close of a run.
* ``context``       - a warehouse over one raw folder (Parquet or CSV), with
  cleaned tables and stars built once per session.
* ``storage``       - where stored tables live and how they are replaced.
* ``warehouse``     - the stored-table jobs (ingest, snapshot, stars, load,
  mart refresh, end-to-end run, table sizes).
* ``jobs``          - every job and report as a function of
  ``(spark, raw_dir)``, and SQL view registration.
* ``reference``     - DuckDB SQL stating what the reports return, for tests.
"""
