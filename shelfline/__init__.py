"""shelfline: retail sales and inventory analytics on Spark.

The package loads the sales, inventory, calendar, product and store tables of a
retail feed, checks that each day's feed is complete, computes a weekly fact of
thirteen sales and stock metrics per week end, product and store, and publishes
it as Parquet for Spark SQL.

Layout:

* ``functions``  -- Column -> Column helpers (dates, exact money ratios, paths, CSV fields)
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, weekly metrics, audits)
* ``sources``    -- reading and writing tables (typed CSV, Parquet snapshots, catalog)
* ``plans``      -- end-to-end jobs (daily refresh, backfill, export, merge)
* ``streaming``  -- Structured Streaming versions of the incremental reports
"""

__all__ = ["schemas", "session"]
