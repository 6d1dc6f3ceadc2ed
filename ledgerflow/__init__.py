"""Account-lifecycle and user-activity analytics on Spark.

From raw landing logs of account creations, closures, reopenings and daily
transaction counts, the library builds an account hub, a keyed event history,
per-user daily totals, a current-state account dimension and a trailing
7-day active-user metric.  It also offers incremental and streaming
refreshes, data-quality checks and monitoring reports.

Everything is expressed with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scans and plan the shuffles.

Layout:

- ``sources``: declared schemas, readers, the versioned table store and the
  read-time quarantine.
- ``functions``: column expressions (keys, lineage, status rules, dates).
- ``operators``: reusable relational building blocks (event logs, owner
  joins, interval and day-range counting, checks).
- ``plans``: the end-to-end relations, metrics, refreshes and reports.
- ``streaming``: Structured Streaming versions of the refreshes.
- ``jobs``: one ``(spark, data_dir)`` entry point per published query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
