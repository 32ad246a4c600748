"""Telemetry and commerce analytics for an online shop, built on Spark.

The package turns the raw tables a web shop and its observability pipeline
produce (spans, metric points, log records, log files, cluster watch records,
the order topic, carts, checkouts and the catalog) into the reports, alerts
and ledgers the shop's operators use. Every operator is a plain function
from DataFrames to a DataFrame, so jobs compose with ``DataFrame.transform``
and Catalyst plans the whole chain at once.

Layout:

* ``sources``   - readers with declared schemas, ingest jobs and sinks
* ``functions`` - reusable column expressions (time buckets, series keys,
                  histogram quantiles, money, cards, skew-safe helpers)
* ``operators`` - the analytics: traces, metrics, logs, cluster, alerts,
                  catalog, commerce and ledger operators
* ``plans``     - ready-made jobs that read a folder of tables and apply the
                  operators with the shop's standard parameters
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

__all__ = ["session"]
