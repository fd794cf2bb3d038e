"""tideline: analytics jobs for medallion data products, written for PySpark.

The package turns raw operational tables (machine telemetry, card payments,
game events, hospital admissions, access logs, residency applications, query
history, billing) into scored silver tables and gold reports.  Every job is a
function from DataFrames to a DataFrame; the thin ``(spark, root)`` wrappers in
``tideline.plans`` read the input tables from a folder of Parquet files.

Sub-packages:

* ``functions``  – reusable column expressions (flags, distances, rounding).
* ``operators``  – reusable relational building blocks (latest row per key,
  trailing-window counts, percentile ranks, pairs, graph iterations).
* ``sources``    – table readers, the landing-file (JSON line) parser and sinks.
* ``plans``      – the domain jobs, one module per vertical.
* ``streaming``  – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
