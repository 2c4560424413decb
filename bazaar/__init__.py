"""Spark batch and streaming jobs for marketplace order data.

The package loads raw CSV exports of a marketplace into typed Parquet, cleans
each table, builds a star schema of customer, product and seller dimensions
around a day-partitioned order fact, checks data quality, and answers the
reporting, streaming and modelling questions the warehouse exists for.

Sub-packages:

* ``sources``   -- table schemas, bronze readers, CSV ingest, catalog and sinks
* ``functions`` -- column expressions shared by every job (text, time, money, casts)
* ``operators`` -- reusable DataFrame operators (keep-first, weighted top-1, checks, sketches)
* ``plans``     -- the table transformations and reports, one module per subject
* ``streaming`` -- Structured Streaming versions of ingest and running aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
