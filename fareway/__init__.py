"""fareway: taxi-trip ingest, modelling, quality checks and reports on PySpark.

The package is organised by role:

* ``fareway.sources``   - schemas, table readers, CSV extract parsing, ingest and sinks
* ``fareway.functions`` - column expressions (casts, recodes, calendar parts, ratios)
* ``fareway.operators`` - reusable DataFrame operators (filters, lookups, aggregates,
  windows, top-k, data-quality checks)
* ``fareway.plans``     - the models (staging, dimension, fact), the reports and raw-data
  audits, and ``fareway.plans.jobs`` with one entry point per job taking
  ``(spark, tables_root)``
* ``fareway.streaming`` - Structured Streaming versions of ingest, staging and counters
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
