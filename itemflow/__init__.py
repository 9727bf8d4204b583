"""itemflow: batch and streaming jobs that turn loosely typed key-value items into clean tables.

The package is organised by role:

* ``sources``   - read tables, catalog registrations, exported item lines and the change feed.
* ``functions`` - column expressions (strict number and time parsing, JSON value families).
* ``operators`` - DataFrame -> DataFrame building blocks (key checks, schema discovery,
                  conforming, change merging, profiling).
* ``sinks``     - CSV / JSON / catalog-table writers and a versioned table for idempotent merges.
* ``plans``     - the jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest, validation and merge jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
