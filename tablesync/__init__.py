"""Keep analytical tables in step with their sources, on stock Apache Spark.

The package turns captured database changes into typed, append-only change
logs, folds those logs into current-state replicas (in batch or with
Structured Streaming), rebuilds a table as of any instant, evolves schemas,
reconciles a copy against its source, and loads snapshots and spreadsheet
exports into partitioned tables.

Layout:

* ``functions``  - column expressions (type maps, numeric forms, slugs, ...)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks
* ``sources``    - readers and writers (parquet, CSV, JSON spool, JDBC, frames)
* ``plans``      - whole jobs over a folder of tables, each ``(spark, root)``
* ``streaming``  - Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
