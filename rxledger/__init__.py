"""rxledger: monthly GP prescribing analytics on Apache Spark.

The package turns landed prescribing files and their reference tables into a
month-partitioned fact table, dimension tables, spending series and
prescribing measures, and checks the results for completeness and freshness.

Layout:

* ``functions``  column expressions (codes, periods, money, file names, HTML).
* ``sources``    table readers, fixed schemas, CSV and archive scans, sinks.
* ``operators``  DataFrame-to-DataFrame building blocks (fact lines, spending,
  measures, dimensions, incremental ingestion, pages, quality, sketches).
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and returns
  the job's result DataFrame; jobs that persist also offer a writer.
* ``streaming``  Structured Streaming versions of the loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
