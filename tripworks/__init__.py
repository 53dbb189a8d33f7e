"""tripworks: taxi-trip and user-stream data pipelines on Apache Spark.

The package turns raw trip records, a zone lookup, landing files and a
stream of user messages into typed tables, a star schema, revenue reports
and data-quality results.  Every job is a DataFrame plan; Catalyst and AQE
choose the physical strategy.

Layout:

* ``sources``   - readers for landing files (CSV, gzip CSV, Parquet) and JDBC
* ``sinks``     - Parquet, CSV, catalog-table and partitioned writers
* ``functions`` - column expressions (trip keys, payment labels, base ids)
* ``operators`` - reusable DataFrame operators (dedup, medians, checks)
* ``plans``     - the end-to-end jobs, each a function of (spark, data_dir)
* ``streaming`` - the user-message producer and the keyed-upsert consumer
"""

__version__ = "0.1.0"
