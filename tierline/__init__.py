"""tierline: bronze, silver and gold data pipelines on Apache Spark.

The package is a library of functions from DataFrame to DataFrame plus thin
I/O edges:

- ``functions``  column expressions (trimming, case folding, JSON, timestamps)
- ``operators``  relational building blocks (joins, aggregates, ordering,
  dimension history, sharding, sampling)
- ``sources``    readers and writers for CSV, JSON, catalog tables and topics
- ``streaming``  incremental ingestion of files and topics with checkpoints
- ``plans``      the pipelines and reports a user runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
