"""The jobs, one function per report.

Each job function takes a ``SparkSession`` and the folder that holds the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs
that must persist state (deduplicated tables, quarantine tables, node
versions) write it under the session's ``spark.checkpoint.dir``.
"""
