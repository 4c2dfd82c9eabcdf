"""Predefined queries over a directory of telemetry tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
give it a new scratch directory on the cluster's shared storage and return the job's output. The
``*_SQL`` constant next to a query is its DuckDB equivalent, and the tests compare their results.
"""
