"""Predefined queries. Each takes a Spark session and a data directory and returns a DataFrame.

Queries that run a job write its output to a new scratch directory under ``spark.checkpoint.dir``; to keep the output,
call the job directly from ``ordersight.jobs``. The ``.sql`` files next to the queries are reference implementations
in plain DuckDB SQL, not optimized for scale. The tests check each query against its reference SQL.
"""
