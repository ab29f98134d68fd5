"""Spark jobs. Each takes ``(spark, source_dir)``, reads raw tables, and returns its result as a DataFrame.

A job that publishes tables also takes ``output_dir``, the root directory of a ``Warehouse``. If it
is omitted, the tables are written to a new directory on the cluster's shared storage.

Most jobs have an accompanying ``.sql`` file with an unoptimised reference query in DuckDB SQL.
The tests compare each job's output with the result of its reference query.
"""
