"""Predefined jobs that run on a directory of input tables.

Each takes a SparkSession and that directory, and returns a DataFrame. Jobs that write tables also take
an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. The ``*_sql``
modules compute the same results in DuckDB SQL, as independent reference implementations for the tests.
"""
