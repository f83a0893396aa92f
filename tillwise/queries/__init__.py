"""Predefined queries over a directory of retail tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or reports
also take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_SQL`` constant is a DuckDB reference implementation of the query above it. The tests
check that the two return the same result.
"""
