"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that runs the library with its default settings
on the tables in :mod:`papertwine.sources.datasets`. Any output a query writes goes to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent brute-force
DuckDB queries, which the tests use as a reference.
"""
