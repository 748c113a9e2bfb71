"""Built-in jobs that run on a directory containing the standard tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is read-only:
jobs that load or modify a table use a new workspace under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
