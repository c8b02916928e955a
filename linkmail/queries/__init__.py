"""Predefined jobs over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame with a flat schema, with
arrays joined by ``|``. ``data_dir`` is read-only: jobs write any output to a new directory under
``spark.checkpoint.dir``. Each module's companion ``*_sql`` module holds equivalent DuckDB queries,
which the tests use as a reference.
"""
